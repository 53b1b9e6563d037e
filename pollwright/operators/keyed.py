"""Skew-tolerant aggregations and joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter bitmap has at most 2 ** 20 words, or 16 MB including their indexes.
_BITMAP_WORD_BITS = 20


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and apply sort-based aggregates, such as ``max_by`` on a struct.

    Sorting by the key hash first is much faster than sorting strings with a common prefix, such
    as URLs.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Partial aggregation reduces every input partition to one row per key before the shuffle.
    """
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order)})) AS _last"
    )
    return aggregate_by_key(rows, keys, latest_row).select(*keys, "_last.*")


def get_latest_partitioned(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute ``latest`` with a fixed partition count, regardless of the session's setting.

    Rows are first reduced by salted key, so at most ``num_partitions`` rows per key reach the
    final aggregation.
    """
    salted = rows.withColumn(
        "_slice", F.pmod(F.xxhash64(*order), F.lit(num_partitions))
    )
    reduced = latest(
        salted.repartition(num_partitions, *keys, "_slice"), [*keys, "_slice"], order
    )
    return latest(
        reduced.drop("_slice").repartition(num_partitions, *keys), keys, order
    )


def get_current_endpoints(endpoints: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each endpoint id, with ``columns`` or by default all columns."""
    projected = endpoints.select("id", "doc_id", *columns) if columns else endpoints
    return latest(projected, ["id"], ["doc_id"])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_salt_col: str | None = None,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution can split a hot key's partition.

    Spark splits a skewed join only if both sides are shuffled for that join and nothing
    downstream relies on its partitioning. That fails in the most common case, where one side was
    just aggregated by the same key. Adding the key hash to the join keys gives the join its own
    partitioning. Spark still broadcasts a side that is small enough.

    Left rows with a null key never match, so they can be salted by the column ``null_salt_col``.
    """
    key_hash = left_hash = F.xxhash64(*keys)
    if null_salt_col:
        has_null = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        left_hash = F.when(has_null, F.xxhash64(null_salt_col)).otherwise(key_hash)
    left = left.withColumn("_route", left_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of ``keys`` on its columns, plus possible false positives.

    ``rows`` is not shuffled. The keys are hashed into a fixed-size Bloom filter that is safe to
    broadcast for any number of keys; more keys only raise the false positive rate.
    """
    return _join_bitmap(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out, also without shuffling ``rows``."""
    return _join_bitmap(rows, keys, "left_anti")


def _join_bitmap(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BITMAP_WORD_BITS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        F.expr(f"_word = {word_index} AND _bits & {bit_mask} <> 0"),
        how,
    )
