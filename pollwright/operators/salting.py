"""Salted joins that spread hot keys across tasks without relying on adaptive query execution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salt buckets per key, limited so that the bitmask of salts in use fits in a long.
NUM_SALTS = 64


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    *aggregates: Column,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Compute ``aggregates`` per ``key``, filter by ``having``, and join them back to ``rows``.

    Unlike a window, this does not shuffle all rows of a key to one partition. Rows are partially
    aggregated before the shuffle, and the join is salted by the ``spread_by`` column.
    """
    salted_df = _with_salt(rows, spread_by)
    aggregated_df = (
        salted_df.groupBy(key).agg(_aggregate_salt_bitmask(), *aggregates).where(having)
    )
    return _join_by_salt(salted_df, aggregated_df, key, how)


def look_up(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, salted by ``spread_by``, to a lookup table with few rows per ``key``."""
    salted_df = _with_salt(rows, spread_by)
    lookup_df = salted_df.groupBy(key).agg(_aggregate_salt_bitmask()).join(table, key)
    return _join_by_salt(salted_df, lookup_df, key, how)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("int")
    )


def _aggregate_salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _join_by_salt(
    salted_df: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and salt, replicating rows only for the salts a key uses (usually one or two)."""
    used_salts = (
        f"filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated_df = table.selectExpr(
        "* EXCEPT (_salts)", f"explode({used_salts}) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
