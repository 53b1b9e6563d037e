"""Distributed suffix array and longest common prefix (LCP) construction over many documents.

Suffixes are sorted by prefix doubling with discarding (Dementiev et al., 2008). A suffix's rank is
the first slot of the group of suffixes that share its prefix. Each iteration doubles the prefix
length, and a suffix is discarded once its rank is unique. Ties between identical suffixes of
different documents are broken by document.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pollwright.llm.arrays import changes
from pollwright.workspace import materialize, materialize_with_metrics

ROWS_PER_TASK = 500_000
SLOTS_PER_BLOCK = 256

# A row's zone records what it shares with the first row of its sorted partition: nothing, the
# rank, or the full (rank, following) key.
_UNRELATED, _SAME_GROUP, _SAME_KEY = range(3)


@dataclass
class _PartitionBoundary:
    """Offsets and tie flags for rank groups that span adjacent sorted partitions."""

    part: int
    group_rows_before: int = 0
    first_offset: int = 0
    tied_to_previous: bool = False
    tied_to_next: bool = False


def suffix_array(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Sort all suffixes of the sequences in ``symbols`` (doc, zero-based position, symbol).

    Returns a DataFrame of (doc, position, slot, common) and the total slot count. ``slot`` is the
    suffix array index and ``common`` is the LCP length with the suffix in the previous slot.
    Suffixes whose first symbol is unique share no prefix with any other and are omitted.
    """
    initial_keys = symbols.selectExpr(
        "doc",
        "position",
        "0L AS rank",
        "symbol AS following",
        "0 AS floor",
        "false AS placed",
    )
    initial_keys, metrics = materialize_with_metrics(initial_keys, slots="count(*)")
    ranked, num_tied = _refine_ranks(initial_keys, metrics["slots"], depth=0)
    repeated_symbols = ranked.where("NOT alone").selectExpr(
        "doc", "position", "rank AS symbol"
    )

    resolved_dfs, depth = [ranked.limit(0)], 1
    while num_tied:
        ranked, num_tied = _refine_ranks(
            _pair_ranks(ranked, depth), 2 * num_tied, depth
        )
        resolved_dfs.append(ranked.where("alone AND NOT placed"))
        depth *= 2
    suffixes = reduce(DataFrame.union, resolved_dfs).selectExpr(
        "doc", "position", "rank AS slot", "floor"
    )
    return _with_lcp(suffixes, repeated_symbols), metrics["slots"]


def _pair_ranks(ranked: DataFrame, depth: int) -> DataFrame:
    """Pair each tied suffix with the rank ``depth`` positions ahead, or null past the document end.

    A resolved suffix is retained only while the suffix ``depth`` positions earlier is still tied
    and needs its rank.
    """
    doc_window = Window.partitionBy("doc").orderBy("position")
    return (
        ranked.withColumns(
            {
                "following": F.max("rank").over(doc_window.rangeBetween(depth, depth)),
                "wanted": F.bool_or(~F.col("alone")).over(
                    doc_window.rangeBetween(-depth, -depth)
                ),
            }
        )
        .where("NOT alone OR wanted")
        .selectExpr("doc", "position", "rank", "following", "floor", "alone AS placed")
    )


def _refine_ranks(keyed: DataFrame, num_rows: int, depth: int) -> tuple[DataFrame, int]:
    """Split ``rank`` groups by ``following``; return the new ranks and an upper bound on tied rows.

    The sort key ends with (doc, position), so a skewed group is spread over many partitions. Each
    partition is ranked independently, and its last row is collected to correct the ranks of groups
    that cross partition boundaries.
    """
    spark = keyed.sparkSession
    sort_cols = "rank", "following", "doc", "position"
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK + 1
    )
    dtypes = dict(keyed.dtypes)
    schema = f"""doc {dtypes["doc"]}, position int, rank long, floor int, placed boolean,
        offset long, alone boolean, zone byte, edge struct<first_rank: long, group_rows: long,
        first_following: {dtypes["following"]}, last_following: {dtypes["following"]}>"""
    local_ranks, metrics = materialize_with_metrics(
        keyed.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_rank_partition, schema)
        .withColumn("part", F.spark_partition_id()),
        tied="count_if(NOT alone)",
    )
    last_rows = local_ranks.where("edge IS NOT NULL").select(
        "part", "rank", "offset", "zone", "edge"
    )
    boundaries = _compute_partition_boundaries(sorted(last_rows.collect())) or [
        _PartitionBoundary(0)
    ]
    boundaries_df = spark.createDataFrame(
        pa.Table.from_pylist([asdict(b) for b in boundaries])
    )
    offset_expr = f"""CASE zone WHEN {_SAME_KEY} THEN first_offset
        WHEN {_SAME_GROUP} THEN offset + group_rows_before ELSE offset END"""
    ranked = local_ranks.join(F.broadcast(boundaries_df), "part").selectExpr(
        "doc",
        "position",
        f"rank + {offset_expr} AS rank",
        f"if({offset_expr} > 0, {depth}, floor) AS floor",
        "placed",
        f"""alone AND NOT (zone = {_SAME_KEY} AND tied_to_previous)
            AND NOT (edge IS NOT NULL AND tied_to_next) AS alone""",
    )
    return ranked, metrics["tied"] + 2 * sum(b.tied_to_next for b in boundaries)


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the partition-local offset of each row's new group within its old rank group."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.concat_batches(batches)
    rank = rows["rank"].to_numpy()
    following = rows["following"]
    row_index = np.arange(len(rows))
    differs = pc.not_equal(following[1:], following[:-1]).fill_null(True)
    is_key_start = changes(rank) | np.append(
        True, differs.to_numpy(zero_copy_only=False)
    )
    group_start = np.maximum.accumulate(row_index * changes(rank))
    key_start = np.maximum.accumulate(row_index * is_key_start)
    boundary_info = pa.StructArray.from_arrays(
        [rank[:1], len(rows) - group_start[-1:], following[:1], following[-1:]],
        ["first_rank", "group_rows", "first_following", "last_following"],
    )
    yield pa.record_batch(
        {
            **{
                name: rows[name]
                for name in ("doc", "position", "rank", "floor", "placed")
            },
            "offset": key_start - group_start,
            "alone": is_key_start & np.roll(is_key_start, -1),
            "zone": np.select(
                [key_start == 0, group_start == 0], [_SAME_KEY, _SAME_GROUP], _UNRELATED
            ).astype(np.int8),
            "edge": pa.concat_arrays(
                [pa.nulls(len(rows) - 1, boundary_info.type), boundary_info]
            ),
        }
    )


def _compute_partition_boundaries(last_rows: list[Row]) -> list[_PartitionBoundary]:
    boundaries: list[_PartitionBoundary] = []
    prev_row, group_rows, offset = None, 0, 0
    for row in last_rows:
        boundary = _PartitionBoundary(row.part)
        if prev_row and prev_row.rank == row.edge.first_rank:
            following = row.edge.first_following
            tied = following is not None and following == prev_row.edge.last_following
            boundary = _PartitionBoundary(
                row.part, group_rows, offset if tied else group_rows, tied
            )
            boundaries[-1].tied_to_next = tied
        preceding_rows = 0 if row.zone == _UNRELATED else boundary.group_rows_before
        group_rows = row.edge.group_rows + preceding_rows
        offset = (
            boundary.first_offset
            if row.zone == _SAME_KEY
            else row.offset + preceding_rows
        )
        prev_row = row
        boundaries.append(boundary)
    return boundaries


def _with_lcp(suffixes: DataFrame, repeated_symbols: DataFrame) -> DataFrame:
    """Compute the LCP length of each suffix and its predecessor in the suffix array.

    The iteration that separated the two bounds the length to [floor, 2 * floor). Within a run of
    consecutive document positions whose predecessors are also consecutive, all common prefixes end
    at the same position, so symbols are compared only for the last suffix of each run.
    """
    doc_window = Window.partitionBy("doc").orderBy(F.desc("position"))
    pair = F.expr("struct(position, other.doc, other.position AS other)")
    next_pair = F.expr(
        "struct(position + 1 AS position, other.doc, other.position + 1 AS other)"
    )
    paired = materialize(
        _with_previous_suffix(suffixes).withColumn(
            "closes",
            (F.col("floor") > 0) & ~F.lag(pair).over(doc_window).eqNullSafe(next_pair),
        )
    )
    probes = paired.where("closes AND floor > 1").selectExpr(
        "doc",
        "position",
        "inline(transform(sequence(floor, 2 * floor - 2), step -> struct(step, array("
        "struct(doc, position + step AS position), "
        "struct(other.doc, other.position + step AS position)) AS places)))",
    )
    symbols = repeated_symbols.selectExpr("struct(doc, position) AS place", "symbol")
    mismatches = (
        probes.selectExpr("doc", "position", "step", "explode(places) AS place")
        .join(symbols, "place", "left")
        .repartition("doc", "position")
        .groupBy("doc", "position", "step")
        .agg(F.expr("count(symbol) < 2 OR min(symbol) < max(symbol) AS differs"))
        .groupBy("doc", "position")
        .agg(F.expr("min(step) FILTER (WHERE differs) AS mismatch"))
    )
    prefix_end = F.expr(
        "if(closes, position + coalesce(mismatch, 2 * floor - 1), NULL)"
    )
    lcp = F.last(prefix_end, ignorenulls=True).over(doc_window) - F.col("position")
    return paired.join(mismatches, ["doc", "position"], "left").select(
        "doc",
        "position",
        "slot",
        F.when(F.col("floor") > 0, lcp).otherwise(0).alias("common"),
    )


def _with_previous_suffix(suffixes: DataFrame) -> DataFrame:
    """Add the suffix in the previous slot as ``other``, or null if the two share no prefix."""
    block = f"slot DIV {SLOTS_PER_BLOCK}"
    next_block = f"(slot + 1) DIV {SLOTS_PER_BLOCK}"
    prev_suffix = "lag(struct(doc, position)) OVER (PARTITION BY block ORDER BY slot)"
    return (
        suffixes.selectExpr("*", f"explode(sequence({block}, {next_block})) AS block")
        .selectExpr("*", f"if(floor > 0, {prev_suffix}, NULL) AS other")
        .where(f"block = {block}")
        .drop("block")
    )
