"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind, once
from pollwright.llm.documents import document_key, temp_column_name, flatten_struct
from pollwright.llm.prefix_doubling import SLOTS_PER_BLOCK, suffix_array
from pollwright.workspace import materialize, materialize_with_cleanup

BLOCKS_PER_MERGE = 2**14


def find_repeated_line_runs(documents: DataFrame) -> DataFrame:
    """Find the maximal runs of lines that also start at an earlier position in the corpus.

    Returns (doc, zero-based first_line, n_lines), with ``doc`` from ``document_key``. Lines end at
    line feeds and are compared exactly, by a 128-bit digest. Earlier means a smaller ``doc_id``, or
    a smaller line number in the same document. Runs never cross documents, but may overlap.
    """
    digests = F.transform(F.split("text", "\n"), lambda line: F.unhex(F.md5(line)))
    lines = (
        documents.select(document_key().alias("doc"), digests.alias("digests"))
        .dropDuplicates(["doc"])
        .select("doc", F.posexplode("digests").alias("position", "symbol"))
    )
    run_end = F.col("position") + F.col("copied")
    previous_end = F.lag(run_end, default=0).over(
        Window.partitionBy("doc").orderBy("position")
    )
    return (
        _find_longest_previous_factors(*suffix_array(lines))
        .withColumn("maximal", run_end > previous_end)
        .where("maximal")
        .selectExpr("doc", "position AS first_line", "copied AS n_lines")
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove the non-blank runs found by ``find_repeated_line_runs`` from ``text``.

    By default only the first occurrence of each non-blank line is kept, regardless of length. Blank
    lines are formatting, and are removed only as part of such a run. Runs shorter than
    ``min_lines`` or ``min_chars`` are preserved; line feeds are not counted as characters.

    Adds ``n_lines``, ``n_removed`` (lines) and ``runs`` (first_line, n_lines). A null text stays
    null and has no lines; an empty one has one line. Null ids sort first. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are
    separate documents, in an arbitrary but deterministic order.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    runs = (
        materialize_with_cleanup(
            documents.sparkSession, lambda: find_repeated_line_runs(documents)
        )
        .groupBy(F.col("doc").alias(join_key))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(first_line, n_lines))) AS {result_col}"
            )
        )
    )
    joined = (
        documents.withColumn(join_key, document_key())
        .join(runs, join_key, "left")
        .drop(join_key)
    )
    doc_runs = F.coalesce(result_col, F.array())
    deduped = bind(
        F.split("text", "\n"),
        lambda lines: _remove_line_runs(lines, doc_runs, min_lines, min_chars),
    )
    return flatten_struct(joined.withColumn(result_col, once(deduped)), result_col)


def _remove_line_runs(
    lines: Column, runs: Column, min_lines: int, min_chars: int
) -> Column:
    """Remove the non-blank ``runs`` that meet both length thresholds from ``lines``.

    Run starts and ends must both be in ascending order.
    """

    # Spark's built-in slice copies the whole array on every call.
    def slice_lines(start: Column, end: Column) -> Column:
        indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
        return F.transform(indices, lambda index: lines[index])

    def get_run_end(run: Column) -> Column:
        return run.first_line + run.n_lines

    def is_removable(run: Column) -> Column:
        text = F.array_join(slice_lines(run.first_line, get_run_end(run)), "")
        has_content = bind(
            text, lambda chars: (F.length(chars) >= min_chars) & chars.rlike(r"\S")
        )
        return (run.n_lines >= min_lines) & has_content

    def size_or_zero(values: Column) -> Column:
        return F.coalesce(F.array_size(values), F.lit(0))

    def remove_runs(removable_runs: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = F.coalesce(get_run_end(F.get(removable_runs, index - 1)), F.lit(0))
            return slice_lines(
                start,
                F.coalesce(
                    F.get(removable_runs, index).first_line, size_or_zero(lines)
                ),
            )

        def build_result(retained_lines: Column) -> Column:
            return F.struct(
                F.when(lines.isNotNull(), F.array_join(retained_lines, "\n")).alias(
                    "text"
                ),
                size_or_zero(lines).cast("long").alias("n_lines"),
                (size_or_zero(lines) - size_or_zero(retained_lines))
                .cast("long")
                .alias("n_removed"),
                removable_runs.alias("runs"),
            )

        gaps = F.transform(
            F.sequence(F.lit(0), size_or_zero(removable_runs)), get_gap_before
        )
        return bind(F.flatten(gaps), build_result)

    return bind(F.filter(runs, is_removable), remove_runs)


def _find_longest_previous_factors(suffixes: DataFrame, n_slots: int) -> DataFrame:
    """Compute ``copied``, the length of the longest prefix each suffix shares with an earlier one.

    Suffixes with a common prefix form nested longest-common-prefix (LCP) intervals of slots. In
    each interval, all but the earliest suffix are duplicates. Each block of slots resolves the
    intervals it contains and passes only the earliest suffix of each unresolved interval to the
    next iteration, which uses larger blocks.
    """
    sentinel = suffixes.sparkSession.range(1).selectExpr(
        f"{n_slots}L AS slot", "0 AS common"
    )
    pending = suffixes.unionByName(sentinel, allowMissingColumns=True).withColumn(
        "copied", F.lit(0)
    )
    block_size = SLOTS_PER_BLOCK
    duplicates = pending.limit(0)
    while True:
        blocks = pending.withColumn("block", F.expr(f"slot DIV {block_size}"))
        merged = materialize(
            blocks.repartition("block")
            .sortWithinPartitions("slot")
            .mapInArrow(_merge_lcp_intervals, blocks.schema.simpleString())
            .drop("block")
        )
        duplicates = duplicates.union(merged.where("copied > 0"))
        if block_size > n_slots:
            return duplicates
        block_size = block_size * BLOCKS_PER_MERGE
        pending = merged.where("copied = 0")


def _merge_lcp_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge intervals per block, buffering the last block as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_block_start = np.searchsorted(
            rows["block"].to_numpy(), rows["block"][-1].as_py()
        )
        buffered = [rows[last_block_start:]]
        yield _merge_block_intervals(rows[:last_block_start])
    yield from map(_merge_block_intervals, buffered)


def _merge_block_intervals(rows: pa.RecordBatch) -> pa.RecordBatch:
    positions = pa.table(
        [*rows["doc"].flatten(), rows["position"]], ["id", "variant", "position"]
    )
    sort_keys = [(name, "ascending") for name in positions.column_names]
    ranks = np.argsort(
        pc.sort_indices(positions, sort_keys, null_placement="at_start")
    ).tolist()
    block_ids = rows["block"].to_numpy().tolist()
    lcp = rows["common"].to_numpy().tolist()
    match_lengths, stack = [0] * len(rows), []
    for row in range(len(rows)):
        # Two adjacent suffixes close an interval if their LCP is at least the LCP on either side.
        while len(stack) > 1 and block_ids[stack[-2]] == block_ids[row]:
            left, right = stack[-2:]
            if lcp[right] < max(lcp[left], lcp[row]):
                break
            earlier, later = (
                (left, right) if ranks[left] < ranks[right] else (right, left)
            )
            match_lengths[later], lcp[earlier] = lcp[right], lcp[left]
            stack[-2:] = [earlier]
        stack.append(row)
    output_mask = np.array(match_lengths, bool)
    output_mask[stack] = True
    updated = {
        "common": pa.array(lcp, pa.int32()),
        "copied": pa.array(match_lengths, pa.int32()),
    }
    columns = {name: updated.get(name, rows[name]) for name in rows.column_names}
    return pa.record_batch(columns).filter(output_mask)
