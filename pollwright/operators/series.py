"""Window operations over ordered series that may be too large for one task.

A plain window shuffles every row of a key to one task. Here each series is split into contiguous
slices, each with its own window partition. Values that cross slice boundaries go through a
*boundary partition* (the rows where ``_lane`` is null), which holds at most three rows per slice.

Slices come from range partitioning on the key and ordering columns. This keeps them roughly equal
in size, even when many rows share a timestamp, and bounds the size of a boundary partition by the
number of tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollwright.functions.clock import to_micros
from pollwright.operators.keyed import skew_join

Aggregate = Callable[[Column], Column]


class RunningAggregate(NamedTuple):
    """An input column, its aggregate, and a function that merges two nullable partial results."""

    value: Column
    aggregate: Aggregate
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running aggregate for the sum of ``value``."""
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def running_max(value: Column) -> RunningAggregate:
    """Return a running aggregate for the maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate for the last non-null ``value``."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
    )


@dataclass(frozen=True)
class Series:
    """Window operations over rows partitioned by ``keys`` and sorted by ``order``.

    Pass ``slice_number`` to skip range partitioning. It must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the previous row's ``columns``, null for the first row."""
        return self._with_neighbour(df, "previous", F.lag(F.struct(*columns)))

    def with_following(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``following`` struct with the next row's ``columns``, null for the last row."""
        return self._with_neighbour(df, "following", F.lead(F.struct(*columns)))

    def with_earlier(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate over all preceding rows, null if there are none."""
        slice_window = self._window("_slice")
        boundary_window = self._window("_lane")
        full_slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # The first row of each slice carries the slice's aggregate into the boundary partition,
        # where it is replaced by the aggregate of all preceding slices. That prefix is then
        # propagated to the other rows of the slice.
        slice_aggs, prefix_aggs, running_aggs = {}, {}, {}
        for name, (value, aggregate, combine) in aggregates.items():
            slice_aggs[name] = aggregate(value).over(full_slice_window)
            prefix_aggs[name] = aggregate(F.col(name)).over(
                _preceding_frame(boundary_window)
            )
            running_aggs[name] = combine(
                F.first(name).over(_cumulative_frame(slice_window)),
                aggregate(value).over(_preceding_frame(slice_window)),
            )
        partition_key = F.when(F.row_number().over(slice_window) > 1, F.col("_slice"))
        return (
            self._sliced(df)
            .withColumns({"_lane": partition_key, **slice_aggs})
            .withColumns(prefix_aggs)
            .withColumns(running_aggs)
            .drop("_slice", "_lane")
        )

    def runs(
        self, df: DataFrame, state_col: str, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Collapse consecutive rows with the same state into runs; a null state continues the run.

        Each run has the keys, the ordering columns of its first row, its state, ``previous_state``,
        ``ended_at`` (the start of the next run, if any) and one column per entry in ``aggregates``.
        The aggregates must support re-aggregating their partial results, as sum and max do.
        """
        sliced_df = self._sliced(df).withColumns(
            {
                "previous_state": F.lit(None).cast(df.schema[state_col].dataType),
                "ended_at": F.lit(None).cast(df.schema[self.order[0]].dataType),
            }
        )
        # A run with a known previous state and a known end is fully contained in its slice.
        partition_key = F.expr(
            "if(previous_state IS NULL OR ended_at IS NULL, NULL, _slice)"
        )
        slice_runs_df = self._merge_runs(
            sliced_df, "_slice", state_col, aggregates
        ).withColumn("_lane", partition_key)
        return self._merge_runs(slice_runs_df, "_lane", state_col, aggregates).drop(
            "_lane"
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self.slice_number is not None:
            return df.withColumn("_slice", self.slice_number)
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return partitioned_df.withColumn("_slice", F.spark_partition_id())

    def _window(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)

    def _with_neighbour(
        self, df: DataFrame, output_col: str, offset_expr: Column
    ) -> DataFrame:
        slice_window = self._window("_slice")
        partition_key = F.when(
            F.row_number().over(slice_window) > 1, F.lead("_slice").over(slice_window)
        )
        return (
            self._sliced(df)
            .withColumns(
                {output_col: offset_expr.over(slice_window), "_lane": partition_key}
            )
            .withColumn(
                output_col,
                F.coalesce(output_col, offset_expr.over(self._window("_lane"))),
            )
            .drop("_slice", "_lane")
        )

    def _merge_runs(
        self,
        df: DataFrame,
        partition_col: str,
        state_col: str,
        aggregates: Mapping[str, Aggregate],
    ) -> DataFrame:
        window = self._window(partition_col)
        previous_state = F.last(state_col, ignorenulls=True).over(
            _preceding_frame(window)
        )
        is_run_start = F.expr(
            f"{state_col} IS NOT NULL AND {state_col} IS DISTINCT FROM previous_state"
        )
        annotated_df = df.withColumns(
            {
                "previous_state": F.coalesce("previous_state", previous_state),
                "ended_at": F.coalesce("ended_at", F.lead(self.order[0]).over(window)),
                "_place": F.row_number().over(window),
            }
        )
        return (
            annotated_df.withColumn(
                "_run", F.count_if(is_run_start).over(_cumulative_frame(window))
            )
            .groupBy(*self.keys, partition_col, "_run")
            .agg(
                *(
                    F.min_by(c, "_place").alias(c)
                    for c in (*self.order, state_col, "previous_state")
                ),
                F.max_by("ended_at", "_place").alias("ended_at"),
                *(
                    aggregate(F.col(name)).alias(name)
                    for name, aggregate in aggregates.items()
                ),
            )
            .drop("_run")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def match_as_of(
    timeline_df: DataFrame, keys: Sequence[str], order: Sequence[str], event_col: str
) -> DataFrame:
    """Match each probe to the latest event for its keys at or before its time, without a join.

    Rows of ``timeline_df`` with a non-null ``event_col`` are events; the rest are probes.
    ``order`` is a timestamp column followed by tie-breakers. Only the probes are returned, with
    ``event_col`` forward-filled from the matching event, if any.
    """
    series = Series(keys, [order[0], "_is_probe", *order[1:]])
    flagged_df = timeline_df.withColumn("_is_probe", F.isnull(event_col))
    return (
        series.with_earlier(flagged_df, _in_force=last_non_null(F.col(event_col)))
        .where("_is_probe")
        .withColumn(event_col, F.col("_in_force"))
        .drop("_is_probe", "_in_force")
    )


def aggregate_in_time_range(
    timeline_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    is_probe: Column,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """For each probe, aggregate the rows with the same keys within ``tolerance`` of its time.

    Time is split into buckets as wide as a probe's full range, so each range covers a suffix of
    one bucket and a prefix of the next. Two running aggregates per bucket then serve all probes,
    avoiding a range join that would pair each probe with every nearby row. Rows with the same
    timestamp are pre-aggregated, so ``aggregates`` must support re-aggregating their partial
    results. Probe rows are expected to have nulls in the aggregated columns.
    """
    tolerance_micros = to_micros(tolerance)
    bucket_micros = 2 * to_micros(tolerance)
    agg_exprs = {name: aggregate(F.col(name)) for name, aggregate in aggregates.items()}
    aliased_aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
    join_key = F.struct(*keys, time_col)
    half_ranges_df = (
        timeline_df.groupBy(*keys, time_col, is_probe.alias("_is_probe"))
        .agg(*aliased_aggs)
        .withColumn("_side", F.expr("explode(array(-1, 1))"))
        .withColumn(
            "_edge",
            F.unix_micros(time_col)
            + F.expr(f"bigint(_is_probe) * _side * {tolerance_micros}"),
        )
    )
    bucket_window = Window.partitionBy(
        *keys, "_side", F.expr(f"_edge - pmod(_edge, {bucket_micros})")
    ).orderBy(F.expr("_edge * _side"))
    aggregated_df = (
        half_ranges_df.withColumns(
            {name: expr.over(bucket_window) for name, expr in agg_exprs.items()}
        )
        .where("_is_probe")
        .groupBy(join_key.alias("_instant"))
        .agg(*aliased_aggs)
    )
    probes_df = (
        timeline_df.where(is_probe).drop(*aggregates).withColumn("_instant", join_key)
    )
    return skew_join(probes_df, aggregated_df, ["_instant"], "inner").drop("_instant")
