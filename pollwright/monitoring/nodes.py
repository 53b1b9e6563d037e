"""Node-level metric rollups, alerts and membership changes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.clock import to_micros, period_index, period_start
from pollwright.functions.evaluation import once
from pollwright.functions.json_text import number, whole_number
from pollwright.monitoring.readings import (
    NODE_KEYS,
    NODE_KINDS,
    filter_polls,
    extract_node_series,
    extract_node_readings,
    successful_poll_condition,
    parse_body_objects,
)
from pollwright.operators.keyed import latest, aggregate_by_key
from pollwright.operators.series import Series
from pollwright.schemas import POLL_ORDER

NODE_METRICS = ("heap.pct", "ram.pct", "load", "writes.open", "queries.open")

# Maps each status board metric to its source poll kind and JSON field.
_STATUS_BOARD_METRICS = {
    "heap_pct": ("nodes", "heap.pct"),
    "node_load": ("nodes", "load"),
    "disk_pct": ("disks", "disk.pct"),
    "bulk_refused": ("pools", "bulk.refused"),
}


def _last_value_sql(value: str, condition: str = "true") -> str:
    order_by = ", ".join(POLL_ORDER)
    return f"max_by({value}, struct({order_by})) FILTER (WHERE {value} IS NOT NULL AND {condition})"


def metric_rollup(
    polls: DataFrame, period: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Aggregate each node metric per period: count, min, max, mean and last value."""
    summaries = ", ".join(
        f"""struct('{name}' AS metric, count(`{name}`) AS samples, min(`{name}`) AS min_value,
                   max(`{name}`) AS max_value, avg(`{name}`) AS mean_value,
                   {_last_value_sql(f"`{name}`")} AS closing_value)"""
        for name in NODE_METRICS
    )
    samples = extract_node_series(polls, "nodes", {name: name for name in NODE_METRICS})
    bucketed = samples.withColumn("period_start", period_start("polled_at", period))
    stat_columns = ("samples", "min_value", "max_value", "mean_value", "closing_value")
    return (
        aggregate_by_key(
            bucketed,
            [*NODE_KEYS, "period_start"],
            F.expr(f"array({summaries}) AS summaries"),
        )
        .selectExpr(*NODE_KEYS, "period_start", "inline(summaries)")
        .where("samples > 0")
        .select(*NODE_KEYS, "metric", "period_start", *stat_columns)
    )


def status_board(
    polls: DataFrame, now: datetime, stale_after: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return the latest heap, load, disk usage and rejection count per application and node."""
    node_polls = (
        repartition_small_input(polls, "poll_id")
        .where(f"{successful_poll_condition(*NODE_KINDS)} AND appname IS NOT NULL")
        .selectExpr(
            *POLL_ORDER, "appname", "substring_index(url, '/', -1) AS kind", "body"
        )
    )
    aggregations = [
        F.expr(_last_value_sql(name, f"kind = '{kind}'")).alias(name)
        for name, (kind, _) in _STATUS_BOARD_METRICS.items()
    ]
    readings = extract_node_readings(
        node_polls, {name: field for name, (_, field) in _STATUS_BOARD_METRICS.items()}
    )
    board = aggregate_by_key(
        readings,
        ["appname", "ip"],
        *aggregations,
        F.expr("max(polled_at) AS last_seen"),
    )
    return board.selectExpr(
        "*", f"unix_micros(last_seen) < {to_micros(now - stale_after)} AS stale"
    )


def heap_alerts(
    polls: DataFrame, raise_at: float = 85, clear_below: float = 75
) -> DataFrame:
    """Return per-node heap alerts that open at ``raise_at`` and close below ``clear_below``."""
    heap = F.col("peak")
    is_alerting = F.when(heap >= raise_at, True).when(heap < clear_below, False)
    readings = (
        extract_node_series(polls, "nodes", {"peak": "heap.pct"})
        .where(heap.isNotNull())
        .withColumns({"alerting": is_alerting, "readings": F.lit(1)})
    )
    return (
        Series(NODE_KEYS, POLL_ORDER)
        .runs(readings, "alerting", {"readings": F.sum, "peak": F.max})
        .where("alerting")
        .selectExpr(
            *NODE_KEYS,
            "poll_id AS first_poll_id",
            "polled_at AS opened_at",
            "ended_at AS closed_at",
            "readings",
            "peak",
        )
    )


def shard_balance(polls: DataFrame) -> DataFrame:
    """Summarise shard and disk distribution from each endpoint's latest poll with shard counts."""
    disk_polls = repartition_small_input(polls, "poll_id").where(
        successful_poll_condition("disks")
    )

    def is_valid_reading(node: Column, index: Column) -> Column:
        is_first_for_ip = F.array_position("ips", node.ip) == index + 1
        return is_first_for_ip & whole_number(node.shards).isNotNull()

    valid_polls = (
        parse_body_objects(disk_polls, ["ip", "shards", "disk.pct"])
        .withColumn("ips", F.col("objects.ip"))
        .select(
            *POLL_ORDER,
            "endpoint_id",
            once(F.filter("objects", is_valid_reading)).alias("counted"),
            F.expr("filter(objects, object -> object.ip IS NULL).shards AS homeless"),
        )
        .where("size(counted) > 0")
    )
    unassigned_shards = F.aggregate(
        "homeless",
        F.expr("0L"),
        lambda acc, x: acc + F.coalesce(whole_number(x), F.lit(0)),
    )
    return (
        latest(valid_polls, ["endpoint_id"], POLL_ORDER)
        .select(
            "endpoint_id",
            "poll_id",
            unassigned_shards.alias("unassigned"),
            F.inline("counted"),
        )
        .withColumns(
            {"held": whole_number(F.col("shards")), "pct": number(F.col("`disk.pct`"))}
        )
        .groupBy("endpoint_id", "poll_id")
        .agg(
            F.expr("count(*) AS nodes"),
            F.expr("sum(held) AS shards"),
            F.expr("try_divide(max(held), avg(held)) AS imbalance"),
            F.expr(
                "min_by(ip, struct(-pct, ip)) FILTER (WHERE pct IS NOT NULL) AS fullest_ip"
            ),
            F.expr("max(pct) AS fullest_pct"),
            F.expr("max(unassigned) AS unassigned"),
        )
    )


def membership_changes(polls: DataFrame) -> DataFrame:
    """List the nodes that joined or left between an endpoint's consecutive valid nodes polls."""
    members = (
        parse_body_objects(
            filter_polls(polls, successful_poll_condition("nodes"), "endpoint_id"),
            ["ip"],
        )
        .selectExpr(*POLL_ORDER, "endpoint_id", "array_compact(objects.ip) AS ips")
        .where("size(ips) > 0")
    )
    changes_sql = """concat(
        transform(array_except(ips, previous.ips), ip -> struct(ip AS ip, 'joined' AS movement)),
        transform(array_except(previous.ips, ips), ip -> struct(ip AS ip, 'left' AS movement)))"""
    return (
        Series(["endpoint_id"], POLL_ORDER)
        .with_previous(members, "ips", "polled_at")
        .selectExpr(
            "endpoint_id",
            "poll_id",
            f"inline({changes_sql})",
            "polled_at",
            "previous.polled_at AS previous_at",
        )
    )


def resample_heap(
    polls: DataFrame,
    step: timedelta = timedelta(minutes=30),
    max_age: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Resample each node's heap readings to a time grid, forward-filling for up to ``max_age``.

    Each reading is exploded into the grid points from its timestamp up to the next reading, which
    avoids a join against a separate grid.
    """
    readings = extract_node_series(polls, "nodes", {"heap": "heap.pct"}).where(
        "heap IS NOT NULL"
    )
    one_microsecond = "INTERVAL 1 MICROSECOND"
    first_index = period_index(f"polled_at - {one_microsecond}", step) + 1
    last_index = period_index(
        f"coalesce(following.polled_at - {one_microsecond}, polled_at)", step
    )
    grid_micros = f"point * {to_micros(step)}"
    return (
        Series(NODE_KEYS, POLL_ORDER)
        .with_following(readings, "polled_at")
        .withColumn(
            "point",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        .selectExpr(
            *NODE_KEYS,
            f"timestamp_micros({grid_micros}) AS grid_at",
            "polled_at AS read_at",
            f"if({grid_micros} - unix_micros(polled_at) <= {to_micros(max_age)}, heap, NULL) AS heap_pct",
        )
    )
