"""Counter deltas and rates between consecutive polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.json_text import whole_number
from pollwright.monitoring.readings import (
    NODE_KEYS,
    filter_polls,
    extract_node_series,
    successful_poll_condition,
    parse_body_objects,
)
from pollwright.operators.series import Series
from pollwright.schemas import POLL_ORDER

REJECTION_COUNTERS = ("bulk.refused", "write.refused", "query.refused")


def counter_deltas(polls: DataFrame) -> DataFrame:
    """Compute deltas of each node's rejection counters; a decrease indicates a node restart."""
    readings = extract_node_series(
        polls, "pools", {name: name for name in REJECTION_COUNTERS}, whole_number
    )
    counter_values = readings.unpivot(
        [*POLL_ORDER, *NODE_KEYS], None, "counter", "value"
    ).dropna(subset="value")
    return (
        Series([*NODE_KEYS, "counter"], POLL_ORDER)
        .with_previous(counter_values, "value")
        .where("previous IS NOT NULL")
        .selectExpr(
            "poll_id",
            *NODE_KEYS,
            "counter",
            "polled_at",
            "value",
            "value - previous.value AS delta",
            "value < previous.value AS restarted",
        )
    )


def ingest_rates(polls: DataFrame) -> DataFrame:
    """Estimate documents per second from consecutive counts; null if the count decreased."""
    doc_count = whole_number(F.expr("get(objects, 0).docs"))
    counts = (
        parse_body_objects(
            filter_polls(polls, successful_poll_condition("count"), "endpoint_id"),
            ["docs"],
        )
        .select(*POLL_ORDER, "endpoint_id", doc_count.alias("docs"))
        .where("docs IS NOT NULL")
    )
    return (
        Series(["endpoint_id"], POLL_ORDER)
        .with_previous(counts, "docs", "polled_at")
        .where("previous IS NOT NULL")
        .selectExpr(
            "poll_id",
            "endpoint_id",
            "polled_at",
            "docs",
            "docs - previous.docs AS delta",
            "(unix_micros(polled_at) - unix_micros(previous.polled_at)) / 1e6 AS seconds",
        )
        .selectExpr(
            "*", "if(delta < 0, NULL, try_divide(delta, seconds)) AS docs_per_second"
        )
    )
