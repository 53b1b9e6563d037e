"""Cluster health over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import DAY, to_micros, period_index
from pollwright.monitoring.readings import (
    filter_polls,
    extract_health_polls,
    extract_node_readings,
    successful_poll_condition,
)
from pollwright.operators.series import Series, match_as_of
from pollwright.schemas import POLL_ORDER

COLOURS = ("green", "yellow", "red")


def health_spans(polls: DataFrame) -> DataFrame:
    """Collapse each endpoint's consecutive polls with the same health status into intervals."""
    health_polls = extract_health_polls(polls, "endpoint_id").withColumn(
        "polls", F.lit(1)
    )
    return (
        Series(["endpoint_id"], POLL_ORDER)
        .runs(health_polls, "health", {"polls": F.sum})
        .selectExpr(
            "endpoint_id",
            "poll_id AS first_poll_id",
            "health",
            "previous_state AS previous_health",
            "polled_at AS started_at",
            "ended_at",
            "polls",
        )
    )


def daily_health_time(
    polls: DataFrame, now: datetime, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Sum the seconds spent in each health status per endpoint and UTC day.

    A status is valid until the next health poll, for at most ``max_age`` and never past ``now``.
    """
    day_micros = to_micros(DAY)
    intervals = (
        Series(["endpoint_id"], POLL_ORDER)
        .with_following(extract_health_polls(polls, "endpoint_id"), "polled_at")
        .selectExpr(
            "*",
            f"""least(unix_micros(following.polled_at),
                      unix_micros(polled_at) + {to_micros(max_age)}, {to_micros(now)}) AS until""",
        )
        .where("until > unix_micros(polled_at)")
    )
    first_day = period_index("polled_at", DAY)
    last_day = period_index("timestamp_micros(until - 1)", DAY)
    overlap_micros = f"least(until, (day + 1) * {day_micros}) - greatest(unix_micros(polled_at), day * {day_micros})"
    green_share = (
        "green_seconds / (green_seconds + yellow_seconds + red_seconds) AS green_share"
    )
    return (
        intervals.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("endpoint_id", F.expr("date_from_unix_date(int(day)) AS poll_day"))
        .agg(
            *(
                F.expr(
                    f"sum(if(health = '{c}', {overlap_micros}, 0)) / 1e6 AS {c}_seconds"
                )
                for c in COLOURS
            )
        )
        .selectExpr("*", green_share)
    )


def health_with_node_load(
    polls: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each health poll to its cluster's latest node summary within ``max_age``."""
    nodes_polls = filter_polls(
        polls,
        f"{successful_poll_condition('nodes')} AND appname IS NOT NULL",
        "appname",
    )
    summaries = (
        extract_node_readings(nodes_polls, {"heap": "heap.pct", "load": "load"})
        .groupBy(*POLL_ORDER, "appname")
        .agg(
            F.expr(
                """struct(polled_at AS seen_at, poll_id AS nodes_poll_id, count(*) AS nodes,
                             avg(heap) AS mean_heap, max(heap) AS max_heap, avg(load) AS mean_load
                      ) AS partner"""
            )
        )
    )
    timeline = extract_health_polls(polls, "appname").unionByName(
        summaries, allowMissingColumns=True
    )
    is_recent = (
        f"unix_micros(polled_at) - unix_micros(partner.seen_at) <= {to_micros(max_age)}"
    )
    return (
        match_as_of(timeline, ["appname"], POLL_ORDER, "partner")
        .withColumn("partner", F.expr(f"if({is_recent}, partner, NULL)"))
        .select("poll_id", "appname", "polled_at", "health", "partner.*")
        .drop("seen_at")
    )
