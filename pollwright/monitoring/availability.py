"""Endpoint availability, latency and polling schedule adherence."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.clock import TICK_INTERVAL, to_millis, to_utc_date
from pollwright.functions.endpoint_fields import ENABLED, HOST
from pollwright.functions.json_text import is_json
from pollwright.operators.keyed import get_current_endpoints, skew_join
from pollwright.operators.requests import FAILED, SUCCEEDED
from pollwright.operators.series import Series
from pollwright.schemas import POLL_ORDER

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def host_availability(polls: DataFrame) -> DataFrame:
    """Compute availability per host and UTC day, with failure counts by cause."""
    return (
        repartition_small_input(polls, "poll_id")
        .select(
            "poll_id",
            "endpoint_id",
            "status",
            F.expr(HOST).alias("host"),
            to_utc_date("polled_at").alias("poll_day"),
            F.when(F.expr(SUCCEEDED), is_json(F.col("body"))).alias("whole"),
        )
        .distinct()
        .groupBy("host", "poll_day")
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count_if(whole) AS usable"),
            F.expr("count_if(NOT whole) AS broken"),
            F.expr("count_if(status <> 200) AS http_errors"),
            F.expr("count_if(status IS NULL) AS network_errors"),
            F.expr("count(DISTINCT endpoint_id) AS endpoints"),
        )
        .selectExpr("*", "usable / polls AS availability")
    )


def find_missed_polls(
    polls: DataFrame, endpoints: DataFrame, tick_interval: timedelta = TICK_INTERVAL
) -> DataFrame:
    """Find gaps longer than two polling periods between an enabled endpoint's polls."""
    min_period_ms = to_millis(tick_interval)
    periods = (
        get_current_endpoints(endpoints, "metastat", "schedule")
        .where(f"{ENABLED} AND coalesce(schedule, 0) >= 0")
        .selectExpr(
            "id AS endpoint_id", f"greatest(schedule, {min_period_ms}L) AS period_ms"
        )
    )
    poll_times = skew_join(
        polls.select(*POLL_ORDER, "endpoint_id"), periods, ["endpoint_id"], "inner"
    )
    gap_micros = "(unix_micros(polled_at) - unix_micros(previous.polled_at))"
    return (
        Series(["endpoint_id"], POLL_ORDER)
        .with_previous(poll_times.distinct(), "polled_at")
        .where(f"{gap_micros} > 2 * period_ms * 1000")
        .selectExpr(
            "poll_id",
            "endpoint_id",
            "period_ms",
            "previous.polled_at AS gap_start",
            "polled_at AS gap_end",
            f"{gap_micros} div (period_ms * 1000) - 1 AS missed",
        )
    )


def response_staleness(polls: DataFrame) -> DataFrame:
    """Count response changes per endpoint and report since when the body has been unchanged.

    A stale source still returns status 200, so it does not appear in failure reports. Only a
    digest of each body is shuffled.
    """
    digests = (
        polls.where(f"{SUCCEEDED} AND body IS NOT NULL")
        .selectExpr(*POLL_ORDER, "endpoint_id", "unhex(sha2(body, 256)) AS digest")
        .distinct()
    )
    return (
        Series(["endpoint_id"], POLL_ORDER)
        .with_previous(digests, "digest")
        .selectExpr("*", "digest <> previous.digest AS changed")
        .groupBy("endpoint_id")
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count_if(changed) AS changes"),
            F.expr("max(polled_at) FILTER (WHERE changed IS NOT FALSE) AS same_since"),
            F.expr("max(polled_at) AS last_polled"),
        )
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Summarise how often a failed request's next attempt succeeded, by method and status."""
    attempts = responses.select("response_id", "method", "url", "recorded_at", "status")
    retry_succeeded = "following.status = 200"
    wait_seconds = (
        "(unix_micros(following.recorded_at) - unix_micros(recorded_at)) / 1e6"
    )
    return (
        Series(["method", "url"], ["recorded_at", "response_id"])
        .with_following(attempts, "status", "recorded_at")
        .where(FAILED)
        .groupBy("method", "status")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("count(following) AS retried"),
            F.expr(f"count_if({retry_succeeded}) AS recovered"),
            F.expr(
                f"avg({wait_seconds}) FILTER (WHERE {retry_succeeded}) AS mean_wait_seconds"
            ),
        )
    )


def latency_quantiles(polls: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each application's response times."""
    return (
        polls.where(f"{SUCCEEDED} AND elapsed_ms IS NOT NULL")
        .select("poll_id", "appname", "elapsed_ms")
        .distinct()
        .groupBy("appname")
        .agg(
            F.expr("count(*) AS samples"),
            F.percentile_approx(
                "elapsed_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "appname",
            "samples",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )


def count_distinct_responses(polls: DataFrame) -> DataFrame:
    """Estimate the number of distinct response bodies per endpoint, shuffling only hashes."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("body_hash", _SKETCH_BITS))
    return (
        polls.where(f"{SUCCEEDED} AND body IS NOT NULL")
        .selectExpr("poll_id", "endpoint_id", "xxhash64(body) AS body_hash")
        .distinct()
        .groupBy("endpoint_id")
        .agg(
            F.expr("count(*) AS polls"),
            F.least(estimate, F.count("*")).alias("distinct_bodies"),
        )
    )
