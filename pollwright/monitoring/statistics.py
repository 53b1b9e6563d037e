"""Outlier detection, trends and linear regression per node or cluster, from mergeable aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import DAY, to_micros
from pollwright.monitoring.readings import NODE_KEYS, extract_node_series
from pollwright.operators.keyed import skew_join
from pollwright.operators.medians import compute_lower_medians
from pollwright.workspace import materialize

# Scales the median absolute deviation to the standard deviation of normal data.
_MAD_SCALE_FACTOR = 1.4826
# Two features are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-11
_MIN_DAILY_GROWTH = 0.01


def detect_load_anomalies(
    polls: DataFrame, threshold: float = 3.5, min_readings: int = 12
) -> DataFrame:
    """Return load readings whose absolute per-node robust z-score exceeds ``threshold``."""
    loads = materialize(
        extract_node_series(polls, "nodes", {"node_load": "load"})
        .where("node_load IS NOT NULL")
        .select("poll_id", *NODE_KEYS, "node_load")
    )
    medians = compute_lower_medians(loads, NODE_KEYS, "node_load").where(
        F.col("size") >= min_readings
    )
    baselines = materialize(medians.selectExpr(*NODE_KEYS, "median AS usual"))
    loads_with_baseline = skew_join(loads, baselines, NODE_KEYS, "inner")
    mad_by_node = compute_lower_medians(
        loads_with_baseline, NODE_KEYS, "abs(node_load - usual)"
    ).where("median > 0")
    z_score = f"try_divide(node_load - usual, {_MAD_SCALE_FACTOR}D * median) AS score"
    return (
        skew_join(loads_with_baseline, mad_by_node, NODE_KEYS, "inner")
        .selectExpr("poll_id", *NODE_KEYS, "node_load", "usual", z_score)
        .where(F.abs("score") > threshold)
    )


def forecast_disk_usage(
    polls: DataFrame, now: datetime, min_timestamps: int = 10
) -> DataFrame:
    """Fit a linear trend to each node's disk usage and estimate the days until it reaches 90%."""
    return (
        extract_node_series(polls, "disks", {"pct": "disk.pct"})
        .where("pct IS NOT NULL")
        .withColumn(
            "days",
            F.expr(f"(unix_micros(polled_at) - {to_micros(now)}) / {to_micros(DAY)}"),
        )
        .groupBy(*NODE_KEYS)
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count(DISTINCT polled_at) AS times"),
            F.expr("regr_slope(pct, days) AS pct_per_day"),
            F.expr("regr_intercept(pct, days) AS pct_now"),
        )
        .where(F.col("times") >= min_timestamps)
        .drop("times")
        .selectExpr(
            "*",
            f"""CASE WHEN pct_now >= 90 THEN 0
                     WHEN pct_per_day > {_MIN_DAILY_GROWTH} THEN (90 - pct_now) / pct_per_day
                END AS days_to_90""",
        )
    )


def fit_load_models(
    polls: DataFrame, test_from: datetime, min_train_rows: int = 20
) -> DataFrame:
    """Regress load on open writes and queries per endpoint, evaluating from ``test_from`` onwards.

    Both the least-squares fit and its test error are derived from means and covariances, so the
    readings are aggregated once and never collected.
    """
    variables = {"y": "load", "w": "writes.open", "q": "queries.open"}
    moments = ", ".join(
        [
            "count(*) AS size",
            *(f"avg({name}) AS {name}" for name in variables),
            *(
                f"covar_pop({a}, {b}) AS {a}{b}"
                for a, b in ("yy", "ww", "qq", "wq", "wy", "qy")
            ),
        ]
    )
    determinant = "(train.ww * train.qq - train.wq * train.wq)"
    test_variance = """
        test.yy + per_write * per_write * test.ww + per_query * per_query * test.qq
        + 2 * (per_write * per_query * test.wq - per_write * test.wy - per_query * test.qy)"""
    test_bias = "test.y - intercept - per_write * test.w - per_query * test.q"
    return (
        extract_node_series(polls, "nodes", variables)
        .dropna(subset=list(variables))
        .groupBy(
            "endpoint_id",
            F.expr(f"unix_micros(polled_at) < {to_micros(test_from)} AS trains"),
        )
        .agg(F.expr(f"struct({moments}) AS moments"))
        .groupBy("endpoint_id")
        .agg(
            F.expr("any_value(moments) FILTER (WHERE trains) AS train"),
            F.expr("any_value(moments) FILTER (WHERE NOT trains) AS test"),
        )
        .where(F.col("train.size") >= min_train_rows)
        .selectExpr(
            "*",
            f"if({determinant} > {_COLLINEARITY_TOLERANCE} * train.ww * train.qq, {determinant}, NULL) AS scale",
        )
        .selectExpr(
            "*",
            "(train.wy * train.qq - train.qy * train.wq) / scale AS per_write",
            "(train.qy * train.ww - train.wy * train.wq) / scale AS per_query",
        )
        .selectExpr(
            "*", "train.y - per_write * train.w - per_query * train.q AS intercept"
        )
        .selectExpr(
            "endpoint_id",
            "train.size AS train_rows",
            "coalesce(test.size, 0) AS test_rows",
            "intercept",
            "per_write",
            "per_query",
            f"sqrt(greatest({test_variance}, 0) + pow({test_bias}, 2)) AS test_rmse",
        )
    )
