"""Estimate distinct videos per day and per trailing window from mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_SKETCHES_SCHEMA = "pday date, records bigint, videos binary"

# 2^14 registers take at most 16 KB a day and have a standard error of 0.8%.
_HLL_PRECISION = 14


def build_daily_sketches(play_records: DataFrame) -> DataFrame:
    """Aggregate each day into a record count and an HLL sketch of its video ids."""
    video_sketch = F.hll_sketch_agg(F.xxhash64("video_id"), _HLL_PRECISION)
    return play_records.groupBy("pday").agg(
        F.expr("count(*) AS records"), video_sketch.alias("videos")
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and trailing seven-day distinct videos for each day in ``sketches``."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.expr("pday + days_later AS pday"))
        .agg(
            F.expr("sum(records) FILTER (WHERE days_later = 0) AS records"),
            F.expr(
                "max(hll_sketch_estimate(videos)) FILTER (WHERE days_later = 0) AS videos_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(videos)) AS videos_7d"),
        )
        .where("records IS NOT NULL")
    )
