"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Log-scale buckets are about one percent wide, so a group has at most a few thousand of them.
_LOG_BUCKET = "signum(value) * floor(100 * log1p(abs(value)))"


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return each group's ``size`` and lower ``median`` of the SQL expression ``value_expr``.

    The lower median is the value at rank ceil(size / 2). A histogram of narrow buckets first
    locates the bucket containing that rank, so only that bucket's distinct values are sorted.
    """
    bucketed = df.selectExpr(*keys, f"{value_expr} AS value").withColumn(
        "band", F.expr(_LOG_BUCKET)
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("rank", F.expr("(size + 1) div 2 - (up_to - count)"))
        .where("rank BETWEEN 1 AND count")
        .select(*keys, "band", "size", "rank")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        bucketed.groupBy(*keys, "band", "value")
        .count()
        .join(median_buckets, [*keys, "band"])
        .withColumn("up_to", F.sum("count").over(bucket_window))
        .where("rank > up_to - count AND rank <= up_to")
        .selectExpr(*keys, "size", "value AS median")
    )
