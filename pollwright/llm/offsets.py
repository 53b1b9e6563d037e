"""Global prefix sums without moving all rows to a single partition."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(
    df: DataFrame, bucket_col: str, order_by: list, size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col``, ordered by ``bucket_col`` and ``order_by``.

    The window is partitioned by bucket. One total per bucket is collected and broadcast, so the
    caller must bound the cardinality of the integer column ``bucket_col``.
    """
    bucket_totals = sorted(df.groupBy(bucket_col).agg(F.sum(size_col)).collect())
    starts = list(accumulate((total for _, total in bucket_totals), initial=0))[:-1]
    bucket_offsets = pa.table(
        [[bucket_id for bucket_id, _ in bucket_totals], starts],
        schema=pa.schema([(bucket_col, pa.int64()), ("_start", pa.int64())]),
    )
    window = (
        Window.partitionBy(bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(
            F.broadcast(df.sparkSession.createDataFrame(bucket_offsets)), bucket_col
        )
        .withColumn(
            output_col, F.col("_start") + F.sum(size_col).over(window) - F.col(size_col)
        )
        .drop("_start")
    )
