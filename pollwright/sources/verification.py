"""Round-trip verification of data written to a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.sources.stores import Store


def copy_and_verify(df: DataFrame, store: Store, mode: str = "Append") -> DataFrame:
    """Write ``df`` to a store and return a one-row report on whether the contents match exactly.

    The two sides are compared by row count and sum of row hashes, which avoids a join or sort.
    """
    store.write(df, mode)
    stored = store.read(df.sparkSession, df.schema.toDDL())
    fingerprint = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20)) AS fingerprint"
    hashes = df.selectExpr("1 AS side", fingerprint).union(
        stored.selectExpr("-1", fingerprint)
    )
    return hashes.select(
        F.lit(store.source).alias("connector"),
        F.expr("count_if(side = 1) AS rows_written"),
        F.expr("count_if(side = -1) AS rows_read"),
        F.expr(
            "coalesce(sum(side) = 0 AND sum(side * fingerprint) = 0, true) AS identical"
        ),
    )
