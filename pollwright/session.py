"""Spark session configuration for the library's jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE uses runtime sizes to split skewed join partitions and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Speculative execution of a fetch task would send duplicate requests.
    "spark.speculation": "false",
    # A tick generates more classes than the default codegen cache holds; the next tick reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "pollwright") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``; master and resources are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
