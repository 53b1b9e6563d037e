"""Readers for the library's input tables, stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from pollwright.schemas import TABLES
from pollwright.sources.stores import BATCH_COLUMN, FolderStore


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        spark.read.schema(TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .drop(BATCH_COLUMN)
    )


def stream(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    return FolderStore(data_dir, f"{name}.parquet", **options).read_stream(
        spark, TABLES[name]
    )
