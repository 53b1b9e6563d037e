"""Helpers for adding result columns to a documents DataFrame while preserving its other columns."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.llm.arrays import to_byte_buffer, iter_slices

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held off-heap, and Spark's default is suited to small rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build a key from ``doc_id`` and a text hash, which disambiguates null or duplicate ids."""
    # Match the stored key's type so that joins against it need no cast and preserve partitioning.
    return F.struct("doc_id", F.hash("text")).cast("struct<id: bigint, variant: int>")


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace ``struct_col`` with its fields, overwriting any columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def map_texts(
    documents: DataFrame,
    func: Callable[..., dict],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func`` to Arrow arrays of texts and add its results as the columns in ``schema``.

    ``func`` receives whole texts, about ``slice_bytes`` at a time and with nulls replaced by empty
    strings, followed by ``extra_cols``. No other column leaves the JVM, and there is no shuffle.
    """
    use_small_batches(documents.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        texts, chunks = texts.fill_null(""), []
        for row_slice in iter_slices(to_byte_buffer(texts)[1], slice_bytes):
            result = func(
                texts[row_slice], *(array[row_slice] for array in extra_arrays)
            )
            chunks.append(pa.record_batch(result).cast(arrow_schema).to_struct_array())
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that filtering on a result column doesn't evaluate it twice.
    batch_udf = F.arrow_udf(process_batch, result_schema).asNondeterministic()
    result_col = temp_column_name()
    return flatten_struct(
        documents.withColumn(result_col, batch_udf("text", *extra_cols)), result_col
    )
