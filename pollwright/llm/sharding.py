"""Deterministic shuffling of a corpus into shards, with a computable position for every row."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollwright.errors import ConfigurationError
from pollwright.functions.evaluation import bind
from pollwright.llm.documents import document_key, temp_column_name
from pollwright.operators.numbering import number_rows

FEISTEL_ROUNDS = 6
ROWS_PER_FILE = 50_000


def permute(index: Column, count: int, seed: int, inverse: bool = False) -> Column:
    """Apply a seeded permutation of [0, ``count``) to ``index``, or undo it if ``inverse`` is set.

    A Feistel network permutes pairs of digits, so its domain size is the smallest perfect square
    of at least ``count``. Out-of-range results are permuted again until they are in range (cycle
    walking, Black and Rogaway, 2002). Few values need this, and the number of extra steps is
    bounded by the domain size minus ``count``.
    """
    base = math.isqrt(max(count - 1, 0)) + 1

    def apply_round(value: Column, round_index: Column) -> Column:
        high = _integer_divide(value, base)
        low = value % base
        if inverse:
            return (
                F.pmod(low - hash_digit(high, round_index), F.lit(base)) * base + high
            )
        return low * base + (high + hash_digit(low, round_index)) % base

    def hash_digit(digit: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_index, digit), F.lit(base)
        )

    def apply_feistel(value: Column) -> Column:
        rounds = list(range(FEISTEL_ROUNDS))
        return F.aggregate(
            F.lit(rounds[::-1] if inverse else rounds), value, apply_round
        )

    def cycle_walk_step(value: Column, _step: Column) -> Column:
        return F.when(value < count, value).otherwise(apply_feistel(value))

    def cycle_walk(value: Column) -> Column:
        max_steps = F.when(value < count, 0).otherwise(base * base - count)
        return F.aggregate(
            F.array_repeat(F.lit(True), max_steps), value, cycle_walk_step
        )

    return bind(apply_feistel(index.cast("long")), cycle_walk)


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows are indexed in ``doc_id`` order, and the permuted indices are assigned to shards
    round-robin, so shard row counts differ by at most one. The result depends only on the rows and
    ``seed``, not on the input partitioning. Only ids are sorted globally; the documents are
    shuffled at most once, to join them with their indices.

    Null ids sort first. Rows with duplicate ids are ordered by a hash of the text, and rows equal
    in both get distinct positions in arbitrary order. Text may be null.
    """
    if shards < 1:
        raise ConfigurationError("shards must be at least 1")
    key_col = temp_column_name()
    index_col = temp_column_name()
    keyed = documents.withColumn(key_col, document_key())
    indices, num_rows = number_rows(keyed.select(key_col), [F.col(key_col)], index_col)
    first_indices = indices.groupBy(key_col).agg(F.min(index_col).alias(index_col))
    duplicate_offset = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    )
    return (
        keyed.join(first_indices, key_col)
        .withColumn(index_col, F.col(index_col) + duplicate_offset)
        .withColumn(index_col, permute(F.col(index_col), num_rows, seed))
        .withColumns(
            {
                "shard": (F.col(index_col) % shards).cast("int"),
                "slot": _integer_divide(F.col(index_col), shards),
            }
        )
        .drop(key_col, index_col)
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new ``path``, partitioned as ``shard=S/block=B``.

    A slot maps to row ``slot % rows_per_file`` of the file in block ``slot // rows_per_file``, so a
    data loader can resume at any position. Writes are parallelized by block, even with few shards.
    Files use Zstandard, which compresses text much better than Spark's default codec.
    """
    (
        sharded.withColumn("block", _integer_divide(F.col("slot"), rows_per_file))
        .repartition("shard", "block")
        .sortWithinPartitions("shard", "block", "slot")
        .write.partitionBy("shard", "block")
        .parquet(path, compression="zstd")
    )


def read_shards(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Read shards written by ``write_shards`` with the same ``schema`` and ``rows_per_file``.

    ``shard`` and ``slot`` are derived from each row's partition directory and row index in the
    file, as a data loader would do. The schema is required because an empty dataset has no files
    to infer it from.
    """
    df = spark.read.schema(schema).parquet(path)
    block = F.regexp_extract("_metadata.file_path", r"/block=(\d+)/[^/]+$", 1).cast(
        "long"
    )
    slot = block * rows_per_file + F.col("_metadata.row_index")
    return df.withColumn("slot", slot).drop("block")


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
