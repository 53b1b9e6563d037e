"""Number and replicate rows without collecting them into a single task or array."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.workspace import materialize

CHUNK_SIZE = 10_000
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def replicate_rows(
    df: DataFrame, count_expr: str, index_col: str, spread: bool = False, **derived: str
) -> DataFrame:
    """Replicate each row ``count_expr`` (a SQL expression) times, numbered from 1 in ``index_col``.

    Indexes are generated in chunks, so a large count never builds a large array. With ``spread``
    the chunks are repartitioned first, so one row's copies are generated across many tasks.

    ``derived`` adds columns from SQL expressions over the index. They are evaluated before the row
    is replicated, so a large column that only they read is not copied into every output row.
    """
    chunks = df.withColumn(
        "_first",
        F.expr(
            f"explode(if({count_expr} > 0, sequence(1L, {count_expr}, {CHUNK_SIZE}L), NULL))"
        ),
    )
    if spread:
        chunks = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    indexes = f"sequence(_first, least(_first + {CHUNK_SIZE - 1}, {count_expr}))"
    if not derived:
        return chunks.selectExpr(
            "* EXCEPT (_first)", f"explode({indexes}) AS {index_col}"
        )
    fields = ", ".join(
        f"{sql} AS {name}" for name, sql in {index_col: index_col, **derived}.items()
    )
    inline_expr = f"inline(transform({indexes}, {index_col} -> struct({fields})))"
    return chunks.selectExpr("* EXCEPT (_first)", inline_expr)


def number_rows(
    df: DataFrame, order: Sequence[Column], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index by ``order``, and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and indexed within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's global offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({index_col}, {_ROW_INDEX_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    indexed_df = sorted_df.withColumn(
        index_col, F.expr(f"{offset_expr} + {index_col} % {2**_ROW_INDEX_BITS}")
    )
    return indexed_df, sum(sizes.values())
