"""Helpers for building small test tables and comparing rows."""

import inspect
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.schemas import TABLES
from pollwright.sources.stores import FolderStore


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table for a DDL schema or known table name. Omitted fields are null."""
    spark_schema = StructType.fromDDL(TABLES.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_table_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a table under ``data_dir`` as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_after_writes(count: int):
    """Raise ``OSError`` once ``count`` batch writes have completed, and after each later write."""
    original_append = FolderStore.append
    completed_writes = []

    def append_then_fail(store: FolderStore, df: DataFrame, batch_id: int) -> None:
        original_append(store, df, batch_id)
        completed_writes.append(store)
        if len(completed_writes) >= count:
            raise OSError("simulated crash")

    with patch.object(FolderStore, "append", append_then_fail):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the block, including intermediate tables."""
    plans = []

    def with_plan_capture(write: Callable) -> Callable:
        def capture_and_write(writer: DataFrameWriter, *args, **kwargs):
            plans.append(explain_plan(writer._df))
            return write(writer, *args, **kwargs)

        return capture_and_write

    patches = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patches):
        yield plans


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_plain(row) for row in df.collect()]


def assert_same_rows(actual_df: DataFrame, expected_rows: Iterable) -> None:
    """Assert that rows match in any order, comparing floats approximately and JSON by content."""
    actual = sorted(map(_comparable, collect_rows(actual_df)), key=_sort_key)
    expected = sorted(map(_comparable, map(_plain, expected_rows)), key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _rows_approx_equal(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _plain(value):
    if isinstance(value, dict | list | tuple):
        return tuple(map(_plain, value.values() if isinstance(value, dict) else value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _comparable(value):
    if isinstance(value, tuple):
        return tuple(map(_comparable, value))
    if isinstance(value, str) and value.startswith(("[", "{")):
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
