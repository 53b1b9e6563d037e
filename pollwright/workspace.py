"""Shared storage for intermediate results, so that jobs survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError

COMPLETION_MARKER = "_COMPLETE"

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the program ends.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        folder = f"file:{_get_local_temp_folder().name}"
    return folder.rstrip("/")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pollwright-", ignore_cleanup_errors=True)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage for the outputs of one run."""
    return f"{get_shared_folder(spark)}/pollwright/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table on shared storage and read it back, truncating the lineage.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size
    statistics, so estimation errors do not compound across loop iterations.
    """
    return _store(rows, _new_table_path(rows.sparkSession), {})[0]


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the SQL aggregates in ``metric_exprs`` in the same pass."""
    return _store(rows, _new_table_path(rows.sparkSession), metric_exprs)


class IterationTables:
    """Materialized results of loop iterations, readable individually or together in one scan."""

    def __init__(self, spark: SparkSession, iteration_column: str):
        self._spark = spark
        self._folder = _new_table_path(spark)
        self._column = iteration_column
        self._passes: list[DataFrame] = []

    def add(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next iteration's result, like ``materialize_with_metrics``."""
        materialized_df, metrics = _store(
            rows, f"{self._folder}/{self._column}={len(self._passes)}", metric_exprs
        )
        self._passes.append(materialized_df)
        return materialized_df, metrics

    def read_all(self) -> DataFrame:
        """Read the rows of all iterations, each with its zero-based iteration number."""
        return self._spark.read.schema(self._passes[0].schema).parquet(self._folder)


def _new_table_path(spark: SparkSession) -> str:
    folder = new_folder_path(spark, "table")
    _tables_in_scope.get([]).append(folder)
    return folder


def _store(
    rows: DataFrame, folder: str, metric_exprs: dict[str, str]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    (rows.observe(observation, *aggregates) if metric_exprs else rows).write.parquet(
        folder
    )
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return materialized_df, observation.get if metric_exprs else {}


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block."""
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        _delete_folders(spark, table_paths)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = _new_table_path(spark)
    with temporary_tables(spark):
        return _store(compute(), folder, {})[0]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can access."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    file_system, marker_path = _resolve_hadoop_path(spark, path)
    file_system.create(marker_path, True).close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``, whether or not the cluster writes ``_SUCCESS``."""
    create_marker_file(spark, f"{folder}/{COMPLETION_MARKER}")


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a completion marker."""
    marker_paths = glob_paths(spark, f"{pattern}/{{{COMPLETION_MARKER},_SUCCESS}}")
    return sorted({marker_path.rpartition("/")[0] for marker_path in marker_paths})


class FolderRetention:
    """Retains the latest ``keep`` generations of folders created by one writer in this run.

    Untracked folders are never deleted, so each restart leaves that many generations behind.
    """

    def __init__(self, keep: int):
        self._keep, self._folders = keep, []

    def add(self, spark: SparkSession, *folders: str) -> None:
        """Register a new generation of folders and delete any beyond the retention limit."""
        if folders not in self._folders:
            self._folders.append(folders)
        while len(self._folders) > self._keep:
            _delete_folders(spark, self._folders.pop(0))


def _delete_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    for folder in folders:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
