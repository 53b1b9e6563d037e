"""Shared helpers for the built-in queries."""

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.plans.configuration import DEFINITIONS_DIR, Configuration
from pollwright.plans.job import Job
from pollwright.sources.tables import load
from pollwright.sources.transports import HttpTransport, ReplayTransport, Transport
from pollwright.workspace import new_folder_path

# Default as-of timestamp for queries; override it by passing ``now``.
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)

SNAPSHOT_JOBS = DEFINITIONS_DIR / "snapshot_jobs.json"
SCHEDULED_JOBS = DEFINITIONS_DIR / "scheduled_jobs.json"
FEED_JOBS = DEFINITIONS_DIR / "feed_jobs.json"


def load_recorded_transport(spark: SparkSession, data_dir: str) -> ReplayTransport:
    """Return a transport that replays the recorded responses in ``data_dir``."""
    return ReplayTransport(load(spark, data_dir, "responses"))


def transport(spark: SparkSession, data_dir: str, http: dict | None) -> Transport:
    """Return an HTTP transport if ``http`` is given (even if empty), else a replay transport."""
    return (
        load_recorded_transport(spark, data_dir)
        if http is None
        else HttpTransport(**http)
    )


class JobRun:
    """A bundled job configured to read from ``data_dir`` and write under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        config_path: Path,
        name: str,
        data_dir: str,
        output: str | None = None,
        **settings: Any,
    ):
        output = output or new_folder_path(spark, "jobs")
        configuration = Configuration.load(
            config_path, data=data_dir, output=output, **settings
        )
        self.spark = spark
        self.folder = f"{output}/{name}"
        self.job: Job = configuration.job(name)

    def tick(self, first_tick: datetime, count: int = 1) -> "JobRun":
        """Run the job as a streaming query for the next ``count`` ticks, then stop."""
        self.job.run(
            self.spark, f"{self.folder}/checkpoint", count, first_tick=first_tick
        )
        return self

    def read_target(self, schema: str | None = None) -> DataFrame:
        """Read the contents of the job's last sink."""
        return self.job.target.read(self.spark, schema)


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of run statistics from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
