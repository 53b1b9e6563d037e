"""Queries that read from and write to data stores."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently
from pollwright.operators.rendering import to_json_message
from pollwright.registry.documents import export_endpoints, scan_snapshot
from pollwright.sources.stores import SAVE_MODES, FolderStore, Store, open_store
from pollwright.sources.tables import load
from pollwright.sources.verification import copy_and_verify
from pollwright.workspace import new_folder_path


def endpoint_snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    where: str = "apptype = 'ES' AND logtype = 'REST'",
) -> DataFrame:
    """Export the endpoints as JSON documents and read them back with a filter and defaults."""
    store = FolderStore(
        new_folder_path(spark, "export"), "endpoints", "json", ignoreNullFields=True
    )
    export_endpoints(load(spark, data_dir, "endpoints"), store)
    return scan_snapshot(spark, store, where).select(
        "id",
        "metaref",
        "metastat",
        "appname",
        "url",
        "method",
        "schedule",
        "headers",
        "params",
        "metrics",
    )


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the videos table as a compact JSON document."""
    videos = load(spark, data_dir, "videos")
    return videos.select("video_id", to_json_message(videos.columns).alias("doc"))


def sink_save_modes(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    address: str | None = None,
) -> DataFrame:
    """Write older and then newer videos with each save mode, and summarize each target table."""
    address = address or new_folder_path(spark, "save-modes")
    videos = load(spark, data_dir, "videos")
    is_newer = F.coalesce(F.col("updated_at") >= split_at, F.lit(False))

    def write_and_summarize(mode: str) -> DataFrame:
        target = open_store(address, f"videos_{mode.lower()}")
        target.write(videos.where(~is_newer), mode)
        write_rejected = False
        try:
            target.write(videos.where(is_newer), mode)
        except AnalysisException as error:
            # The JDBC source has no named error condition for this, so match on the message.
            if "already exists" not in error.getMessage():
                raise
            write_rejected = True
        return target.read(spark, "video_id string").selectExpr(
            f"'{mode}' AS save_mode",
            "count(*) AS row_count",
            "min(video_id) AS first_video",
            "max(video_id) AS last_video",
            f"{write_rejected} AS refused",
        )

    summaries = run_concurrently(
        spark, *(partial(write_and_summarize, mode) for mode in SAVE_MODES)
    )
    return reduce(DataFrame.union, summaries)


def external_store_connectors(
    spark: SparkSession, data_dir: str, stores: Mapping[str, Store] | None = None
) -> DataFrame:
    """Copy endpoints, state, dimension tables and messages to their stores and verify each copy.

    ``stores`` maps dataset names to a document store, database or topic. Unmapped datasets are
    written to a directory in the corresponding format: JSON, Parquet or text.
    """
    output_dir = new_folder_path(spark, "stores")
    formats = {
        "endpoints": "json",
        "poll_state": "json",
        "videos": "parquet",
        "albums": "parquet",
    }
    datasets = {name: load(spark, data_dir, name) for name in formats}
    endpoints = datasets["endpoints"]
    datasets["messages"] = endpoints.select(
        to_json_message(endpoints.columns).alias("value")
    )
    default_stores = {
        name: FolderStore(output_dir, name, formats.get(name, "text"))
        for name in datasets
    }
    targets = {**default_stores, **(stores or {})}

    def copy_and_report(name: str) -> DataFrame:
        report = copy_and_verify(datasets[name], targets[name])
        return report.select(F.lit(name).alias("data_set"), "*")

    reports = run_concurrently(
        spark, *(partial(copy_and_report, name) for name in datasets)
    )
    return reduce(DataFrame.union, reports)
