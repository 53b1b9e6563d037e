"""A common interface for file systems, databases, document stores and Kafka topics.

A store is identified by an ``address`` and a ``table``. The address selects the connector:

===================  ===========  ==================================================
address              table        connector
===================  ===========  ==================================================
``jdbc:...``         table name   Spark's JDBC source and the database's driver JAR
``es://host:port``   index        the Elasticsearch connector for Spark
``kafka://servers``  topic        Spark's Kafka connector
anything else        subfolder    files in ``format`` (Parquet by default)
===================  ===========  ==================================================

All other parameters are passed to the connector as options.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollwright.errors import ConfigurationError, MissingParameter
from pollwright.functions.evaluation import once
from pollwright.functions.json_typed import parse_json
from pollwright.workspace import (
    mark_complete,
    list_completed_folders,
    glob_paths,
    materialize,
    materialize_with_metrics,
)

SAVE_MODES = ("Append", "Overwrite", "Ignore", "ErrorIfExists")
BATCH_COLUMN = "batch_id"

_MAX_BYTES_PER_BATCH = 256 * 2**30


def save_mode(name: str | None) -> str:
    """Normalize a save mode for Spark, raising an error if it is missing or unknown."""
    if not name:
        raise MissingParameter("mode")
    if str(name).lower() not in map(str.lower, SAVE_MODES):
        raise ConfigurationError(
            f"unknown mode '{name}', expected one of {', '.join(SAVE_MODES)}"
        )
    return name.lower()


class Store:
    """A table backed by a Spark data source."""

    def __init__(self, source: str, options: dict[str, Any]):
        self.source = source
        self.options = options

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the current data, filling any missing ``schema`` columns with nulls."""
        df = self._load(spark)
        if schema is None:
            return df
        existing_columns = {name.lower() for name in df.columns}
        columns = [
            (
                F.col(field.name)
                if field.name.lower() in existing_columns
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
        return df.select(columns)

    def fields_like(self, spark: SparkSession, prefix: str) -> list[str]:
        """List the stored field names that start with ``prefix``."""
        return [name for name in self._load(spark).columns if name.startswith(prefix)]

    def read_stream(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the store as a streaming DataFrame."""
        raise ConfigurationError(f"a {self.source} store cannot be read as a stream")

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return rows read from this store and their count, scanning the store only once."""
        snapshot_df, metrics = materialize_with_metrics(rows, size="count(*)")
        return snapshot_df, metrics["size"]

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` with the given save mode. Errors propagate so that the tick is retried."""
        self._writer(rows).mode(save_mode(mode)).save()

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Append one batch, idempotently if the store supports it.

        Only a replay may reuse a ``batch`` ID. If a table can have multiple writers, whether
        successive or concurrent, the ID must therefore also identify the writer.
        """
        self.write(rows, "append")

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.source).options(**self.options).load()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.source).options(**self.options)


class FolderStore(Store):
    """Files in the ``table`` subfolder of ``address``, partitioned by ``partition_by``.

    With ``rebalance``, a partitioned write shuffles first, so that a small partition produces one
    file and a large one is split across tasks. Writes to only a few partitions can skip this.
    """

    def __init__(
        self,
        address: str,
        table: str,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        **options: Any,
    ):
        super().__init__(format, options)
        self.address = str(address).rstrip("/")
        self.table = table
        self.path = f"{self.address}/{table}"
        self.partition_by = list(partition_by)
        self.rebalance = rebalance

    def read(
        self, spark: SparkSession, schema: str | StructType | None = None
    ) -> DataFrame:
        if schema is None:
            return spark.read.load(self.path, self.source, **self.options)
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.read.load(self.path, self.source, fields, **self.options).select(
            fields.names
        )

    def fields_like(self, spark: SparkSession, prefix: str) -> list[str]:
        # Schema inference on free-form JSON Lines would fail on keys that differ only in case.
        if self.source == "json" and not self.options:
            keys = spark.read.text(self.path).selectExpr(
                "explode(json_object_keys(value)) AS name"
            )
            return [
                row.name
                for row in keys.where(keys.name.startswith(prefix)).distinct().collect()
            ]
        try:
            df = spark.read.load(
                self.path, self.source, **{"mergeSchema": True, **self.options}
            )
            return [name for name in df.columns if name.startswith(prefix)]
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []

    def read_partitions(
        self,
        spark: SparkSession,
        schema: str | StructType,
        values: Iterable[Any] = ("*",),
    ) -> DataFrame:
        """Read any existing top-level partitions that match ``values`` (all by default).

        Unlike a filter, this avoids listing the files of the other partitions.
        """
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = glob_paths(spark, f"{self.path}/*={{{','.join(map(str, values))}}}")
        options = {**self.options, "basePath": self.path} if paths else {}
        return spark.read.load(paths, self.source, fields, **options).select(
            fields.names
        )

    def read_stream(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        options = dict(self.options)
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
        if glob_paths(spark, f"{self.path}/*=*/*"):
            options.setdefault("basePath", self.path)
        # Use a glob so that the path can refer to either a single file or a folder.
        path = f"{self.address}/{{{self.table}}}"
        return spark.readStream.load(path, self.source, schema, **options).drop(
            BATCH_COLUMN
        )

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return ``rows`` and their count.

        Columnar formats are counted without reading column data, so they are not materialized.
        """
        return (
            (rows, rows.count())
            if self.source in ("parquet", "orc")
            else super().counted(rows)
        )

    def write(self, rows: DataFrame, mode: str) -> None:
        self._laid_out(rows).mode(save_mode(mode)).save(self.path)

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Write each batch to its own partition folders so that replays are idempotent."""
        batch_path = f"{self.path}/{BATCH_COLUMN}={batch}"
        if self.partition_by:
            self.replace_partitions(
                rows.withColumn(BATCH_COLUMN, F.lit(batch)), BATCH_COLUMN
            )
        elif not list_completed_folders(rows.sparkSession, batch_path):
            self._writer(rows).mode("overwrite").save(batch_path)
            mark_complete(rows.sparkSession, batch_path)

    def replace_partitions(self, rows: DataFrame, *subpartition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = self._laid_out(rows, *subpartition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def _laid_out(self, rows: DataFrame, *subpartition_by: str) -> DataFrameWriter:
        """Build a writer with the store's partitioning.

        A string partition column stays in the files; an encoded ``<name>_dir`` names the folder.
        """
        if not self.partition_by:
            return self._writer(rows)
        str_cols = {name for name, dtype in rows.dtypes if dtype == "string"} & set(
            self.partition_by
        )
        partition_cols = [
            f"{name}_dir" if name in str_cols else name for name in self.partition_by
        ]
        df = rows.withColumns(
            {f"{name}_dir": _encode_folder_name(name) for name in sorted(str_cols)}
        )
        output_df = df.hint("rebalance", *partition_cols) if self.rebalance else df
        return self._writer(output_df).partitionBy(*partition_cols, *subpartition_by)


def _encode_folder_name(column: str) -> Column:
    """URL-encode a string as a folder name, or hash it if empty, too long or possibly reserved."""
    encoded = F.url_encode(column)
    return F.when(encoded.rlike("^[^_].{0,99}$"), encoded).otherwise(F.sha1(column))


class JdbcStore(Store):
    """A JDBC table. ``append`` uses the ``key`` columns to detect rows that already exist."""

    def __init__(
        self, address: str, table: str, key: Sequence[str] = (), **options: Any
    ):
        super().__init__("jdbc", {"url": address, "dbtable": table, **options})
        self.key = list(key)

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Append ``rows``, skipping keys already inserted, such as by an interrupted attempt."""
        if self.key:
            self.write(rows.limit(0), "ignore")
            low, high = rows.agg(F.min(self.key[0]), F.max(self.key[0])).first()
            existing_df = self.read(rows.sparkSession).where(
                F.col(self.key[0]).between(low, high)
            )
            rows = materialize(rows.join(existing_df, self.key, "left_anti"))
        self.write(rows, "append")

    def _load(self, spark: SparkSession) -> DataFrame:
        """Read in parallel by ``partitionColumn``, querying its bounds if none are configured."""
        options = dict(self.options)
        if "partitionColumn" in options and "lowerBound" not in options:
            column = options.pop("partitionColumn")
            query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {options['dbtable']}"
            bounds_options = {**options, "dbtable": f"({query}) bounds"}
            low, high = (
                spark.read.format("jdbc").options(**bounds_options).load().first()
            )
            if low is not None:
                options.update(partitionColumn=column, lowerBound=low, upperBound=high)
                options.setdefault(
                    "numPartitions", spark.sparkContext.defaultParallelism
                )
        return spark.read.format("jdbc").options(**options).load()


class DocumentStore(Store):
    """An Elasticsearch index. If ``key`` is set, writes upsert with it as the document ID."""

    def __init__(
        self, address: str, table: str, key: str | None = None, **options: Any
    ):
        target = {"es.nodes": address.removeprefix("es://"), "es.resource": table}
        upsert_options = (
            {"es.mapping.id": key, "es.write.operation": "upsert"} if key else {}
        )
        super().__init__("es", {**target, **upsert_options, **options})

    def replace(self, documents: DataFrame) -> None:
        """Insert or fully replace documents by key, discarding any previous fields."""
        self._apply("index", documents)

    def update(self, fields: DataFrame) -> None:
        """Partially update the documents with the given keys."""
        self._apply("upsert", fields)

    def delete(self, keys: DataFrame) -> None:
        """Delete the documents with the given keys."""
        self._apply("delete", keys)

    def _apply(self, operation: str, rows: DataFrame) -> None:
        if "es.mapping.id" not in self.options:
            raise MissingParameter("key")
        self._writer(rows).option("es.write.operation", operation).mode("append").save()


class TopicStore(Store):
    """A Kafka topic with messages in the ``value`` column. A replayed batch is sent again."""

    CONNECTOR = "kafka"

    def __init__(self, address: str, table: str, **options: Any):
        target = {
            "kafka.bootstrap.servers": address.removeprefix("kafka://"),
            "subscribe": table,
            "topic": table,
        }
        super().__init__(self.CONNECTOR, {**target, **options})

    def read_stream(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Stream from the earliest offset; with ``schema``, parse JSON ``value`` into columns."""
        options = {"startingOffsets": "earliest", **self.options}
        messages_df = spark.readStream.format(self.source).options(**options).load()
        decoded_df = messages_df.withColumn("value", F.col("value").cast("string"))
        if schema is None:
            return decoded_df
        parsed_df = decoded_df.select(
            "value", once(parse_json("value", f"struct<{schema}>")).alias("_read")
        )
        columns = {
            name: F.col("_read")[name] for name in StructType.fromDDL(schema).names
        }
        return parsed_df.withColumns(columns).drop("_read")


_CONNECTORS = {"jdbc:": JdbcStore, "es://": DocumentStore, "kafka://": TopicStore}


def open_store(
    address: str | None = None, table: str | None = None, **options: Any
) -> Store:
    """Return the store for an address, raising an error if ``address`` or ``table`` is missing."""
    for name, value in (("address", address), ("table", table)):
        if not value:
            raise MissingParameter(name)
    for prefix, connector in _CONNECTORS.items():
        if address.startswith(prefix):
            return connector(address, table, **options)
    return FolderStore(address, table, **options)


def open_message_store(**location: Any) -> Store:
    """Return a store for messages in the ``value`` column; files default to one per line."""
    store = open_store(**location)
    return (
        open_store(**{"format": "text", **location})
        if isinstance(store, FolderStore)
        else store
    )
