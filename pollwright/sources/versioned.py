"""Versioned Parquet tables with idempotent batch writes.

Each batch writes a new numbered folder, and older folders are immutable. A folder becomes visible
once its write commits, so readers never see a partial batch and rewriting it is a no-op. A table
has one writer at a time, which cleans up its own expired versions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollwright.concurrency import is_small
from pollwright.functions.clock import to_millis
from pollwright.operators.keyed import (
    latest,
    bloom_semi_join,
    skew_join,
    bloom_anti_join,
)
from pollwright.sources.stores import BATCH_COLUMN, FolderStore
from pollwright.workspace import FolderRetention, list_completed_folders, glob_paths

# A replay needs the second-latest version, and a slow reader may still be on the one before that.
KEPT_VERSIONS = 3


class SnapshotTable:
    """A table stored as versioned full snapshots."""

    def __init__(
        self, spark: SparkSession, address: str, table: str, schema: str | StructType
    ):
        self._spark = spark
        self._store = FolderStore(address, table)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def newest(self, before: int | None = None) -> list[int]:
        """Return a list with the latest committed version, if any, optionally below ``before``."""
        return list(islice(self.versions(before=before), 1))

    def versions(
        self, after: int | None = None, before: int | None = None
    ) -> Iterator[int]:
        """Yield the committed versions between two exclusive bounds, newest first.

        The folder is listed once and commit markers are checked lazily, so the number of file
        lookups does not grow with the table's history.
        """
        for version in reversed(_list_folder_numbers(self._spark, self.folder("*"))):
            in_range = (after is None or after < version) and (
                before is None or version < before
            )
            if in_range and list_completed_folders(self._spark, self.folder(version)):
                yield version

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, unless that version is already committed."""
        self._store.append(rows, version)

    def add(self, rows: DataFrame, min_version: int = 0) -> DataFrame:
        """Write ``rows`` as the new latest version and read them back."""
        version = max([min_version, *(previous + 1 for previous in self.newest())])
        self.write(rows, version)
        return self.read([version])

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read ``versions`` (the latest by default); the result is empty if there are none."""
        if versions is None:
            versions = self.newest()
        return self._spark.read.schema(self.schema).parquet(*map(self.folder, versions))

    def folder(self, version: int | str) -> str:
        """Return the path of a version's folder."""
        return f"{self._store.path}/{BATCH_COLUMN}={version}"


def write_snapshot(
    rows: DataFrame, address: str, table: str, now: datetime
) -> DataFrame:
    """Write ``rows`` as a table's latest snapshot, versioned from ``now``, and read them back."""
    return SnapshotTable(rows.sparkSession, address, table, rows.schema).add(
        rows, to_millis(now)
    )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    A batch writes only a delta, so its cost does not grow with the table. Reads merge the deltas
    with the latest base snapshot, and compaction writes a new base every ``merge_every`` batches.
    For duplicate keys, the row that sorts last by ``order`` is kept; ties go to the later batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        merge_every: int = 10,
    ):
        storage_schema = StructType.fromDDL(
            f"{schema}, _batch bigint, _deleted boolean"
        )
        self._whole = SnapshotTable(spark, folder, "whole", storage_schema)
        self._changes = SnapshotTable(spark, folder, "changes", storage_schema)
        self._columns = storage_schema.names[:-2]
        self._keys = keys
        self._order = [*order, "_batch"]
        self._merge_every = merge_every
        self._generation: list[str] = []
        self._superseded = FolderRetention(keep=1)

    def upsert(
        self, rows: DataFrame, batch: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Apply a batch of upserts and deletes, whose keys must be unique. A replay is a no-op."""
        base_versions, delta_versions = self._parts()
        if any(version >= batch for version in base_versions + delta_versions):
            return
        updates_df = rows.select(*self._columns, F.lit(False).alias("_deleted"))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(
                *self._keys, F.lit(True).alias("_deleted")
            )
            updates_df = updates_df.unionByName(tombstones_df, allowMissingColumns=True)
        updates_df = updates_df.withColumn("_batch", F.lit(batch)).to(
            self._whole.schema
        )
        if base_versions and len(delta_versions) + 1 < self._merge_every:
            self._changes.write(updates_df, batch)
            self._generation.append(self._changes.folder(batch))
            return
        if base_versions:
            existing_df = self._whole.read(base_versions).union(
                self._changes.read(delta_versions)
            )
            updates_df = self._one_per_key(existing_df.union(updates_df))
        self.rewrite(updates_df.where("NOT _deleted"), batch)

    def rewrite(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows``, which must have unique keys, as the base snapshot for a new batch."""
        metadata = F.lit(batch).alias("_batch"), F.lit(False).alias("_deleted")
        self._whole.write(
            rows.select(*self._columns, *metadata).to(self._whole.schema), batch
        )
        self._superseded.add(rows.sparkSession, *self._generation)
        self._generation = [self._whole.folder(batch)]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``matching`` holds values for a subset of the key columns and filters rows before the merge.
        Without it, rows of a large table that no delta has changed are not shuffled.
        """
        base_versions, delta_versions = self._parts(before)
        df = self._whole.read(base_versions)
        if delta_versions and matching is None and not is_small(df):
            return self._patched(df, self._changes.read(delta_versions))
        if delta_versions:
            df = df.union(self._changes.read(delta_versions))
        if matching is not None:
            df = skew_join(df, matching.distinct(), matching.columns, "left_semi")
        return (self._one_per_key(df) if delta_versions else df).select(self._columns)

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, or None for a new table."""
        base_versions, delta_versions = self._parts()
        return max(base_versions + delta_versions, default=None)

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        base = self._whole.newest(before)
        return base, list(self._changes.versions(base[0], before)) if base else []

    def _patched(self, rows: DataFrame, deltas_df: DataFrame) -> DataFrame:
        keys_df = deltas_df.select(*self._keys)
        merged_df = self._one_per_key(bloom_semi_join(rows, keys_df).union(deltas_df))
        unchanged_df = bloom_anti_join(rows, keys_df)
        return merged_df.select(self._columns).union(unchanged_df.select(self._columns))

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return latest(rows, self._keys, self._order).where("NOT _deleted")


class RunningAggregateTable(KeyedTable):
    """A keyed table that aggregates each batch's rows with the existing ones.

    ``totals`` maps each non-key column to an aggregate function such as sum, min or max.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]],
        merge_every: int = 10,
    ):
        super().__init__(spark, folder, schema, keys, merge_every=merge_every)
        self._totals = {**totals, "_batch": F.max, "_deleted": F.max}

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self._totals.items()
        ]
        return rows.groupBy(*self._keys).agg(*agg_exprs)


class FolderDocumentStore:
    """A document store backed by a keyed table."""

    def __init__(self, folder: str, schema: str, key: str):
        self._folder = folder
        self._schema = schema
        self._key = key
        self._opened: KeyedTable | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all documents, selecting the fields in ``schema``."""
        return self._table(spark).read().select(StructType.fromDDL(schema).names)

    def replace(self, documents: DataFrame) -> None:
        """Insert or fully replace documents by key, discarding any previous fields."""
        self._change(documents)

    def update(self, fields: DataFrame) -> None:
        """Partially update the documents with the given keys.

        This needs a full scan anyway, so the result is written as a new base snapshot that
        subsequent reads do not have to merge.
        """
        table = self._table(fields.sparkSession)
        cols = fields.drop(self._key).columns
        updates = fields.select(self._key, F.struct(*cols).alias("_new"))
        new = F.col("_new")
        values = {
            name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
            for name in cols
        }
        merged_df = (
            table.read()
            .join(updates.hint("merge"), self._key, "left")
            .withColumns(values)
        )
        table.rewrite(
            merged_df.dropDuplicates([self._key]), (table.last_batch() or 0) + 1
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the documents with the given keys."""
        self._change(keys.limit(0), keys)

    def _change(
        self, documents: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        table = self._table(documents.sparkSession)
        aligned_df = (
            table.read().limit(0).unionByName(documents, allowMissingColumns=True)
        )
        table.upsert(aligned_df, (table.last_batch() or 0) + 1, deleted_keys)

    def _table(self, spark: SparkSession) -> KeyedTable:
        self._opened = self._opened or KeyedTable(
            spark, self._folder, self._schema, [self._key]
        )
        return self._opened


class PeriodPartitionedTable:
    """A table partitioned by an integer ``period``; a batch rewrites only the affected periods.

    A batch's cost therefore scales with the time range it touches, not the table's history.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, period bigint")
        self._store = FolderStore(folder, table, partition_by=["period"])
        self._written = defaultdict(lambda: FolderRetention(KEPT_VERSIONS))

    def periods(self) -> list[int]:
        """List all periods written so far."""
        return _list_folder_numbers(self._spark, f"{self._store.path}/period=*")

    def read(
        self, periods: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``periods`` (all by default), optionally as they were prior to batch ``before``."""
        paths = []
        for period in self.periods() if periods is None else periods:
            batches = _list_folder_numbers(self._spark, self._folder(period, "*"))
            visible_batches = [
                batch for batch in batches if before is None or batch < before
            ]
            paths += [self._folder(period, batch) for batch in visible_batches[-1:]]
        reader = self._spark.read.schema(
            StructType([*self._schema]).add("_filler", "boolean")
        )
        options = {"basePath": self._store.path} if paths else {}
        df = reader.options(**options).parquet(*paths)
        return df.where("_filler IS NULL").select(self._schema.names)

    def replace(self, rows: DataFrame, periods: Sequence[int], batch: int) -> None:
        """Overwrite ``periods`` with ``rows``. This operation is idempotent."""
        # Add a sentinel row per period so that even an empty period gets a new version.
        period_array = F.lit(list(periods)).cast("array<bigint>")
        sentinels_df = rows.sparkSession.range(0, 1, 1, 1).select(
            F.explode(period_array).alias("period"), F.lit(True).alias("_filler")
        )
        self._store.append(
            rows.to(self._schema).unionByName(sentinels_df, allowMissingColumns=True),
            batch,
        )
        for period in periods:
            self._written[period].add(self._spark, self._folder(period, batch))

    def _folder(self, period: int, batch: int | str) -> str:
        return f"{self._store.path}/period={period}/{BATCH_COLUMN}={batch}"


def _list_folder_numbers(spark: SparkSession, pattern: str) -> list[int]:
    """Return the sorted integer partition values of the folders matching ``pattern``."""
    return sorted(
        int(folder.rpartition("=")[2]) for folder in glob_paths(spark, pattern)
    )
