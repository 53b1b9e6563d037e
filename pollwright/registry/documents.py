"""Export endpoint documents and read snapshots of the endpoint store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import DEFAULTS
from pollwright.functions.specs import SPEC_PREFIX
from pollwright.schemas import ENDPOINT_FIELDS, ENDPOINTS
from pollwright.sources.stores import Store

log = logging.getLogger(__name__)


def export_endpoints(
    endpoints: DataFrame, store: Store, mode: str = "ErrorIfExists"
) -> None:
    """Write the endpoints as documents, dropping the source store's row number, ``doc_id``."""
    store.write(endpoints.drop("doc_id"), mode)


def read_endpoints(
    spark: SparkSession,
    store: Store,
    where: str | None = None,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Read endpoints, optionally filtered by the SQL predicate ``where``.

    Every field whose name starts with "metrics" is read as part of the spec. ``extra_fields``
    lists additional string fields to read, such as labels.

    A missing ``doc_id``, as in a store keyed by id, is filled with a hash of the id.
    """
    spec_fields = sorted(store.fields_like(spark, SPEC_PREFIX))
    extras = [
        f
        for f in dict.fromkeys([*spec_fields, *extra_fields])
        if f not in ENDPOINT_FIELDS
    ]
    documents = store.read(
        spark, ENDPOINTS + "".join(f", `{f}` string" for f in extras)
    )
    filtered = documents.where(where) if where else documents
    return filtered.withColumn("doc_id", F.expr("coalesce(doc_id, xxhash64(id))"))


def scan_snapshot(
    spark: SparkSession, store: Store, where: str | None = None
) -> DataFrame:
    """Read endpoints, fill missing fields with defaults, and log the row count."""
    endpoints, row_count = store.counted(read_endpoints(spark, store, where))
    log.info("endpoint snapshot has %d input rows", row_count)
    return endpoints.fillna(DEFAULTS)
