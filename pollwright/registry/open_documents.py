"""Polling from schemaless JSON documents that embed their own poll state."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.clock import to_millis
from pollwright.functions.evaluation import bind, once
from pollwright.functions.json_text import whole_number
from pollwright.functions.json_values import (
    children,
    document,
    elements,
    member_name,
    member_value,
    to_json_object,
    to_json_string,
    text_of,
    type_of,
)
from pollwright.functions.specs import SPEC_PREFIX, SPEC_TEXTS, deduplicate_by_name
from pollwright.operators.keyed import get_current_endpoints
from pollwright.operators.nesting import merge_by_name
from pollwright.operators.tick import Poller, PollTick
from pollwright.schemas import ENDPOINT_DOCS, ENDPOINT_FIELDS
from pollwright.sources.versioned import SnapshotTable
from pollwright.workspace import materialize

_REQUEST_FIELDS = ", ".join(
    f"""struct('{name}' AS name, 'string' AS json_type, {value} AS value,
               CAST(NULL AS ARRAY<STRING>) AS items)"""
    for name, value in (("url", "url"), ("syncValue", "next_cursor"))
)


def parse_endpoint_documents(documents: DataFrame) -> DataFrame:
    """Parse the latest ``doc`` per id into an endpoint row with its state and typed ``members``.

    The parsed columns are null unless the doc is a JSON object. The spec consists of all string
    members whose name starts with "metrics", sorted by name.
    """

    def parse_member(member: Column) -> Column:
        def build_struct(value: Column) -> Column:
            return F.struct(
                member_name(member).alias("name"),
                type_of(value).alias("json_type"),
                text_of(value).alias("value"),
                F.transform(elements(value), text_of).alias("items"),
            )

        return bind(member_value(member), build_struct)

    def get_value(name: str) -> Column:
        return F.get(F.filter("members", lambda member: member["name"] == name), 0)[
            "value"
        ]

    def is_spec(member: Column) -> Column:
        return member["name"].startswith(SPEC_PREFIX) & (
            member["json_type"] == "string"
        )

    fields = {
        name: get_value(name)
        for name in ENDPOINT_FIELDS
        if not name.startswith(SPEC_PREFIX)
    }
    fields |= {
        "schedule": bind(get_value("schedule"), whole_number).try_cast("int"),
        SPEC_TEXTS: F.filter("members", is_spec)["value"],
        "execute_time": bind(get_value("executeTime"), whole_number),
        "sync_value": get_value("syncValue"),
    }
    members = deduplicate_by_name(F.transform(_parse_document_members(), parse_member))
    return (
        get_current_endpoints(repartition_small_input(documents))
        .withColumn("members", once(members))
        .withColumns(fields)
    )


def _parse_document_members() -> Column:
    return bind(
        document("doc"), lambda root: F.when(root.startswith("{"), children(root))
    )


class OpenDocuments:
    """Documents with embedded poll state. Each tick writes a new snapshot under ``folder``."""

    def __init__(self, initial: DataFrame, folder: str):
        self._initial = initial
        self.copies = SnapshotTable(
            initial.sparkSession, folder, "endpoint_docs", ENDPOINT_DOCS
        )

    def poll(self, poller: Poller, now: datetime) -> tuple[PollTick, DataFrame]:
        """Run a tick on the latest snapshot before ``now``; return it and the unparseable rows.

        Paths may use the extended syntax. A record's metrics are merged in this order: document
        members, the requested URL and cursor, placeholder values, then spec entries. Later values
        override earlier ones of the same name. A stored member can therefore also fill a child's
        placeholder.
        """
        previous = self.copies.newest(before=to_millis(now))
        parsed = materialize(
            parse_endpoint_documents(
                self.copies.read(previous) if previous else self._initial
            )
        )
        endpoints = parsed.where("members IS NOT NULL").drop(
            "doc", "execute_time", "sync_value"
        )
        own_fields = merge_by_name("members", f"array({_REQUEST_FIELDS})")
        document_poller = replace(
            poller,
            keep=["members", "next_cursor"],
            extended=True,
            own_fields=own_fields,
        )
        tick = document_poller.run(
            endpoints, _EmbeddedPollState(parsed, self.copies), now
        )
        return tick, parsed.where("members IS NULL").select("doc_id", "id", "doc")


class _EmbeddedPollState:
    def __init__(self, rows: DataFrame, snapshots: SnapshotTable):
        self._rows, self._copies = rows, snapshots

    def before(self, spark: SparkSession, tick: datetime) -> DataFrame:
        return self._rows.select("id", "execute_time", "sync_value")

    def save(self, state: DataFrame, tick: datetime) -> None:
        stored = self._rows.selectExpr(
            "doc_id", "id", "doc", "sync_value AS old_cursor"
        )
        time_member = F.concat(
            F.lit('"executeTime":'), F.col("execute_time").cast("string")
        )
        cursor_member = F.concat(
            F.lit('"syncValue":'), to_json_string(F.col("sync_value"))
        )
        cursor_changed = ~F.col("sync_value").eqNullSafe(F.col("old_cursor"))

        def should_keep(member: Column) -> Column:
            return ~(
                member.startswith('"executeTime":')
                | cursor_changed & member.startswith('"syncValue":')
            )

        members = F.concat(
            F.filter(_parse_document_members(), should_keep),
            F.array(time_member, F.when(cursor_changed, cursor_member)),
        )
        doc = F.when(F.col("advanced"), to_json_object(members)).otherwise(F.col("doc"))
        updated = stored.join(state, "id").select("doc_id", "id", doc.alias("doc"))
        self._copies.write(updated, to_millis(tick))
