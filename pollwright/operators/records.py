"""Convert a response's ``key_records`` metric into data records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.json_values import (
    children,
    document,
    elements,
    member_name,
    member_value,
    text_of,
)
from pollwright.functions.specs import deduplicate_by_name

RECORDS_METRIC = "key_records"

_IS_OBJECT = "startswith(element, '{') IS TRUE"


def explode_record_candidates(df: DataFrame) -> DataFrame:
    """Replace typed ``metrics`` with one row per ``element`` of the records metric.

    A non-array value counts as one element. ``position`` is the element's index. Rows without
    the metric are dropped.
    """
    passthrough_cols = [name for name in df.columns if name != "metrics"]
    container = document("if(json_type = 'array' OR json_type = 'object', value, NULL)")
    candidates = bind(container, lambda root: F.coalesce(elements(root), F.array(root)))
    return df.selectExpr(
        *passthrough_cols, f"inline(filter(metrics, m -> m.name = '{RECORDS_METRIC}'))"
    ).select(
        *passthrough_cols,
        "json_type",
        F.posexplode(candidates).alias("position", "element"),
    )


def build_data_records(candidates: DataFrame) -> DataFrame:
    """Return each object's ``pday`` and its remaining ``fields``, sorted by name.

    A ``date`` member sets the record's day and overrides any ``pday``. An ``output`` member is
    dropped, since the endpoint determines which dataset its records belong to.
    """
    return _with_members(candidates).selectExpr(
        *_get_passthrough_columns(candidates), "get(day, 0).value AS pday", "fields"
    )


def explode_record_fields(candidates: DataFrame) -> DataFrame:
    """Return one row per object member, with ``date`` as ``pday`` and ``output`` from the row."""
    members = """concat(
        fields,
        transform(day, member -> struct('pday' AS name, member.value AS value)),
        array(struct('output' AS name, output AS value)))"""
    return _with_members(candidates).selectExpr(
        *_get_passthrough_columns(candidates), f"inline({members})"
    )


def find_rejected_records(candidates: DataFrame) -> DataFrame:
    """Return the candidates that are not JSON objects, with a rejection reason."""
    reason = (
        "if(json_type = 'array', 'element is not an object', 'value is ' || json_type)"
    )
    return candidates.where(f"NOT ({_IS_OBJECT})").selectExpr(
        *_get_passthrough_columns(candidates), f"{reason} AS reason"
    )


def _get_passthrough_columns(candidates: DataFrame) -> list[str]:
    return [name for name in candidates.columns if name not in ("json_type", "element")]


@cache
def _deduplicate_members() -> Column:
    def parse_member(member: Column) -> Column:
        value = bind(member_value(member), text_of)
        return F.struct(member_name(member).alias("name"), value.alias("value"))

    return deduplicate_by_name(F.transform(children(F.col("element")), parse_member))


def _with_members(candidates: DataFrame) -> DataFrame:
    """Split each object into its ``fields`` and ``day``, an array of at most one member."""
    # Members are sorted by name, so date takes precedence over pday.
    return (
        candidates.where(_IS_OBJECT)
        .withColumn("members", _deduplicate_members())
        .selectExpr(
            "*",
            "slice(filter(members, m -> m.name IN ('date', 'pday')), 1, 1) AS day",
            "filter(members, m -> m.name NOT IN ('date', 'pday', 'output')) AS fields",
        )
    )
