"""Validate endpoint documents against the admin form's rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import IS_CHILD
from pollwright.functions.json_text import is_json
from pollwright.operators.keyed import skew_join

# Allowed values and maximum field lengths, matching the admin form.
ALLOWED_VALUES = {
    "metastat": ("valid", "invalid"),
    "logtype": ("REST", "FLUME"),
    "apptype": ("OPENAPI", "ES", "STORM", "YARN", "ZOOKEEPER"),
    "method": ("GET", "POST"),
}
MAX_LENGTHS = {
    "id": 80,
    "metaref": 80,
    "appname": 80,
    "output": 100,
    "url": 1000,
    "headers": 1000,
    "params": 1000,
}
JSON_FIELDS = ("headers", "params")


def violations(endpoints: DataFrame) -> DataFrame:
    """Return one row per document, ``field`` and ``violation``."""
    id_counts = endpoints.groupBy("id").count()
    duplicates = skew_join(endpoints, id_counts.where("count > 1"), ["id"], "left_semi")
    orphans = skew_join(
        endpoints.where(IS_CHILD),
        id_counts.selectExpr("id AS metaref"),
        ["metaref"],
        "left_anti",
    )
    return (
        _find_row_level_violations(endpoints)
        .union(duplicates.selectExpr("doc_id", "id", "'id'", "'duplicate'"))
        .union(orphans.selectExpr("doc_id", "id", "'metaref'", "'unknown_parent'"))
    )


def _find_row_level_violations(endpoints: DataFrame) -> DataFrame:
    rules = [
        *(
            (name, "domain", f"{name} NOT IN {allowed}")
            for name, allowed in ALLOWED_VALUES.items()
        ),
        *(
            (name, "too_long", f"length({name}) > {limit}")
            for name, limit in MAX_LENGTHS.items()
        ),
        *((name, "not_json_object", f"{name}_malformed") for name in JSON_FIELDS),
        ("url", "missing", "coalesce(url, '') = ''"),
        ("schedule", "range", "schedule < -1"),
    ]
    violation_exprs = ", ".join(
        f"if({condition}, struct('{field}' AS field, '{violation}' AS violation), NULL)"
        for field, violation, condition in rules
    )
    malformed_flags = {
        f"{name}_malformed": _is_malformed(F.col(name)) for name in JSON_FIELDS
    }
    return endpoints.withColumns(malformed_flags).selectExpr(
        "doc_id", "id", f"inline(array_compact(array({violation_exprs})))"
    )


def _is_malformed(text: Column) -> Column:
    return ~text.isin("", "-") & ~(text.rlike(r"^\s*\{") & is_json(text))
