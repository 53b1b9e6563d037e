"""Extract all metrics in a spec from a single response body."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.extended_paths import evaluate_extended_path
from pollwright.functions.json_paths import evaluate_path
from pollwright.functions.json_values import (
    find_all_members,
    to_json_array,
    document,
    elements,
    build_index,
    text_of,
    type_of,
    get_member_values,
)

# Filters typically reach three levels deep: root object, array, objects in that array.
_INDEXED_LEVELS = 3


@cache
def read_metrics(
    body: str, spec: str, fields: tuple[str, ...], extended: bool = False
) -> Column:
    """Evaluate ``spec`` against ``body`` and return one struct of ``fields`` per spec entry.

    ``body`` and ``spec`` are SQL expressions. Each field is either copied from the entry or derived
    from its match. ``json_type`` is the match's type (a list of matches is an array), or "broken",
    "missing" or "unsupported". ``value`` is the match as text. ``items`` holds its elements as text
    if it is an array. Non-standard paths are only evaluated when ``extended`` is set, which
    requires the entries to have a ``route`` field.

    The expression is cached because it is large and reused on every tick.
    """
    entries = F.expr(spec)

    def read_document(root: Column) -> Column:
        if extended:
            return bind(
                build_index(root, _INDEXED_LEVELS),
                lambda index: read_entries(root, index),
            )
        return read_entries(root, None)

    def read_entries(root: Column, index: Column | None) -> Column:
        return bind(
            F.when(
                F.exists(entries, lambda entry: entry["kind"] == "scan"),
                find_all_members(root),
            ),
            lambda members: F.transform(
                entries, lambda entry: read_entry(root, index, members, entry)
            ),
        )

    def read_entry(
        root: Column, index: Column | None, members: Column, entry: Column
    ) -> Column:
        kind, steps = entry["kind"], entry["steps"]
        is_single = kind == "definite"
        has_steps = is_single | (kind == "wildcard")
        is_supported = has_steps | (kind == "scan")
        matches = (
            F.when(root.isNull(), None)
            .when(
                kind == "scan",
                bind(steps[0]["key"], lambda key: get_member_values(members, key)),
            )
            .when(has_steps, evaluate_path(root, steps, index))
        )
        if extended:
            route = entry["route"]
            is_single |= route["gives_one_value"].eqNullSafe(True)
            is_supported |= route.isNotNull()
            matches = matches.when(is_supported, evaluate_extended_path(index, route))
        return bind(
            matches, lambda values: build_metric(entry, values, is_single, is_supported)
        )

    def build_metric(
        entry: Column, values: Column, is_single: Column, is_supported: Column
    ) -> Column:
        first_value = F.get(values, 0)
        json_type = (
            F.when(
                values.isNull(), F.when(is_supported, "broken").otherwise("unsupported")
            )
            .when(is_single, type_of(first_value))
            .otherwise("array")
        )
        match_fields = {
            "json_type": json_type,
            "value": F.when(is_single, text_of(first_value)).otherwise(
                to_json_array(values)
            ),
            "items": F.transform(
                F.when(is_single, elements(first_value)).otherwise(values), text_of
            ),
        }
        return F.struct(
            *(match_fields.get(name, entry[name]).alias(name) for name in fields)
        )

    return bind(F.when(F.size(entries) > 0, document(body)), read_document)
