"""Metric specs: ``name:path,name:path`` lists that define what to extract from a response.

There are three standard kinds of path. A *definite* path such as ``$.[0].['nodes.up']`` matches at
most one value, a *wildcard* path such as ``$.flows[*].flow`` matches every element of an array,
and a *scan* such as ``$..ip`` matches every member with a given name at any depth.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind

SPEC_PREFIX = "metrics"
# The column with this name holds an array of spec strings rather than a single one.
SPEC_TEXTS = "metrics_texts"

# A comma is part of an entry, not a separator, if the next square bracket is a closing one.
_SPEC_ENTRY = r"(?:[^,]++|,(?=[^\[\]]*+\]))++"
_NAME = r"[A-Za-z0-9_]++"
_QUOTED_NAME = r"\['[^']*+'\]"
_DEFINITE_STEP = rf"\.{_NAME}|\.?{_QUOTED_NAME}|\.?\[[0-9]++\]"
_PATH_KINDS = {
    "definite": rf"\$(?:{_DEFINITE_STEP})*+",
    "wildcard": rf"\$(?:{_DEFINITE_STEP}|\.?\[\*\])*+",
    "scan": rf"\$\.\.(?:{_NAME}|{_QUOTED_NAME})",
}
STANDARD_KINDS = tuple(_PATH_KINDS)


def parse_spec_entries(columns: Iterable[str], prefix: str = SPEC_PREFIX) -> Column:
    """Parse a row's spec into an array of (name, position, path, kind) structs.

    The spec is read from the ``columns`` whose names start with ``prefix``. ``kind`` is a
    standard path kind, "unsupported", or "no_colon" for an entry without a path.
    """
    split_exprs = ", ".join(
        (
            f"flatten(transform(`{name}`, text -> {_split_entries_sql('text')}))"
            if name == SPEC_TEXTS
            else _split_entries_sql(f"`{name}`")
        )
        for name in columns
        if name.startswith(prefix)
    )
    if not split_exprs:
        raise ValueError(f"no column name starts with '{prefix}'")
    kind_cases = " ".join(
        rf"""WHEN piece RLIKE r"^[^:]*+:{pattern}\z" THEN '{kind}'"""
        for kind, pattern in _PATH_KINDS.items()
    )
    return F.expr(f"""
        transform(concat({split_exprs}), (piece, i) -> struct(
            substring_index(piece, ':', 1) AS name,
            i + 1 AS position,
            if(contains(piece, ':'), substr(piece, instr(piece, ':') + 1), NULL) AS path,
            CASE WHEN NOT contains(piece, ':') THEN 'no_colon' {kind_cases}
                 ELSE 'unsupported' END AS kind))""")


def _split_entries_sql(spec_expr: str) -> str:
    return f"regexp_extract_all(coalesce({spec_expr}, ''), r'{_SPEC_ENTRY}', 0)"


def entries(spec_entries: Column, kind: str | None = None) -> Column:
    """Return the entries that have a path or, if ``kind`` is given, the entries of that kind."""
    return F.filter(
        spec_entries,
        lambda entry: entry.kind == kind if kind else entry.path.isNotNull(),
    )


def deduplicate_by_name(spec_entries: Column) -> Column:
    """Sort entries by name and keep the last entry for each name."""
    return bind(
        F.sort_array(spec_entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                F.get(sorted_entries, i + 1)["name"]
            ),
        ),
    )
