"""Extract metrics from responses using each endpoint's spec.

The operators take rows with a JSON ``body`` and a ``spec``, the array of entries to evaluate. With
``extended`` they also support extended JSONPath syntax: filters, slices, unions, negative
indexes, ``.*``, mid-path deep scans and trailing functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions.evaluation import once
from pollwright.functions.extended_paths import with_routes
from pollwright.functions.json_paths import evaluate_path, member_steps, with_steps
from pollwright.functions.json_values import document, text_of, type_of
from pollwright.functions.metrics import read_metrics
from pollwright.functions.specs import entries, deduplicate_by_name, parse_spec_entries
from pollwright.operators.requests import SUCCEEDED

NAMES_AND_VALUES = "transform(metrics, m -> struct(m.name AS name, m.value AS value))"


def with_spec(endpoints: DataFrame, spec_entries: Column | None = None) -> DataFrame:
    """Add a ``spec`` column holding ``spec_entries`` with their paths parsed into steps.

    Defaults to the endpoint's last entry for each name, sorted by name.
    """
    if spec_entries is None:
        spec_entries = deduplicate_by_name(
            entries(parse_spec_entries(endpoints.columns))
        )
    return endpoints.withColumn("spec", spec_entries).withColumn(
        "spec", once(with_steps("spec"))
    )


def with_parsed_routes(df: DataFrame, extended: bool) -> DataFrame:
    """If ``extended`` is set, parse the spec's extended paths into routes unless already parsed.

    This is cheaper to do before a spec is joined to many response bodies.
    """
    if not extended or "route" in df.schema["spec"].dataType.elementType.names:
        return df
    return df.withColumn("spec", once(with_routes("spec")))


def extract_flat_metrics(
    df: DataFrame, fields: Sequence[str], extended: bool = False
) -> DataFrame:
    """Replace body and spec with one row per spec entry, with ``fields`` from ``read_metrics``."""
    metrics = read_metrics("body", "spec", tuple(fields), extended)
    return (
        with_parsed_routes(df, extended)
        .select("*", F.inline(metrics))
        .drop("spec", "body")
    )


def extract_wide_metrics(
    df: DataFrame, fields: Sequence[str] = ("value",), extended: bool = False
) -> DataFrame:
    """Replace body and spec with ``metrics``: each entry's name and the ``fields`` of its match."""
    metrics = read_metrics("body", "spec", ("name", *fields), extended)
    return (
        with_parsed_routes(df, extended)
        .withColumn("metrics", once(metrics))
        .drop("spec", "body")
    )


def diagnose_paths(responses: DataFrame, extended: bool = False) -> DataFrame:
    """Return a ``verdict`` per response and spec entry: "ok", or why no value was extracted."""
    masked = responses.withColumn("body", F.expr(f"if({SUCCEEDED}, body, NULL)"))
    verdict = """
        CASE WHEN kind = 'no_colon' THEN 'no_colon'
             WHEN json_type = 'unsupported' THEN 'unsupported_path'
             WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
             WHEN json_type = 'broken' THEN 'broken_body'
             WHEN json_type = 'missing' OR (kind <> 'definite' AND value = '[]') THEN 'no_match'
             WHEN json_type = 'null' THEN 'null_value'
             ELSE 'ok' END"""
    return (
        extract_flat_metrics(
            masked, ("position", "name", "path", "kind", "json_type", "value"), extended
        )
        .withColumn("verdict", F.expr(verdict))
        .withColumn("value", F.expr("if(verdict = 'ok', value, NULL)"))
    )


def extract_typed_scalars(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Look up backslash-separated member ``paths`` in each body, returning one row per path.

    ``kind`` is the scalar's type, or what was found instead: array, object, missing or broken.
    """
    lookups = [
        F.struct(
            F.lit(path).alias("path"), member_steps(path.split("\\")).alias("steps")
        )
        for path in paths
    ]
    root, match = F.col("top"), F.col("match")
    return (
        df.withColumn("top", document("body"))
        .select("*", F.inline(F.array(*lookups)))
        .withColumn(
            "match",
            F.when(root.isNotNull(), F.get(evaluate_path(root, F.col("steps")), 0)),
        )
        .withColumns({"json_type": type_of(match), "value": text_of(match)})
        .selectExpr(
            *(name for name in df.columns if name != "body"),
            "path",
            """CASE WHEN top IS NULL THEN 'broken'
                    WHEN json_type <> 'number' THEN json_type
                    WHEN value RLIKE '[.eE]' THEN 'double'
                    ELSE 'integer' END AS kind""",
            """CASE WHEN json_type = 'null' THEN 'null'
                    WHEN json_type NOT IN ('array', 'object') THEN value END AS value""",
        )
    )


def zip_lists(df: DataFrame, key_metric: str) -> DataFrame:
    """Zip the items of ``key_metric`` by position with the items of every other metric.

    ``df`` must have ``metrics`` with their ``items``. Returns ``metric``, ``position``, ``key``,
    ``value`` and ``aligned``, which is false when the two lists differ in length and values may
    be paired with the wrong key.
    """
    passthrough_cols = [name for name in df.columns if name != "metrics"]
    keys = F.get(F.filter("metrics", lambda metric: metric["name"] == key_metric), 0)[
        "items"
    ]
    return (
        df.select(*passthrough_cols, keys.alias("keys"), "metrics")
        .select(*passthrough_cols, "keys", F.inline("metrics").alias("metric", "items"))
        .where(F.col("metric") != key_metric)
        .withColumn("aligned", F.expr("size(keys) = size(items)"))
        .selectExpr("*", "posexplode(arrays_zip(keys, items)) AS (position, pair)")
        .selectExpr(
            *passthrough_cols,
            "metric",
            "position",
            "pair.keys AS key",
            "pair.items AS value",
            "aligned",
        )
    )
