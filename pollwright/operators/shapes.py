"""Schema inference and drift detection for JSON documents with varying fields and types.

Documents are first grouped and counted by skeleton (their structure). Skeletons have low
cardinality, and only the distinct ones are exploded into paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.evaluation import once
from pollwright.functions.json_outline import explode_paths, skeleton
from pollwright.operators.keyed import skew_join
from pollwright.operators.requests import SUCCEEDED
from pollwright.workspace import materialize

# A table schema cannot be arbitrarily large. Anything beyond these limits is read as a JSON string.
MAX_TYPED_PATHS = 2_000
MAX_TYPED_DEPTH = 16


def infer_paths(
    df: DataFrame, json_col: str, unique_by: Sequence[str] = ()
) -> DataFrame:
    """List each ``path`` in the JSON objects of ``json_col`` with the common type of its values.

    Mixed integers and floats widen to double, any other mix becomes string, and paths nested under
    a string are omitted. ``filled_lines`` counts the documents with a non-null value at the path,
    deduplicated on ``unique_by``. ``depth`` is the number of path segments and ``step`` the last.
    """
    data_type_expr = """
        CASE type WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double'
                  WHEN 'object' THEN 'struct' ELSE type END"""
    common_type_expr = """
        CASE WHEN size(types) = 1 THEN types[0]
             WHEN sort_array(types) = array('bigint', 'double') THEN 'double'
             ELSE 'string' END"""
    skeletons_df = df.select(
        *unique_by, once(skeleton(F.col(json_col))).alias("skeleton")
    )
    skeleton_counts_df = (
        (skeletons_df.dropDuplicates(list(unique_by)) if unique_by else skeletons_df)
        .where("startswith(skeleton, '{')")
        .groupBy("skeleton")
        .agg(F.expr("count(*) AS lines"), F.expr("unhex(sha2(skeleton, 256)) AS shape"))
    )
    exploded_df = materialize(
        explode_paths(skeleton_counts_df)
        .where("depth > 0")
        .withColumn("path_id", F.expr("unhex(sha2(path, 256))"))
    )
    paths_df = materialize(
        exploded_df.selectExpr(
            "*", "posexplode_outer(array_remove(types, 'null')) AS (nth, type)"
        )
        .groupBy("path_id", "path")
        .agg(
            F.expr("max(struct(depth, step)) AS end"),
            F.expr(f"collect_set({data_type_expr}) AS types"),
            F.expr("sum(if(nth = 0, lines, 0)) AS filled_lines"),
        )
        .selectExpr(
            "path_id",
            "substr(path, 2) AS path",
            "end.*",
            f"{common_type_expr} AS data_type",
            "filled_lines",
        )
    )
    string_paths_df = paths_df.where("data_type = 'string'").selectExpr(
        "path_id", "true AS is_string"
    )
    preceding_window = (
        Window.partitionBy("shape")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    string_descendants_df = (
        skew_join(exploded_df, string_paths_df, ["path_id"], "left")
        .withColumn(
            "covered",
            F.max(F.expr("if(is_string, last_below, NULL)")).over(preceding_window),
        )
        .where("place <= covered")
    )
    return paths_df.join(
        string_descendants_df.select("path_id").distinct(), "path_id", "left_anti"
    ).drop("path_id")


def infer_schema(df: DataFrame, json_col: str, field_names: Sequence[str] = ()) -> str:
    """Infer the DDL struct type of the JSON in ``json_col``, optionally limited to ``field_names``.

    Requested fields that no document has default to string, so SQL can always reference them.
    Documents of any width or depth are accepted: the shallowest and then the most populated paths
    are typed first, and a container whose children cannot all be typed becomes a JSON string.
    """
    paths_df = infer_paths(df, json_col)
    if field_names:
        has_field_prefix = F.exists(
            F.lit(list(field_names)), lambda name: F.col("path").startswith(name)
        )
        paths_df = paths_df.where(
            F.when(F.col("depth") > 1, has_field_prefix).otherwise(
                F.col("path").isin(*field_names)
            )
        )
    sorted_df = paths_df.withColumn(
        "parent", F.expr("left(path, length(path) - length(step))")
    ).orderBy("depth", "parent", F.desc("filled_lines"), "path")
    path_rows = sorted_df.where(F.col("depth") <= MAX_TYPED_DEPTH).take(
        MAX_TYPED_PATHS + 1
    )
    children_by_parent = {
        (1, ""): {f".{name}": (name, "string") for name in field_names}
    }
    for row in path_rows[:MAX_TYPED_PATHS]:
        children_by_parent.setdefault((row.depth, row.parent), {})[row.step] = (
            row.path,
            row.data_type,
        )
    cutoff = [(row.depth, row.parent) for row in path_rows[MAX_TYPED_PATHS:]] or [
        (MAX_TYPED_DEPTH + 1, "")
    ]

    def build_ddl(depth: int, path: str, data_type: str) -> str:
        if data_type not in ("array", "struct"):
            return data_type
        if depth > 1 and (depth, path) >= cutoff[0]:
            return "string"
        children = sorted(children_by_parent.get((depth, path), {}).items())
        child_types = {
            segment: build_ddl(depth + 1, *child) for segment, child in children
        }
        if data_type == "array":
            return f"array<{child_types.get('[]', 'string')}>"
        fields = (
            f"`{segment[1:].replace('`', '``')}`: {child_type}"
            for segment, child_type in child_types.items()
        )
        return f"struct<{', '.join(fields)}>"

    return build_ddl(1, "", "struct")


def detect_schema_drift(polls_df: DataFrame) -> DataFrame:
    """Find the scalar paths and types that appear in only some of an endpoint's responses."""
    json_types_expr = (
        "array_distinct(transform(types, type -> if(type = 'integer', 'number', type)))"
    )
    skeletons_df = materialize(
        repartition_small_input(polls_df, "poll_id")
        .where(SUCCEEDED)
        .select(
            "poll_id",
            "endpoint_id",
            "polled_at",
            once(skeleton(F.col("body"))).alias("skeleton"),
        )
        .where("skeleton IS NOT NULL")
        .dropDuplicates(["poll_id"])
        .groupBy("endpoint_id", "skeleton")
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("min(polled_at) AS first_seen"),
            F.expr("max(polled_at) AS last_seen"),
        )
    )
    totals_df = skeletons_df.groupBy("endpoint_id").agg(
        F.expr("sum(polls) AS polls_total")
    )
    occurrences_df = (
        explode_paths(skeletons_df, scalars_only=True)
        .selectExpr("*", f"explode({json_types_expr}) AS json_type")
        .groupBy("endpoint_id", F.expr("'$' || path AS path"), "json_type")
        .agg(
            F.expr("sum(polls) AS polls_with"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    metric_cols = ("polls_with", "polls_total", "first_seen", "last_seen")
    return (
        skew_join(occurrences_df, totals_df, ["endpoint_id"], "inner")
        .where("polls_with < polls_total")
        .select("endpoint_id", "path", "json_type", *metric_cols)
    )
