"""Cross-document validation of the endpoint store, without sending any requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED, IS_CHILD, IS_ROOT
from pollwright.functions.specs import entries, deduplicate_by_name, parse_spec_entries
from pollwright.operators.cursors import CURSOR_TYPE
from pollwright.operators.keyed import get_current_endpoints, skew_join
from pollwright.operators.placeholders import PLACEHOLDER_NAMES
from pollwright.operators.requests import with_method, with_request_parts
from pollwright.operators.salting import with_group_aggregates
from pollwright.registry.hierarchy import join_pointer_target
from pollwright.workspace import materialize, materialize_with_metrics


def resolve_placeholder_sources(endpoints: DataFrame) -> DataFrame:
    """Resolve the source of each placeholder in each current child endpoint.

    ``source`` is "metric" for a metric of the parent, or "inherited" if the value propagates
    through URL placeholders from a higher ancestor's metric. Other values are errors in the
    parent or at the end of the inheritance chain: with "unsupported_path" or "no_parent" the
    child is never requested, and with "not_offered" the placeholder is sent unsubstituted.
    """
    metrics = deduplicate_by_name(entries(parse_spec_entries(endpoints.columns)))
    current = materialize(
        get_current_endpoints(endpoints).select(
            "id",
            "metaref",
            F.expr(f"if({IS_CHILD}, {PLACEHOLDER_NAMES}, array()) AS placeholders"),
            metrics.alias("entries"),
        )
    )
    placeholders = current.selectExpr(
        "id", "metaref", "explode(placeholders) AS placeholder"
    )
    parents = current.selectExpr(
        "id AS metaref", "placeholders AS inherited", "entries"
    )
    kind_expr = "get(filter(entries, entry -> entry.name = placeholder), 0).kind"
    lineage = skew_join(placeholders, parents, ["metaref"], "left").selectExpr(
        "struct(id AS endpoint, placeholder) AS id",
        "metaref",
        f"""CASE WHEN entries IS NULL THEN 'no_parent'
                 WHEN {kind_expr} = 'unsupported' THEN 'unsupported_path'
                 WHEN {kind_expr} IS NOT NULL THEN 'metric'
                 WHEN array_contains(inherited, placeholder) THEN NULL
                 ELSE 'not_offered' END AS source""",
        "if(source IS NULL, struct(metaref AS endpoint, placeholder), NULL) AS pointer",
    )
    # Pointer doubling: once an iteration resolves no more placeholders, only cycles remain.
    lineage, stats = materialize_with_metrics(lineage, open="count(pointer)")
    prev_unresolved = None
    while stats["open"] not in (0, prev_unresolved):
        prev_unresolved = stats["open"]
        next_lineage = join_pointer_target(lineage, lineage).selectExpr(
            "id",
            "metaref",
            "coalesce(source, if(ahead.source = 'metric', 'inherited', ahead.source)) AS source",
            "ahead.pointer",
        )
        lineage, stats = materialize_with_metrics(next_lineage, open="count(pointer)")
    return lineage.selectExpr(
        "id.endpoint AS id",
        "metaref",
        "id.placeholder",
        "nvl(source, 'not_offered') AS source",
    )


def find_mergeable_roots(endpoints: DataFrame) -> DataFrame:
    """Return enabled roots whose request duplicates that of an earlier root, ``same_as``.

    ``same_spec`` is true if they also extract the same metrics. Roots with a cursor are excluded
    because each tracks its own position in the source.
    """
    roots = endpoints.where(
        f"{ENABLED} AND {IS_ROOT} AND url <> '' AND {CURSOR_TYPE} IS NULL"
    )
    metrics = deduplicate_by_name(entries(parse_spec_entries(endpoints.columns)))
    requests = materialize(
        with_request_parts(with_method(roots)).select(
            "doc_id",
            "id",
            F.expr(
                "sha2(to_json(struct(method, url, header_list, form)), 256) AS request"
            ),
            F.transform(metrics, lambda entry: entry.dropFields("position")).alias(
                "spec"
            ),
        )
    )
    aggregates = F.expr("min(struct(doc_id, id, spec)) AS earliest"), F.expr(
        "count(*) AS roots"
    )
    return (
        with_group_aggregates(
            requests, "request", "doc_id", *aggregates, having="roots > 1"
        )
        .where("doc_id <> earliest.doc_id")
        .selectExpr(
            "doc_id",
            "id",
            "earliest.id AS same_as",
            "spec = earliest.spec AS same_spec",
        )
    )
