"""Reports on the endpoint store and its edits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pollwright.queries.common import AS_OF
from pollwright.registry import cross_checks, descendants, edits, hierarchy
from pollwright.registry.paging import DEFAULT_SORT_COLUMN, paginate
from pollwright.registry.validation import violations
from pollwright.sources.tables import load
from pollwright.sources.versioned import write_snapshot
from pollwright.workspace import new_folder_path


def endpoint_edit_merge(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into a new endpoint snapshot and quarantine invalid edits."""
    output = output or new_folder_path(spark, "registry")
    edit_log = load(spark, data_dir, "endpoint_edits")
    write_snapshot(edits.rejected_edits(edit_log), output, "rejected_edits", now)
    merged_df = edits.apply_edits(load(spark, data_dir, "endpoints"), edit_log)
    return write_snapshot(merged_df, output, "endpoints", now)


def edit_fallout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that pending edits to their ancestors would make unreachable."""
    endpoints = load(spark, data_dir, "endpoints")
    edit_log = load(spark, data_dir, "endpoint_edits")
    return edits.find_unreachable_after_edits(endpoints, edit_log)


def endpoint_validation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Validate all endpoint documents against the admin form's rules and write the violations."""
    report = violations(load(spark, data_dir, "endpoints"))
    return write_snapshot(
        report, output or new_folder_path(spark, "registry"), "violations", now
    )


def placeholder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each placeholder in a child's URL resolves to a value its parent provides."""
    return cross_checks.resolve_placeholder_sources(load(spark, data_dir, "endpoints"))


def mergeable_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find root endpoints that send duplicate requests and could be merged."""
    return cross_checks.find_mergeable_roots(load(spark, data_dir, "endpoints"))


def endpoint_pages(
    spark: SparkSession,
    data_dir: str,
    sort_column: str = "",
    direction: str = "asc",
    page_size: int = 10,
    page: int | None = None,
) -> DataFrame:
    """Paginate the sorted endpoint list, with totals and next/previous page flags."""
    endpoints = load(spark, data_dir, "endpoints")
    display_columns = {"doc_id", "id", DEFAULT_SORT_COLUMN, sort_column}
    display_df = endpoints.select(
        [name for name in endpoints.columns if name in display_columns]
    )
    return paginate(display_df, sort_column, direction, page_size, page)


def endpoint_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build endpoint versions from the edit log, with validity periods and changed fields."""
    return edits.build_version_history(load(spark, data_dir, "endpoint_edits"))


def polls_as_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join polls to endpoint edits to find polls of disabled or deleted endpoints."""
    tables = (
        load(spark, data_dir, name) for name in ("polls", "endpoint_edits", "endpoints")
    )
    return edits.get_endpoint_status_at_poll(*tables)


def ancestor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ancestor chain of each endpoint."""
    return hierarchy.build_ancestor_chains(load(spark, data_dir, "endpoints"))


def endpoint_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each endpoint's root and depth, and flag endpoints that can never be polled."""
    return hierarchy.audit_tree(load(spark, data_dir, "endpoints"))


def descendant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each endpoint's descendants to assess the impact of disabling or deleting it."""
    return descendants.count_descendants(load(spark, data_dir, "endpoints"))
