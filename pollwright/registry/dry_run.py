"""End-to-end endpoint dry runs that ignore schedules and leave the poll state unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently
from pollwright.functions.endpoint_fields import ENABLED
from pollwright.functions.specs import parse_spec_entries
from pollwright.operators.extraction import diagnose_paths, with_spec
from pollwright.operators.keyed import skew_join
from pollwright.operators.nesting import fetch_nested, with_plain_metrics
from pollwright.registry.hierarchy import (
    build_ancestor_chains,
    select_with_ancestors,
    exclude_duplicate_ids,
)
from pollwright.sources.transports import Transport

DRY_RUN_LEVELS = 5


def preview_spec(
    spark: SparkSession, transport: Transport, url: str, spec: str
) -> DataFrame:
    """Fetch a URL and return what each spec entry extracts, without saving the URL or spec."""
    draft = spark.sql(
        "SELECT 'GET' AS method, :url AS url, '-' AS headers, '-' AS params, :spec AS metrics",
        args={"url": url, "spec": spec},
    )
    response = with_spec(transport.answer(draft), parse_spec_entries(draft.columns))
    return diagnose_paths(response, extended=True).select(
        "name", "path", "verdict", "value"
    )


def dry_run(
    endpoints: DataFrame,
    transport: Transport,
    target_id: str | None = None,
    levels: int = DRY_RUN_LEVELS,
) -> DataFrame:
    """Fetch ``target_id`` (by default, every id) and its ancestors, and return their results.

    An endpoint's result depends only on its own ancestors, so each endpoint is fetched once
    and its rows are repeated for every target whose ancestor chain includes it.
    """
    if target_id == "":
        raise ValueError("the id to test must not be empty")
    if target_id is None:
        chains, fetch = run_concurrently(
            endpoints.sparkSession,
            lambda: build_ancestor_chains(endpoints),
            lambda: fetch_nested(
                exclude_duplicate_ids(endpoints).where(ENABLED), transport, levels
            ),
        )
        targets = chains.selectExpr("id AS target_id", "ancestor_id AS id")
        results = skew_join(
            targets, with_plain_metrics(fetch.results()), ["id"], "inner"
        )
    else:
        fetch = fetch_nested(
            select_with_ancestors(endpoints, target_id).where(ENABLED),
            transport,
            levels,
        )
        results = with_plain_metrics(fetch.results()).withColumn(
            "target_id", F.lit(target_id)
        )
    return results.select("target_id", "id", "url", "level", "request_done", "metrics")
