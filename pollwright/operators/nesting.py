"""Fetch dependent endpoints breadth-first: roots, then the children of successful requests.

Pending children are held in one table. Each level joins that table with the previous level's
records, makes one pass through the transport and stores only the requests made. Records that
supply the same placeholder values are deduplicated before the join and carry their count as a
weight, so duplicates never multiply the work. When there are many children, each level prunes them
to those its records may match, and prunes the responses to those they request.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import is_small, run_concurrently
from pollwright.functions.endpoint_fields import HOST, IS_CHILD, IS_ROOT
from pollwright.functions.metrics import read_metrics
from pollwright.functions.specs import SPEC_PREFIX
from pollwright.operators.extraction import (
    NAMES_AND_VALUES,
    with_parsed_routes,
    extract_wide_metrics,
    with_spec,
)
from pollwright.operators.keyed import bloom_semi_join, skew_join
from pollwright.operators.numbering import CHUNK_SIZE, replicate_rows
from pollwright.operators.placeholders import (
    COMBINATIONS_UPPER_BOUND,
    PLACEHOLDER_VALUES,
    fill_placeholders,
)
from pollwright.operators.requests import FAILED, FAILURE_REASON, SUCCEEDED, with_method
from pollwright.operators.salting import look_up
from pollwright.sources.transports import Transport
from pollwright.workspace import IterationTables, materialize

DEFAULT_LEVELS = 3

_METRIC_FIELDS = ("name", "json_type", "value", "items")
_BINDINGS_AS_METRICS = """
    transform(bindings, bound -> struct(
        bound.name AS name, 'string' AS json_type, bound.value AS value,
        CAST(NULL AS ARRAY<STRING>) AS items))"""


@dataclass(frozen=True)
class NestedFetchResult:
    """The result of a nested fetch.

    ``requests`` has one row per endpoint row, parent and combination of values, representing
    ``copies`` identical requests. ``waiting`` holds the children not matched to any parent record.
    Both include the endpoint columns listed in ``labels``.
    """

    requests: DataFrame
    waiting: DataFrame
    labels: Sequence[str]

    def records(self) -> DataFrame:
        """Return one row per successful request, with its URL, level and typed metrics."""
        replicated = replicate_rows(self.requests.where(SUCCEEDED), "copies", "_copy")
        return replicated.select(*self.labels, "url", "level", "metrics")

    def results(self) -> DataFrame:
        """Return the records and the unmatched children, distinguished by ``request_done``."""
        completed = self.records().withColumn("request_done", F.lit(True))
        unmatched = self.waiting.selectExpr(
            *self.labels, "url", "false AS request_done"
        )
        return completed.unionByName(unmatched, allowMissingColumns=True)

    def failures(self) -> DataFrame:
        """Return one row per endpoint row and failed URL, with the request count and reason."""
        return (
            self.requests.where(f"copies > 0 AND {FAILED}")
            .groupBy("doc_id", "id", "url", "status", "reason")
            .agg(F.expr("sum(copies) AS requests"))
            .select("doc_id", "id", "url", "requests", "status", "reason")
        )

    def fan_out(self) -> DataFrame:
        """Count the parents, requests and records of each processed endpoint row."""
        return self.requests.groupBy("doc_id", "id", "level").agg(
            F.expr("sum(parents) AS parents"),
            F.expr("sum(copies) AS requests"),
            F.expr(f"sum(if({SUCCEEDED}, copies, 0)) AS records"),
        )

    def host_load(self) -> DataFrame:
        """Count the total requests, failed requests and distinct calls per host."""
        return (
            self.requests.where("copies > 0 AND url IS NOT NULL")
            .groupBy(F.expr(f"{HOST} AS host"))
            .agg(
                F.expr("sum(copies) AS requests"),
                F.expr(f"sum(if({FAILED}, copies, 0)) AS failed"),
                F.expr("count(DISTINCT method, url) AS distinct_calls"),
            )
        )


def with_plain_metrics(results: DataFrame) -> DataFrame:
    """Reduce typed ``metrics`` to their names and values."""
    return results.withColumn("metrics", F.expr(NAMES_AND_VALUES))


def fetch_nested(
    endpoints: DataFrame,
    transport: Transport,
    levels: int | None = DEFAULT_LEVELS,
    keep: Sequence[str] = (),
    extended: bool = False,
    own_fields: str | None = None,
) -> NestedFetchResult:
    """Fetch the roots in ``endpoints``, then up to ``levels`` levels of children.

    If ``levels`` is None, continue until a level returns no records. ``keep`` lists extra endpoint
    columns to pass through to the results. ``own_fields`` is a SQL expression over those columns
    and the request URL that supplies default typed metrics, which the request's metrics override
    by name.
    """
    label_cols = ["doc_id", "id", *keep]
    required_cols = sorted({*label_cols, "metaref", *transport.columns, "spec_text"})
    spec_cols = [
        f"`{name}`" for name in endpoints.columns if name.startswith(SPEC_PREFIX)
    ]
    prepared = (
        with_method(endpoints)
        .withColumn("spec_text", F.struct(*spec_cols))
        .select(*required_cols)
    )
    specs = _parse_distinct_specs(prepared, extended)
    level_tables = IterationTables(endpoints.sparkSession, "level")

    def fetch_level(
        pending: DataFrame, level_transport: Transport
    ) -> tuple[DataFrame, dict]:
        return level_tables.add(
            _fetch_and_extract(pending, level_transport, specs, extended, own_fields),
            records=f"count_if({SUCCEEDED})",
            prolific=f"bool_or({COMBINATIONS_UPPER_BOUND} > {CHUNK_SIZE})",
        )

    roots = prepared.where(IS_ROOT).selectExpr(
        "*",
        "CAST(array() AS ARRAY<STRUCT<name: STRING, value: STRING>>) AS bindings",
        "0L AS parents",
        "1L AS copies",
    )
    (level_results, level_stats), (children, child_transport) = run_concurrently(
        endpoints.sparkSession,
        lambda: fetch_level(roots, transport.narrowed(roots)),
        lambda: _materialize_and_prefetch(prepared.where(IS_CHILD), transport),
    )

    def get_fetched_parent_ids(start_level: int, end_level: int) -> DataFrame:
        prior_results = level_tables.read_all().where(
            f"level >= {start_level} AND level < {end_level}"
        )
        return prior_results.where(SUCCEEDED).selectExpr("id AS metaref")

    candidates, last_pruned_level = children, 0
    for level in count():
        if level == levels or not level_stats["records"]:
            return NestedFetchResult(
                level_tables.read_all(),
                _find_unmatched_children(children, get_fetched_parent_ids(0, level)),
                label_cols,
            )
        records = level_results.where(SUCCEEDED)
        parent_ids = records.selectExpr("id AS metaref")
        # Deep chains are rare, so prune processed and unreachable children when the depth doubles.
        if level >= max(DEFAULT_LEVELS + 1, 2 * last_pruned_level):
            waiting = _find_unmatched_children(
                candidates, get_fetched_parent_ids(last_pruned_level, level)
            )
            reachable = bloom_semi_join(waiting, parent_ids.union(waiting.select("id")))
            candidates, child_transport = _materialize_and_prefetch(
                reachable, child_transport
            )
            last_pruned_level = level
        waiting = candidates
        fetched_ids = get_fetched_parent_ids(last_pruned_level, level)
        is_large = not is_small(candidates)
        if is_large:
            waiting = bloom_semi_join(waiting, parent_ids)
            fetched_ids = bloom_semi_join(fetched_ids, parent_ids)
        if level > last_pruned_level:
            waiting = _find_unmatched_children(waiting, fetched_ids)
        pending = _child_requests(waiting, records, spread=level_stats["prolific"])
        if is_large:
            pending = materialize(pending)
        level_results, level_stats = fetch_level(
            pending, child_transport.narrowed(pending) if is_large else child_transport
        )


def _materialize_and_prefetch(
    children: DataFrame, transport: Transport
) -> tuple[DataFrame, Transport]:
    """Materialize the children and, if there are few, prefetch every response they may need."""
    materialized = materialize(children)
    if is_small(materialized):
        transport = transport.narrowed(materialized, unfilled=True).reusable()
    return materialized, transport


def _find_unmatched_children(children: DataFrame, served: DataFrame) -> DataFrame:
    return skew_join(children, served.distinct(), ["metaref"], "left_anti")


def merge_by_name(defaults: str, overrides: str) -> str:
    """Merge two SQL arrays of structs by ``name``, with ``overrides`` taking precedence."""
    return f"concat({overrides}, filter({defaults}, each -> NOT array_contains({overrides}.name, each.name)))"


def _parse_distinct_specs(endpoints: DataFrame, extended: bool) -> DataFrame:
    """Parse each distinct ``spec_text`` once. Requests carry only the much smaller raw text."""
    spec_texts = (
        endpoints.select("spec_text").distinct().select("spec_text", "spec_text.*")
    )
    return materialize(
        with_parsed_routes(with_spec(spec_texts), extended).select("spec_text", "spec")
    )


def _fetch_and_extract(
    pending: DataFrame,
    transport: Transport,
    specs: DataFrame,
    extended: bool,
    own_fields: str | None,
) -> DataFrame:
    metrics = read_metrics(
        "body", f"if({SUCCEEDED}, spec, NULL)", _METRIC_FIELDS, extended
    )
    responses = skew_join(transport.answer(pending), specs, ["spec_text"], "left")
    default_metrics = (
        merge_by_name(own_fields, _BINDINGS_AS_METRICS)
        if own_fields
        else _BINDINGS_AS_METRICS
    )
    return responses.withColumn("metrics", metrics).selectExpr(
        "* EXCEPT (body, metrics, bindings, spec, spec_text)",
        f"{FAILURE_REASON} AS reason",
        f"sort_array({merge_by_name(default_metrics, 'metrics')}) AS metrics",
    )


def _child_requests(waiting: DataFrame, records: DataFrame, spread: bool) -> DataFrame:
    parents = records.groupBy(
        F.expr("id AS metaref"), F.expr(f"{PLACEHOLDER_VALUES} AS offers")
    ).agg(F.expr("sum(copies) AS weight"))
    return fill_placeholders(
        skew_join(waiting, parents, ["metaref"], "inner"), spread
    ).selectExpr(
        "* EXCEPT (weight, combination, combinations)",
        "if(combination = 1, weight, 0) AS parents",
        "if(combinations = 0, 0, weight) AS copies",
    )


def plan_child_requests(endpoints: DataFrame, transport: Transport) -> DataFrame:
    """Fetch only the roots and return the requests that their children would make."""
    roots = with_method(endpoints.where(IS_ROOT))
    children = endpoints.where(f"{IS_CHILD} AND url IS NOT NULL").selectExpr(
        "doc_id AS child_doc_id", "metaref AS id", "url"
    )
    roots_with_children = skew_join(
        roots, children.select("id").distinct(), ["id"], "left_semi"
    )
    responses = with_spec(transport.answer(roots_with_children).where(SUCCEEDED))
    records = extract_wide_metrics(responses, ("value", "items"))
    parents = records.selectExpr(
        "doc_id AS parent_doc_id", "id", f"{PLACEHOLDER_VALUES} AS offers"
    )
    return (
        fill_placeholders(look_up(children, parents, "id", "child_doc_id"))
        .where("combination <= combinations")
        .select("parent_doc_id", "child_doc_id", "url", "bindings")
    )
