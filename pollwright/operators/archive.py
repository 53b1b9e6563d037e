"""Build response archive rows and reprocess archived responses with the current specs.

A poll may have been delivered several times. Each body is shuffled once, for both deduplication
and the spec join, so the extracted values need no further shuffle or sort.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import estimate_parse_tasks, repartition_small_input
from pollwright.functions.clock import to_millis
from pollwright.functions.evaluation import once
from pollwright.functions.metrics import read_metrics
from pollwright.functions.specs import SPEC_PREFIX, STANDARD_KINDS
from pollwright.operators.extraction import (
    extract_flat_metrics,
    with_parsed_routes,
    extract_wide_metrics,
    with_spec,
)
from pollwright.operators.keyed import (
    latest,
    get_latest_partitioned,
    bloom_semi_join,
    skew_join,
)
from pollwright.operators.numbering import number_rows
from pollwright.operators.requests import SUCCEEDED
from pollwright.schemas import POLL_ORDER
from pollwright.workspace import materialize, materialize_with_metrics

HAS_SPEC_ENTRIES = "size(spec) > 0"

_POLL_IDS_PER_MILLISECOND = 10**6
_BUCKETS_PER_TASK = 8
# Size of a shuffled response row, excluding its body.
_ROW_BYTES = 100
# Tasks sort responses uncompressed, and repetitive responses can compress 1000x on disk.
_MAX_TASK_BYTES = 32 * 2**20


def to_archive_rows(responses: DataFrame, now: datetime) -> DataFrame:
    """Convert a tick's requests, including failed ones, to archive rows.

    Poll IDs are sequential, offset by the tick's epoch milliseconds times one million. A replay
    produces the same IDs, and they are unique across a job's ticks below a billion polls per second.
    """
    elapsed_sql = (
        "elapsed_ms" if "elapsed_ms" in responses.columns else "int(NULL) AS elapsed_ms"
    )
    requests = responses.where("url IS NOT NULL").selectExpr(
        "doc_id", "id", "appname", "url", "status", elapsed_sql, "body"
    )
    numbered, _ = number_rows(requests, [F.col("doc_id")], "place")
    return numbered.selectExpr(
        f"{to_millis(now) * _POLL_IDS_PER_MILLISECOND}L + place AS poll_id",
        "id AS endpoint_id",
        "appname",
        "url",
        f"timestamp_millis({to_millis(now)}) AS polled_at",
        f"timestamp_millis({to_millis(now)}L + coalesce(elapsed_ms, 0)) AS logged_at",
        "status",
        "elapsed_ms",
        "body",
    )


def get_current_specs(
    endpoints: DataFrame,
    polls: DataFrame,
    spec_entries: Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the spec and ``extra_columns`` from the latest row of each polled endpoint.

    Most endpoints are not archived. A Bloom filter drops nearly all of those before the shuffle,
    and its false positives match no poll later. The task count scales with the store's size.
    """
    spec_columns = [name for name in endpoints.columns if name.startswith(SPEC_PREFIX)]
    endpoint_versions = endpoints.select("id", "doc_id", *spec_columns, *extra_columns)
    polled = bloom_semi_join(endpoint_versions, polls.selectExpr("endpoint_id AS id"))
    current = get_latest_partitioned(
        polled, ["id"], ["doc_id"], estimate_parse_tasks(endpoints)
    )
    return with_spec(current, spec_entries).selectExpr(
        "id AS endpoint_id", "spec", *extra_columns
    )


def join_responses_to_specs(
    polls: DataFrame, specs: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate successful polls and join them to ``specs`` by endpoint.

    Eagerly scans the responses once to derive the partition count from their size. Skewed
    endpoints are salted by ``poll_id``, which keeps partitions small while co-locating duplicates
    of a poll.
    """
    successful_polls = _select_successful_polls(polls, *columns)
    join_keys = ["endpoint_id", "_slice"]
    endpoint_sizes, total_bytes = _sum_bytes_by_endpoint(successful_polls)
    num_partitions = max(
        estimate_parse_tasks(polls), total_bytes // _MAX_TASK_BYTES + 1
    )
    skewed_endpoints = F.broadcast(
        _find_skewed_endpoints(
            endpoint_sizes, total_bytes // (num_partitions * _BUCKETS_PER_TASK) + 1
        )
    )

    def repartition_with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.join(skewed_endpoints, "endpoint_id", "left").fillna(
            {"_slices": 1}
        )
        salted = with_bucket_counts.selectExpr(
            "* EXCEPT (_slices)", f"{salt_sql} AS _slice"
        )
        return salted.repartition(num_partitions, *join_keys)

    responses = repartition_with_salt(
        successful_polls, "pmod(xxhash64(poll_id), _slices)"
    ).dropDuplicates([*join_keys, "poll_id"])
    replicated_specs = repartition_with_salt(
        specs, "explode(sequence(0L, _slices - 1))"
    )
    joined = responses.join(replicated_specs.hint("merge"), join_keys)
    return joined.select(*successful_polls.columns, *specs.drop("endpoint_id").columns)


def extract_poll_metrics(
    polls: DataFrame,
    specs: DataFrame,
    fields: Sequence[str] = ("value",),
    extended: bool = False,
) -> DataFrame:
    """Apply ``extract_wide_metrics`` to each distinct successful poll using its endpoint's spec."""
    extracted = extract_wide_metrics(
        join_responses_to_specs(polls, with_parsed_routes(specs, extended)),
        fields,
        extended,
    )
    return extracted.select("poll_id", "metrics")


def _select_successful_polls(polls: DataFrame, *columns: str) -> DataFrame:
    return polls.where(SUCCEEDED).select("poll_id", "endpoint_id", "body", *columns)


def _sum_bytes_by_endpoint(responses: DataFrame) -> tuple[DataFrame, int]:
    """Return the uncompressed response size in bytes, per endpoint and in total."""
    size_bytes = F.expr(
        f"sum(coalesce(octet_length(body), 0) + {_ROW_BYTES}L) AS weight"
    )
    endpoint_sizes, metrics = materialize_with_metrics(
        responses.groupBy("endpoint_id").agg(size_bytes),
        total="coalesce(sum(weight), 0)",
    )
    return endpoint_sizes, metrics["total"]


def _find_skewed_endpoints(endpoint_sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return endpoints needing multiple salt buckets; there are fewer than the total bucket count."""
    bucket_counts = endpoint_sizes.select(
        "endpoint_id", F.ceil(F.col("weight") / bucket_bytes).alias("_slices")
    )
    return bucket_counts.where("_slices > 1")


def compute_path_hit_rates(polls: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute how often each spec entry's path matches its endpoint's archived responses.

    Malformed bodies are excluded, so a low ``hit_rate`` points to the path, not the connection.
    """
    outcomes_sql = """transform(
        filter(metrics, m -> m.json_type NOT IN ('broken', 'unsupported')),
        m -> struct(m.position, m.name, m.path,
                    m.value IS NOT NULL AND (m.kind = 'definite' OR m.value <> '[]') AS is_hit))"""
    responses = join_responses_to_specs(polls, specs, "polled_at")
    return (
        extract_wide_metrics(
            responses, ("position", "path", "kind", "json_type", "value")
        )
        .selectExpr("endpoint_id", "polled_at", f"inline({outcomes_sql})")
        .groupBy("endpoint_id", "position", "name", "path")
        .agg(
            F.expr("count(*) AS answers"),
            F.expr("count_if(is_hit) / count(*) AS hit_rate"),
            F.expr("max(polled_at) FILTER (WHERE is_hit) AS last_hit"),
        )
    )


def get_latest_metric_values(polls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` and its source poll per endpoint and metric name.

    An endpoint's latest response resolves nearly all of its metrics. Older responses are parsed
    only for the unresolved ones.
    """
    latest_polls = latest(
        _select_successful_polls(
            repartition_small_input(polls, "poll_id"), "polled_at"
        ),
        ["endpoint_id"],
        POLL_ORDER,
    )
    is_unresolved = (
        f"(piece, i) -> metrics[i].value IS NULL AND piece.kind IN {STANDARD_KINDS}"
    )
    first_pass = materialize(
        skew_join(
            latest_polls, get_current_specs(endpoints, polls), ["endpoint_id"], "inner"
        )
        .withColumn("metrics", once(read_metrics("body", "spec", ("name", "value"))))
        .selectExpr(
            "endpoint_id",
            *POLL_ORDER,
            "metrics",
            f"filter(spec, {is_unresolved}) AS spec",
        )
    )
    latest_metrics = first_pass.selectExpr(
        "endpoint_id", *POLL_ORDER, "inline(metrics)"
    )
    unresolved_specs = first_pass.where(HAS_SPEC_ENTRIES).select("endpoint_id", "spec")
    historical_metrics = extract_flat_metrics(
        join_responses_to_specs(polls, unresolved_specs, "polled_at"), ("name", "value")
    )
    fallback_metrics = latest(
        historical_metrics.where("value IS NOT NULL"),
        ["endpoint_id", "name"],
        POLL_ORDER,
    )
    return latest_metrics.where("value IS NOT NULL").unionByName(fallback_metrics)
