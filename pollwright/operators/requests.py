"""Build HTTP requests from endpoint rows and report failed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import METHOD
from pollwright.functions.json_typed import parse_json

SUCCEEDED = "status = 200"
FAILED = "status IS DISTINCT FROM 200"
FAILURE_REASON = """
    CASE WHEN status = 200 THEN NULL
         WHEN url IS NULL THEN 'no url'
         WHEN status IS NULL THEN 'network error'
         ELSE coalesce(body, '') END"""


def with_method(df: DataFrame, method: str | None = None) -> DataFrame:
    """Set ``method`` to the given value, defaulting to GET or POST based on the row's own field."""
    return df.withColumn("method", F.lit(method) if method else F.expr(METHOD))


def with_request_parts(df: DataFrame) -> DataFrame:
    """Add ``form`` (URL-encoded ``params``) for POST requests and ``header_list`` for GET requests.

    ``malformed`` is true when the source field holds something other than a JSON object. The
    request is still sent, with that field ignored.
    """
    parsed_df = df.withColumn(
        "_text", F.expr("if(method = 'POST', params, headers)")
    ).withColumn("_members", parse_json("_text", "map<string, string>"))
    # The parsed map is sorted by key; json_object_keys preserves the original key order.
    ordered_members = """
        if(_members IS NULL, array(), filter(
            transform(json_object_keys(_text), key -> struct(key AS name, _members[key] AS value)),
            member -> member.value IS NOT NULL))"""
    encoded_pairs = "transform(_sent, member -> url_encode(member.name) || '=' || url_encode(member.value))"
    return parsed_df.withColumn("_sent", F.expr(ordered_members)).selectExpr(
        *df.columns,
        "if(method = 'POST', array(), sort_array(_sent)) AS header_list",
        f"if(method = 'POST', array_join({encoded_pairs}, '&'), NULL) AS form",
        "_members IS NULL AND coalesce(_text, '') NOT IN ('', '-') AS malformed",
    )


def find_failed_requests(responses_df: DataFrame) -> DataFrame:
    """Return the failed requests with their URL, status and failure reason."""
    return responses_df.where(FAILED).selectExpr(
        "doc_id", "id", "url", "status", f"{FAILURE_REASON} AS reason"
    )
