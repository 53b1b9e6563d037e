"""Parse archived search cluster responses into typed rows.

A poll's kind comes from its URL suffix, ``/stats/<kind>``. Its body is an array of flat objects.
In nodes, disks and pools polls, the first object for each IP is that node's *reading*.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.evaluation import once
from pollwright.functions.json_text import number
from pollwright.functions.json_typed import parse_json, string_struct_ddl
from pollwright.operators.requests import SUCCEEDED
from pollwright.schemas import POLL_ORDER

NODE_KEYS = ("endpoint_id", "ip")
NODE_KINDS = ("nodes", "disks", "pools")


def successful_poll_condition(*kinds: str) -> str:
    """Return the SQL condition for successful polls of the given kinds."""
    url_condition = " OR ".join(f"endswith(url, '/stats/{kind}')" for kind in kinds)
    return f"{SUCCEEDED} AND ({url_condition})"


def filter_polls(polls: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Select ID, time, body and ``columns`` of polls matching ``condition``, keeping duplicates."""
    return (
        repartition_small_input(polls, "poll_id")
        .where(condition)
        .select(*POLL_ORDER, *columns, "body")
    )


def parse_body_objects(
    polls: DataFrame, fields: Iterable[str] | None, has_copies: bool = True
) -> DataFrame:
    """Replace the body with ``objects``, an array of structs holding ``fields`` as strings.

    If ``fields`` is None, the elements are string maps of all fields. The array is null if the body
    is not a JSON array. With ``has_copies``, polls are deduplicated after parsing to avoid
    shuffling raw bodies.
    """
    element_type = (
        "map<string, string>" if fields is None else string_struct_ddl(fields)
    )
    objects = once(parse_json("body", f"array<{element_type}>"))
    parsed = polls.withColumn("objects", objects).drop("body")
    return parsed.dropDuplicates(["poll_id"]) if has_copies else parsed


def readings(
    polls: DataFrame, fields: Iterable[str] | None, has_copies: bool = True
) -> DataFrame:
    """Explode the body into one row per ``reading``, as parsed by ``parse_body_objects``."""
    # Looking up an IP's first object is only needed in the rare case of duplicate IPs in a body.
    return (
        parse_body_objects(
            polls, None if fields is None else ["ip", *fields], has_copies
        )
        .withColumn(
            "_ips", F.expr("objects.ip" if fields else "transform(objects, o -> o.ip)")
        )
        .selectExpr("*", "size(array_distinct(_ips)) = size(_ips) AS _unique")
        .selectExpr("*", "posexplode(objects) AS (_at, reading)")
        .where(
            "reading.ip IS NOT NULL AND (_unique OR array_position(_ips, reading.ip) = _at + 1)"
        )
        .drop("objects", "_ips", "_unique", "_at")
    )


def extract_node_readings(
    polls: DataFrame,
    columns: Mapping[str, str],
    convert: Callable[[Column], Column] = number,
) -> DataFrame:
    """Return one row per reading with its ``ip``; ``columns`` maps output names to JSON fields."""
    values = [
        convert(F.col(f"reading.`{field}`")).alias(name)
        for name, field in columns.items()
    ]
    return (
        readings(polls, columns.values())
        .select("*", "reading.ip", *values)
        .drop("reading")
    )


def extract_node_series(
    polls: DataFrame,
    kind: str,
    columns: Mapping[str, str],
    convert: Callable[[Column], Column] = number,
) -> DataFrame:
    """Return deduplicated node readings with ``endpoint_id`` from successful ``kind`` polls."""
    return extract_node_readings(
        filter_polls(polls, successful_poll_condition(kind), "endpoint_id"),
        columns,
        convert,
    )


def extract_health_polls(polls: DataFrame, *columns: str) -> DataFrame:
    """Return ID, time, ``columns`` and ``health`` for each poll reporting green, yellow or red."""
    return (
        parse_body_objects(
            filter_polls(polls, successful_poll_condition("health"), *columns),
            ["status"],
        )
        .selectExpr(*POLL_ORDER, *columns, "lower(get(objects, 0).status) AS health")
        .where("health IN ('green', 'yellow', 'red')")
    )
