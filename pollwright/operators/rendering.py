"""Serialize rows as JSON messages and log collector lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import to_utc

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}
# Log collector line format: IP, log type, URL, application, timestamp and body.
_LOG_LINE = "[%s]\t[%s]\t[%s]\t[%s]\t%s [INFO] %s"


def to_json_message(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a compact JSON object with UTC timestamps, omitting null fields."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def log_lines(responses: DataFrame, now: datetime) -> DataFrame:
    """Format each response as a log ``line`` at ``now``, dropping rows missing a required field."""
    label_cols = ["ip", "logtype", "url", "appname"]
    timestamp = F.lit(f"{to_utc(now):%Y-%m-%d %H:%M:%S}")
    line = F.format_string(
        _LOG_LINE, *label_cols, timestamp, F.coalesce("body", F.lit(""))
    )
    return responses.dropna(subset=["method", *label_cols]).select(
        "doc_id", line.alias("line")
    )
