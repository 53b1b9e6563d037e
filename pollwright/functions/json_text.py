"""Validate JSON text and parse numbers and dates from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]{1,15}\z"
NUMBER = r"^-?[0-9]{1,15}(\.[0-9]+)?\z"

STRING_TOKEN = r'"[^"\\]*(?:\\.[^"\\]*+)*+"'
# Maximum nesting depth handled by regexes alone; deeper documents use a slower fallback.
SHALLOW_LEVELS = 4

_PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_END_SENTINEL = "end of the polled text"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    **dict.fromkeys(["maxNestingDepth", "maxStringLen", "maxNumLen"], str(2**31 - 1)),
}


def _build_plain_value_pattern(max_depth: int) -> str:
    """Build a regex for compact JSON without escapes, nested up to ``max_depth`` levels."""
    scalar = f"{_PLAIN_STRING}|{NUMBER_TOKEN}|true|false|null"
    if not max_depth:
        return f"(?:{scalar})"
    inner = _build_plain_value_pattern(max_depth - 1)
    array = rf"\[(?:{inner}(?:,(?!\])|(?=\])))*+\]"
    object_ = rf"\{{(?:{_PLAIN_STRING}:{inner}(?:,(?!\}})|(?=\}})))*+\}}"
    return f"(?:{scalar}|{object_}|{array})"


def is_plain_json(text: Column) -> Column:
    """Check in one pass for the common case: valid, shallow, compact JSON without escapes."""
    return text.rlike(rf"^{_build_plain_value_pattern(SHALLOW_LEVELS)}\z")


def is_json(text: Column) -> Column:
    """Check whether ``text`` is a single complete, valid JSON value of any depth."""
    return F.when(is_plain_json(text), True).otherwise(is_parsable_json(text))


def is_parsable_json(text: Column) -> Column:
    """Perform the same check as ``is_json`` using only Spark's parser.

    The text is embedded as both an array element and a member value, since only a single value is
    valid in both. The parser validates and skips both copies without materializing them, and must
    then reach the sentinel.
    """
    sentinel = F.lit(f',"mark":"{_END_SENTINEL}"}}')
    wrapped = F.concat(F.lit('{"a":['), text, F.lit('],"b":'), text, sentinel)
    return F.from_json(wrapped, "mark string", STRICT_JSON_OPTIONS)["mark"].eqNullSafe(
        _END_SENTINEL
    )


def unescape_string(string_token: Column) -> Column:
    """Decode a valid JSON string literal."""
    json_array = F.concat(F.lit("["), string_token, F.lit("]"))
    return F.get(F.from_json(json_array, "array<string>", STRICT_JSON_OPTIONS), 0)


def whole_number(text: Column) -> Column:
    """Parse an optional minus sign and up to 15 digits as a bigint; return null otherwise."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a double; return null otherwise."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date; return null otherwise."""
    return F.try_to_date(F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), text), "yyyyMMdd")
