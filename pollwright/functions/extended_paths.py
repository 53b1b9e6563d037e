"""Extended JSONPath syntax: slices, unions, filters, recursive descent and trailing functions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.json_paths import QUOTED, steps, apply_step
from pollwright.functions.json_values import (
    child_values,
    find_containers,
    elements,
    container_length,
    type_of,
)
from pollwright.functions.path_filters import (
    DEFINITE_STEPS,
    FILTER,
    INDEX,
    NAME_STEP,
    is_sound,
    parse_filter,
    matches_filter,
)

_NAMES = rf"{QUOTED}(?:\s*+,\s*+{QUOTED})++"
_INDEXES = rf"{INDEX}(?:\s*+,\s*+{INDEX})*+"
_SLICE_PATTERN = rf"(?:{INDEX})?:(?:{INDEX})?"
_BRACKET = (
    rf"\.?\[\s*+(?:\*|{_NAMES}|{QUOTED}|{_INDEXES}|{_SLICE_PATTERN}|{FILTER})\s*+\]"
)
_SEGMENT = rf"\.(?=\.[^.])|\.\*|{NAME_STEP}|{_BRACKET}|\.length\(\)\z"
_TRAILING_NAMES = rf"\.?\[\s*+{_NAMES}\s*+\]\z"
_AGGREGATE = r"\.(min|max|sum|avg|stddev)\(\)\z"


@cache
def with_routes(pieces: str) -> Column:
    """Add a ``route`` for ``evaluate_extended_path`` to each entry in the column ``pieces``.

    A route is the pre-parsed form of a path, which avoids re-parsing the path for every document.
    It is null for standard paths and for paths that cannot be parsed.
    """

    def add_route(entry: Column) -> Column:
        is_extended = (entry["kind"] == "unsupported") & _is_supported_path(
            entry["path"]
        )
        return entry.withField("route", F.when(is_extended, _route(entry["path"])))

    return F.transform(pieces, add_route)


def evaluate_extended_path(index: Column, route: Column) -> Column:
    """List a route's matches in an indexed document, or the result of its trailing aggregate."""
    agg_name = route["function"]

    def advance(values: Column, segment: Column) -> Column:
        return F.flatten(
            F.transform(values, lambda value: _apply_segment(value, index, segment))
        )

    def finalize(values: Column) -> Column:
        inputs = F.when(
            route["closes_one_value"], elements(F.get(values, 0))
        ).otherwise(values)
        return F.when(agg_name == "", values).otherwise(
            F.array(_apply_aggregate(agg_name, inputs))
        )

    return F.aggregate(
        route["segments"], F.array(index["values"][0]), advance, finalize
    )


def _is_supported_path(path: Column) -> Column:
    has_valid_syntax = _add_root_prefix(path).rlike(
        rf"^\$(?:{_SEGMENT})*+(?:{_AGGREGATE})?\z"
    )
    return has_valid_syntax & F.forall(
        F.filter(_split_segments(path), _is_filter), is_sound
    )


def _route(path: Column) -> Column:
    def parse_segments(segments: Column) -> Column:
        return F.transform(
            segments, lambda text, i: _parse_segment(text, i == F.size(segments) - 1)
        )

    definite_pattern = rf"^\${DEFINITE_STEPS}(?:{_TRAILING_NAMES}|\.length\(\))?\z"
    return F.struct(
        bind(_split_segments(path), parse_segments).alias("segments"),
        F.regexp_extract(path, _AGGREGATE, 1).alias("function"),
        _add_root_prefix(path)
        .rlike(rf"^\${DEFINITE_STEPS}{_AGGREGATE}")
        .alias("closes_one_value"),
        _add_root_prefix(path)
        .rlike(f"{definite_pattern}|{_AGGREGATE}")
        .alias("gives_one_value"),
    )


def _parse_segment(text: Column, is_last: Column) -> Column:
    return F.struct(
        text.alias("text"),
        F.when(_is_filter(text), parse_filter(text)).alias("test"),
        F.when(~_is_filter(text), steps(text)).alias("steps"),
        (is_last & text.rlike(f"^{_TRAILING_NAMES}")).alias("is_closing_union"),
    )


def _add_root_prefix(path: Column) -> Column:
    return F.regexp_replace(path, r"^(?=\p{L})", r"\$.")


def _split_segments(path: Column) -> Column:
    return F.regexp_extract_all(_add_root_prefix(path), F.lit(_SEGMENT), 0)


def _is_filter(segment: Column) -> Column:
    return segment.rlike(r"^\.?\[\s*+\?")


def _apply_segment(value: Column, index: Column, segment: Column) -> Column:
    text = segment["text"]
    child_items = child_values(value, index)

    def apply_filter(predicate: Column) -> Column:
        candidates = F.when(value.startswith("{"), F.array(value)).otherwise(
            child_items
        )
        return F.filter(
            candidates, lambda candidate: matches_filter(candidate, index, predicate)
        )

    # A trailing union of names returns one object with those members instead of separate values.
    returns_object = segment["is_closing_union"] & value.startswith("{")

    def select_matches(step: Column) -> Column:
        key = F.when(returns_object, step["key"]).otherwise("")
        return F.transform(
            apply_step(value, step, index), lambda match: F.concat(key, match)
        )

    def combine_matches(matches: Column) -> Column:
        json_object = F.concat(
            F.lit("{"), F.array_join(F.array_distinct(matches), ","), F.lit("}")
        )
        return F.when(returns_object, F.array(json_object)).otherwise(matches)

    return (
        F.when(text == ".", find_containers(value))
        .when(text == ".*", child_items)
        .when(text == ".length()", F.array_compact(F.array(container_length(value))))
        .when(segment["test"].isNotNull(), bind(segment["test"], apply_filter))
        .otherwise(
            bind(
                F.flatten(F.transform(segment["steps"], select_matches)),
                combine_matches,
            )
        )
    )


def _apply_aggregate(agg_name: Column, inputs: Column) -> Column:
    """Apply a trailing aggregate function to the numeric values in ``inputs``."""

    def array_sum(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)

    def array_mean(numbers: Column) -> Column:
        return array_sum(numbers) / F.size(numbers)

    def compute_statistic(numbers: Column) -> Column:
        squared_diffs = bind(
            array_mean(numbers),
            lambda mean: F.transform(numbers, lambda x: (x - mean) ** 2),
        )
        return (
            F.when(F.array_size(numbers) == 0, None)
            .when(agg_name == "min", F.array_min(numbers))
            .when(agg_name == "max", F.array_max(numbers))
            .when(agg_name == "sum", array_sum(numbers))
            .when(agg_name == "avg", array_mean(numbers))
            .when(agg_name == "stddev", F.sqrt(array_mean(squared_diffs)))
        )

    numbers = F.filter(inputs, lambda value: type_of(value) == "number").cast(
        "array<double>"
    )
    finite_result = F.regexp_substr(
        bind(numbers, compute_statistic).cast("string"), F.lit(r"^-?[0-9].*")
    )
    return F.regexp_replace(finite_result, r"\.0\z", "")
