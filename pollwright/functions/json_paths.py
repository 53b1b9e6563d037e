"""Evaluate JSON paths that are stored in a column and vary by endpoint.

A path is parsed into ``steps`` once per endpoint. Each body is validated and preprocessed once for
all of its paths, and the steps are then applied in order. Evaluation runs entirely in the JVM.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.json_values import children, member_key, get_member_values

QUOTED = r"""(?:'[^']*+'|"[^"]*+")"""

_STEP = rf"(?U)(\.[\w-]++|{QUOTED}|[-0-9:*]++)"
_SLICE_BOUNDS = (r"^-?[0-9]++", r"(?<=:)-?[0-9]++\z")


def steps(path: Column) -> Column:
    """Parse a path into an ordered array of name, index, slice and wildcard steps.

    A step selects either an object member by ``key`` or array elements from ``start`` to ``stop``
    (exclusive). Negative bounds count from the end, and null means unbounded.
    """

    def parse_step(token: Column) -> Column:
        name = F.when(token.startswith("."), F.substr(token, F.lit(2))).when(
            token.substr(1, 1).isin("'", '"'), strip_quotes(token)
        )
        # Cast to double so that very large indexes are out of range instead of overflowing.
        start, end = (
            F.regexp_substr(token, F.lit(pattern)).cast("double")
            for pattern in _SLICE_BOUNDS
        )
        stop = F.when(token.contains(":"), end).when(start != -1, start + 1)
        return _build_step(name, start, stop)

    return F.transform(F.regexp_extract_all(path, F.lit(_STEP)), parse_step)


def strip_quotes(text: Column) -> Column:
    """Remove the surrounding quotes from a string that matches ``QUOTED``."""
    return F.substr(text, F.lit(2), F.length(text) - 2)


@cache
def with_steps(pieces: str) -> Column:
    """Add a ``steps`` field with the parsed path to each entry in the column ``pieces``."""
    return F.transform(
        pieces, lambda entry: entry.withField("steps", steps(entry["path"]))
    )


def member_steps(names: Iterable[str]) -> Column:
    """Build the path steps for a sequence of nested member ``names``."""
    unbounded = F.lit(None).cast("double")
    return F.array(*(_build_step(F.lit(name), unbounded, unbounded) for name in names))


def _build_step(name: Column, start: Column, stop: Column) -> Column:
    return F.struct(
        member_key(name).alias("key"), start.alias("start"), stop.alias("stop")
    )


def apply_step(value: Column, step: Column, index: Column | None = None) -> Column:
    """Apply one step to a value and return the matches; ``index`` is passed to ``children``."""

    def select_matches(child_items: Column) -> Column:
        def is_at_or_after(pos: Column, bound: Column) -> Column:
            return pos >= F.when(bound < 0, bound + F.size(child_items)).otherwise(
                bound
            )

        def is_in_slice(_element: Column, pos: Column) -> Column:
            reached_start = F.coalesce(is_at_or_after(pos, step["start"]), F.lit(True))
            return (
                value.startswith("[")
                & reached_start
                & ~is_at_or_after(pos, step["stop"]).eqNullSafe(True)
            )

        key_matches = get_member_values(child_items, step["key"])
        return F.when(step["key"].isNotNull(), key_matches).otherwise(
            F.filter(child_items, is_in_slice)
        )

    return bind(children(value, index), select_matches)


def evaluate_path(
    value: Column, path_steps: Column, index: Column | None = None
) -> Column:
    """Apply all path steps to a value and return the matches in document order."""

    def advance(matches: Column, step: Column) -> Column:
        return F.flatten(
            F.transform(matches, lambda match: apply_step(match, step, index))
        )

    return F.aggregate(path_steps, F.array(value), advance)
