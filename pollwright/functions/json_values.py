"""Parse JSON without a known schema, using only built-in expressions.

Metrics must preserve member order, number formatting and the distinction between ``12`` and
``"12"``. Variants lose the first two and ``get_json_object`` the last two. A *value* is therefore
represented as a substring of the compact document, and its first character identifies its type.

A regex can only match brackets to a fixed depth. For the rare container that is nested more
deeply, ``document`` inserts a depth *label* after both brackets, so the next matching label marks
its end. Labels are delimited by control characters, which never appear in valid JSON.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.json_text import (
    SHALLOW_LEVELS,
    STRING_TOKEN,
    is_plain_json,
    is_parsable_json,
    unescape_string,
)

_NO_BRACKETS = rf'{STRING_TOKEN}|[^"\[\]{{}}]+'


def _build_container_pattern(max_depth: int) -> str:
    inner = f"|{_build_container_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return rf"[\[{{](?:{_NO_BRACKETS}{inner})*+[\]}}]"


# One complete value: a string, a shallow or labelled container, a number or a literal.
_SHALLOW_CONTAINER = _build_container_pattern(SHALLOW_LEVELS)
_DEPTH_LABEL = r"\x01\d++\x02"
_LABELLED_CONTAINER = (
    rf"[\[{{](?<label>{_DEPTH_LABEL})(?:[^\x01]+|(?!\k<label>)\x01)*+\k<label>"
)
_VALUE = rf"(?:{STRING_TOKEN}|{_LABELLED_CONTAINER}|{_SHALLOW_CONTAINER}|[^,\]}}]+)"

# Tokenizer patterns that capture into group 1. \G anchors each match to the end of the previous
# one, and strings are consumed whole, so their contents are never mistaken for JSON structure.
_BETWEEN_SPACES = rf'((?:"[^"\\]*+"|[^"\s]+)++|{STRING_TOKEN})'
_UP_TO_DEEP_BRACKET = rf"\G(?!\z)((?:{_NO_BRACKETS}|{_SHALLOW_CONTAINER})*+[\[\]{{}}]?)"
_NEXT_CHILD = rf"\G(?:,|^[\[{{](?:{_DEPTH_LABEL})?+)((?:{STRING_TOKEN}:)?+{_VALUE})"
_NEXT_CONTAINER = rf'\G(?:{STRING_TOKEN}|[^"\[{{]+)*+(?=({_LABELLED_CONTAINER}|{_SHALLOW_CONTAINER})).'
_NEXT_MEMBER = rf'\G(?:[^"]+|{STRING_TOKEN}(?!:))*+({STRING_TOKEN}:{_VALUE})'
_MEMBER_KEY = rf"^{STRING_TOKEN}:"
_MAX_SUBSTRING_LENGTH = 2**31 - 1
# Cap the index size because lookups are linear scans; other containers are split on demand.
_INDEXED_PER_LEVEL = 64


@cache
def document(text: str) -> Column:
    """Apply ``parse_root_value`` to the SQL expression ``text``."""
    return parse_root_value(F.expr(text))


def parse_root_value(body: Column) -> Column:
    """Return the root value of a document, or null if it is not valid JSON."""
    normalized = bind(
        _find_all(_compact(body), _UP_TO_DEEP_BRACKET), _join_with_depth_labels
    )
    return F.when(is_plain_json(body), body).when(is_parsable_json(body), normalized)


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern))


def _compact(body: Column) -> Column:
    """Strip whitespace between tokens and normalize escapes so equivalent names compare equal."""
    parts = F.transform(
        _find_all(body, _BETWEEN_SPACES),
        lambda part: F.when(
            part.contains("\\"), to_json_string(unescape_string(part))
        ).otherwise(part),
    )
    return F.array_join(parts, "")


def _join_with_depth_labels(stretches: Column) -> Column:
    """Concatenate bracket-terminated chunks, appending a depth label to each bracket."""
    indexed_chunks = F.transform(
        stretches, lambda text, pos: F.struct(pos.alias("at"), text.alias("text"))
    )

    def label_brackets(
        bracket_chars: str, depth_func: Callable[[Column, Column], Column]
    ) -> Column:
        return F.transform(
            F.filter(
                indexed_chunks,
                lambda chunk: chunk["text"].substr(-1, 1).isin(*bracket_chars),
            ),
            lambda chunk, i: _add_depth_label(chunk, depth_func(i, chunk["at"] - i)),
        )

    # Derive each bracket's depth from the number of opening and closing brackets before it.
    opening = label_brackets("[{", lambda opened, closed: opened - closed)
    closing = label_brackets("]}", lambda closed, opened: opened - closed - 1)
    labelled = F.array_join(F.sort_array(F.concat(opening, closing))["text"], "")
    return F.when(F.size(stretches) > 1, labelled).otherwise(stretches[0])


def _add_depth_label(chunk: Column, depth: Column) -> Column:
    text = F.concat(chunk["text"], F.lit("\x01"), depth.cast("string"), F.lit("\x02"))
    return F.struct(chunk["at"].alias("at"), text.alias("text"))


def type_of(value: Column) -> Column:
    """Return the JSON type name of a value, or "missing" for SQL null."""
    return (
        F.when(value.isNull(), "missing")
        .when(value.startswith('"'), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value == "null", "null")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def text_of(value: Column) -> Column:
    """Return strings unquoted, JSON null as SQL null and any other value as compact JSON."""
    unquoted = F.when(value.contains("\\"), unescape_string(value)).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return (
        F.when(value.startswith('"'), unquoted)
        .when(value.contains("\x01"), F.regexp_replace(value, _DEPTH_LABEL, ""))
        .when(value != "null", value)
    )


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, as it would appear in a normalized document."""
    return F.to_json(text.cast("variant"))


def to_json_array(values: Column) -> Column:
    """Serialize values as a compact JSON array."""
    return F.concat(
        F.lit("["),
        F.regexp_replace(F.array_join(values, ","), _DEPTH_LABEL, ""),
        F.lit("]"),
    )


def to_json_object(members: Column) -> Column:
    """Serialize ``"name":value`` members as a compact JSON object, skipping null entries."""
    joined = F.regexp_replace(F.array_join(members, ","), _DEPTH_LABEL, "")
    return F.concat(F.lit("{"), joined, F.lit("}"))


def container_length(value: Column) -> Column:
    """Return the number of ``children`` in a container as a JSON value, or null for a scalar."""
    return F.when(
        value.substr(1, 1).isin("[", "{"), F.size(children(value)).cast("string")
    )


def children(value: Column, index: Column | None = None) -> Column:
    """List an array's elements, or an object's members as ``"name":value``; empty for a scalar.

    If the document's ``index`` from ``build_index`` is given, indexed containers are not re-split.
    """
    child_items = _find_all(value, _NEXT_CHILD)
    if index is None:
        return child_items
    pos = F.array_position(index["values"], value).cast("int") - 1
    return F.coalesce(F.get(index["children"], pos), child_items)


def build_index(root: Column, max_depth: int) -> Column:
    """Pre-split the top ``max_depth`` levels of a document, since most paths traverse them.

    Returns a struct of the indexed ``values``, starting with ``root``, and their ``children``.
    """

    def build_struct(values: Column, child_lists: Column) -> Column:
        return F.struct(values.alias("values"), child_lists.alias("children"))

    def index_level(values: Column, remaining_depth: int) -> Column:
        def add_nested_levels(child_lists: Column) -> Column:
            containers = F.filter(
                F.flatten(child_lists),
                lambda child: child.endswith("]") | child.endswith("}"),
            )
            next_level = F.transform(
                F.slice(containers, 1, _INDEXED_PER_LEVEL), member_value
            )
            return bind(
                bind(
                    next_level,
                    lambda next_values: index_level(next_values, remaining_depth - 1),
                ),
                lambda subindex: build_struct(
                    F.concat(values, subindex["values"]),
                    F.concat(child_lists, subindex["children"]),
                ),
            )

        level_children = F.transform(values, lambda value: children(value))
        return (
            bind(level_children, add_nested_levels)
            if remaining_depth > 1
            else build_struct(values, level_children)
        )

    return index_level(F.array(root), max_depth)


def elements(value: Column) -> Column:
    """Return the elements of an array, or null for any other value."""
    return F.when(value.startswith("["), children(value))


def child_values(value: Column, index: Column | None = None) -> Column:
    """List an array's elements or the values of an object's members."""
    return F.transform(children(value, index), member_value)


def member_name(member: Column) -> Column:
    """Extract the name from an object member returned by ``children``."""
    return bind(F.regexp_substr(member, F.lit(STRING_TOKEN)), text_of)


def member_value(member: Column) -> Column:
    """Extract the value from an object member returned by ``children``."""
    return F.regexp_replace(member, _MEMBER_KEY, "")


def member_key(name: Column) -> Column:
    """Build the ``"name":`` prefix for a member with the given name."""
    return F.concat(to_json_string(name), F.lit(":"))


def get_member_values(members: Column, key: Column) -> Column:
    """List the values of the ``members`` that start with ``key`` (see ``member_key``)."""
    return F.transform(
        F.filter(members, lambda member: member.startswith(key)),
        lambda member: F.substring(member, F.length(key) + 1, _MAX_SUBSTRING_LENGTH),
    )


def find_containers(value: Column) -> Column:
    """List all arrays and objects in a value in document order, parents before children."""
    return _find_all(value, _NEXT_CONTAINER)


def find_all_members(value: Column) -> Column:
    """List members at any depth, with each object's direct members before its nested ones."""
    # If no member value is a container, this matches document order and a single pass is enough.
    is_nested = value.contains(":[") | value.contains(":{")
    by_container = F.flatten(
        F.transform(find_containers(value), lambda container: children(container))
    )
    return F.when(is_nested, by_container).otherwise(_find_all(value, _NEXT_MEMBER))
