"""Strict JSON parsing against a known schema, using only built-in expressions.

``from_json`` is fast, but it accepts trailing text, reformats some numbers (``1.50`` becomes
``1.5``) and stops at the first schema mismatch. The text is therefore validated first, and the rare
document that ``from_json`` cannot parse losslessly falls back to value-by-value parsing.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from pollwright.functions import json_values
from pollwright.functions.evaluation import bind
from pollwright.functions.json_text import (
    NUMBER_TOKEN,
    STRICT_JSON_OPTIONS,
    STRING_TOKEN,
    is_json,
)

# Spark may reformat any number except integers of up to 18 digits and short, plain decimals.
_ROUND_TRIP_NUMBER = (
    r"(?:0|-?[1-9]\d{0,17}+|-?(?!0\.000)\d{1,7}+\.\d{1,6}+(?<!0))(?![\d.eE])"
)
_HAS_REFORMATTED_NUMBER = rf"[:,\[]\s*+(?=[\d-])(?!{_ROUND_TRIP_NUMBER})"
_UP_TO_REFORMATTED_NUMBER = (
    rf'\G((?:{STRING_TOKEN}|[^"\d-]++|{_ROUND_TRIP_NUMBER})*+)({NUMBER_TOKEN})'
)


@cache
def parse_json(column: str, schema: str) -> Column:
    """Parse a single complete JSON array or object in ``column`` as the DDL type ``schema``.

    Malformed JSON yields null, as does any nested value that does not match the schema. A
    ``string`` field accepts any value: numbers keep their original formatting and containers are
    returned as JSON. Any nesting depth is supported.
    """
    text = F.col(column)
    data_type = DataType.fromDDL(schema)
    needs_quoting = text.rlike(_HAS_REFORMATTED_NUMBER)
    quoted = F.when(
        needs_quoting, F.regexp_replace(text, _UP_TO_REFORMATTED_NUMBER, '$1"$2"')
    )
    wrapped = F.concat(F.lit('{"item":'), quoted.otherwise(text), F.lit("}"))

    def reparse_if_lossy(parsed: Column) -> Column:
        # Quotes preserve number formatting, but must not leak into a container read as a string.
        is_lossy = parsed["misfit"].isNotNull() | needs_quoting & F.to_json(
            parsed
        ).rlike(r'"[\[{]')
        fallback = bind(
            json_values.parse_root_value(text), lambda root: _convert(root, data_type)
        )
        return F.when(is_lossy, fallback).otherwise(parsed["item"])

    parsed = F.from_json(wrapped, f"item {schema}, misfit string", STRICT_JSON_OPTIONS)
    return F.when(is_json(text), bind(parsed, reparse_if_lossy))


def string_struct_ddl(field_names: Iterable[str]) -> str:
    """Return the DDL for a struct with one string field per name."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def _convert(value: Column, data_type: DataType) -> Column:
    def build_struct(members: Column) -> Column:
        def convert_field(name: str, field_type: DataType) -> Column:
            matches = json_values.get_member_values(
                members, json_values.member_key(F.lit(name))
            )
            return bind(
                F.try_element_at(matches, F.lit(-1)),
                lambda last: _convert(last, field_type),
            )

        return F.struct(
            *(
                convert_field(field.name, field.dataType).alias(field.name)
                for field in data_type
            )
        )

    def build_map(members: Column) -> Column:
        def build_entries(names: Column) -> Column:
            def build_entry(name: Column) -> Column:
                member = F.get(members, F.array_position(names, name).cast("int") - 1)
                raw_value = json_values.member_value(member)
                return F.struct(
                    name, bind(raw_value, lambda v: _convert(v, data_type.valueType))
                )

            return F.transform(F.array_distinct(names), build_entry)

        return F.map_from_entries(
            bind(F.transform(members, json_values.member_name), build_entries)
        )

    if isinstance(data_type, ArrayType):
        elements = json_values.elements(value)
        return F.transform(
            elements, lambda element: _convert(element, data_type.elementType)
        )
    if isinstance(data_type, StructType | MapType):
        build = build_struct if isinstance(data_type, StructType) else build_map
        return F.when(value.startswith("{"), bind(json_values.children(value), build))
    return json_values.text_of(value).try_cast(data_type)
