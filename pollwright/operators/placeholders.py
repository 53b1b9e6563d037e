"""Substitute a parent's metrics into the ``/:key_name`` placeholders of a child's URL."""

from pyspark.sql import DataFrame

from pollwright.operators.numbering import replicate_rows

PLACEHOLDER_PREFIX = "key_"

# Tokenize a URL into placeholders, each with its leading slash, and the literal text between them.
_PLACEHOLDER_MARKER = f"/:{PLACEHOLDER_PREFIX}"
_URL_PARTS = f"regexp_extract_all(url, '{_PLACEHOLDER_MARKER}[A-Za-z0-9_]*+|(?:[^/]++|(?!{_PLACEHOLDER_MARKER})/)++', 0)"
PLACEHOLDER_NAMES = (
    f"array_distinct(regexp_extract_all(url, '/:({PLACEHOLDER_PREFIX}[A-Za-z0-9_]*+)'))"
)

# The candidate values that a record's ``metrics`` supply to its children, per placeholder name.
PLACEHOLDER_VALUES = f"""
    transform(
        filter(metrics, m -> startswith(m.name, '{PLACEHOLDER_PREFIX}')),
        m -> struct(m.name AS name, array_compact(coalesce(m.items, array(m.value))) AS choices))"""
# Upper bound on the number of combinations that a record's ``metrics`` can produce for one child.
COMBINATIONS_UPPER_BOUND = (
    "aggregate(metrics, 1D, (most, m) -> most * greatest(size(m.items), 1))"
)


def _count_combinations(values_expr: str) -> str:
    return f"aggregate({values_expr}, 1L, (product, offer) -> product * size(offer.choices))"


# Decode the combination index as a mixed-radix number: each digit selects one placeholder's value.
_BINDINGS = f"""
    if(combinations > 0, transform(_used, (offer, i) -> struct(
        offer.name AS name,
        offer.choices[int(
            (combination - 1) div {_count_combinations("slice(_used, 1, i)")} % size(offer.choices)
        )] AS value)), NULL)"""

# Rebuild the URL from its tokens so that substituted text is never rescanned for placeholders.
_BOUND_PART = (
    "'/' || get(filter(bindings, bound -> '/:' || bound.name = part), 0).value"
)
_RENDERED_URL = f"""
    if(combinations > 0,
       array_join(transform(_parts, part -> coalesce({_BOUND_PART}, part)), ''),
       NULL)"""


def fill_placeholders(pairs: DataFrame, spread: bool = True) -> DataFrame:
    """Expand each pair of a child's ``url`` and a parent's values (``offers``) into requests.

    Returns one row per combination of values, numbered by ``combination`` from 1 to
    ``combinations``, with the rendered ``url`` and the ``bindings`` used. Unmatched placeholders
    are left unchanged. A pair with null ``offers`` or no combinations keeps one row with a null URL.

    With ``spread``, one pair's combinations are distributed across tasks, at the cost of a shuffle.
    """
    counted = pairs.selectExpr(
        "* EXCEPT (offers)",
        f"if(offers IS NULL, NULL, {_URL_PARTS}) AS _parts",
        "filter(offers, offer -> array_contains(_parts, '/:' || offer.name)) AS _used",
        f"{_count_combinations('_used')} AS combinations",
    )
    rows_per_pair = "greatest(combinations, 1)"
    expanded = replicate_rows(
        counted, rows_per_pair, "combination", spread, bindings=_BINDINGS
    )
    return expanded.selectExpr(
        "* EXCEPT (url, _parts, _used)", f"{_RENDERED_URL} AS url"
    )
