"""JSONPath filter expressions ``[?(...)]``: conditions combined with !, &&, || and parentheses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwright.functions.evaluation import bind
from pollwright.functions.json_paths import QUOTED, evaluate_path, steps, strip_quotes
from pollwright.functions.json_values import (
    container_length,
    to_json_string,
    text_of,
    type_of,
)

INDEX = r"-?[0-9]++"
NAME_STEP = r"\.(?U:[\w-]++)(?!\()"
DEFINITE_STEPS = rf"(?:{NAME_STEP}|\.?\[\s*+(?:{QUOTED}|{INDEX})\s*+\])*+"

_LITERAL = rf"(?:{QUOTED}|{INDEX}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
_PATH = rf"[@$]{DEFINITE_STEPS}(?:\.length\(\))?"
_OPERAND = rf"(?:{_PATH}|{_LITERAL})"
_REGEX = r"/((?:[^/\\]|\\.)*+)/(i?)"
_LIST = rf"\[\s*+(?:{_LITERAL}\s*+(?:,\s*+|(?=\])))*+\]"
_RIGHT_SIDE = rf"(?:[=!<>]=|[<>])\s*+{_OPERAND}|=~\s*+{_REGEX}|n?in\s*+{_LIST}"
_CONDITION = rf"(?:{_OPERAND}\s*+(?:{_RIGHT_SIDE})|{_PATH})"
_TERM = rf"[\s!(]*+{_CONDITION}(?:\s|\)(?!\s*+\]))*+"
FILTER = rf"\?\({_TERM}(?:(?:&&|\|\|){_TERM})*+\)"

# Rewrite rules that reduce a filter to a single T or F once each condition is replaced by T or F.
_REDUCTIONS = (
    (r"\(T\)|!F|(?<!!)T&T|(?<![!&])(?:T\|[TF]|F\|T)(?!&)", "T"),
    (r"\(F\)|!T|(?<!!)(?:F&[TF]|T&F)|(?<![!&])F\|F(?!&)", "F"),
)


def parse_filter(test: Column) -> Column:
    """Parse a filter into tokens, each a ``condition`` or a ``joint`` (one of ``!()&|``)."""

    def parse_token(token: Column) -> Column:
        logical_token = F.when(_is_logical_token(token), token)
        condition = F.when(~_is_logical_token(token), _parse_condition(token))
        return F.struct(logical_token.alias("joint"), condition.alias("condition"))

    return F.transform(_tokenize_filter(test), parse_token)


def is_sound(test: Column) -> Column:
    """Return whether an expression matching ``FILTER`` has balanced parentheses."""
    boolean_tokens = F.transform(
        _tokenize_filter(test),
        lambda token: F.when(_is_logical_token(token), token).otherwise("T"),
    )
    return F.length(_reduce_boolean_tokens(boolean_tokens)) == 1


def matches_filter(value: Column, index: Column, tokens: Column) -> Column:
    """Return whether ``value`` satisfies a filter.

    ``index`` is the index of the enclosing document and ``tokens`` comes from ``parse_filter``.
    """

    def evaluate_token(token: Column) -> Column:
        is_satisfied = _evaluate_condition(value, index, token["condition"])
        return F.coalesce(token["joint"], F.when(is_satisfied, "T").otherwise("F"))

    return _reduce_boolean_tokens(F.transform(tokens, evaluate_token)) == "T"


def _tokenize_filter(test: Column) -> Column:
    return F.regexp_extract_all(test, F.lit(rf"({_CONDITION}|[!()]|&(?=&)|\|(?=\|))"))


def _is_logical_token(token: Column) -> Column:
    return token.isin(*"!()&|")


def _reduce_boolean_tokens(boolean_tokens: Column) -> Column:
    def apply_reductions(formula: Column, _token: Column) -> Column:
        reduced = formula
        for pattern, replacement in _REDUCTIONS:
            reduced = F.regexp_replace(reduced, pattern, replacement)
        return F.when(F.length(formula) > 1, reduced).otherwise(formula)

    return bind(
        boolean_tokens,
        lambda tokens: F.aggregate(tokens, F.array_join(tokens, ""), apply_reductions),
    )


def _parse_condition(text: Column) -> Column:
    pattern = rf"(?s)^({_OPERAND})\s*+([=!<>~]*+(?:n?in)?)(.*)"
    left, operator, right = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    right_operands = F.regexp_extract_all(
        F.when(operator == "=~", "").otherwise(right), F.lit(_OPERAND), 0
    )
    return F.struct(
        operator.alias("operator"),
        F.transform(F.array_prepend(right_operands, left), _parse_operand).alias(
            "operands"
        ),
        F.when(operator == "=~", _parse_regex(right)).alias("pattern"),
    )


def _parse_operand(text: Column) -> Column:
    """Parse an operand into either a ``literal`` value or the steps of a path."""
    is_path = text.rlike("^[@$]")
    literal = F.when(text.rlike("^['\"]"), to_json_string(strip_quotes(text))).when(
        ~is_path, text
    )
    return F.struct(
        literal.alias("literal"),
        text.startswith("@").alias("is_relative"),
        F.when(is_path, steps(F.regexp_replace(text, r"\.length\(\)\z", ""))).alias(
            "steps"
        ),
        text.endswith(")").alias("is_length"),
    )


def _evaluate_condition(value: Column, index: Column, condition: Column) -> Column:
    operator = condition["operator"]

    def evaluate_operand(operand: Column) -> Column:
        start = F.when(operand["is_relative"], value).otherwise(index["values"][0])
        path_value = F.get(evaluate_path(start, operand["steps"], index), 0)
        resolved = bind(
            path_value,
            lambda v: F.when(operand["is_length"], container_length(v)).otherwise(v),
        )
        return F.coalesce(operand["literal"], resolved)

    def apply_operator(values: Column) -> Column:
        left = values[0]
        right_values = F.slice(values, 2, F.size(values))

        def check_comparisons(comparisons: Column) -> Column:
            is_equal = F.exists(
                comparisons, lambda comparison: comparison.isin("=", "same")
            )
            return (
                F.when(operator.isin("==", "in"), is_equal)
                .when(operator.isin("!=", "nin"), ~is_equal)
                .otherwise(F.contains(operator, F.get(comparisons, 0)))
            )

        matches_regex = F.regexp_like(text_of(left), condition["pattern"])
        return (
            F.when(operator == "", left.isNotNull())
            .when(operator == "=~", left.startswith('"') & matches_regex)
            .otherwise(
                bind(
                    F.transform(
                        right_values, lambda right: _compare_values(left, right)
                    ),
                    check_comparisons,
                )
            )
        )

    return bind(F.transform(condition["operands"], evaluate_operand), apply_operator)


def _parse_regex(regex: Column) -> Column:
    """Return a full-match pattern, or null (which matches nothing) if it does not compile."""
    source, flags = (F.regexp_extract(regex, _REGEX, group) for group in (1, 2))
    anchored = F.concat(F.lit(r"\A(?"), flags, F.lit(":"), source, F.lit(r")\z"))
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), anchored)


def _compare_values(left: Column, right: Column) -> Column:
    """Return "<", "=" or ">" for two numbers or two strings, and "same" or "unlike" otherwise."""

    def compare_by_type(types: Column) -> Column:
        is_same = F.when(
            types.contains("string"), types.contains("number") & (texts[0] == texts[1])
        )
        return (
            F.when(types == "number number", _compare_numbers(pair))
            .when(types == "string string", _compare(texts))
            .when(is_same.otherwise(left == right), "same")
            .otherwise("unlike")
        )

    pair = F.array(left, right)
    texts = F.transform(pair, text_of)
    return bind(F.array_join(F.transform(pair, type_of), " "), compare_by_type)


def _compare(pair: Column) -> Column:
    return bind(
        pair, lambda p: F.when(p[0] < p[1], "<").when(p[0] > p[1], ">").otherwise("=")
    )


def _compare_numbers(pair: Column) -> Column:
    """Compare as doubles, using full precision only for ties, as rounding never reverses order."""
    exact = F.when(pair[0] == pair[1], "=").otherwise(
        _compare(F.transform(pair, _numeric_sort_key))
    )
    approximate = _compare(pair.try_cast("array<double>"))
    return bind(
        approximate,
        lambda comparison: F.when(comparison != "=", comparison).otherwise(exact),
    )


def _numeric_sort_key(number: Column) -> Column:
    """Return a struct that sorts JSON numbers of arbitrary precision in numeric order."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, r"^-?(\d++)\.?(\d*+)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    sign = F.when(digits == "", 0).when(number.startswith("-"), -1).otherwise(1)
    magnitude = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    significand = F.rtrim(digits, F.lit("0"))
    nines_complement = F.concat(
        F.translate(significand, "0123456789", "9876543210"), F.lit("~")
    )
    return F.struct(
        sign,
        sign * magnitude + 0.0,
        F.when(sign < 0, nines_complement).otherwise(significand),
    )
