"""Recursive descent parser and evaluator for the full supported JSONPath syntax."""

import operator
import re
import statistics
from decimal import Decimal

from tests.brute_force.basics import ABSENT, BROKEN, JsonNumber, parse, scan, text

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\b"
_TOKEN_PATTERN = (
    rf"""'[^']*'|"[^"]*"|/[^/]*/i?|{_NUMBER_PATTERN}|\w+|\.\.|[=!<>]=|=~|&&|\|\||\S"""
)
_AGGREGATES = {
    "min": min,
    "max": max,
    "sum": sum,
    "avg": statistics.mean,
    "stddev": statistics.pstdev,
}
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def read(body, path):
    """Evaluate a JSONPath against a body and return a value, a list of matches, ABSENT or BROKEN."""
    tokens = re.findall(_TOKEN_PATTERN, f"$.{path}" if path[:1].isalpha() else path)
    if not tokens or any(tokens.count(a) != tokens.count(b) for a, b in ("[]", "()")):
        return ABSENT
    if parse(body) is BROKEN:
        return BROKEN
    return _Parser(tokens[1:], parse(body)).path()(parse(body))


def _child_values(value):
    return list(value.values()) if isinstance(value, dict) else _elements(value)


def _elements(value):
    return value if isinstance(value, list) else []


def _equal(left, right):
    types = {type(left), type(right)}
    if types == {JsonNumber}:
        return Decimal(left.spelling) == Decimal(right.spelling)
    return (
        text(left) == text(right)
        if types <= {str, JsonNumber}
        else left is right is not ABSENT
    )


class _Parser:
    """Compile JSONPath tokens into functions that evaluate a JSON value."""

    def __init__(self, tokens, top):
        self.tokens, self.top = tokens, top

    def take(self, *expected):
        is_match = self.tokens and (not expected or self.tokens[0] in expected)
        return self.tokens.pop(0) if is_match else None

    def until(self, closing_token):
        return [token for token in iter(self.take, closing_token) if token != ","]

    def path(self):
        steps = []
        while opening_token := self.take(".", "..", "["):
            steps.append(self.step(opening_token))

        def evaluate(value):
            nodes = [value]
            for step, _ in steps:
                nodes = [match for node in nodes for match in step(node)]
            return (
                nodes
                if any(is_indefinite for _, is_indefinite in steps)
                else next(iter(nodes), ABSENT)
            )

        return evaluate

    def step(self, opening_token):
        if opening_token == "..":
            name = self.until("]")[0][1:-1] if self.take("[") else self.take()
            return lambda v: scan(v, name), True
        if opening_token == "[" or self.take("["):
            return self.filter() if self.take("?") else self.picks(self.until("]"))
        name = self.take()
        if self.take("(") and self.take(")"):
            return lambda v: self.function(name, v), False
        return (_child_values, True) if name == "*" else self.picks([f"'{name}'"])

    def function(self, name, value):
        if name == "length":
            return (
                [JsonNumber(str(len(value)))] if isinstance(value, list | dict) else []
            )
        numbers = [
            float(item.spelling)
            for item in _elements(value)
            if isinstance(item, JsonNumber)
        ]
        return (
            [JsonNumber(str(_AGGREGATES[name](numbers)).removesuffix(".0"))]
            if numbers
            else []
        )

    def picks(self, selectors):
        if selectors == ["*"]:
            return _elements, True
        if ":" in selectors:
            bounds = [
                int(bound) if bound else None for bound in "".join(selectors).split(":")
            ]
            return lambda v: _elements(v)[slice(*bounds)], True
        if selectors[0].isdigit():
            return (
                lambda v: [
                    e for n in map(int, selectors) for e in _elements(v)[n : n + 1]
                ],
                len(selectors) > 1,
            )

        def select_members(value):
            names = [selector[1:-1] for selector in selectors]
            return (
                [{n: value[n] for n in names if n in value}]
                if isinstance(value, dict)
                else []
            )

        if len(selectors) > 1 and not self.tokens:
            return select_members, False
        return (
            lambda v: [
                child for members in select_members(v) for child in members.values()
            ],
            len(selectors) > 1,
        )

    def filter(self):
        predicate = self.term()
        self.take("]")
        return (
            lambda v: list(
                filter(predicate, [v] if isinstance(v, dict) else _elements(v))
            ),
            True,
        )

    def joined(self, parse_operand, op, combine):
        operands = [parse_operand()]
        while self.take(op):
            operands.append(parse_operand())
        return lambda v: combine(operand(v) for operand in operands)

    def term(self):
        if self.take("!"):
            predicate = self.term()
            return lambda v: not predicate(v)
        if self.take("("):
            predicate = self.joined(
                lambda: self.joined(self.term, "&&", all), "||", any
            )
            self.take(")")
            return predicate
        left = self.operand()
        op = self.take("==", "!=", "=~", "in", "nin", *_COMPARISON_OPERATORS)
        if op is None:
            return lambda v: left(v) is not ABSENT
        if op == "=~":
            _, pattern, flags = self.take().split("/")
            return lambda v: isinstance(left(v), str) and re.fullmatch(
                f"(?a{flags}){pattern}", left(v)
            )
        if op in _COMPARISON_OPERATORS:
            right = self.operand()
            return lambda v: self.ordered(_COMPARISON_OPERATORS[op], left(v), right(v))
        if op in ("in", "nin"):
            right_operands = [
                _Parser([token], None).operand() for token in self.until("]")[1:]
            ]
        else:
            right_operands = [self.operand()]
        return lambda v: any(
            _equal(left(v), operand(v)) for operand in right_operands
        ) == (op in ("==", "in"))

    def ordered(self, compare, left, right):
        if type(left) is type(right) is JsonNumber:
            return compare(Decimal(left.spelling), Decimal(right.spelling))
        return type(left) is type(right) is str and compare(left, right)

    def operand(self):
        token = self.take()
        if token in "@$":
            path = self.path()
            return path if token == "@" else lambda _: path(self.top)
        return lambda _: token[1:-1] if token[0] in "'\"" else parse(token)
