"""Format and parse dates using per-row patterns in a job's time zone.

Spark's built-in date functions fail the job on an invalid pattern and use the session time zone.
This module instead tokenises the pattern and maps its units to and from the local time's digits.
"""

from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pollwright.errors import ConfigurationError

_UNITS = ("yyyy", "MM", "dd", "HH", "mm", "ss", "SSS")
_ALL_UNITS = "".join(_UNITS)
_MIN_DATETIME_DIGITS = "00010101000000000"
_FORMAT_TOKEN_REGEX = r"""'[^']*+'|([A-Za-z])\1*+|(?s:.)"""


@dataclass(frozen=True)
class Calendar:
    """Date cursor settings: the time ``zone`` and whether custom patterns are allowed.

    With ``any_pattern``, a pattern uses the units yyyy, MM, dd, HH, mm, ss and SSS from the year
    down to any precision, each once and in any order. Non-letter characters and single-quoted
    text are literals. The methods build SQL expressions.
    """

    zone: str = "UTC"
    any_pattern: bool = False

    def __post_init__(self) -> None:
        try:
            if self.zone != "UTC":
                ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError):
            raise ConfigurationError(f"unknown time zone '{self.zone}'") from None

    def parts(self, pattern: str) -> str:
        """Tokenise a pattern into units and literals; null if the pattern is invalid."""
        tokens = f'regexp_extract_all({pattern}, r"{_FORMAT_TOKEN_REGEX}", 0)'
        units = f"""filter({tokens}, part -> part RLIKE '^[A-Za-z]' OR part = "'")"""
        expected_units = f"slice(array{_UNITS}, 1, greatest(size({units}), 1))"
        return f"if(sort_array({units}) = sort_array({expected_units}), {tokens}, NULL)"

    def written(self, tokens: str, epoch_millis: str) -> str:
        """Format epoch milliseconds as local time using the pattern ``tokens``."""
        utc_time = f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * {epoch_millis}"
        local_time = f"convert_timezone('UTC', '{self.zone}', {utc_time})"
        digits = (
            f"rpad(translate(string({local_time}), '- :.', ''), {len(_ALL_UNITS)}, '0')"
        )
        unit_digits = f"substr({digits}, instr('{_ALL_UNITS}', part), length(part))"
        formatted_tokens = f"transform({tokens}, part -> if(part IN {_UNITS}, {unit_digits}, {_unquote_literal('part')}))"
        return f"if({epoch_millis} IS NULL, NULL, array_join({formatted_tokens}, ''))"

    def moment(self, tokens: str, text: str) -> str:
        """Parse ``text`` to epoch milliseconds, defaulting missing units to their minimum.

        An ambiguous local time resolves to the earlier instant. The text is a valid time in exactly
        this pattern only if the result round-trips through ``written``.
        """
        padding = f"repeat(' ', length({_unquote_literal('part')}))"
        layout = f"array_join(transform({tokens}, part -> if(part IN {_UNITS}, part, {padding})), '')"
        digits = f"""array_join(transform(array{_UNITS}, unit -> if(
            array_contains({tokens}, unit),
            substr({text}, instr({layout}, unit), length(unit)),
            substr('{_MIN_DATETIME_DIGITS}', instr('{_ALL_UNITS}', unit), length(unit)))), ' ')"""
        digits_regex = " ".join(f"[0-9]{{{len(unit)}}}" for unit in _UNITS)
        zoned_text = (
            f"regexp_substr({digits}, '^(?!0000){digits_regex}') || ' {self.zone}'"
        )
        return f"unix_millis(try_to_timestamp({zoned_text}, '{' '.join(_UNITS)} VV'))"


def _unquote_literal(token: str) -> str:
    return f"""replace({token}, "'")"""
