"""Sync cursors: the ``{syncValue::TYPE::STEPS::ARG}`` templates used to paginate a source.

A DATE cursor advances towards the current time by the largest step that fits, and jumps to the
current time when none does. Any other cursor type is a number incremented by its step.

A cursor's remaining steps are described by its *plan* (the ``course`` column): a few segments,
each with a constant stride. The cursor value at any step can be computed directly from the plan,
so a backfill of any length is planned without a loop.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import to_millis
from pollwright.functions.json_text import WHOLE_NUMBER
from pollwright.operators.calendars import Calendar
from pollwright.operators.numbering import CHUNK_SIZE, replicate_rows

# Date patterns supported in templates, mapped to their finest unit in milliseconds.
DATE_UNIT_MILLIS = {
    "yyyyMMdd": 86_400_000,
    "yyyy-MM-dd": 86_400_000,
    "yyyyMMddHH": 3_600_000,
    "yyyyMMddHHmm": 60_000,
}

_TEMPLATE_REGEX = r"(?s)^.*\{syncValue::([A-Z]+)::([0-9_]+)::(.*)\}"
_MAX_NUMERIC_CURSOR = 10**15 - 1
_RENDERED_URL = (
    "substring_index(url, '{', 1) || next_cursor || substring_index(url, '}', -1)"
)


def _extract_template_group(group: int) -> str:
    group_expr = f"nullif(regexp_extract(url, r'{_TEMPLATE_REGEX}', {group}), '')"
    return f"if(contains(url, '{{'), {group_expr}, NULL)"


def _whole(text: str) -> str:
    return f"if({text} RLIKE r'{WHOLE_NUMBER}', try_cast({text} AS BIGINT), NULL)"


def _build_segment(end_step: str, end_value: str, stride: str) -> str:
    """Build the SQL for a segment that advances by ``stride`` to ``end_value`` at ``end_step``."""
    return (
        f"struct({end_step} AS last_move, {end_value} AS reached, {stride} AS stride)"
    )


# The row's template type, or null if its URL has no template.
CURSOR_TYPE = _extract_template_group(1)
STORED_CURSOR = "nullif(sync_value, '-')"

_UNIT_MILLIS = "CASE _arg {} END".format(
    " ".join(
        f"WHEN '{pattern}' THEN {unit}L" for pattern, unit in DATE_UNIT_MILLIS.items()
    )
)
_STORED_DATE = """
    if(regexp_replace(_stored, '[0-9]', '0') = regexp_replace(_arg, '[A-Za-z]', '0')
           AND NOT startswith(_stored, '0000'),
       unix_millis(try_to_timestamp(rpad(replace(_stored, '-'), 12, '0') || 'Z', 'yyyyMMddHHmmX')),
       NULL)"""


def _build_date_segments() -> str:
    end_step = "element_at(legs, -1).last_move"
    end_value = "element_at(legs, -1).reached"
    gap = f"(_goal - {end_value})"
    # Formatting a date truncates it to the pattern's unit, so only whole units of a step count.
    stride = "(step - step % _unit)"
    num_steps = (
        f"if({stride} > 0 AND step <= {gap}, ({gap} - step) div {stride} + 1, 0)"
    )
    needs_jump = f"_stored IS NULL OR ({gap} <> 0 AND array_min(_steps) > {gap})"
    return f"""aggregate(
        sort_array(_steps, false),
        array({_build_segment("0L", "_start", "0L")}),
        (legs, step) -> array_append(
            legs, {_build_segment(f"{end_step} + {num_steps}", f"{end_value} + {num_steps} * {stride}", stride)}),
        legs -> if({needs_jump}, array_append(legs, {_build_segment(f"{end_step} + 1", "_goal", "0L")}), legs))"""


def _build_numeric_segments() -> str:
    # A numeric cursor advances until it has too many digits. A zero step can only normalize it.
    num_steps = f"""if(_steps[0] > 0, ({_MAX_NUMERIC_CURSOR} - _start) div _steps[0] + 1,
                   if(_stored <=> string(_start), 0, 1))"""
    return f"array({_build_segment(num_steps, f'_start + {num_steps} * _steps[0]', '_steps[0]')})"


def _parse_template(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{CURSOR_TYPE} AS _type",
        f"transform(split({_extract_template_group(2)}, '_'), step -> {_whole('step')}) AS _steps",
        f"{_extract_template_group(3)} AS _arg",
        f"{STORED_CURSOR} AS _stored",
    )


def with_cursor_plan(df: DataFrame, now: datetime) -> DataFrame:
    """Add the cursor plan struct ``course``, derived from each row's ``url`` and ``sync_value``.

    It is null if the URL has no template. Otherwise ``moves`` is the number of steps available
    as of ``now``, and ``ending`` is the final status, "caught_up" or "bad_cursor". The segments
    in ``legs`` are null for a cursor that is already invalid.
    """
    now_millis = to_millis(now)
    parsed = (
        _parse_template(df)
        .selectExpr(
            "*",
            f"{_UNIT_MILLIS} AS _unit",
            f"{now_millis} - pmod({now_millis}, {_UNIT_MILLIS}) AS _goal",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN _type <> 'DATE' THEN {_whole("coalesce(_stored, _arg)")}
                     WHEN _stored IS NULL THEN _goal
                     WHEN _unit IS NOT NULL THEN {_STORED_DATE} END AS _start""",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN _start IS NULL OR exists(_steps, step -> step IS NULL) THEN NULL
                     WHEN _type = 'DATE' THEN {_build_date_segments()}
                     WHEN size(_steps) = 1 THEN {_build_numeric_segments()} END AS _legs""",
        )
    )
    plan_expr = """if(_type IS NULL, NULL, struct(
        if(_type = 'DATE', _arg, NULL) AS pattern,
        _legs AS legs,
        if(_type = 'DATE', _goal, NULL) AS goal,
        coalesce(element_at(_legs, -1).last_move, 0) AS moves,
        if(_legs IS NULL OR _type <> 'DATE' AND _steps[0] > 0, 'bad_cursor', 'caught_up') AS ending
    )) AS course"""
    return parsed.selectExpr(*df.columns, plan_expr)


def _with_cursor_at_step(df: DataFrame, step_expr: str) -> DataFrame:
    """Add ``next_cursor``, the cursor at the given step of the plan, and render it into the URL."""
    position = f"""get(transform(
        filter(course.legs, leg -> leg.last_move >= {step_expr}),
        leg -> leg.reached - (leg.last_move - {step_expr}) * leg.stride), 0)"""
    timestamp = "string(TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * _position)"
    cursor = f"""
        CASE WHEN course IS NULL THEN '-'
             WHEN course.pattern IS NULL THEN string(_position)
             WHEN contains(course.pattern, '-') THEN left({timestamp}, length(course.pattern))
             ELSE left(translate({timestamp}, '- :', ''), length(course.pattern)) END"""
    return (
        df.withColumn("_position", F.expr(position))
        .withColumn("next_cursor", F.expr(cursor))
        .withColumn("url", F.expr(f"if(course IS NULL, url, {_RENDERED_URL})"))
        .drop("_position")
    )


def with_next_cursor(
    df: DataFrame, now: datetime, calendar: Calendar = Calendar()
) -> DataFrame:
    """Add ``next_cursor`` and render it into ``url``, formatting dates with ``calendar``.

    Without a template the cursor is "-" and the URL is unchanged. Both are null for an invalid
    cursor.
    """
    if calendar == Calendar():
        return _with_cursor_at_step(
            with_cursor_plan(df, now), "least(1, course.moves)"
        ).drop("course")
    is_date_cursor = F.expr(f"{CURSOR_TYPE} <=> 'DATE'")
    non_date_rows = with_next_cursor(df.where(~is_date_cursor), now)
    return non_date_rows.unionByName(
        _with_next_local_date(df.where(is_date_cursor), now, calendar)
    )


def _with_next_local_date(
    df: DataFrame, now: datetime, calendar: Calendar
) -> DataFrame:
    """Advance the cursor one step. Local days vary in length, so fixed-stride plans don't apply."""
    pattern = (
        "_arg"
        if calendar.any_pattern
        else f"if(_arg IN {tuple(DATE_UNIT_MILLIS)}, _arg, NULL)"
    )
    column_exprs = {
        "_parts": calendar.parts(pattern),
        "_tick": calendar.written("_parts", f"{to_millis(now)}L"),
        "_goal": calendar.moment("_parts", "_tick"),
        "_start": f"if(_stored IS NULL, _goal, {calendar.moment('_parts', '_stored')})",
        "_sound": f"""(_stored IS NULL OR _stored = {calendar.written("_parts", "_start")})
                      AND NOT exists(_steps, step -> step IS NULL)""",
        "_next": """if(_sound, coalesce(
            _start + array_max(filter(_steps, step -> step <= _goal - _start)), _goal), NULL)""",
        "next_cursor": calendar.written("_parts", "_next"),
        "url": _RENDERED_URL,
    }
    result = _parse_template(df)
    for name, expr in column_exprs.items():
        result = result.withColumn(name, F.expr(expr))
    return result.select(*df.columns, "next_cursor")


def find_invalid_cursors(df: DataFrame) -> DataFrame:
    """Return the rows from ``with_next_cursor`` whose invalid cursor prevents a request."""
    return df.where("next_cursor IS NULL").selectExpr(
        "doc_id", "id", "'bad cursor' AS reason"
    )


def compute_date_cursor_lag(df: DataFrame, now: datetime) -> DataFrame:
    """Compute how far each row's DATE cursor lags behind ``now``, in seconds and in requests.

    ``standing`` is "current", "behind", "ahead" (later than ``now``), "new" (no stored value),
    "bad" (invalid), or "stuck" (its steps are too fine for its date pattern to ever catch up).
    """
    start = "course.legs[0].reached"
    end = "element_at(course.legs, -1).reached"
    return with_cursor_plan(df.where(f"{CURSOR_TYPE} = 'DATE'"), now).selectExpr(
        "doc_id",
        "id",
        f"{STORED_CURSOR} AS stored_cursor",
        f"(course.goal - {start}) div 1000 AS lag_seconds",
        "course.moves AS requests_needed",
        f"""CASE WHEN course.legs IS NULL THEN 'bad'
                 WHEN {STORED_CURSOR} IS NULL THEN 'new'
                 WHEN {start} > course.goal THEN 'ahead'
                 WHEN {start} = course.goal THEN 'current'
                 WHEN {end} = course.goal THEN 'behind'
                 ELSE 'stuck' END AS standing""",
    )


def explode_cursor_plans(plans: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Explode each plan into one row per step, with ``step_no``, ``next_cursor`` and ``url``."""
    num_steps = F.col("course.moves")
    counted = plans.withColumn(
        "_moves", F.least(num_steps, F.lit(max_steps)) if max_steps else num_steps
    )
    steps = replicate_rows(
        counted, "_moves", "step_no", spread=not max_steps or max_steps > CHUNK_SIZE
    )
    return _with_cursor_at_step(steps, "step_no").drop("_moves")
