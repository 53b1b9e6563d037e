"""Validate and apply saves and deletes from the admin page, and build their version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED
from pollwright.functions.evaluation import once
from pollwright.functions.json_text import whole_number
from pollwright.functions.json_typed import parse_json, string_struct_ddl
from pollwright.operators.keyed import get_current_endpoints, latest, skew_join
from pollwright.operators.series import Series, match_as_of, last_non_null, total
from pollwright.registry.hierarchy import find_reachable_ids
from pollwright.schemas import ENDPOINT_FIELDS
from pollwright.workspace import materialize

EDIT_ORDER = ("edited_at", "edit_id")


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add each edit's parsed ``form`` (a struct of strings) and ``problem`` (null if valid)."""
    form = once(parse_json("doc", string_struct_ddl(ENDPOINT_FIELDS)))
    schedule = F.col("form.schedule")
    invalid_schedule = (
        schedule.isNotNull() & whole_number(schedule).try_cast("int").isNull()
    )
    problem = (
        F.when(F.expr("coalesce(id, '') = ''"), "no id")
        .when(F.expr("op = 'delete'"), None)
        .when(F.expr("op IS DISTINCT FROM 'save'"), "unknown op")
        .when(F.isnull("form"), "doc is not a JSON object")
        .when(invalid_schedule, "bad schedule")
    )
    return edits.withColumn("form", form).withColumn("problem", problem)


def valid_edits(edits: DataFrame) -> DataFrame:
    """Return the valid edits with their parsed ``form``."""
    return validate_edits(edits).where("problem IS NULL").drop("doc", "problem")


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid edits, with the rejection reason in ``problem``."""
    return validate_edits(edits).where("problem IS NOT NULL").drop("form").distinct()


def apply_edits(endpoints: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest valid edits and return one full document per id, with its ``origin``."""
    current = get_current_endpoints(endpoints)
    latest_edits = latest(valid_edits(edits), ["id"], EDIT_ORDER)
    dtypes = dict(endpoints.dtypes)
    return (
        current.join(latest_edits, "id", "full")
        .where("op IS DISTINCT FROM 'delete'")
        .selectExpr(
            "id",
            *(
                f"if(op IS NULL, {name}, try_cast(form.{name} AS {dtypes[name]})) AS {name}"
                for name in ENDPOINT_FIELDS
            ),
            """CASE WHEN op IS NULL THEN 'kept'
                    WHEN doc_id IS NULL THEN 'created'
                    ELSE 'replaced' END AS origin""",
        )
    )


def find_unreachable_after_edits(endpoints: DataFrame, edits: DataFrame) -> DataFrame:
    """Return unedited ids that a tick can reach now but not after edits to their ancestors.

    A tick requests every enabled row of an id, and an edit replaces or deletes all of them.
    """
    edges = endpoints.select("id", "metaref", "metastat")
    latest_edits = latest(valid_edits(edits), ["id"], EDIT_ORDER)
    latest_edits = materialize(
        latest_edits.select("id", "form.metaref", "form.metastat", "op")
    )
    unedited = skew_join(edges, latest_edits, ["id"], "left_anti")
    updated_edges = materialize(
        unedited.unionByName(latest_edits.where("op = 'save'").drop("op"))
    )
    return (
        find_reachable_ids(edges)
        .join(latest_edits, "id", "left_anti")
        .join(find_reachable_ids(updated_edges), "id", "left_anti")
    )


def classify_state_rows(
    state: DataFrame, endpoints: DataFrame, edits: DataFrame
) -> DataFrame:
    """Classify each state row in ``fate`` as deleted, reset (by a save), orphaned or kept."""
    latest_edits = latest(valid_edits(edits).drop("form"), ["id"], EDIT_ORDER)
    endpoint_ids = endpoints.selectExpr("id", "true AS listed").distinct()
    return (
        state.join(latest_edits, "id", "left")
        .join(endpoint_ids, "id", "left")
        .selectExpr(
            *state.columns,
            """CASE WHEN op = 'delete' THEN 'deleted'
                    WHEN op = 'save' THEN 'reset'
                    WHEN listed THEN 'kept'
                    ELSE 'orphaned' END AS fate""",
        )
    )


def build_version_history(edits: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per save, with its validity period and changed fields."""
    series = Series(["id"], EDIT_ORDER)
    saves = series.with_following(
        valid_edits(edits).distinct(), "edited_at", "op"
    ).where("op = 'save'")
    diff_exprs = ", ".join(
        f"if(form.{name} <=> old_form.{name}, NULL, '{name}')"
        for name in sorted(ENDPOINT_FIELDS)
    )
    return series.with_earlier(
        saves, older_saves=total(F.lit(1)), old_form=last_non_null(F.col("form"))
    ).selectExpr(
        "edit_id",
        "id",
        "int(coalesce(older_saves, 0) + 1) AS version_no",
        "edited_at AS valid_from",
        "following.edited_at AS valid_to",
        "following.op AS ended_by",
        f"if(old_form IS NULL, array(), array_compact(array({diff_exprs}))) AS changed",
    )


def get_endpoint_status_at_poll(
    polls: DataFrame, edits: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return the endpoint's status (enabled, disabled or deleted) as of each poll.

    Uses the latest edit at or before the poll, falling back to the endpoint's current row.
    """
    status_expr = f"if({ENABLED}, 'enabled', 'disabled')"
    edit_events = (
        valid_edits(edits)
        .select("*", "form.metastat")
        .selectExpr(
            "id AS endpoint_id",
            "edited_at AS at",
            "edit_id AS arrival",
            f"struct(edit_id, if(op = 'delete', 'deleted', {status_expr}) AS standing) AS edit",
        )
    )
    poll_events = polls.selectExpr(
        "endpoint_id", "polled_at AS at", "poll_id AS arrival"
    ).distinct()
    timeline = poll_events.unionByName(edit_events, allowMissingColumns=True)
    current = get_current_endpoints(endpoints, "metastat")
    return skew_join(
        match_as_of(timeline, ["endpoint_id"], ["at", "arrival"], "edit"),
        current.selectExpr("id AS endpoint_id", f"{status_expr} AS stored"),
        ["endpoint_id"],
        "left",
    ).selectExpr(
        "arrival AS poll_id",
        "endpoint_id",
        "edit.edit_id",
        "coalesce(edit.standing, stored, 'unknown') AS standing",
    )
