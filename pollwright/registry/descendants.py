"""Descendant counts for each endpoint.

Counts propagate upward by pointer doubling, so ancestor-descendant pairs are never generated
and every iteration has one row per id, regardless of chain or cycle length.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED, PARENT
from pollwright.operators.keyed import get_current_endpoints, skew_join
from pollwright.operators.series import Series, running_max
from pollwright.registry.hierarchy import join_pointer_target
from pollwright.workspace import materialize, materialize_with_metrics

_CYCLE_BUCKET_SIZE = 100_000


def count_descendants(endpoints: DataFrame) -> DataFrame:
    """Return child and descendant counts and subtree height per id, based on the current rows."""
    current = get_current_endpoints(endpoints, "metaref", "metastat")
    nodes = _sum_subtrees(
        current.selectExpr(
            "id", f"nullif({PARENT}, id) AS parent", f"bigint({ENABLED}) AS enabled"
        )
    )
    totals = nodes.where("NOT reached").unionByName(
        _aggregate_cycles(nodes), allowMissingColumns=True
    )
    child_counts = nodes.groupBy(F.col("parent").alias("id")).count()
    return totals.join(child_counts, "id", "left").selectExpr(
        "id",
        "coalesce(count, 0) AS children",
        "members - 1 AS descendants",
        "enabled_members - enabled AS enabled_descendants",
        "int(height) AS height",
    )


def _sum_subtrees(edges: DataFrame) -> DataFrame:
    """Count the ``members`` of each node's subtree, including itself, and detect cycles.

    The set of pointer targets shrinks as the stride doubles. Once it converges, the nodes still
    marked ``reached`` are exactly those on cycles. Their sums are not valid, but each records the
    smallest id in its cycle (``anchor``) and the number of hops to that id (``place``).
    """
    nodes = edges.selectExpr(
        "*",
        "parent AS pointer",
        "1L AS members",
        "enabled AS enabled_members",
        "0L AS height",
        "id AS anchor",
        "0L AS place",
    )
    prev_reached = None
    for stride in (2**n for n in count()):
        descendant_totals = nodes.groupBy(F.col("pointer").alias("id")).agg(
            F.expr("sum(members) AS more_members"),
            F.expr("sum(enabled_members) AS more_enabled"),
            F.expr(f"max(height) + {stride} AS new_height"),
        )
        nodes, stats = materialize_with_metrics(
            join_pointer_target(nodes, nodes.select("id", "pointer", "anchor", "place"))
            .join(descendant_totals, "id", "left")
            .selectExpr(
                *edges.columns,
                "ahead.pointer AS pointer",
                "members + coalesce(more_members, 0) AS members",
                "enabled_members + coalesce(more_enabled, 0) AS enabled_members",
                "coalesce(new_height, height) AS height",
                "least(anchor, ahead.anchor) AS anchor",
                f"if(ahead.anchor < anchor, ahead.place + {stride}, place) AS place",
                "ahead.anchor < anchor AS new_anchor",
                "new_height IS NOT NULL AS reached",
            ),
            reached="count_if(reached)",
            unsettled="count_if(reached AND new_anchor)",
        )
        if stats["reached"] in (0, prev_reached) and not stats["unsettled"]:
            return nodes
        prev_reached = stats["reached"]


def _aggregate_cycles(nodes: DataFrame) -> DataFrame:
    """Compute totals for each cycle node, covering its whole cycle and all attached subtrees."""
    subtree_totals = (
        nodes.where("NOT reached")
        .groupBy(F.col("parent").alias("id"))
        .agg(
            F.expr("sum(members) AS tree_members"),
            F.expr("sum(enabled_members) AS tree_enabled"),
            F.expr("max(height) + 1 AS tree_height"),
        )
    )
    cycle_nodes = materialize(
        nodes.where("reached")
        .join(subtree_totals, "id", "left")
        .selectExpr(
            "id",
            "enabled",
            "anchor",
            "place",
            "1 + coalesce(tree_members, 0) AS members",
            "enabled + coalesce(tree_enabled, 0) AS enabled_members",
            "place + coalesce(tree_height, 0) AS to_anchor",
        )
    )
    cycle_totals = cycle_nodes.groupBy("anchor").agg(
        F.expr("count(*) AS length"),
        F.expr("sum(members) AS members"),
        F.expr("sum(enabled_members) AS enabled_members"),
        F.expr("max(to_anchor) AS farthest"),
    )
    # A path entering the cycle between a node and the anchor must wrap around to reach that node.
    series = Series(["anchor"], ["place"], F.expr(f"place div {_CYCLE_BUCKET_SIZE}"))
    positions = cycle_nodes.drop("members", "enabled_members")
    distances = series.with_earlier(
        positions, farthest_ahead=running_max(F.col("to_anchor"))
    )
    return skew_join(distances, cycle_totals, ["anchor"], "inner").selectExpr(
        "id",
        "enabled",
        "members",
        "enabled_members",
        "greatest(farthest, farthest_ahead + length) - place AS height",
    )
