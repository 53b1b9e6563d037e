"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.operators.salting import with_group_aggregates
from pollwright.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) rows, labelling each component by its smallest node.

    ``input_edges`` has two long columns. The smallest node of a component gets no row of its own.
    The number of iterations grows with the logarithm of the component size. Each iteration is
    materialized, and a node's neighbours are never collected into a single task.
    """
    edges = materialize(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("component", "node"))
        large_stars = _with_min_neighbour(symmetric_edges).where("component > node")
        edges = _orient_edges(
            large_stars.selectExpr("component", "least(smallest, node)")
        )
        member_expr = "if(component = smallest, node, component)"
        edges = materialize(
            _orient_edges(
                _with_min_neighbour(edges).selectExpr(member_expr, "smallest")
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = "greatest(one, other) AS node", "least(one, other) AS component"
    return (
        edges.toDF("one", "other")
        .where("one <> other")
        .selectExpr(*endpoint_exprs)
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "component", F.min("component").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").count() == 0
