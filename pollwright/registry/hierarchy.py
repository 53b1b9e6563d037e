"""Traversals of the endpoint graph defined by ``metaref``: ancestors, roots and cycles.

Traversals without a depth limit use pointer doubling. Each iteration joins every endpoint to its
pointer's target, doubling the distance covered, so a chain of depth d takes about log2(d)
iterations. Each traversal has its own exact cycle detection.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED, IS_ROOT, PARENT
from pollwright.operators.keyed import skew_join
from pollwright.operators.nesting import DEFAULT_LEVELS
from pollwright.workspace import materialize_with_metrics

_MAX_SCAN_HOPS = 6


def exclude_duplicate_ids(endpoints: DataFrame) -> DataFrame:
    """Drop all rows whose id appears more than once."""
    duplicate_ids = endpoints.groupBy("id").count().where("count > 1")
    return skew_join(endpoints, duplicate_ids, ["id"], "left_anti")


def find_reachable_ids(endpoints: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Return each id a tick can reach, with the ``metaref`` and ``level`` of its shortest path."""
    edges = endpoints.where(ENABLED).select("id", "metaref")
    frontiers = [edges.where(IS_ROOT).selectExpr("*", "0 AS level")]
    for _ in range(levels):
        parents = (
            frontiers[-1].selectExpr("id AS metaref", "level + 1 AS level").distinct()
        )
        frontiers.append(skew_join(edges, parents, ["metaref"], "inner"))
    paths = reduce(DataFrame.unionByName, frontiers)
    shortest_paths = paths.groupBy("id").agg(
        F.expr("min(struct(level, metaref)) AS way")
    )
    return shortest_paths.select("id", "way.metaref", "way.level")


def select_with_ancestors(endpoints: DataFrame, start_id: str) -> DataFrame:
    """Return the rows for ``start_id`` and its ancestors, as defined by ``build_ancestor_chains``.

    The first few hops use one filtered scan each. Only longer chains justify the cost of
    traversing the whole store.
    """
    chain: list[str] = []
    current_id = start_id
    while len(chain) < _MAX_SCAN_HOPS:
        stats = endpoints.where(F.col("id") == current_id).selectExpr(
            "count(*)", f"max({PARENT})"
        )
        row_count, parent_id = stats.first()
        chain += [current_id] if row_count == 1 else []
        if row_count != 1 or parent_id is None or parent_id in chain:
            return endpoints.where(F.col("id").isin(chain))
        current_id = parent_id
    ancestors = build_ancestor_chains(endpoints).where(F.col("id") == start_id)
    return endpoints.join(ancestors.selectExpr("ancestor_id AS id"), "id", "left_semi")


def build_ancestor_chains(endpoints: DataFrame) -> DataFrame:
    """Pair each non-duplicated id with itself and each ancestor, along with their ``distance``.

    A chain ends at a root, or before an id that is missing, duplicated or already in the chain.
    """
    edges = exclude_duplicate_ids(endpoints).selectExpr("id", f"{PARENT} AS parent")
    # Each row carries its ancestor's parent, which is the next hop in the chain.
    chains = edges.selectExpr("id", "id AS ancestor_id", "0 AS distance", "parent")
    for stride in (2**n for n in count()):
        frontier = chains.where(f"distance = {stride - 1}").selectExpr(
            "id AS start", "parent AS id"
        )
        extensions = skew_join(frontier, chains, ["id"], "inner").selectExpr(
            "start AS id", "ancestor_id", f"distance + {stride} AS distance", "parent"
        )
        # Cycles revisit known ancestors, so keep the minimum distance for each pair.
        chains, stats = materialize_with_metrics(
            chains.unionByName(extensions)
            .groupBy("id", "ancestor_id", "parent")
            .agg(F.expr("min(distance) AS distance")),
            tips=f"count_if(distance = {2 * stride - 1} AND parent IS NOT NULL)",
        )
        if not stats["tips"]:
            return chains.selectExpr(
                "id", "ancestor_id", "distance", "parent IS NULL AS is_root"
            )


def audit_tree(endpoints: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Find each row's root and depth, or why it has none, and whether a tick can reach it."""
    # ``root_id`` is the last node visited. Each path has either an outcome or a pointer to follow.
    initial_paths = endpoints.selectExpr(
        "doc_id",
        "id",
        f"{PARENT} AS pointer",
        f"if({IS_ROOT}, 'rooted', NULL) AS outcome",
        "id AS root_id",
        f"if({IS_ROOT}, 0L, 1L) AS depth",
        f"{ENABLED} AS enabled",
    )
    paths = initial_paths.groupBy("id", "root_id").agg(
        F.expr("if(count(*) > 1, NULL, max(pointer)) AS pointer"),
        F.expr("if(count(*) > 1, 'ambiguous_parent', max(outcome)) AS outcome"),
        F.expr("max(depth) AS depth"),
        F.expr("max(enabled) AS enabled"),
    )
    # While acyclic paths remain, each iteration resolves at least one, so no progress means cycles.
    unfinished_count = None
    while unfinished_count != 0:
        paths, stats = materialize_with_metrics(
            _advance_pointers(paths, paths), unfinished="count(pointer)"
        )
        if stats["unfinished"] == unfinished_count:
            break
        unfinished_count = stats["unfinished"]
    return _advance_pointers(initial_paths, paths).selectExpr(
        "doc_id",
        "id",
        "coalesce(outcome, 'cycle') AS outcome",
        "if(outcome = 'rooted', root_id, NULL) AS root_id",
        "if(outcome = 'rooted', int(depth), NULL) AS depth",
        f"outcome <=> 'rooted' AND depth <= {levels} AND enabled AS fetchable",
    )


def join_pointer_target(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``pointer`` to the ``id`` in ``lookup``, adding the match as struct ``ahead``."""
    # Rows without a pointer join on their own id to avoid skew on a null join key.
    keyed = df.withColumn("_target", F.coalesce("pointer", "id"))
    targets = lookup.selectExpr("id AS _target", "struct(*) AS ahead")
    return skew_join(keyed, targets, ["_target"], "left").selectExpr(
        *df.columns, "if(pointer IS NULL, NULL, ahead) AS ahead"
    )


def _advance_pointers(df: DataFrame, paths: DataFrame) -> DataFrame:
    return join_pointer_target(df, paths).selectExpr(
        *(name for name in ("doc_id", "id") if name in df.columns),
        "ahead.pointer AS pointer",
        "coalesce(outcome, if(ahead IS NULL, 'missing_parent', ahead.outcome)) AS outcome",
        "coalesce(ahead.root_id, root_id) AS root_id",
        "depth + coalesce(ahead.depth, 0) AS depth",
        "enabled AND coalesce(ahead.enabled, true) AS enabled",
    )
