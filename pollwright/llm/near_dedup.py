"""Near-duplicate document clustering with MinHash LSH, odd sketches and exact verification.

Distinct shingle sets are the nodes of a graph, and nodes that share a band form a bucket. A bucket
is never expanded into all its pairs. Its members are first compared with the most central one, the
leader, which resolves a near-duplicate cluster of any size in linear time. Only buckets that still
span several components are then split into blocks, and their remaining pairs are compared in tiles
of two blocks each. If a block would be paired with many others, as in a large group of similar
texts below the threshold, prefix filtering on the rarest shingles generates its candidates instead.
No edge is dropped.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError
from pollwright.llm import arrays
from pollwright.llm.components import connected_components
from pollwright.llm.documents import map_texts
from pollwright.llm.sketches import SKETCH_SCHEMA, Sketcher
from pollwright.operators.salting import look_up, with_group_aggregates
from pollwright.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Fixed overhead added to each member's shingle count, so that blocks of short texts stay bounded.
_MEMBER_WEIGHT = 256
# Up to this many tiles, replicating a block's texts is cheaper than counting their shingles.
_TILES_PER_BLOCK = 4
_CONTENT = "struct(doc_id, xxhash64(text) AS hash) AS content"


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    block_weight: int = 100_000,
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by Jaccard ``similarity`` or more.

    Each text is represented by its distinct shingles of ``width`` words, split on ASCII whitespace
    and ignoring ASCII case; a shorter text is one shingle. Every edge is verified on the full sets.
    The false negative rate is about 1e-5 at the threshold, and far lower above it. A task compares
    blocks of about ``block_weight`` shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``
    (whether the row has that id) for each row. A text that is null or has no words matches nothing.
    Rows are clustered by text only, so a duplicate id may appear in two clusters, and
    ``component_id`` is null only if the cluster has no non-null id.
    """
    if not 0.1 <= similarity <= 1 or width < 1:
        raise ConfigurationError(
            "similarity must be from 0.1 to 1, and width at least 1"
        )
    sketcher = Sketcher(similarity, width)
    keyed_texts = documents.selectExpr(_CONTENT, "text")
    sketched = materialize(
        map_texts(keyed_texts, sketcher.sketch, SKETCH_SCHEMA)
        .drop("text")
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(
        sketched.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min("content.doc_id").alias("first_id"),
            F.any_value("bands").alias("bands"),
        )
    )
    members = _find_bucket_members(nodes)
    texts = materialize(
        sketched.join(members.select("node").distinct(), "node")
        .join(keyed_texts, "content")
        .dropDuplicates(["content"])
        .select("node", "bands", "sketch", "text")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(sketcher, tile)

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = look_up(
            materialize(tiles), texts, "node", "tile"
        ).repartitionByRange("tile")
        return tile_texts.groupBy("tile").applyInArrow(
            process_tile, "node long, component long"
        )

    leader_components = connected_components(
        find_edges(_build_leader_tiles(members, texts, sketcher, block_weight))
    )
    remaining_edges = find_edges(
        _build_remaining_tiles(
            members, leader_components, texts, sketcher, block_weight
        )
    )
    components = connected_components(leader_components.union(remaining_edges))

    clustered = _with_component(nodes, components)
    labelled = with_group_aggregates(
        clustered, "component", "node", F.min("first_id").alias("smallest_id")
    )
    return look_up(
        sketched.select("content.doc_id", "n_shingles", "fingerprint", "node"),
        labelled.select("fingerprint", "smallest_id"),
        "fingerprint",
        "node",
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest_id, doc_id) AS component_id",
        "doc_id <=> coalesce(smallest_id, doc_id) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is a ``component_id`` in ``find_near_duplicates``."""

    def find_duplicate_ids() -> DataFrame:
        by_doc_id = find_near_duplicates(documents, similarity, width).groupBy("doc_id")
        return (
            by_doc_id.agg(F.bool_or("kept").alias("kept"))
            .where("NOT kept")
            .select("doc_id")
        )

    duplicates = materialize_with_cleanup(documents.sparkSession, find_duplicate_ids)
    return documents.join(
        duplicates, documents["doc_id"].eqNullSafe(duplicates["doc_id"]), "left_anti"
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all buckets of two or more nodes, with the bucket's weight and leader.

    The leader is the member with the most LSH collisions across all bands. In a cluster of edited
    copies this tends to be the original, which the others are most similar to.
    """
    banded = nodes.selectExpr(
        "node", f"n_shingles + {_MEMBER_WEIGHT} AS weight", "explode(bands) AS bucket"
    )
    size_aggs = F.count("*").alias("size"), F.sum("weight").alias("bucket_weight")
    members = materialize(
        with_group_aggregates(
            banded, "bucket", "node", *size_aggs, having="size > 1"
        ).selectExpr("* EXCEPT (size)", "sum(size) OVER (PARTITION BY node) AS mates")
    )
    leader = F.expr("max(struct(mates, node)).node AS leader")
    return materialize(
        with_group_aggregates(members, "bucket", "node", leader).drop("mates")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _block_index_sql(weight_col: str, block_weight: int) -> str:
    """Return SQL that hash-partitions a group of total weight ``weight_col`` into blocks."""
    return f"pmod(xxhash64(node), ceil({weight_col} / {block_weight}))"


def _build_leader_tiles(
    members: DataFrame, texts: DataFrame, sketcher: Sketcher, block_weight: int
) -> DataFrame:
    """Build tiles that pair each leader with blocks of bucket members with similar sketches."""
    pairs = (
        members.where("node <> leader")
        .groupBy("node", "leader")
        .agg(F.max("bucket_weight").alias("bucket_weight"))
    )
    leader_sketches = texts.selectExpr("node AS leader", "sketch AS leading")
    bit_diffs = "zip_with(sketch, leading, (own, other) -> bit_count(own ^ other))"
    return (
        look_up(pairs, leader_sketches, "leader", "node")
        .join(texts.select("node", "sketch"), "node")
        .where(
            f"aggregate({bit_diffs}, 0, (total, n) -> total + n) <= {sketcher.max_distance}"
        )
        .selectExpr(
            f"xxhash64(leader, {_block_index_sql('bucket_weight', block_weight)}) AS tile",
            "stack(2, leader, true, false, node, false, true) AS (node, on_left, on_right)",
        )
        .distinct()
        .withColumn("component", F.col("node"))
    )


def _build_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    sketcher: Sketcher,
    block_weight: int,
) -> DataFrame:
    """Build tiles for unresolved pairs by block, using prefix filtering for high-fanout blocks."""
    blocks, block_tiles = _find_block_pairs(members, components, block_weight)
    tile_counts = with_group_aggregates(
        block_tiles, "block", "tile", F.count("*").alias("tiles")
    )
    is_high_fanout = (
        f"max(tiles) OVER (PARTITION BY tile) > {_TILES_PER_BLOCK} AS crowded"
    )
    tiles, metrics = materialize_with_metrics(
        tile_counts.selectExpr("* EXCEPT (tiles)", is_high_fanout),
        crowded="bool_or(crowded)",
    )
    tile_nodes = look_up(tiles.where("NOT crowded"), blocks, "block", "tile").drop(
        "block", "crowded"
    )
    if not metrics["crowded"]:
        return tile_nodes
    high_fanout_nodes = blocks.join(
        tiles.where("crowded").select("block").distinct(), "block"
    ).drop("block")
    buckets = _build_prefix_filter_buckets(high_fanout_nodes, texts, sketcher)
    return tile_nodes.unionByName(_build_bucket_tiles(buckets, block_weight))


def _find_block_pairs(
    members: DataFrame, components: DataFrame, block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return each unresolved node's block, and a tile per block pair with an unresolved node pair.

    A bucket's *outsiders* are the nodes outside its leader's component; every unresolved pair has
    one. Each node is assigned to a block of its heaviest unresolved bucket, so nodes that collide
    in many bands are compared in a single tile. Outsiders get separate blocks, so comparing a few
    of them with a large cluster takes only one pass.
    """
    unresolved = materialize(
        with_group_aggregates(
            _with_component(members, components),
            "bucket",
            "node",
            F.expr("min(component) FILTER (WHERE node <> leader) AS lowest"),
            F.expr("max(component) FILTER (WHERE node <> leader) AS highest"),
            F.expr("min(component) FILTER (WHERE node = leader) AS leading"),
            having="lowest < highest",
        )
        .where("node <> leader")
        .selectExpr(
            "* EXCEPT (leader, lowest, highest)", "component <> leading AS outsider"
        )
    )
    node_groups = unresolved.groupBy("node", "component", "weight").agg(
        F.expr(
            "max(struct(bucket_weight, xxhash64(leading, outsider) AS home)).home AS home"
        )
    )
    blocks = materialize(
        with_group_aggregates(
            node_groups, "home", "node", F.sum("weight").alias("total")
        ).selectExpr(
            "node",
            "component",
            f"xxhash64(home, {_block_index_sql('total', block_weight)}) AS block",
        )
    )
    bucket_blocks = materialize(
        unresolved.join(blocks, "node")
        .groupBy("bucket", "block")
        .agg(F.bool_or("outsider").alias("outsider"))
    )
    outsider_blocks = bucket_blocks.where("outsider").selectExpr(
        "bucket", "block AS other"
    )
    tiles = (
        look_up(bucket_blocks, outsider_blocks, "bucket", "block")
        .selectExpr("least(block, other) AS first", "greatest(block, other) AS second")
        .distinct()
        .selectExpr("*", "explode(array_distinct(array(first, second))) AS block")
        .selectExpr(
            "block",
            "xxhash64(first, second) AS tile",
            "block = first AS on_left",
            "block = second AS on_right",
        )
    )
    return blocks, tiles


def _build_prefix_filter_buckets(
    nodes: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Bucket nodes so that any two similar nodes in different components share a bucket.

    Applies the exact prefix and positional filters of Xiao et al. (2008). Two sets collide on their
    rarest shared shingle, in the size class of the smaller set. Their overlap cannot exceed the
    shingles remaining in either from that position, which bounds the size of a match (``reach``).
    So a text with enough unique shingles is never assigned to the buckets of frequent shingles.
    """
    numerator, denominator = _threshold_ratio(sketcher)

    def extract_shingles(text_batch: pa.Array) -> dict:
        shingle_sets = [
            shingles.view(np.int64) for shingles in sketcher.shingle_sets(text_batch)
        ]
        return {"shingles": pa.array(shingle_sets, pa.list_(pa.int64()))}

    def size_class_sql(size_expr: str) -> str:
        return f"floor(log({max(denominator / numerator, 1.1)}D, {size_expr}))"

    sized_nodes = with_group_aggregates(
        nodes, "component", "node", F.count("*").alias("component_size")
    )
    node_texts = sized_nodes.join(texts.select("node", "text"), "node")
    node_shingles = materialize(
        map_texts(node_texts, extract_shingles, "shingles array<long>").selectExpr(
            "* EXCEPT (text)", "bigint(size(shingles)) AS size"
        )
    )
    shared_shingles = with_group_aggregates(
        node_shingles.selectExpr("node", "component", "explode(shingles) AS shingle"),
        "shingle",
        "node",
        F.expr("count(*) AS holders"),
        F.expr("min(component) < max(component) AS mixed"),
        having="mixed",
    )
    n_remaining = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS n_left"
    )
    size_classes = f"sequence({size_class_sql('least_size')}, {size_class_sql('least(size, reach)')})"
    prefixes = materialize(
        shared_shingles.selectExpr("node", "shingle", n_remaining)
        .join(node_shingles.drop("shingles"), "node")
        .withColumn(
            "reach",
            F.expr(f"n_left * {numerator + denominator}L div {numerator} - size"),
        )
        .withColumn(
            "least_size",
            F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}"),
        )
        .where("reach >= least_size")
        .selectExpr("*", f"explode({size_classes}) AS size_class")
        .selectExpr(
            "* EXCEPT (shingle, n_left, least_size, size_class)",
            "xxhash64(shingle, size_class) AS bucket",
            f"reach >= size AND size_class = {size_class_sql('size')} AS may_be_smaller",
        )
    )
    return with_group_aggregates(
        prefixes,
        "bucket",
        "node",
        F.expr("min(size) FILTER (WHERE may_be_smaller) AS smallest"),
        F.expr("max(reach) FILTER (WHERE may_be_smaller) AS furthest"),
    ).where("reach >= smallest AND size <= furthest")


def _build_bucket_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split each bucket into blocks and pair each outsider block with every block of the bucket.

    Buckets with identical members are deduplicated. Outsiders are the nodes outside the bucket's
    largest component, or all members if they fit in one block.
    """
    weight = f"size + {_MEMBER_WEIGHT} AS weight"
    unresolved = with_group_aggregates(
        materialize(
            members.selectExpr("bucket", "node", "component", "component_size", weight)
        ),
        "bucket",
        "node",
        F.expr("min(component) < max(component) AS mixed"),
        F.expr("max(struct(component_size, component)).component AS leading"),
        F.expr(f"sum(weight) <= {block_weight} AS fits"),
        F.expr("bit_xor(xxhash64(node)) AS company"),
        having="mixed",
    )
    deduped = unresolved.selectExpr(
        "company",
        "node",
        "component",
        "weight",
        "fits OR component <> leading AS outsider",
    ).distinct()
    with_block_counts = with_group_aggregates(
        materialize(deduped),
        "company",
        "node",
        F.expr(f"ceil(sum(if(outsider, weight, 0)) / {block_weight}) AS n_outer"),
        F.expr(f"ceil(sum(if(outsider, 0, weight)) / {block_weight}) AS n_inner"),
    )
    return with_block_counts.selectExpr(
        "*",
        "if(outsider, pmod(hash(node), n_outer), n_outer + pmod(hash(node), n_inner)) AS block",
        "explode(sequence(0, n_outer + if(outsider, n_inner, 0) - 1)) AS other",
    ).selectExpr(
        "node",
        "component",
        "xxhash64(company, least(block, other), greatest(block, other)) AS tile",
        "block <= other AS on_left",
        "block >= other AS on_right",
    )


def _threshold_ratio(sketcher: Sketcher) -> tuple[int, int]:
    return Fraction(sketcher.similarity).limit_denominator(10**6).as_integer_ratio()


def _find_tile_edges(sketcher: Sketcher, tile: pa.Table) -> pa.Table:
    """Merge components of similar left and right texts, emitting at most one edge per tile row."""
    bands, sketches = (
        tile[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )
    shingle_sets = sketcher.shingle_sets(tile["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = arrays.lengths_to_offsets(sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    last_seen_row = np.full(len(shingle_ids), -1)
    numerator, denominator = _threshold_ratio(sketcher)

    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    max_distance = sketcher.max_distance
    right_rows = np.flatnonzero(tile["on_right"].to_numpy())
    for row in np.flatnonzero(tile["on_left"].to_numpy()):
        candidates = right_rows[components[right_rows] != components[row]]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        candidates = candidates[distances <= max_distance]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            == row
        )
        overlap = arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(sizes[candidates])
        )
        matches = candidates[
            denominator * overlap
            >= numerator * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            to_merge = np.append(components[matches], components[row])
            components[np.isin(components, to_merge)] = to_merge.min()
    changed = components != initial_components
    return pa.table(
        {"node": initial_components[changed], "component": components[changed]}
    )
