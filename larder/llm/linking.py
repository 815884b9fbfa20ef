"""Find connected components of matching pairs within groups, without materializing the pairs.

Each task processes a bounded tile of a group, compares only members that are not yet connected,
and emits one edge per member. A group too large for one tile is first split into blocks that share
a pivot node, which resolves a large cluster of near-duplicates in linear time. Only the unmatched
nodes, those not connected to the pivot, are then compared against all blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import slices_from_boundaries, rebatch_by_group
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.components import connected_components
from larder.operators.joins import lookup
from larder.settings import MIN_PART_ROWS, SHUFFLE_PARTITIONS
from larder.sources.scratch import Measured, materialize, materialize_measured

# Takes a tile's payloads and returns a function of (index, candidate indices) -> matching indices.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 2 << 20

# Up to this many blocks of unmatched nodes, comparing them is cheaper than finding isolated nodes.
_FEW_BLOCKS = 8

# The pivot sorts first, so it becomes the root of its component. All groups use the same order,
# so groups with mostly the same members produce mostly the same edges.
_NODE_ORDER = "struct(xxhash64(node), node)"


def connect_within_groups(
    members: DataFrame,
    matcher: Matcher,
    find_isolated: Callable[[DataFrame], DataFrame],
) -> Measured:
    """Return the ``component`` of each ``node`` that matches another node in the same ``group``.

    ``members`` must also have the ``payload`` column that ``matcher`` compares. When many nodes
    are unmatched, ``find_isolated`` receives the nodes of the large groups and returns a subset
    known to match none of the others.
    """
    block_rows = MIN_PART_ROWS.get(members.sparkSession)
    load_expr = f"greatest(1 / {block_rows}, length(payload) / {_BLOCK_BYTES})"
    members = materialize(with_columns(members, load=f"least({load_expr}, 0.5)"))
    group_sizes = aggregate_by(
        members,
        ["group"],
        "ceil(sum(load)) AS blocks",
        f"min_by(node, {_NODE_ORDER}) AS pivot",
    )
    large_groups = materialize_measured(group_sizes.filter("blocks > 1"))
    enriched = lookup(members, large_groups, ["group"], spread_by=["node"], how="left")
    block_expr = "pmod(xxhash64(node), nvl(blocks, 1))"
    tiles_expr = f"if(node = pivot, sequence(0L, blocks - 1), array({block_expr}))"
    edges = materialize(_link_tiles(enriched, tiles_expr, matcher))
    if large_groups.rows:
        large_group_nodes = enriched.filter("blocks > 1").join(
            edges, ["group", "node"], "left"
        )
        large_group_nodes = with_columns(
            large_group_nodes, stray="node != pivot AND NOT root <=> pivot"
        )
        edges = edges.union(
            _link_unmatched_nodes(
                materialize(large_group_nodes), matcher, find_isolated
            )
        )
    return connected_components(edges, "node", "root")


def _link_unmatched_nodes(
    members: DataFrame,
    matcher: Matcher,
    find_isolated: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    block_counts = _count_unmatched_blocks(members)
    if block_counts.totals["most"] > _FEW_BLOCKS:
        isolated_nodes = materialize_measured(
            find_isolated(members.select("node").distinct())
        )
        members = lookup(
            members, isolated_nodes, ["node"], spread_by=["group"], how="anti"
        )
        block_counts = _count_unmatched_blocks(members)
    # Tile i * blocks + j holds block i of the unmatched nodes and block j of the whole group.
    tile_row = "pmod(xxhash64(node), stray_blocks)"
    tile_col = "pmod(xxhash64(node), blocks)"
    tiles_expr = f"""array_union(
        transform(sequence(0L, stray_blocks - 1), i -> i * blocks + {tile_col}),
        if(stray, transform(sequence(0L, blocks - 1), j -> {tile_row} * blocks + j), array()))"""
    return _link_tiles(
        lookup(members, block_counts, ["group"], spread_by=["node"]),
        tiles_expr,
        matcher,
    )


def _count_unmatched_blocks(members: DataFrame) -> Measured:
    block_counts = aggregate_by(
        members.filter("stray"), ["group"], "ceil(sum(load)) AS stray_blocks"
    )
    return materialize_measured(block_counts, most="nvl(max(stray_blocks), 0)")


def _link_tiles(members: DataFrame, tiles_expr: str, matcher: Matcher) -> DataFrame:
    # Tiles are small but CPU-heavy. An explicit partition count stops AQE coalescing them by size.
    num_partitions = SHUFFLE_PARTITIONS.get(members.sparkSession)
    return (
        members.selectExpr("group", f"explode({tiles_expr}) AS tile", "node", "payload")
        .repartition(num_partitions, "group", "tile")
        .sortWithinPartitions("group", "tile", F.expr(_NODE_ORDER))
        .mapInArrow(
            partial(_link_batches, matcher=matcher),
            "group bigint, node bigint, root bigint",
        )
    )


def _link_batches(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for table, boundaries in rebatch_by_group(batches, ["group", "tile"]):
        groups = table["group"].to_numpy()
        nodes = table["node"].to_numpy()
        roots = np.empty_like(nodes)
        for tile in slices_from_boundaries(boundaries):
            roots[tile] = nodes[tile][
                _find_component_roots(table["payload"][tile].to_pylist(), matcher)
            ]
        non_root = roots != nodes
        columns = {
            "group": groups[non_root],
            "node": nodes[non_root],
            "root": roots[non_root],
        }
        yield pa.record_batch(columns)


def _find_component_roots(payloads: list[bytes], matcher: Matcher) -> np.ndarray:
    """Return, for each member of a tile, the lowest index in its connected component."""
    find_matches = matcher(payloads)
    roots = np.arange(len(payloads))
    for i in range(len(payloads) - 1):
        candidates = i + 1 + (roots[i + 1 :] != roots[i]).nonzero()[0]
        if len(candidates) and len(matches := find_matches(i, candidates)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[matches]] = merge_mask[roots[i]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots
