"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import Measured, materialize_measured


def connected_components(edges: DataFrame, src: str, dst: str) -> Measured:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    Each iteration merges every node with a neighbour, as in Boruvka's algorithm, and rewrites the
    edges to connect the merged nodes. Neighbours are chosen by hash, so even a chain shrinks
    geometrically, and each iteration processes only the remaining edges.
    """
    remaining = _normalize_edges(edges.selectExpr(f"{src} AS a", f"{dst} AS b"))
    if not remaining.rows:
        return remaining.narrowed(remaining.frame.toDF("node", "component"))
    contractions = []
    while remaining.rows:
        contractions.append(_contract_neighbours(remaining.frame))
        src_relabelled = _relabel_nodes(
            remaining.frame, "a", contractions[-1], spread_by="b"
        )
        remaining = _normalize_edges(
            _relabel_nodes(
                src_relabelled.distinct(), "b", contractions[-1], spread_by="a"
            )
        )
    components = contractions.pop()
    while contractions:
        relabelled = _relabel_nodes(
            contractions.pop().frame, "component", components, spread_by="node"
        )
        components = materialize_measured(relabelled)
    return components


def _normalize_edges(edges: DataFrame) -> Measured:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_measured(ordered.distinct())


def _contract_neighbours(edges: DataFrame) -> Measured:
    """Map each node to a representative by following min-hash neighbour pointers for four hops.

    The pointers lead to two-node cycles, so the smaller of the last two nodes visited is the same
    for all nodes that have reached the same cycle.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    pointers = materialize_measured(
        aggregate_by(
            directed_edges,
            ["node"],
            "min_by(neighbour, xxhash64(neighbour)) AS component",
        )
    )
    walks = pointers.frame
    for _ in range(3):
        walks = _relabel_nodes(
            with_columns(walks, before="component"), "component", pointers, "node"
        )
    return materialize_measured(
        walks.selectExpr("node", "least(before, component) AS component")
    )


def _relabel_nodes(
    frame: DataFrame, column: str, mapping: Measured, spread_by: str
) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    lookup_table = mapping.narrowed(mapping.frame.toDF(column, "_renamed"))
    joined = lookup(frame, lookup_table, [column], spread_by=[spread_by], how="left")
    relabel_expr = f"nvl(_renamed, {column}) AS {column}"
    return joined.selectExpr(
        *(relabel_expr if name == column else name for name in frame.columns)
    )
