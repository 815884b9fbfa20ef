"""Exact nearest-neighbour join between two large tables of low-dimensional points."""

import math
import sys
from collections.abc import Sequence
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from larder.functions.literals import collection_literal
from larder.operators import kdtree
from larder.operators.columns import union_by_name, aggregate_by, with_columns
from larder.operators.joins import TILE_COLUMNS, tile
from larder.operators.kdtree import KdTree, find_nearest
from larder.operators.ordering import deduplicate_by_key
from larder.settings import MIN_PART_ROWS, SHUFFLE_PARTITIONS
from larder.sources.scratch import materialize, materialize_measured

# Serialize the search code with each task, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_DEPTH = 15
_SAMPLE_PER_CELL = 32

# Larger cells mean fewer cross-cell searches, so cells grow as long as each task gets several.
_CELLS_PER_TASK = 4
_MAX_CELL_ROWS = 1 << 17

# A tile fits several average cells, so only oversized cells are split. Once the tree reaches its
# maximum depth, cell size grows, and tile size scales with it up to what fits in a task's memory.
_PARTS_PER_CELL = 4
_CELLS_PER_TILE = 8
_MAX_TILE_ROWS = 4_000_000


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    coord_cols: Sequence[str],
    within: float = math.inf,
    level: str | None = None,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return each query ``id`` with its nearest target ``neighbour`` and Euclidean ``distance``.

    Both tables need a unique ``id`` and finite ``coord_cols``; ``queries`` is read twice. Queries
    with no target nearer than ``within`` are omitted. If ``level`` names a column of both tables, a
    target is eligible only if its value is at most the query's. Targets may instead have several
    level columns, listed in ``kinds``. A query's ``kind`` is then the zero-based index of the
    column to compare against, and targets where that column is null are excluded.

    A sample of the targets partitions the space into balanced cells. Each query first searches its
    own cell, then only the cells nearer than its best match; cells whose minimum level is too high
    are pruned. Targets with identical coordinates are deduplicated, and oversized cells are tiled.
    """
    spark = queries.sparkSession
    level_expr = f"double({level or 0})"
    level_cols = {
        f"level_{i}": f"double({name})" for i, name in enumerate(kinds or [level_expr])
    }
    points = materialize_measured(
        with_columns(targets, **level_cols).select("id", *coord_cols, *level_cols)
    )
    balanced_cell_rows = points.rows // (
        _CELLS_PER_TASK * SHUFFLE_PARTITIONS.get(spark)
    )
    cell_rows = max(
        _PARTS_PER_CELL * MIN_PART_ROWS.get(spark),
        min(balanced_cell_rows, _MAX_CELL_ROWS),
    )
    depth = min((points.rows // cell_rows).bit_length(), _MAX_DEPTH)
    tile_rows = min(
        _CELLS_PER_TILE * max(cell_rows, points.rows >> depth), _MAX_TILE_ROWS
    )
    sample_fraction = min(_SAMPLE_PER_CELL * 2**depth / max(points.rows, 1), 1.0)
    sample = points.frame.select(*coord_cols).sample(sample_fraction, seed=0).toArrow()
    cell_tree = KdTree(
        np.unique(_extract_coordinates(sample, coord_cols), axis=0), depth
    )
    cell_targets = _with_cell(points.frame, coord_cols, [cell_tree])
    trees = [deepcopy(cell_tree) for _ in level_cols]
    if depth:
        min_level_exprs = (f"nvl(min({name}), double('inf'))" for name in level_cols)
        cell_stats = aggregate_by(
            cell_targets, ["cell"], "count(*)", *min_level_exprs
        ).toArrow()
        cell_ids, sizes, *min_levels_by_kind = (
            column.to_numpy() for column in cell_stats.columns
        )
        for tree, min_levels in zip(trees, min_levels_by_kind):
            tree.set_floors(cell_ids, min_levels)
        cell_targets = _deduplicate_targets(
            cell_targets,
            coord_cols,
            list(level_cols),
            cell_ids[sizes > tile_rows].tolist(),
        )

    def search_cells(
        cell_queries: DataFrame, routing_trees: Sequence[KdTree | None]
    ) -> DataFrame:
        tiled_dfs = tile(
            cell_queries,
            cell_targets,
            ["cell"],
            left_id="id",
            right_id="id",
            side=tile_rows,
        )
        query_groups, target_groups = (
            df.groupBy("cell", *TILE_COLUMNS) for df in tiled_dfs
        )
        output_fields = [
            *cell_queries.dtypes,
            ("neighbour", dict(targets.dtypes)["id"]),
        ]
        return query_groups.cogroup(target_groups).applyInArrow(
            lambda left, right: pa.concat_tables(
                _search_tile(left, right, coord_cols, kind, tree)
                for kind, tree in enumerate(routing_trees)
            ),
            ", ".join(map(" ".join, output_fields)),
        )

    constraint_exprs = (
        f"{level_expr} AS level",
        f"int({'kind' if kinds else 0}) AS kind",
    )
    initial_queries = queries.selectExpr(
        "id", *coord_cols, *constraint_exprs, f"double('{within}') AS distance"
    )
    first_pass = materialize(
        search_cells(
            _with_cell(initial_queries, coord_cols, trees), routing_trees=trees
        )
    )
    second_pass = search_cells(
        first_pass.filter("cell IS NOT NULL").drop("neighbour"),
        routing_trees=[None] * len(trees),
    )
    candidates = first_pass.unionByName(second_pass).select(
        "id", "neighbour", "distance"
    )
    return deduplicate_by_key(
        candidates.filter("neighbour IS NOT NULL"), ["id"], ["distance", "neighbour"]
    )


def _with_cell(
    points: DataFrame, coord_cols: Sequence[str], trees: Sequence[KdTree]
) -> DataFrame:
    """Add each point's ``cell``, traversing the tree in SQL to avoid serializing rows to Python.

    The per-kind trees differ only in their minimum levels. Each step is a projection, since Spark
    compiles projections but interprets lambdas; ``_node`` is the index within its layer. The final
    ``explode`` prevents filters on the cell from being pushed down and inlining every step.
    """
    tree = trees[0]
    passthrough_cols = [*points.columns, "_spot"]
    routed = points.selectExpr(
        "*", f"array({', '.join(coord_cols)}) AS _spot", "0 AS _node"
    )
    for layer in range(tree.depth):
        nodes, children = slice(1 << layer, 2 << layer), slice(2 << layer, 4 << layer)
        axis = (
            f"get({collection_literal(tree.axes[nodes].tolist(), 'array<int>')}, _node)"
        )
        split_value = f"get({collection_literal(tree.cuts[nodes].tolist(), 'array<double>')}, _node)"
        routed = routed.selectExpr(
            *passthrough_cols,
            f"(_node << 1) | int(get(_spot, {axis}) > {split_value}) _node",
        )
        if any(
            kind_tree.floors[children].max() > kind_tree.floors[1]
            for kind_tree in trees
        ):
            min_levels = np.concatenate(
                [kind_tree.floors[children] for kind_tree in trees]
            ).tolist()
            min_level = f"get({collection_literal(min_levels, 'array<double>')}, (kind << {layer + 1}) | _node)"
            routed = routed.selectExpr(
                *passthrough_cols, f"_node ^ int({min_level} > level) AS _node"
            )
    return routed.selectExpr(
        *points.columns, f"explode(array(_node + {2**tree.depth}L)) AS cell"
    )


def _deduplicate_targets(
    targets: DataFrame,
    coord_cols: Sequence[str],
    level_cols: Sequence[str],
    hot_cells: list[int],
) -> DataFrame:
    """Keep one target per point and kind in ``hot_cells``, so duplicates create no extra tiles."""
    if not hot_cells:
        return targets
    in_hot_cell = targets["cell"].isin(hot_cells)
    by_kind = {
        name: targets.filter(in_hot_cell).select("id", *coord_cols, name, "cell")
        for name in level_cols
    }
    deduped = union_by_name(
        deduplicate_by_key(df.dropna(), coord_cols, [name, "id"])
        for name, df in by_kind.items()
    )
    return targets.filter(~in_hot_cell).unionByName(materialize(deduped))


def _search_tile(
    queries: pa.Table,
    targets: pa.Table,
    coord_cols: Sequence[str],
    kind: int,
    routing_tree: KdTree | None,
) -> pa.Table:
    """Return this tile's matches (with a null cell) and the cells to search next, for one kind."""
    queries = queries.filter(queries["kind"].to_numpy() == kind)
    targets = targets.filter(targets[f"level_{kind}"].is_valid())
    query_points = _extract_coordinates(queries, coord_cols)
    max_levels = queries["level"].to_numpy()
    nearest = np.full(len(query_points), -1)
    distances = queries["distance"].to_numpy()
    if queries.num_rows and targets.num_rows:
        targets = targets.sort_by("id")
        target_points = _extract_coordinates(targets, coord_cols)
        levels = targets[f"level_{kind}"].to_numpy()
        nearest, distances = find_nearest(
            query_points, target_points, distances, max_levels, levels
        )
    rows, cells = (
        routing_tree.other_leaves(query_points, distances, max_levels)
        if routing_tree
        else (nearest[:0],) * 2
    )
    matched_rows = np.flatnonzero(nearest >= 0)
    neighbours = np.concatenate([nearest[matched_rows], np.full(len(rows), -1)])
    cells = np.concatenate([np.full(len(matched_rows), -1), cells])
    rows = np.concatenate([matched_rows, rows])
    forwarded_rows = pa.array(rows, mask=cells < 0)
    return pa.table(
        {
            "id": queries["id"].take(rows),
            **{
                name: queries[name].take(forwarded_rows)
                for name in (*coord_cols, "level", "kind")
            },
            "distance": distances[rows],
            "cell": pa.array(cells, mask=cells < 0),
            "neighbour": targets["id"].take(pa.array(neighbours, mask=neighbours < 0)),
        }
    )


def _extract_coordinates(table: pa.Table, coord_cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in coord_cols])
