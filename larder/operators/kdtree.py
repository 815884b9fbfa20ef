"""K-d trees over NumPy arrays, used inside tasks to route and search a batch of points."""

import numpy as np

_LEAF_SIZE = 16

# Number of (query, node) pairs processed per batch. This bounds the memory use of a search.
_BLOCK_PAIRS = 1 << 14


class KdTree:
    """A fixed-depth k-d tree with median splits. Every reachable leaf has at least one point.

    The root is node 1. From node n, a point goes to node 2n + 1 if it is above the split, else 2n.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axes = np.zeros(2**depth, dtype=np.int8)
        self.cuts = np.full(2**depth, np.inf)
        self.floors = np.full(2 ** (depth + 1), -np.inf)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if (
                node >= 2**depth
                or not len(node_points)
                or not np.ptp(node_points, axis=0).any()
            ):
                continue
            axis = self.axes[node] = np.ptp(node_points, axis=0).argmax()
            values = node_points[:, axis]
            is_left = (values <= np.median(values)) & (values < values.max())
            left_max = values[is_left].max()
            right_min = values[~is_left].min()
            self.cuts[node] = min(
                (left_max + right_min) / 2, np.nextafter(right_min, left_max)
            )
            stack += [
                (2 * node, node_points[is_left]),
                (2 * node + 1, node_points[~is_left]),
            ]

    def set_floors(self, leaves: np.ndarray, levels: np.ndarray) -> None:
        """Store the minimum level of each subtree, given the levels of the leaves."""
        self.floors[:] = np.inf
        for height in range(self.depth + 1):
            np.minimum.at(self.floors, leaves >> height, levels)

    def leaves(
        self, points: np.ndarray, max_levels: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each point's leaf, taking the sibling of any subtree above its maximum level."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
            nodes ^= self.floors[nodes] > max_levels
        return nodes

    def other_leaves(
        self, points: np.ndarray, radii: np.ndarray, max_levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with the other leaves within its radius and maximum level."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        cell_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offsets = points[rows, axes] - self.cuts[nodes]
            nodes = 2 * nodes + (split_offsets > 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), axes] = split_offsets
            visit_near = self.floors[nodes] <= max_levels[rows]
            visit_far = self.floors[nodes ^ 1] <= max_levels[rows]
            visit_far &= np.square(far_offsets).sum(axis=1) < np.square(radii[rows])
            rows = np.concatenate([rows[visit_near], rows[visit_far]])
            nodes = np.concatenate([nodes[visit_near], nodes[visit_far] ^ 1])
            cell_offsets = np.concatenate(
                [cell_offsets[visit_near], far_offsets[visit_far]]
            )
        is_other_leaf = nodes != self.leaves(points, max_levels)[rows]
        return rows[is_other_leaf], nodes[is_other_leaf]


class BoxTree:
    """A balanced tree with equal-sized leaves and a bounding box and minimum level per node.

    Nodes are numbered as in ``KdTree``. Coordinates are stored contiguously per axis.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        rows = _deduplicate_points(points, levels)
        self.depth = ((len(rows) - 1) // _LEAF_SIZE).bit_length()
        num_leaves = 2**self.depth
        # Pad the leaves to equal size with repeated points, which does not affect the results.
        rows = np.resize(rows, (1, -(-len(rows) // num_leaves) * num_leaves))
        coords = np.ascontiguousarray(points.T)
        for _ in range(self.depth):
            axes = np.ptp(
                coords.take(rows[:, :: rows.shape[1] // 32 + 1].T, 1), axis=1
            ).argmax(0)
            order = coords[axes[:, None], rows].argpartition(rows.shape[1] // 2, axis=1)
            rows = np.take_along_axis(rows, order, axis=1).reshape(2 * len(rows), -1)
        self.rows = np.sort(rows, axis=1)
        self.points, self.levels = coords.take(self.rows, 1), levels[self.rows]
        leaf_coords = coords.take(self.rows.T, 1)
        self.lows = _aggregate_bottom_up(np.minimum, leaf_coords.min(axis=1))
        self.highs = _aggregate_bottom_up(np.maximum, leaf_coords.max(axis=1))
        self.floors = _aggregate_bottom_up(np.minimum, self.levels.min(axis=1))


class _NearestSearchState:
    """Tracks the nearest point so far, and its squared distance, for each query in a batch."""

    def __init__(
        self,
        tree: BoxTree,
        queries: np.ndarray,
        radii: np.ndarray,
        max_levels: np.ndarray,
    ) -> None:
        self.tree = tree
        self.queries = np.ascontiguousarray(queries.T)
        self.limits = max_levels
        self.found = np.full(len(queries), -1)
        self.squares = np.square(radii)

    def run(self) -> None:
        """Descend into the nearer child, then backtrack through the skipped siblings."""
        rows = np.arange(len(self.found))
        nodes = np.ones(len(self.found), dtype=np.int64)
        backtrack_stack = []
        for _ in range(self.tree.depth):
            left_sq_dists = self._gaps(rows, 2 * nodes)
            right_sq_dists = self._gaps(rows, 2 * nodes + 1)
            nodes = 2 * nodes + (right_sq_dists < left_sq_dists)
            backtrack_stack.append(
                (rows, nodes ^ 1, np.maximum(left_sq_dists, right_sq_dists))
            )
            rows, nodes = self._in_reach(
                rows, nodes, np.minimum(left_sq_dists, right_sq_dists)
            )
        self._explore(rows, nodes, 0)
        for height, siblings in enumerate(reversed(backtrack_stack)):
            self._explore(*self._in_reach(*siblings), height)

    def _explore(self, rows: np.ndarray, nodes: np.ndarray, height: int) -> None:
        batch_size = _BLOCK_PAIRS if height else _BLOCK_PAIRS // 4
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            batch_nodes = nodes[start : start + batch_size]
            if height:
                batch_rows = batch_rows.repeat(2)
                batch_nodes = (2 * batch_nodes).repeat(2)
                batch_nodes[1::2] += 1
                self._explore(
                    *self._in_reach(
                        batch_rows, batch_nodes, self._gaps(batch_rows, batch_nodes)
                    ),
                    height - 1
                )
            else:
                self._compare(batch_rows, batch_nodes - 2**self.tree.depth)

    def _gaps(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances to bounding boxes; infinite if all levels exceed the limit."""
        sq_dists = np.where(
            self.tree.floors.take(nodes) <= self.limits.take(rows), 0.0, np.inf
        )
        for query_coords, lower_bounds, upper_bounds in zip(
            self.queries, self.tree.lows, self.tree.highs
        ):
            coords = query_coords.take(rows)
            deltas = lower_bounds.take(nodes)
            np.minimum(
                np.maximum(deltas, coords, out=deltas),
                upper_bounds.take(nodes),
                out=deltas,
            )
            deltas -= coords
            sq_dists += np.square(deltas, out=deltas)
        return sq_dists

    def _in_reach(
        self, rows: np.ndarray, nodes: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero((gaps <= self.squares.take(rows)) & (gaps < np.inf))
        return rows.take(candidates), nodes.take(candidates)

    def _compare(self, rows: np.ndarray, leaves: np.ndarray) -> None:
        exceeds_limit = (
            self.tree.levels.take(leaves, 0) > self.limits.take(rows)[:, None]
        )
        sq_dists = np.where(exceeds_limit, np.inf, 0.0)
        for query_coords, target_coords in zip(self.queries, self.tree.points):
            deltas = target_coords.take(leaves, 0)
            deltas -= query_coords.take(rows)[:, None]
            sq_dists += np.square(deltas, out=deltas)
        positions = sq_dists.argmin(axis=1)
        min_sq_dists = sq_dists[np.arange(len(rows)), positions]
        nearest = self.tree.rows[leaves, positions]
        self.found[rows[min_sq_dists < self.squares[rows]]] = np.iinfo(
            self.found.dtype
        ).max
        np.minimum.at(self.squares, rows, min_sq_dists)
        is_best = min_sq_dists == self.squares[rows]
        np.minimum.at(self.found, rows[is_best], nearest[is_best])


def find_nearest(
    queries: np.ndarray,
    targets: np.ndarray,
    radii: np.ndarray,
    max_levels: np.ndarray | float = 0.0,
    levels: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest target and distance, or -1 and the radius if none is nearer.

    Only targets whose level is at most the query's maximum level are eligible. Among targets with
    identical coordinates the lowest level is chosen; other ties go to the lowest index.
    """
    max_levels = np.broadcast_to(max_levels, len(queries))
    levels = np.broadcast_to(levels, len(targets))
    tree = BoxTree(targets, levels)
    nearest = np.full(len(queries), -1)
    distances = radii.copy()
    eligible_rows = np.flatnonzero(max_levels >= levels.min())
    for rows in np.array_split(eligible_rows, len(eligible_rows) // _BLOCK_PAIRS + 1):
        search = _NearestSearchState(tree, queries[rows], radii[rows], max_levels[rows])
        search.run()
        min_distances = np.sqrt(search.squares)
        is_match = (search.found >= 0) & (min_distances < radii[rows])
        nearest[rows[is_match]], distances[rows[is_match]] = (
            search.found[is_match],
            min_distances[is_match],
        )
    return nearest, distances


def _deduplicate_points(points: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each distinct point's lowest-level row. Sorting by a projection groups duplicates."""
    projection = sum(
        values * np.sqrt(axis + np.pi) for axis, values in enumerate(points.T)
    )
    order = np.lexsort((levels, projection))
    is_first = np.ones(len(points), dtype=bool)
    is_first[order[1:]] = np.diff(points.take(order, 0), axis=0).any(axis=1)
    return np.flatnonzero(is_first)


def _aggregate_bottom_up(merge: np.ufunc, leaf_values: np.ndarray) -> np.ndarray:
    """Aggregate leaf values up the tree. The result's last axis is indexed by node number."""
    layers = [leaf_values]
    while layers[0].shape[-1] > 1:
        layers.insert(0, merge(layers[0][..., ::2], layers[0][..., 1::2]))
    return np.concatenate([layers[0], *layers], axis=-1)
