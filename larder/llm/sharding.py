"""Size-balanced sharding that uses a k-d tree to co-locate rows with similar metadata.

Every dimension is normalized to the same range: numeric values are min-max scaled, and other values
are hashed first. Each node is split at the weighted median of its widest dimension. A row hash in
the low bits of each coordinate breaks ties, so a split can fall within a heavily skewed value, such
as one shared by a third of the rows. All nodes of a level are split together, in passes over a
narrow projection of the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from larder.functions.literals import collection_literal
from larder.llm.offsets import with_offsets
from larder.llm.rows import pack_row, unpack_row
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import Measured, materialize, materialize_measured

_COORDINATE_BITS = 22
_TIE_BITS = 40
_MAX_KEY = 1 << (_COORDINATE_BITS + _TIE_BITS)

# Number of histogram bins per pass of the weighted median search.
_BINS = 4096

# Groups larger than this fraction of a shard may be split across shards.
_GROUP_SHARE = 0.05


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str,
    identity: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in hash order.

    ``dimensions``, ``size`` (bytes), ``identity`` and ``group`` are SQL expressions. Specify either
    the number of ``shards`` or the ``target_bytes`` per shard. A node with an odd number of shards
    is split at the corresponding quantile instead of the median. Rows in the same ``group`` are
    assigned to the same shard unless the group exceeds 5% of the shard size.

    Every input row is returned exactly once. Null and non-finite numbers are treated as the
    dimension's minimum, other nulls as a distinct value, and null sizes as 0. Ties are broken by
    ``identity``; rows with the same identity and dimensions get adjacent slots. Existing columns
    with the output names are overwritten.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give either shards or target_bytes, as a positive number")
    packed_df = pack_row(
        df,
        point=f"array({', '.join(_coordinate_expr(df, dim) for dim in dimensions)})",
        weight=f"greatest(bigint({size}), 0)",
        tie=f"xxhash64({', '.join(identity)})",
        group_no=f"xxhash64({group or 0})",
    )
    axes = range(len(dimensions))
    projection = materialize_measured(
        packed_df.drop("row"),
        weight="nvl(sum(weight), 0)",
        lows=f"array({', '.join(f'nvl(min(point[{axis}]), 0)' for axis in axes)})",
        highs=f"array({', '.join(f'nvl(max(point[{axis}]), 0)' for axis in axes)})",
    )
    total_bytes = projection.totals["weight"]
    shards = shards or max(ceil(total_bytes / target_bytes), 1)
    groups = (
        _summarize_groups(projection.frame, _GROUP_SHARE * total_bytes / shards)
        if group
        else None
    )
    points_df = materialize(
        _with_sort_keys(projection.frame, projection, groups).select(
            "keys", "weight", "tie"
        )
    )
    shard_expr = _build_partition_tree(points_df, len(dimensions), shards).shard()
    sharded_df = with_offsets(
        with_columns(_with_sort_keys(packed_df, projection, groups), shard=shard_expr),
        "shard",
        "1L",
        ["tie", "keys", "weight"],
        outline=with_columns(points_df, shard=shard_expr),
    )
    return unpack_row(sharded_df, shard="shard", slot="offset")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet directory per shard, with file name order following slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _coordinate_expr(df: DataFrame, dimension: str) -> str:
    if isinstance(df.selectExpr(dimension).schema[0].dataType, NumericType):
        # Halve the values so that the difference between any two cannot overflow.
        return f"if(abs(double({dimension})) < double('inf'), double({dimension}) / 2, NULL)"
    return f"double(xxhash64({dimension}))"


def _summarize_groups(projection_df: DataFrame, max_weight: float) -> Measured:
    """Compute a representative point for each multi-row group and whether to keep it unsplit."""
    groups_df = aggregate_by(
        projection_df,
        ["group_no"],
        "count(*) AS members",
        "min(point) AS group_point",
        f"sum(weight) <= {max_weight} AS whole",
    )
    return materialize_measured(groups_df.filter("members > 1").drop("members"))


def _with_sort_keys(
    df: DataFrame, projection: Measured, groups: Measured | None
) -> DataFrame:
    """Add ``keys``, an array with one sort key per dimension."""
    point_expr, tiebreaker = "point", "tie"
    if groups:
        df = lookup(df, groups, ["group_no"], spread_by=["tie"], how="left")
        point_expr = "nvl(group_point, point)"
        tiebreaker = "if(whole, group_no, tie)"
    key_exprs = []
    for axis, (low, high) in enumerate(
        zip(projection.totals["lows"], projection.totals["highs"])
    ):
        normalized = (
            f"nvl(({point_expr}[{axis}] - {low!r}D) / {high - low or 1.0!r}D, 0)"
        )
        coordinate = f"bigint({normalized} * {2**_COORDINATE_BITS - 1})"
        key_exprs.append(
            f"({coordinate} << {_TIE_BITS}) + ({tiebreaker} & {2**_TIE_BITS - 1})"
        )
    return with_columns(df, keys=f"array({', '.join(key_exprs)})")


@dataclass
class _PartitionTree:
    """A k-d tree rooted at node 1. Node n routes keys <= its split to 2n and the rest to 2n + 1."""

    leaves: dict[int, range]
    depth: int = 0
    axes: dict[int, int] = field(default_factory=dict)
    cuts: dict[int, int] = field(default_factory=dict)

    def by_node(
        self, values: dict[int, int], default: int = 0, node: str = "node"
    ) -> str:
        """Return a SQL expression that looks up ``node`` in ``values``."""
        node_values = [
            values.get(node_id, default) for node_id in range(2 << self.depth)
        ]
        return f"{collection_literal(node_values, 'array<bigint>')}[{node}]"

    def key(self) -> str:
        return f"keys[int({self.by_node(self.axes)})]"

    def leaf(self) -> str:
        child_expr = (
            f"2 * node + int({self.key()} > {self.by_node(self.cuts, _MAX_KEY)})"
        )
        return f"aggregate(array_repeat(0, {self.depth}), 1, (node, level) -> {child_expr})"

    def shard(self) -> str:
        first_shard_by_node = {
            node: shards.start for node, shards in self.leaves.items()
        }
        return f"int({self.by_node(first_shard_by_node, node=self.leaf())})"

    def deepen(self) -> None:
        children = {}
        for node, shards in self.leaves.items():
            middle = _left_shard_count(shards)
            children |= {2 * node: shards[:middle], 2 * node + 1: shards[middle:]}
        self.leaves = {node: shards for node, shards in children.items() if shards}
        self.depth += 1


def _left_shard_count(shards: range) -> int:
    return (len(shards) + 1) // 2


@dataclass(frozen=True)
class _SplitSearch:
    """A key range containing a split point, and the target weight in that range below the split."""

    low: int
    high: int
    wanted: int


def _build_partition_tree(
    points_df: DataFrame, dimensions: int, shards: int
) -> _PartitionTree:
    tree = _PartitionTree({1: range(shards)})
    min_keys_expr, max_keys_expr = (
        f"array({', '.join(f'{agg_func}(keys[{axis}])' for axis in range(dimensions))})"
        for agg_func in ("min", "max")
    )
    while len(tree.leaves) < shards:
        assigned_df = with_columns(points_df, node=f"explode(array({tree.leaf()}))")
        node_stats = aggregate_by(
            assigned_df, ["node"], "sum(weight)", min_keys_expr, max_keys_expr
        ).collect()
        searches = {}
        for node, weight, low, high in node_stats:
            node_shards = tree.leaves[node]
            if len(node_shards) > 1:
                axis = tree.axes[node] = max(
                    range(dimensions), key=lambda a: high[a] - low[a]
                )
                target_weight = (
                    weight * _left_shard_count(node_shards) // len(node_shards)
                )
                searches[node] = _SplitSearch(low[axis], high[axis], target_weight)
        tree.cuts |= _find_weighted_splits(
            with_columns(assigned_df, key=tree.key()), tree, searches
        )
        tree.deepen()
    return tree


def _find_weighted_splits(
    keyed_df: DataFrame, tree: _PartitionTree, searches: dict[int, _SplitSearch]
) -> dict[int, int]:
    """Find each node's exact split key by narrowing its range to one histogram bin per pass."""
    splits = {}
    while searches:
        low = tree.by_node({node: search.low for node, search in searches.items()})
        high = tree.by_node(
            {node: search.high for node, search in searches.items()}, -1
        )
        target_weight = tree.by_node(
            {node: search.wanted for node, search in searches.items()}
        )
        binned_df = with_columns(
            keyed_df.filter(f"key >= {low} AND key <= {high}"),
            bin=f"(key - {low}) div (({high} - {low}) div {_BINS} + 1)",
        )
        histogram_df = aggregate_by(
            binned_df, ["node", "bin"], "min(key) a", "max(key) b", "sum(weight) weight"
        )
        weight_below = "sum(weight) OVER (PARTITION BY node ORDER BY bin) - weight"
        residuals_df = histogram_df.selectExpr(
            "node", "a", "b", "weight", f"{target_weight} - ({weight_below}) AS rest"
        )
        searches = {}
        for node, min_key, max_key, weight, residual in residuals_df.filter(
            "rest >= 0 AND rest < weight"
        ).collect():
            if min_key < max_key:
                searches[node] = _SplitSearch(min_key, max_key, residual)
            else:
                splits[node] = min_key if 2 * residual >= weight else min_key - 1
    return splits
