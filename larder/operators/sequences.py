"""Window functions over groups that are too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into sorted
blocks of similar size, so a large group spans many blocks. Windows run within blocks, and one
summary row per group and block carries values across block boundaries.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import with_columns
from larder.sources.scratch import materialize

_BLOCK = "_block"
_SEQUENCE_NUMBER = "_serial"
_GROUP = "_group"
_EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort the rows into blocks for ``scan_blocks``. The result may be filtered between scans."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_cols = {
        _BLOCK: F.spark_partition_id(),
        _SEQUENCE_NUMBER: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def scan_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    *,
    previous: Mapping[str, str] = _EMPTY_MAPPING,
    following: Mapping[str, str] = _EMPTY_MAPPING,
    running: Mapping[str, str] = _EMPTY_MAPPING,
    total: Mapping[str, str] = _EMPTY_MAPPING,
) -> DataFrame:
    """Add window columns over each group, given as mappings of column name to SQL expression.

    ``previous`` and ``following`` compute the expression's lag and lead, ``running`` its cumulative
    sum through the current row, and ``total`` its sum over the group.
    """
    input_exprs = {**previous, **following, **running, **total}
    df = with_columns(blocks, **input_exprs, **{_GROUP: f"struct({', '.join(keys)})"})
    within_block = f"PARTITION BY {_GROUP}, {_BLOCK} ORDER BY {_SEQUENCE_NUMBER}"
    across_blocks = f"PARTITION BY {_GROUP} ORDER BY {_BLOCK}"

    # Per column: the block aggregate, the value carried in from other blocks, and the row's result.
    scan_exprs = {}
    for name in previous:
        scan_exprs[name] = (
            f"max_by({name}, {_SEQUENCE_NUMBER})",
            f"lag({name}) OVER ({across_blocks})",
            f"lag({name}, 1, _carry.{name}) OVER ({within_block})",
        )
    for name in following:
        scan_exprs[name] = (
            f"min_by({name}, {_SEQUENCE_NUMBER})",
            f"lead({name}) OVER ({across_blocks})",
            f"lead({name}, 1, _carry.{name}) OVER ({within_block})",
        )
    for name in running:
        scan_exprs[name] = (
            f"sum({name})",
            f"sum({name}) OVER ({across_blocks} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
            f"nvl(_carry.{name}, 0) + sum({name}) OVER ({within_block} ROWS UNBOUNDED PRECEDING)",
        )
    for name in total:
        scan_exprs[name] = (
            f"sum({name})",
            f"sum({name}) OVER (PARTITION BY {_GROUP})",
            f"_carry.{name}",
        )

    block_summaries = df.groupBy(_GROUP, _BLOCK).agg(
        *(
            F.expr(f"{summary} AS {name}")
            for name, (summary, _, _) in scan_exprs.items()
        )
    )
    carry_fields = ", ".join(
        f"{carry} AS {name}" for name, (_, carry, _) in scan_exprs.items()
    )
    carry_df = block_summaries.selectExpr(
        _GROUP, _BLOCK, f"struct({carry_fields}) AS _carry"
    )
    joined = df.join(carry_df.hint("merge"), [_GROUP, _BLOCK])
    result_exprs = {name: result for name, (_, _, result) in scan_exprs.items()}
    return with_columns(joined, **result_exprs).drop(_GROUP, "_carry")
