"""Running totals within groups of any size."""

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by, with_columns
from larder.settings import SHUFFLE_PARTITIONS
from larder.sources.scratch import materialize

# Each group is split into about 2 ** _SPARE_BITS ranges per shuffle partition.
_SPARE_BITS = 3


def with_offsets(
    df: DataFrame,
    group_col: str,
    size: str,
    order_by: list[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the preceding rows in the same group.

    The first column of ``order_by`` must be a 64-bit hash. Its leading bits split every group into
    even ranges, which are summed first and then scanned in parallel. ``outline`` optionally provides
    the same rows in a DataFrame that is cheaper to aggregate. ``group_col`` must not contain nulls.
    """
    bits = SHUFFLE_PARTITIONS.get(df.sparkSession).bit_length() + _SPARE_BITS
    range_no = f"{order_by[0]} >> {64 - bits}"
    bucketed = with_columns(df if outline is None else outline, range_no=range_no)
    range_starts = aggregate_by(
        bucketed, [group_col, "range_no"], f"sum({size}) AS total"
    ).selectExpr(
        group_col,
        "range_no",
        f"sum(total) OVER (PARTITION BY {group_col} ORDER BY range_no) - total AS range_start",
    )
    joined = with_columns(df, range_no=range_no).join(
        materialize(range_starts), [group_col, "range_no"]
    )
    window = f"PARTITION BY {group_col}, range_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    offset = f"range_start + sum({size}) OVER ({window}) - {size}"
    return with_columns(joined, offset=offset).drop("range_no", "range_start")
