"""DataFrame helpers for column expressions, unions, pivots and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import identifier, quote
from larder.settings import SHUFFLE_PARTITIONS

_MERGE_FAN_IN = 256


def with_columns(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate_by(frame: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return frame.groupBy(*keys).agg(*map(F.expr, aggregates))


def require_columns(frame: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` unless ``frame`` has all of these columns."""
    missing = [name for name in names if name not in frame.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def pivot_last(
    frame: DataFrame, names: str, values: str, wanted: Mapping[str, str]
) -> DataFrame:
    """Pivot parallel name and value arrays into columns within each row.

    ``wanted`` maps each output column to a name. The column gets the value at the last occurrence
    of that name, or null. Lookup by position supports codegen, unlike a lambda per column.
    """
    with_reversed_arrays = frame.selectExpr(
        "*", f"reverse({names}) _names", f"reverse({values}) _values"
    )
    return with_reversed_arrays.selectExpr(
        "* EXCEPT (_names, _values)",
        *(
            f"get(_values, int(array_position(_names, {quote(name)})) - 1) AS {column}"
            for column, name in wanted.items()
        ),
    )


def get_merge_group_count(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with the row count of each named DataFrame, computed in one query."""
    tagged = union_by_name(
        frame.selectExpr(f"{i} AS _frame") for i, frame in enumerate(frames.values())
    )
    return tagged.selectExpr(
        *(
            f"count_if(_frame = {i}) AS {identifier(name)}"
            for i, name in enumerate(frames)
        )
    )


def merge_groups(frame: DataFrame) -> int:
    """Return the number of groups for pre-aggregating large partial results (sketches, models)."""
    return SHUFFLE_PARTITIONS.get(frame.sparkSession) // _MERGE_FAN_IN + 1


def with_merge_group(frame: DataFrame) -> DataFrame:
    """Add a ``merge_group`` key for tree aggregation, so no task merges all partial results."""
    return with_columns(
        frame, merge_group=f"spark_partition_id() % {merge_groups(frame)}"
    )
