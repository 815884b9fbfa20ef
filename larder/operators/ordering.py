"""Top-N, deduplication and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal
from larder.operators.sequences import scan_blocks, split_into_blocks
from larder.sources.scratch import materialize_measured

SortOrder = Sequence[str | Column]

# monotonically_increasing_id uses this many low bits for the row number, below the partition ID.
_ROW_BITS = 33
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**_ROW_BITS - 1})"

# Expected sample size within the head of a table; large enough that twice as many is very unlikely.
_CUTOFF_SAMPLE_SIZE = 50


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Up to Spark's window group limit, each task keeps only ``n`` rows per group before the shuffle,
    so even a huge group shuffles few rows. For larger ``n``, rows are ranked block by block.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(window))
        return ranked.filter(f"{rank_col} <= {n}")
    blocks = split_into_blocks(df, keys, order_by)
    ranked = scan_blocks(blocks, keys, running={rank_col: "1"}).filter(
        f"{rank_col} <= {n}"
    )
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int")).select(
        *df.columns, rank_col
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key, including null keys. Tasks drop duplicates before the shuffle."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    *,
    after: int = 0,
    **subsets: str,
) -> DataFrame:
    """Number the rows consecutively from ``after + 1``; ``order_by`` must leave no ties.

    Each task numbers one sorted range partition. Only per-partition counts are collected, to
    compute the offsets. Each of ``subsets`` adds a column that numbers only the rows matching its
    condition and is null on the others; this needs no extra shuffle.
    """
    row_id = F.monotonically_increasing_id()
    ranked = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranked = ranked.withColumn(output_col, row_id)
    for column, condition in subsets.items():
        matches_first = ranked.sortWithinPartitions(
            F.expr(condition).desc(), output_col
        )
        ranked = matches_first.withColumn(column, F.when(F.expr(condition), row_id))
    materialized = materialize_measured(
        ranked, last=f"coalesce(max({output_col}) >> {_ROW_BITS}, 0)"
    )
    last_partition = materialized.totals["last"]
    columns = [output_col, *subsets]
    partition_id_expr = f"int({output_col} >> {_ROW_BITS})"
    counts_df = materialized.frame.groupBy(F.expr(partition_id_expr)).agg(
        F.array(*map(F.count, columns))
    )
    partition_counts = dict(counts_df.collect()) if last_partition else {}
    row_numbers = {}
    for i, column in enumerate(columns):
        counts = (
            partition_counts[pid][i] if pid in partition_counts else 0
            for pid in range(last_partition)
        )
        offsets = collection_literal(
            list(accumulate(counts, initial=after + 1)), "array<bigint>"
        )
        row_numbers[column] = F.expr(
            f"{offsets}[{partition_id_expr}] + ({column} & {2**_ROW_BITS - 1})"
        )
    return materialized.frame.withColumns(row_numbers)


def take_first_rows(
    df: DataFrame, order_col: str, n: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows by a unique column, numbered from 1, or all rows if ``n <= 0``.

    A sample estimates a cutoff at about row ``2 * n``, so only the rows before it are sorted.
    """
    if n > 0:
        expected_samples = min(n, _CUTOFF_SAMPLE_SIZE)
        sample = df.select(order_col).sample(expected_samples / n, seed=0)
        cutoff = sample.orderBy(order_col).offset(2 * expected_samples).first()
        if cutoff:
            head = _number_and_limit(
                df.filter(F.col(order_col) < cutoff[0]), [order_col], n, output_col
            )
            if head.count() == n:
                return head
    return _number_and_limit(df, [order_col], n, output_col)


def take_stratified_rows(
    df: DataFrame,
    group_col: str,
    order_col: str,
    rows_per_group: int,
    max_rows: int,
    output_col: str = "sample_no",
) -> DataFrame:
    """Return a deterministic sample of each group's first rows, in group order, up to ``max_rows``.

    Rows with a null group are excluded, unless no row has a group. ``max_rows=0`` means no limit.
    """
    if group_col in df.columns:
        non_null_df = df.filter(F.col(group_col).isNotNull())
        top_rows = top_n_per_group(
            non_null_df, [group_col], [order_col], rows_per_group, output_col
        ).drop(output_col)
        sample = _number_and_limit(
            top_rows, [group_col, order_col], max_rows, output_col
        )
        if not sample.isEmpty() or not non_null_df.isEmpty():
            return sample
    return take_first_rows(df, order_col, max_rows, output_col)


def _number_and_limit(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    numbered = number_rows(df, order_by, output_col)
    return numbered.filter(f"{output_col} <= {n}") if n > 0 else numbered
