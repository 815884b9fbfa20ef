"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from larder.operators.columns import aggregate_by
from larder.operators.sequences import scan_blocks, split_into_blocks


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with ``value_count`` and a column per quantile, ignoring nulls.

    With ``interpolate``, quantile q is linearly interpolated at zero-based position q * (n - 1).
    Otherwise, it is the value at rank ceil(q * n).

    The built-in ``percentile`` holds all values of a group in one task. Here equal values are
    counted first, and ranks are running sums over sorted blocks.
    """
    value_counts = aggregate_by(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], "count(*) AS _copies"
    )
    ranked = scan_blocks(
        split_into_blocks(value_counts, keys, [value_col]),
        keys,
        running={"_last_rank": "_copies"},
        total={"_n": "_copies"},
    )

    def value_at_rank(rank: str) -> str:
        return f"min(if(_last_rank >= {rank}, {value_col}, NULL))"

    def build_quantile_expr(probability: float) -> str:
        if not interpolate:
            return value_at_rank(f"ceil({probability}BD * _n)")
        position = f"{probability}d * (_n - 1)"
        lower = value_at_rank(f"floor({position}) + 1")
        upper = value_at_rank(f"ceil({position}) + 1")
        return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"

    quantile_exprs = (
        f"{build_quantile_expr(probability)} AS {name}"
        for name, probability in probabilities.items()
    )
    return aggregate_by(ranked, keys, "sum(_copies) AS value_count", *quantile_exprs)
