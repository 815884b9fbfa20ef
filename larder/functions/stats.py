"""Aggregate expressions that remain well defined when all values in a group are equal."""


def sample_stddev(value: str) -> str:
    """Return the sample standard deviation: null for one value, exactly 0 for constant values."""
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0d, stddev_samp({value}))"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    The built-in ``corr`` fails on a constant column in ANSI mode. Merging partial aggregates can
    also give such a column a tiny non-zero variance, so it is detected by comparing min and max.
    """
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), "
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), "
        "NULL)"
    )


def avg_expressions(*columns: str) -> list[str]:
    """Return an ``avg_<column>`` aggregate expression for each column."""
    return [f"avg({column}) AS avg_{column}" for column in columns]


def stable_round(value: str, decimals: int, *, half_even: bool = False) -> str:
    """Round an aggregate so that floating-point error from summation order does not affect ties."""
    return f"{'bround' if half_even else 'round'}(round({value}, 10), {decimals})"
