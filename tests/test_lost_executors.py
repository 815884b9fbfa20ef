"""Tests that keys, salts and sorted blocks are deterministic when Spark recomputes them."""

import pytest

from larder.catalog import all_queries
from tests.comparison import assert_matches_spec


@pytest.mark.parametrize("name", ["product_history", "ingredient_contribution"])
def test_results_match_spec_after_recomputation(
    spark, hostile, large, vanishing_shuffles, name
):
    assert_matches_spec(all_queries()[name](spark, hostile), hostile, name)
