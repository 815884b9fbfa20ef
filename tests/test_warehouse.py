"""Tests for loading and querying the star schema."""

import re
from datetime import date

import pytest
from pytest import approx
from larder.operators.joins import SkewedTable
from larder.sources.scratch import measure
from larder.warehouse import marts, queries
from larder.warehouse.intake import build_denormalized_facts
from tests.support import get_max_partition_size, rows


def test_marts_match_worked_example(enriched):
    facts_df = build_denormalized_facts(enriched)
    assert rows(marts.ask(marts.FAT_GAP, facts_df)) == [("fats and oils", 90, 80, -10)]
    assert rows(marts.ask(marts.MAGNESIUM_VITAMIN_C, facts_df)) == []
    assert rows(marts.ask(marts.SODIUM_ANALYSIS, facts_df)) == [
        ("fats and oils", "OpenFoodFacts", 1, 500, 500, 500, None),
        ("fats and oils", "USDA", 1, 2, 2, 2, None),
    ]


@pytest.mark.parametrize(("corrected", "vitamin_a"), [(False, 0), (True, 5)])
def test_facts_include_vitamin_a_only_when_corrected(enriched, corrected, vitamin_a):
    mart_df = marts.ask(
        marts.VITAMIN_DENSITY, build_denormalized_facts(enriched, corrected=corrected)
    )
    assert rows(mart_df.filter("category_name = 'fats and oils'")) == [
        ("fats and oils", 2, approx(0.015), vitamin_a, 0, 0, 7)
    ]


def test_sql_join_distributes_skewed_key_across_partitions(spark, large):
    facts_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    keys_table = measure(spark.range(-1, 3000).toDF("key"))
    join_clause = SkewedTable(facts_df, ["key"], ["id"]).join_sql(
        "{facts}", keys_table, "{keys}"
    )
    joined_df = spark.sql(
        f"SELECT id, key FROM {join_clause}", facts=facts_df, keys=keys_table.frame
    )
    assert rows(joined_df) == rows(facts_df)
    assert get_max_partition_size(joined_df) < 1100
