import pytest

from larder.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents
from tests.support import rows


@pytest.fixture(scope="module")
def grid(spark):
    return spark.range(256).selectExpr(
        "id", "id % 16 AS x", "id div 16 AS y", "10 AS bytes"
    )


def sum_by_shard(sharded_df, column):
    return [total for _, total in rows(sharded_df.groupBy("shard").sum(column))]


def test_grid_is_split_into_quadrants_at_target_size(grid):
    sharded_df = assign_shards(grid, ["x", "y"], "bytes", ["id"], target_bytes=640)
    assert set(rows(sharded_df, "shard", "x div 8", "y div 8")) == {
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 1),
    }


def test_splits_at_weighted_median(spark):
    weighted_df = spark.range(10).selectExpr("id", "if(id < 2, 4, 1) AS bytes")
    sharded_df = assign_shards(weighted_df, ["id"], "bytes", ["id"], shards=2)
    assert rows(sharded_df, "id", "shard") == [(i, int(i >= 2)) for i in range(10)]


def test_shards_are_balanced_with_skewed_keys_and_special_floats(spark):
    edge_case_expr = (
        "array(NULL, double('nan'), double('inf'), 1e308, -1e308, 0, 0, 0)[int(id % 8)]"
    )
    skewed_df = spark.range(500).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'web') source", f"{edge_case_expr} AS x"
    )
    sharded_df = assign_shards(skewed_df, ["source", "x"], "1", ["id"], shards=5)
    assert rows(sharded_df, "shard", "slot") == [
        (a, b) for a in range(5) for b in range(100)
    ]


def test_small_groups_are_colocated_and_oversized_group_is_split(spark):
    grouped_df = spark.range(900).selectExpr(
        "id", "if(id < 300, -1, id % 200) AS copy", "1 AS bytes"
    )
    sharded_df = assign_shards(
        grouped_df, ["id"], "bytes", ["id"], shards=4, group="copy"
    )
    assert (
        sharded_df.filter("copy >= 0").select("copy", "shard").distinct().count() == 200
    )
    assert all(abs(total - 225) <= 3 for total in sum_by_shard(sharded_df, "bytes"))


def test_shards_are_independent_of_partitioning_and_round_trip_to_parquet(
    spark, grid, tmp_path
):
    expected_df, coalesced_df = (
        assign_shards(df, ["x"], "bytes", ["id"], shards=2)
        for df in (grid, grid.coalesce(1))
    )
    write_shards(coalesced_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(stored_df, "id", "shard", "slot") == rows(
        expected_df, "id", "shard", "slot"
    )


def test_tied_rows_with_null_size_get_unique_slots_and_preserve_columns(spark):
    tied_df = documents(spark, [None] * 3)
    sharded_df = assign_shards(tied_df, ["source"], "n_chars", ["text"], shards=2)
    assert rows(sharded_df, "shard", "slot", "weight") == [
        (0, slot, "extra") for slot in range(3)
    ]


def test_shards_and_target_bytes_are_mutually_exclusive(grid):
    with pytest.raises(ValueError, match="either"):
        assign_shards(grid, ["x"], "bytes", ["id"], shards=2, target_bytes=10)
