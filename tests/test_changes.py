"""Tests for applying the change feed incrementally, including out-of-order and replayed batches."""

import pytest
from pytest import approx

from larder.changes import ledger as ledger_module
from larder.changes.edits import get_latest_versions, publish_merge
from larder.changes.ledger import IncrementalCategoryMart
from larder.settings import BUCKET_ROWS
from larder.sources.datasets import QUARANTINE_TABLE, Dataset
from larder.sources.deliveries import RawTables
from larder.staging.views import cleaned_products
from larder.warehouse.marts import MAIN_MEASURES
from tests.catalogues import edit, frame
from tests.comparison import assert_matches_spec
from tests.support import configured, rows


def make_out_of_order_batches(spark, input_dir):
    edits = RawTables(spark, input_dir).read("product_edits")
    return [edits.filter(f"edit_id % 2 = {remainder}") for remainder in (1, 0, 1)]


def test_batched_merge_matches_single_merge(spark, hostile, dictionary, tmp_path):
    target = Dataset(spark, str(tmp_path))
    products = cleaned_products(RawTables(spark, hostile))
    for batch in make_out_of_order_batches(spark, hostile):
        merged_df = publish_merge(products, batch, dictionary, target)
        products = target.read()
    assert_matches_spec(merged_df, hostile, "apply_product_edits")
    null_code_df = (
        RawTables(spark, hostile).read("product_edits").filter("code IS NULL")
    )
    expected = rows(null_code_df.select("edit_id").distinct())
    assert rows(target.read(QUARANTINE_TABLE), "edit_id") == expected != []


def test_incremental_mart_matches_full_rebuild(spark, hostile, dictionary, tmp_path):
    mart = IncrementalCategoryMart(spark, str(tmp_path), MAIN_MEASURES)
    mart.open_with(cleaned_products(RawTables(spark, hostile)))
    for batch in make_out_of_order_batches(spark, hostile):
        mart.apply(get_latest_versions(batch, dictionary))
    assert_matches_spec(mart.read(), hostile, "refresh_category_mart")


@pytest.fixture
def book_fat(spark, dictionary, tmp_path):
    """Provide a function that applies (id, code, fat) edits and returns the count and mean fat."""
    mart = IncrementalCategoryMart(spark, str(tmp_path), ["fat_g"])

    def apply_edits(*edits):
        batch = [
            edit(edit_id, code, edit_id, entries=[("fat", fat)])
            for edit_id, code, fat in edits
        ]
        mart.apply(
            get_latest_versions(frame(spark, "product_edits", batch), dictionary)
        )
        return rows(mart.read(), "food_count", "avg_fat_g")

    assert rows(mart.read()) == []
    return apply_edits


def test_correcting_an_extreme_outlier_restores_the_mean(book_fat):
    book_fat((1, "a", 0.1), (2, "b", 1e300))
    assert book_fat((3, "b", 0.3)) == [(2, approx(0.2, rel=1e-12))]


def test_partially_written_batch_is_not_committed(book_fat, monkeypatch):
    def fail_after_first_write(spark, first_write, second_write):
        first_write()
        raise OSError("stopped")

    book_fat((1, "a", 1.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ledger_module, "run_together", fail_after_first_write)
        book_fat((9, "a", 7.0))
    assert book_fat((2, "b", 3.0)) == [(2, 2.0)]
    assert book_fat((9, "a", 7.0)) == [(2, 5.0)]


def test_single_product_batch_reads_a_small_fraction_of_stored_state(
    spark, dictionary, tmp_path, monkeypatch
):
    mart = IncrementalCategoryMart(spark, str(tmp_path), ["fat_g"])
    original_lookup = ledger_module.lookup
    row_counts = []

    def lookup_spy(stored_df, *args, **kwargs):
        row_counts.append(stored_df.count())
        return original_lookup(stored_df, *args, **kwargs)

    monkeypatch.setattr(ledger_module, "lookup", lookup_spy)
    products = spark.range(3000).selectExpr(
        "string(id) food_id", "'dairy' category", "1d fat_g"
    )
    with configured(spark, {BUCKET_ROWS.key: "200"}):
        mart.open_with(products)
    mart.apply(
        get_latest_versions(
            frame(spark, "product_edits", [edit(1, "7", 1)]), dictionary
        )
    )
    assert rows(mart.read(), "category", "food_count") == [
        ("dairy", 2999),
        ("unknown", 1),
    ]
    assert 0 < sum(row_counts) < 300
