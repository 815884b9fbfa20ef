"""Tests for splitting foods into valid rows and quarantined outliers."""

from larder.quality.outliers import OutlierThresholds, split_outliers
from larder.sources.datasets import QUARANTINE_TABLE, Dataset
from tests.support import rows


def test_split_outliers_quarantines_only_foods_above_thresholds(
    spark, enriched, tmp_path
):
    target = Dataset(spark, str(tmp_path))
    split_outliers(enriched, target, OutlierThresholds(grams=80, vitamin_density=0.1))
    assert target.read().columns == enriched.columns
    assert rows(target.read(), "food_id") == [("007",), ("009",), ("2",), ("4",)]
    assert rows(
        target.read(QUARANTINE_TABLE), "food_id", "over_100_g", "extreme_density"
    ) == [
        ("008", False, True),
        ("1", True, False),
    ]
