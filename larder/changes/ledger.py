"""Counts and means per category, updated incrementally from edits without a full recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.changes.edits import DEFAULT_EDIT_METADATA, latest_edit_ordering, supersedes
from larder.operators.columns import union_by_name, aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.session import run_together
from larder.sources.batches import UpsertTable, double_columns_ddl
from larder.sources.datasets import Dataset
from larder.sources.scratch import empty_table, materialize, materialize_measured

_ENTRY_SCHEMA = (
    "category string, measure string, band bigint, products bigint, total double"
)

# Values are summed separately by magnitude, in bands spanning this many powers of two. Retracting
# a typo like 1e20 then just empties its band, with no floating-point precision loss in the others.
_BAND_BITS = 10


class IncrementalCategoryMart:
    """A persisted mart of per-category aggregates, with the underlying product versions.

    Each batch retracts the superseded versions and adds the new ones. Edits that are not newer than
    the stored version are ignored, so batches are idempotent and may arrive out of order. A batch
    commits when its mart is published; a failure before that has no visible effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measures: Sequence[str]
    ) -> None:
        self._spark = spark
        self._measures = measures
        self._mart = Dataset(spark, f"{folder}/mart")
        self._products = UpsertTable(
            spark,
            f"{folder}/products",
            "food_id string, edit_id bigint, edited_at timestamp_ntz, is_deleted boolean, "
            f"category string, opening_category string, {double_columns_ddl(measures)}",
            ["food_id"],
            latest_edit_ordering(),
            bucket_by="food_id",
        )

    def is_open(self) -> bool:
        return self._mart.exists()

    def open_with(self, products: DataFrame) -> None:
        """Initialize the mart from a baseline of cleaned products instead of starting empty."""
        if self.is_open():
            raise ValueError(f"{self._mart.folder} has already been started")
        valid_products = products.filter("food_id IS NOT NULL")
        self._products.write(
            0,
            with_columns(
                valid_products, **DEFAULT_EDIT_METADATA, opening_category="category"
            ),
        )
        baseline = with_columns(self._products.scan(before=1), sign="1")
        with self._mart.publishing(0) as version:
            version.write(self._summarize(self._entries(baseline, _opening="1d")))

    def apply(self, versions: DataFrame) -> None:
        """Apply one batch: the output of ``get_latest_versions``, including the measure columns."""
        batch_id = max(self._mart.version_paths(), default=-1) + 1
        changes = materialize(self._changes(versions, batch_id))
        signed_versions = changes.selectExpr(
            "stack(2, -1, old, 1, new) AS (sign, version)"
        )
        entries = [self._entries(signed_versions.select("sign", "version.*"))]
        if batch_id:
            entries.append(self._mart.read().selectExpr("category", "inline(entries)"))
        with self._mart.publishing(batch_id) as version:
            run_together(
                self._spark,
                lambda: self._products.write(batch_id, changes.select("new.*")),
                lambda: version.write(self._summarize(union_by_name(entries))),
            )

    def read(self) -> DataFrame:
        """Return each category's baseline, added, removed and current counts, and its means."""
        if not self.is_open():
            return self._summarize(empty_table(self._spark, _ENTRY_SCHEMA)).drop(
                "entries"
            )
        return self._mart.read().drop("entries")

    def _changes(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``old`` and ``new`` version of each product that the batch changes."""
        columns = (
            "food_id",
            "edit_id",
            "edited_at",
            "is_deleted",
            "category",
            *self._measures,
        )
        incoming = materialize_measured(versions.select(*columns))
        existing = self._products.scan_for(incoming.frame, before=batch_id)
        incoming_ids = incoming.select("food_id")
        matched = lookup(
            existing, incoming_ids, ["food_id"], spread_by=["edit_id"], how="semi"
        )
        old = self._products.resolve(matched).selectExpr("food_id", "struct(*) AS old")
        joined = with_columns(
            incoming.frame.join(old, "food_id", "left"),
            opening_category="old.opening_category",
        )
        new_expr = f"struct({', '.join(existing.columns)}) AS new"
        return joined.selectExpr("old", new_expr).filter(supersedes("new", "old"))

    def _entries(self, versions: DataFrame, **extra_measures: str) -> DataFrame:
        """Convert product versions to per-category deltas. A ``sign`` of -1 marks a retraction.

        Product counts are tracked as measures: ``_entered`` is 1 if a product's category differs
        from its baseline and 0 otherwise, and ``_opening`` is 1 for every baseline product.
        """
        entered_expr = "double(NOT category <=> opening_category)"
        measure_exprs = {
            **{name: name for name in self._measures},
            "_entered": entered_expr,
            **extra_measures,
        }
        stack_args = ", ".join(
            f"'{name}', {expr}" for name, expr in measure_exprs.items()
        )
        unpivoted = versions.filter("NOT is_deleted").selectExpr(
            "category",
            "sign",
            f"stack({len(measure_exprs)}, {stack_args}) AS (measure, value)",
        )
        return unpivoted.filter("value IS NOT NULL").selectExpr(
            "category",
            "measure",
            f"floor(log2(abs(value)) / {_BAND_BITS}) AS band",
            "bigint(sign) AS products",
            "sign * value AS total",
        )

    def _summarize(self, entries: DataFrame) -> DataFrame:
        band_totals = aggregate_by(
            entries,
            ["category", "measure", "band"],
            "sum(products) AS products",
            "sum(total) AS total",
        )

        def sum_measure(measure: str, column: str) -> str:
            return f"nvl(sum({column}) FILTER (WHERE measure = '{measure}'), 0)"

        baseline_count = f"bigint({sum_measure('_opening', 'total')})"
        added_count = f"bigint({sum_measure('_entered', 'total')})"
        current_count = sum_measure("_entered", "products")
        return aggregate_by(
            band_totals.filter("products > 0"),
            ["category"],
            f"{baseline_count} AS count_before",
            f"{added_count} AS entered",
            f"{baseline_count} + {added_count} - {current_count} AS departed",
            f"{current_count} AS food_count",
            *(
                f"try_divide({sum_measure(name, 'total')}, {sum_measure(name, 'products')}) AS avg_{name}"
                for name in self._measures
            ),
            # The list is bounded: at most one entry per measure and band.
            "collect_list(struct(measure, band, products, total)) AS entries",
        )
