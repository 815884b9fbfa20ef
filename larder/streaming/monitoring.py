"""Streaming jobs that monitor the change feed for daily data quality and sodium changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.changes.edits import latest_edit_ordering
from larder.functions.literals import quote_all
from larder.functions.numbers import is_finite
from larder.operators.columns import union_by_name, aggregate_by
from larder.operators.joins import lookup
from larder.operators.ordering import deduplicate_by_key
from larder.operators.sequences import scan_blocks, split_into_blocks
from larder.session import run_together
from larder.sources.batches import AppendTable, UpsertTable
from larder.sources.scratch import Measured, materialize, materialize_measured
from larder.staging.products import with_declared_amounts
from larder.streaming.job import StreamJob
from larder.vocabulary import UNITS_PER_GRAM

# The condition an edit must meet to be counted in each column of the daily report.
_QUALITY_CONDITIONS = {
    "deletion_count": "is_deleted",
    "missing_code_count": "code IS NULL",
    "late_count": "published_at > edited_at + INTERVAL 1 HOUR",
    "negative_count": "array_min(nutriments.`100g`) < 0",
}
_COUNT_COLUMNS = ("edit_count", "product_count", *_QUALITY_CONDITIONS)


class DailyQualityJob(StreamJob):
    """Track volume, deletions, late rows and invalid values per edit date.

    Late edits must never be dropped, so no watermark could bound a state store. Instead, two
    tables hold the edits and products seen per day. Each batch reads only its own dates from
    those tables and adds its new edits and products to the daily counts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._edits, self._products = (
            AppendTable(
                spark,
                f"{folder}/{name}",
                f"edit_date date, {key}",
                bucket_by="edit_date",
            )
            for name, key in (("edits", "edit_id bigint"), ("products", "code string"))
        )
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            f"edit_date date, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}",
            ["edit_date"],
            [F.desc("edit_count")],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        flags = (
            f"{condition} AS {name}" for name, condition in _QUALITY_CONDITIONS.items()
        )
        return stream.selectExpr(
            "to_date(edited_at) AS edit_date", "edit_id", "code", *flags
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize_measured(
            batch.distinct(), days="collect_set(string(edit_date))"
        )
        date_filter = f"edit_date IN ({quote_all(incoming.totals['days']) or 'NULL'})"
        codes = incoming.narrowed(
            incoming.frame.select("edit_date", "code").dropna().distinct()
        )
        new_edits, new_products = run_together(
            batch.sparkSession,
            lambda: _append_new_keys(self._edits, batch_id, incoming, "edit_id"),
            lambda: _append_new_keys(self._products, batch_id, codes, "code"),
        )
        flags = (f"bigint({name}) AS {name}" for name in _QUALITY_CONDITIONS)
        counts = [
            self._days.read(before=batch_id).filter(date_filter),
            new_edits.selectExpr("edit_date", "1L AS edit_count", *flags),
            new_products.selectExpr("edit_date", "1L AS product_count"),
        ]
        sums = (f"nvl(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS)
        self._days.write(
            batch_id, aggregate_by(union_by_name(counts), ["edit_date"], *sums)
        )

    def read(self) -> DataFrame:
        return self._days.read()


def _append_new_keys(
    table: AppendTable, batch_id: int, incoming: Measured, key: str
) -> DataFrame:
    """Append and return the rows whose (``edit_date``, ``key``) pair is not yet in ``table``."""
    on, new_rows = ["edit_date", key], incoming.frame
    if batch_id and incoming.rows:
        days = ", ".join(f"DATE '{day}'" for day in incoming.totals["days"])
        stored = table.scan_for(incoming.frame, before=batch_id).filter(
            f"edit_date IN ({days})"
        )
        keys = incoming.select(*on)
        matched = lookup(stored, keys, on, spread_by=[key], how="semi")
        new_rows = materialize(
            lookup(new_rows, keys.narrowed(matched), on, spread_by=[key], how="anti")
        )
    table.write(batch_id, new_rows)
    return new_rows


class SodiumChangeJob(StreamJob):
    """Detect edits whose declared sodium differs from the product's previous edit.

    Every reading is stored with its predecessor. A late-arriving edit can only give a reading a
    more recent predecessor, so the upsert keeps the row with the latest one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._readings = UpsertTable(
            spark,
            f"{folder}/readings",
            "edit_id bigint, code string, edited_at timestamp_ntz, sodium_mg double, "
            "previous struct<edited_at: timestamp_ntz, edit_id: bigint, sodium_mg: double>",
            ["edit_id"],
            [F.desc("previous")],
            bucket_by="code",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = stream.filter("code IS NOT NULL AND is_deleted IS NOT TRUE")
        readings = with_declared_amounts(updates, sodium_g="sodium").selectExpr(
            "edit_id",
            "code",
            "edited_at",
            f"sodium_g * {UNITS_PER_GRAM['mg']} AS sodium_mg",
        )
        return readings.filter(is_finite("sodium_mg"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute predecessors per product from the reading just before its earliest new edit."""
        incoming = materialize_measured(batch)
        starts = aggregate_by(
            incoming.frame, ["code"], "min(struct(edited_at, edit_id)) AS start"
        )
        stored = lookup(
            self._readings.scan_for(incoming.frame, before=batch_id),
            incoming.narrowed(starts),
            ["code"],
            spread_by=["edit_id"],
        )
        is_earlier = "(edited_at, edit_id) < start"
        preceding = deduplicate_by_key(
            stored.filter(is_earlier), ["code"], latest_edit_ordering()
        )
        affected = union_by_name(
            [incoming.frame, preceding, stored.filter(f"NOT {is_earlier}")]
        )
        blocks = split_into_blocks(
            affected.select(batch.columns).distinct(),
            ["code"],
            ["edited_at", "edit_id"],
        )
        lag_exprs = {"previous": "struct(edited_at, edit_id, sodium_mg)"}
        self._readings.write(
            batch_id, scan_blocks(blocks, ["code"], previous=lag_exprs)
        )

    def read(self) -> DataFrame:
        return (
            self._readings.read()
            .filter("sodium_mg != previous.sodium_mg")
            .selectExpr(
                "* EXCEPT (previous)",
                "previous.edit_id AS previous_edit_id",
                "previous.sodium_mg AS previous_sodium_mg",
            )
        )
