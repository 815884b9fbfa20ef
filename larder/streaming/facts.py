"""Streaming job that appends one nutrition fact per product edit."""

from pyspark.sql import DataFrame, SparkSession

from larder.changes.edits import standardize_edits
from larder.operators.joins import lookup
from larder.session import run_together
from larder.sources.batches import AppendTable, double_columns_ddl
from larder.sources.scratch import Measured, materialize_measured
from larder.staging.dictionary import TagDictionary
from larder.streaming.job import StreamJob
from larder.vocabulary import COMMON_NUTRIENTS
from larder.warehouse.dimensions import food_keys


class FactLoadJob(StreamJob):
    """Load one fact per edit of a product in ``dim_food`` and quarantine unmatched edits.

    An edit can be redelivered after any delay, so no watermark could bound the state that
    ``dropDuplicates`` would need. Edits are deduplicated against the target tables instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: TagDictionary,
        dim_food: DataFrame,
    ) -> None:
        super().__init__(folder)
        self._dictionary = dictionary
        self._food_keys = materialize_measured(food_keys(dim_food))
        self._facts = AppendTable(
            spark,
            f"{folder}/facts",
            "edit_id bigint, food_key bigint, full_date date, category string, "
            + double_columns_ddl(COMMON_NUTRIENTS),
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "edit_id bigint, food_id string, reason string, is_deleted boolean, full_date date, "
            f"category string, {double_columns_ddl(COMMON_NUTRIENTS)}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("product_name", "brands")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = standardize_edits(batch, self._dictionary).selectExpr(
            "edit_id",
            "food_id",
            "is_deleted",
            "to_date(published_at) AS full_date",
            "category",
            *COMMON_NUTRIENTS,
        )
        joined = lookup(
            cleaned.distinct(),
            self._food_keys,
            ["food_id"],
            spread_by=["edit_id"],
            how="left",
        )
        incoming = materialize_measured(
            joined, low="nvl(min(edit_id), 0)", high="nvl(max(edit_id), 0)"
        )
        facts = incoming.frame.filter("food_key IS NOT NULL AND NOT is_deleted")
        rejected = incoming.frame.filter("food_key IS NULL").selectExpr(
            "*", "if(food_id IS NULL, 'missing code', 'unknown code') AS reason"
        )
        run_together(
            batch.sparkSession,
            lambda: _append_new_edits(self._facts, batch_id, incoming.narrowed(facts)),
            lambda: _append_new_edits(
                self.quarantine, batch_id, incoming.narrowed(rejected)
            ),
        )

    def read(self) -> DataFrame:
        return self._facts.read()


def _append_new_edits(table: AppendTable, batch_id: int, edits: Measured) -> None:
    """Append the edits that are not already in ``table``.

    Only stored ids within the batch's range are read, so file statistics allow data skipping.
    """
    ids = edits.select("edit_id")
    min_id = edits.totals["low"]
    max_id = edits.totals["high"]
    stored = table.read(before=batch_id).filter(
        f"edit_id BETWEEN {min_id} AND {max_id}"
    )
    matched = lookup(
        stored.select("edit_id"), ids, ["edit_id"], spread_by=["edit_id"], how="semi"
    )
    new_rows = lookup(
        edits.frame,
        ids.narrowed(matched),
        ["edit_id"],
        spread_by=["edit_id"],
        how="anti",
    )
    table.write(batch_id, new_rows)
