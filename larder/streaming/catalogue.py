"""Streaming jobs that track current product state from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from larder.changes.edits import get_latest_versions, latest_edit_ordering
from larder.changes.ledger import IncrementalCategoryMart
from larder.functions.text import null_if_blank
from larder.graph.model import LINK_TYPES
from larder.operators.columns import with_columns
from larder.sources.batches import UpsertTable
from larder.staging.dictionary import TagDictionary
from larder.staging.enrich import with_vitamin_density
from larder.streaming.job import StreamJob
from larder.vocabulary import OPEN_FOOD_FACTS


class GraphUpdateJob(StreamJob):
    """Maintain source, category and brand edges from each product's latest edit.

    A deleted edge is stored as a tombstone (null target), so an older, late-arriving edit cannot
    restore it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: TagDictionary
    ) -> None:
        super().__init__(folder)
        self._dictionary = dictionary
        self._edges = UpsertTable(
            spark,
            f"{folder}/edges",
            "food_id string, edge_type string, target string, "
            "edit_id bigint, edited_at timestamp_ntz",
            ["food_id", "edge_type"],
            latest_edit_ordering(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("product_name", "nutriments")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        versions = with_columns(
            get_latest_versions(batch, self._dictionary), source=f"'{OPEN_FOOD_FACTS}'"
        )
        targets = ", ".join(
            f"'{link.edge_type}', if(is_deleted, NULL, {null_if_blank(link.enriched_column)})"
            for link in LINK_TYPES
        )
        edges = versions.selectExpr(
            "*", f"stack({len(LINK_TYPES)}, {targets}) AS (edge_type, target)"
        )
        self._edges.write(batch_id, edges)

    def read(self) -> DataFrame:
        return self._edges.read().filter("target IS NOT NULL").drop("edited_at")


class CategoryStatisticsJob(StreamJob):
    """Maintain product counts and mean energy, protein and vitamin density per category."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: TagDictionary
    ) -> None:
        super().__init__(folder)
        self._dictionary = dictionary
        self._ledger = IncrementalCategoryMart(
            spark, folder, ("energy_kcal", "protein_g", "vitamin_density")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("product_name", "brands")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._ledger.apply(
            with_vitamin_density(get_latest_versions(batch, self._dictionary))
        )

    def read(self) -> DataFrame:
        return self._ledger.read().drop("count_before", "entered", "departed")
