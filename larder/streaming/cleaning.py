"""Streaming jobs that clean both sources as their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import run_together
from larder.sources.batches import AppendTable, UpsertTable, double_columns_ddl
from larder.sources.deliveries import SCHEMAS
from larder.staging.dictionary import TagDictionary
from larder.staging.products import clean_products
from larder.staging.releases import find_invalid_documents, parse_records
from larder.staging.usda import standardize_usda
from larder.streaming.job import StreamJob
from larder.vocabulary import COMMON_NUTRIENTS, NUTRIENT_COLUMNS


class ProductCleaningJob(StreamJob):
    """Clean a product export in chunks, keeping the earliest listing per code across chunks."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: TagDictionary
    ) -> None:
        super().__init__(folder)
        self._dictionary = dictionary
        self._products = UpsertTable(
            spark,
            f"{folder}/products",
            "file_pos bigint, food_id string, description string, brands string, category string, "
            + double_columns_ddl(NUTRIENT_COLUMNS),
            ["food_id"],
            ["file_pos"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop(
            "ingredients_tags", "serving_quantity", "nutrition_score", "last_modified"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._products.write(batch_id, clean_products(batch, self._dictionary))

    def read(self) -> DataFrame:
        return self._products.read()


class ReleaseCleaningJob(StreamJob):
    """Clean USDA JSON releases, keeping each food's first record from its latest file.

    Records without a description are also stored, since they supersede the food's older records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['usda_releases']}, reason string"
        )
        self._foods = UpsertTable(
            spark,
            f"{folder}/foods",
            "food_id bigint, file_id bigint, received_at timestamp_ntz, record_no int, "
            f"description string, category string, {double_columns_ddl(COMMON_NUTRIENTS)}",
            ["food_id"],
            [F.desc("received_at"), F.desc("file_id"), "record_no"],
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        records = parse_records(batch, "file_id", "received_at").filter(
            "fdc_id IS NOT NULL"
        )
        foods = standardize_usda(records, "file_id", "received_at", "record_no")
        run_together(
            batch.sparkSession,
            lambda: self._foods.upsert(batch_id, foods),
            lambda: self.quarantine.write(batch_id, find_invalid_documents(batch)),
        )

    def read(self) -> DataFrame:
        return (
            self._foods.read()
            .filter("description IS NOT NULL")
            .drop("received_at", "record_no")
        )
