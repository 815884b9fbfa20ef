"""Schemas for the raw input tables, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from larder.settings import BATCH_BYTES
from larder.sources.datasets import Dataset
from larder.sources.files import Location

PRODUCT_NAMES_TYPE = "array<struct<lang: string, text: string>>"
NUTRIMENTS_TYPE = "array<struct<name: string, `100g`: double, serving: double>>"
FOOD_NUTRIENTS_TYPE = (
    "array<struct<nutrient: struct<name: string, unit_name: string>, amount: double>>"
)

SCHEMAS = {
    "usda_foods": f"""
        file_pos bigint, fdc_id bigint, description string,
        food_category struct<description: string>, food_nutrients {FOOD_NUTRIENTS_TYPE}""",
    "usda_releases": "file_id bigint, file_name string, received_at timestamp_ntz, body string",
    "off_products": f"""
        file_pos bigint, code string, product_name {PRODUCT_NAMES_TYPE}, brands string,
        categories_tags array<string>, main_category string, nutriments {NUTRIMENTS_TYPE},
        ingredients_tags array<string>, serving_quantity double, nutrition_score int,
        last_modified timestamp_ntz""",
    "off_flat_products": """
        file_pos bigint, code string, product_name string, brands string, main_category string,
        energy_kcal_100g string, proteins_100g string, fat_100g string, carbohydrates_100g string,
        sugars_100g string, salt_100g string, sodium_100g string""",
    "product_edits": f"""
        edit_id bigint, code string, edited_at timestamp_ntz, published_at timestamp_ntz,
        is_deleted boolean, product_name {PRODUCT_NAMES_TYPE}, brands string,
        categories_tags array<string>, main_category string, nutriments {NUTRIMENTS_TYPE}""",
    "dishes": "dish_id bigint, dish_name string, dish_type string, category string",
    "recipe_lines": "dish_id bigint, line_no int, fdc_id bigint, sub_dish_id bigint, grams double",
    "warehouse_foods": """
        food_key bigint, food_id string, description string, brands string,
        created_at timestamp_ntz""",
    "tag_categories": "entry_no bigint, tag string, category string",
    "nutrient_aliases": "entry_name string, nutrient string, default_unit string",
    "cache_entries": "cache_key string, cache_value double, expires_at timestamp_ntz",
}


class RawTables:
    """Reader for a landing zone or a directory with one ``<table>.parquet`` path per input table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = max(
            Dataset(spark, folder).version_paths().values(), default=folder
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def require(self, *tables: str) -> None:
        missing = [self.path(table) for table in tables if not self.has(table)]
        if missing:
            raise FileNotFoundError(f"Missing input: {', '.join(missing)}")

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_as_delivered(self, table: str) -> DataFrame:
        """Read the table with the schema inferred and merged from its files."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the table's existing and new files in micro-batches of bounded size."""
        self.require(table)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.get(self.spark))
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def fingerprint(self, *tables: str) -> str:
        """Hash the tables' file metadata to detect changes without reading file contents."""
        paths = [self.path(table) for table in tables if self.has(table)]
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return "{}:{}".format(*digest.first())
