"""The manually maintained mapping from product tags to USDA categories."""

import csv
from functools import cached_property
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.operators.ordering import deduplicate_by_key
from larder.settings import INLINE_ENTRIES
from larder.sources.deliveries import RawTables
from larder.sources.scratch import materialize_measured


class TagDictionary:
    """A lookup table from ``tag`` to ``category`` that uses the highest ``entry_no`` per tag."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries.select("entry_no", "tag", "category")

    @classmethod
    def default(cls, spark: SparkSession) -> "TagDictionary":
        """Load the default dictionary bundled with the library."""
        text = (
            files(__package__).joinpath("default_tag_categories.csv").read_text("utf-8")
        )
        pairs = list(
            csv.reader(line for line in text.splitlines() if not line.startswith("#"))
        )
        pairs_df = spark.sql(
            f"SELECT posexplode({collection_literal(pairs, 'array<array<string>>')})"
        )
        return cls(
            pairs_df.selectExpr(
                "pos + 1L AS entry_no", "col[0] AS tag", "col[1] AS category"
            )
        )

    @classmethod
    def of(cls, raw_tables: RawTables) -> "TagDictionary":
        """Load the dictionary from the raw tables, falling back to the default if it is absent."""
        if raw_tables.has("tag_categories"):
            return cls(raw_tables.read("tag_categories"))
        return cls.default(raw_tables.spark)

    def translate(
        self, df: DataFrame, tags_col: str, output_col: str, *, row_id: str
    ) -> DataFrame:
        """Add the array ``output_col`` with each tag's category, or null for an unmapped tag.

        A small dictionary is inlined as a map literal to avoid a shuffle. A larger one is joined,
        which requires rows with the same ``row_id`` to have the same tags.
        """
        if self._inline is not None:
            return with_columns(
                df,
                **{output_col: f"transform({tags_col}, each -> {self._inline}[each])"},
            )
        latest_df = deduplicate_by_key(
            self.entries, ["tag"], [F.desc("entry_no")]
        ).drop("entry_no")
        tags_df = df.selectExpr(
            f"{row_id} AS _row", f"posexplode({tags_col}) AS (place, tag)"
        )
        joined_df = lookup(
            tags_df,
            materialize_measured(latest_df),
            ["tag"],
            spread_by=["_row"],
            how="left",
        )
        agg_sql = (
            f"sort_array(collect_set(struct(place, category))).category AS {output_col}"
        )
        categories_df = aggregate_by(joined_df, ["_row"], agg_sql).withColumnRenamed(
            "_row", row_id
        )
        return df.join(categories_df, row_id, "left")

    @cached_property
    def _inline(self) -> str | None:
        limit = INLINE_ENTRIES.get(self.entries.sparkSession)
        entries = self.entries.take(limit + 1)
        if len(entries) > limit:
            return None
        category_by_tag = {entry.tag: entry.category for entry in sorted(entries)}
        return collection_literal(category_by_tag, "map<string, string>")


def first_category(categories_col: str) -> str:
    """Return SQL for the first non-null category in the output of ``TagDictionary.translate``."""
    return f"get(array_compact({categories_col}), 0)"
