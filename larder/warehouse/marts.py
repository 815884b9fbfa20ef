"""Spark SQL for the five marts and three standard analytical queries over the ``{facts}`` relation.

That relation holds the fact measures with ``category_name``, ``source_name`` and, for the overview,
``food_name``. The same SQL is used for views over stored tables and for ad hoc queries.
"""

from pyspark.sql import DataFrame

from larder.functions.literals import identifier
from larder.functions.stats import correlation, avg_expressions, sample_stddev
from larder.operators.joins import SkewedTable
from larder.sources.datasets import Version
from larder.sources.scratch import measure
from larder.vocabulary import OPEN_FOOD_FACTS, USDA
from larder.warehouse.design import FACT, TABLES
from larder.warehouse.star import stored_facts

_FOOD_NAME = "description AS food_name"

MAIN_MEASURES = (
    "energy_kcal",
    "protein_g",
    "fat_g",
    "carbohydrate_g",
    "sugar_g",
    "fiber_g",
    "sodium_mg",
)

NUTRIENT_BY_CATEGORY = f"""
    SELECT category_name, source_name, count(*) AS food_count, {", ".join(avg_expressions(*MAIN_MEASURES))}
    FROM {{facts}}
    GROUP BY ALL"""

SODIUM_ANALYSIS = f"""
    SELECT category_name, source_name, count(*) AS food_count,
        avg(sodium_mg) AS avg_sodium_mg, min(sodium_mg) AS min_sodium_mg,
        max(sodium_mg) AS max_sodium_mg, {sample_stddev("sodium_mg")} AS stddev_sodium_mg
    FROM {{facts}}
    GROUP BY ALL
    HAVING avg_sodium_mg > 0"""

VITAMIN_DENSITY = """
    SELECT category_name, count(*) AS food_count, avg(vitamin_density) AS avg_vitamin_density,
        avg(vitamin_a_mcg) AS avg_vitamin_a, avg(vitamin_c_mg) AS avg_vitamin_c,
        avg(vitamin_d_mcg) AS avg_vitamin_d, avg(vitamin_e_mg) AS avg_vitamin_e
    FROM {facts}
    GROUP BY ALL
    HAVING avg_vitamin_density > 0"""

MAGNESIUM_VITAMIN_C = f"""
    SELECT category_name, count(*) AS food_count,
        {", ".join(avg_expressions("magnesium_mg", "vitamin_c_mg"))},
        {correlation("magnesium_mg", "vitamin_c_mg")} AS correlation_coef
    FROM {{facts}}
    WHERE magnesium_mg > 0 AND vitamin_c_mg > 0
    GROUP BY ALL
    HAVING food_count >= 10"""

NUTRITION_OVERVIEW = """
    SELECT food_name, category_name, source_name, energy_kcal, protein_g, fat_g, carbohydrate_g,
        sugar_g, sodium_mg, vitamin_c_mg, magnesium_mg, vitamin_density
    FROM {facts}"""

MARTS = {
    "mart_nutrient_by_category": NUTRIENT_BY_CATEGORY,
    "mart_sodium_analysis": SODIUM_ANALYSIS,
    "mart_vitamin_density": VITAMIN_DENSITY,
    "mart_magnesium_vitamin_c": MAGNESIUM_VITAMIN_C,
    "mart_nutrition_overview": NUTRITION_OVERVIEW,
}

_COMPARISON_MEASURES = (
    "energy_kcal",
    "protein_g",
    "carbohydrate_g",
    "fat_g",
    "sugar_g",
    "magnesium_mg",
)

NUTRIENT_COMPARISON = f"""
    SELECT category_name, source_name, count(*) AS food_count, {", ".join(avg_expressions(*_COMPARISON_MEASURES))},
        avg(vitamin_a_mcg + vitamin_c_mg + vitamin_d_mcg + vitamin_e_mg) AS avg_total_vitamins
    FROM {{facts}}
    GROUP BY ALL
    ORDER BY category_name, source_name"""

FAT_GAP = f"""
    SELECT *, avg_fat_off - avg_fat_usda AS fat_difference
    FROM (SELECT category_name, source_name, fat_g FROM {{facts}})
    PIVOT (
        avg(fat_g) FOR source_name IN ('{USDA}' AS avg_fat_usda, '{OPEN_FOOD_FACTS}' AS avg_fat_off)
    )
    WHERE avg_fat_off != avg_fat_usda
    ORDER BY abs(fat_difference) DESC, category_name
    LIMIT 10"""

SODIUM_COMPARISON = f"""
    SELECT category_name AS dish_type, source_name AS dataset, food_count AS items,
        avg_sodium_mg, min_sodium_mg, max_sodium_mg
    FROM ({SODIUM_ANALYSIS})
    ORDER BY dish_type, dataset"""


def ask(query: str, facts_df: DataFrame) -> DataFrame:
    """Run one of this module's SQL queries against denormalized facts."""
    return facts_df.sparkSession.sql(query, facts=facts_df)


class StoredMarts:
    """Runs this module's SQL queries against a stored star schema."""

    def __init__(self, star_schema: Version) -> None:
        self._plain = stored_facts(star_schema)
        self._with_food = stored_facts(star_schema, _FOOD_NAME)

    def ask(self, query: str) -> DataFrame:
        return ask(query, self._with_food if "food_name" in query else self._plain)


def define_views(
    star_schema: Version, database: str | None = None
) -> dict[str, DataFrame]:
    """Register the stored tables and the marts as views for use in ``spark.sql``.

    The views are temporary unless a catalog ``database`` is given to persist them in. Returns the
    marts keyed by name.
    """
    if database:
        return _define_catalog_views(star_schema, identifier(database))
    for table in TABLES:
        star_schema.read(table.name).createOrReplaceTempView(table.name)
    stored_marts = StoredMarts(star_schema)
    marts = {name: stored_marts.ask(sql) for name, sql in MARTS.items()}
    for name, mart_df in marts.items():
        mart_df.createOrReplaceTempView(name)
    return marts


def _define_catalog_views(star_schema: Version, database: str) -> dict[str, DataFrame]:
    """Create persistent views for the tables and marts in ``database``.

    The views are pinned to one version's files, so the table sizes and skewed category keys
    measured here remain valid.
    """

    def create_view(name: str, sql: str) -> None:
        star_schema.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}")

    for table in TABLES:
        create_view(
            table.name,
            f"SELECT * FROM parquet.{identifier(star_schema.table_path(table.name))}",
        )
    category_join_sql = SkewedTable(
        star_schema.read(FACT.name), ["category_key"], [FACT.primary_key]
    ).join_sql(
        f"{database}.{FACT.name}",
        measure(star_schema.read("dim_category")),
        f"{database}.dim_category",
    )
    sources_sql = f"SELECT /*+ BROADCAST */ * FROM {database}.dim_source"
    facts_sql = f"{category_join_sql} JOIN ({sources_sql}) USING (source_key)"
    foods_sql = f"SELECT food_key, {_FOOD_NAME} FROM {database}.dim_food"
    facts_with_food_sql = f"{facts_sql} JOIN ({foods_sql}) USING (food_key)"
    for name, sql in MARTS.items():
        create_view(
            name,
            sql.format(facts=facts_with_food_sql if "food_name" in sql else facts_sql),
        )
    return {name: star_schema.spark.table(f"{database}.{name}") for name in MARTS}
