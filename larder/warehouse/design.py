"""Table and key definitions for the star schema."""

from larder.sources.jdbc import TableDefinition
from larder.vocabulary import COMMON_NUTRIENTS, OPEN_FOOD_FACTS, USDA

MAX_NAME_LENGTH = 255

# Warehouse columns use "mcg" for micrograms.
NUTRIENT_MEASURES = tuple(name.replace("_ug", "_mcg") for name in COMMON_NUTRIENTS)
MEASURES = (*NUTRIENT_MEASURES, "vitamin_density")

# Descriptions for the source dimension.
SOURCE_DESCRIPTIONS = {
    USDA: "USDA FoodData Central - Foundation Foods",
    OPEN_FOOD_FACTS: "OpenFoodFacts Community Database",
}

DIMENSIONS = (
    TableDefinition(
        "dim_food",
        "food_key",
        "food_id",
        {"food_id": MAX_NAME_LENGTH},
        nullable=("brands",),
    ),
    TableDefinition(
        "dim_category",
        "category_key",
        "category_name",
        {"category_name": MAX_NAME_LENGTH, "category_type": 50},
    ),
    TableDefinition("dim_source", "source_key", "source_name", {"source_name": 100}),
    TableDefinition("dim_date", "date_key", "full_date"),
)

FACT = TableDefinition(
    "fact_food_nutrition",
    "nutrition_key",
    foreign_keys={dimension.primary_key: dimension.name for dimension in DIMENSIONS},
    nullable=("category_key", *MEASURES),
)

# In dependency order: dimensions precede the fact table that references them.
TABLES = (*DIMENSIONS, FACT)
