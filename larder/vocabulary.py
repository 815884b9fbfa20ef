"""Source and nutrient definitions shared by all jobs."""

from typing import NamedTuple

USDA = "USDA"
OPEN_FOOD_FACTS = "OpenFoodFacts"

# In load order. If an id exists in both sources, the food name comes from the first.
SOURCES = (USDA, OPEN_FOOD_FACTS)

UNKNOWN_CATEGORY = "unknown"


class Nutrient(NamedTuple):
    """A nutrient column and its name in each source."""

    column: str
    usda_name: str | None
    product_name: str

    @property
    def unit(self) -> str:
        return self.column.rpartition("_")[2]


# The nutrient columns in table order, with the exact entry names used by the two sources.
NUTRIENTS = (
    Nutrient("energy_kcal", "Energy", "energy-kcal"),
    Nutrient("protein_g", "Protein", "proteins"),
    Nutrient("fat_g", "Total lipid (fat)", "fat"),
    Nutrient("carbohydrate_g", "Carbohydrate, by difference", "carbohydrates"),
    Nutrient("fiber_g", "Fiber, total dietary", "fiber"),
    Nutrient("sugar_g", "Sugars, Total", "sugars"),
    Nutrient("sodium_mg", "Sodium, Na", "sodium"),
    Nutrient("calcium_mg", "Calcium, Ca", "calcium"),
    Nutrient("iron_mg", "Iron, Fe", "iron"),
    Nutrient("magnesium_mg", "Magnesium, Mg", "magnesium"),
    Nutrient("potassium_mg", "Potassium, K", "potassium"),
    Nutrient("zinc_mg", "Zinc, Zn", "zinc"),
    Nutrient("vitamin_c_mg", "Vitamin C, total ascorbic acid", "vitamin-c"),
    Nutrient("vitamin_a_ug", "Vitamin A, RAE", "vitamin-a"),
    Nutrient("vitamin_d_ug", "Vitamin D (D2 + D3)", "vitamin-d"),
    Nutrient("vitamin_e_mg", "Vitamin E (alpha-tocopherol)", "vitamin-e"),
    Nutrient("salt_g", None, "salt"),
)

NUTRIENT_COLUMNS = tuple(nutrient.column for nutrient in NUTRIENTS)

# The nutrients that both sources report.
COMMON_NUTRIENTS = tuple(
    nutrient.column for nutrient in NUTRIENTS if nutrient.usda_name
)

VITAMINS = ("vitamin_c_mg", "vitamin_a_ug", "vitamin_d_ug", "vitamin_e_mg")
MACRONUTRIENTS = ("protein_g", "fat_g", "carbohydrate_g", "sugar_g", "fiber_g")

# Unit conversions.
KJ_PER_KCAL = 4.184
UNITS_PER_GRAM = {"g": 1, "mg": 1_000, "ug": 1_000_000}
VITAMIN_D_IU_PER_UG = 40
