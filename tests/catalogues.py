"""Builders for small test input tables. All names, amounts and corrupt values are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.deliveries import SCHEMAS
from larder.vocabulary import NUTRIENTS

NAN, INFINITY = float("nan"), float("inf")

TAGS = [
    ("en:butters", "dairy"),
    ("en:milks", "dairy"),
    ("en:oils", "fats and oils"),
    ("en:cakes", "Baked Products "),
    ("fr:l'épice\\${x}", "spices"),
    ("en:butters", "fats and oils"),
]
TAG_ROWS = [
    {"entry_no": entry_no, "tag": tag, "category": category}
    for entry_no, (tag, category) in enumerate(TAGS)
]


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null.

    ``schema`` is a DDL string or the name of an input table.
    """
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the tag dictionary."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"tag_categories": TAG_ROWS, **tables}
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def record(file_pos, fdc_id, description, category=None, entries=()):
    """Build a USDA food record. Entries are (name, amount) or (name, amount, unit)."""
    return {
        "file_pos": file_pos,
        "fdc_id": fdc_id,
        "description": description,
        "food_category": category and {"description": category},
        "food_nutrients": [
            {
                "nutrient": {"name": name, "unit_name": unit[0] if unit else None},
                "amount": amount,
            }
            for name, amount, *unit in entries
        ],
    }


def listing(file_pos, code, name=None, entries=(), **columns):
    """Build a product listing. Entries are (name, amount per 100 g)."""
    return {
        "file_pos": file_pos,
        "code": code,
        "product_name": None if name is None else [{"lang": "main", "text": name}],
        "nutriments": [
            {"name": nutrient, "100g": amount} for nutrient, amount in entries
        ],
        **columns,
    }


def edit(edit_id, code, day, name=None, entries=(), **columns):
    """Build a product edit made and published on the given day of October 2025."""
    timestamp = datetime(2025, 10, day)
    metadata = {"edit_id": edit_id, "edited_at": timestamp, "published_at": timestamp}
    return {**metadata, **listing(None, code, name, entries, **columns)}


class AdversarialCatalogue:
    """Generates random tables with edge-case values and a hot key in about a third of the rows."""

    WORDS = "ice cream cake Crème pan ØL 7 up oil 特選 milk raw dried wild bean salt".split()
    CATEGORIES = [
        "Dairy",
        " FATS AND OILS\u3000",
        "baked products",
        "",
        "\t",
        "🍙" * 256,
        None,
    ]
    PROFILES = [(3, 80, 2, 1, 0), (25, 5, 1, 0, 0), (5, 10, 70, 40, 3)]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> str:
        edits = [self.edit(i) for i in range(240)]
        lines = [self.recipe_line() for _ in range(200)] + self.nested_lines()
        return write_tables(
            folder,
            usda_foods=[self.record(file_pos) for file_pos in self.positions(200)],
            usda_releases=[self.release(row_id) for row_id in self.positions(50)],
            off_products=[self.listing(file_pos) for file_pos in self.positions(450)],
            off_flat_products=[
                self.flat_listing(file_pos) for file_pos in self.positions(60)
            ],
            product_edits=self.shuffled(edits + edits[:20] + edits[:1] * 60),
            dishes=[self.dish(dish_id) for dish_id in range(-2, 50)],
            recipe_lines=self.shuffled(lines + lines[:15]),
            warehouse_foods=self.stored_foods(),
            nutrient_aliases=self.aliases(),
            cache_entries=[
                (f"category:{name}:count", -1.0, datetime(2026, 1, 25, hour))
                for name, hour in (
                    ("dairy", 20),
                    ("gone", 11),
                    ("going", 12),
                    ("staying", 13),
                )
            ],
        )

    def shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def positions(self, count):
        return self.random.sample(range(-50, 10 * count), count - 1) + [2**62]

    def some(self, values, max_count):
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def hot(self, hot_key, default):
        return hot_key if self.random.random() < 1 / 3 else default

    def text(self):
        words = self.some(self.WORDS, self.rarely(4, 40))
        return self.rarely(
            self.pick([" ", ", ", "-"]).join(words), None, "\xa0", " Oil\n", "🍙é " * 90
        )

    def code(self):
        number = self.random.randint(1, 900)
        edge_cases = (
            None,
            "",
            " ",
            "0",
            "000",
            f"00{number}",
            f"{number} ",
            "١٢",
            "9" * 256,
            "🍙" * 255,
        )
        return self.hot("42", self.rarely(str(number), *edge_cases))

    def fdc_id(self):
        return self.hot(7, self.rarely(self.random.randint(1, 150), None, -3, 2**60))

    def amounts(self):
        names = ("protein_g", "fat_g", "carbohydrate_g", "sugar_g", "fiber_g")
        base_amounts = dict(zip(names, self.pick(self.PROFILES)), energy_kcal=300)
        for nutrient in self.shuffled([*NUTRIENTS, self.pick(NUTRIENTS)])[2:]:
            amount = (
                base_amounts.get(nutrient.column, 0) + self.random.randint(0, 24) / 8
            )
            edge_cases = (None, NAN, INFINITY, -INFINITY, 0.0, -0.0, -1.5, 4096.0)
            yield nutrient, self.rarely(amount, *edge_cases)

    def record(self, place):
        units = ["g", "MG", "µg", "kJ", "KCAL", "IU", " g", None]
        entries = [
            (n.usda_name, amount, self.pick(units)) for n, amount in self.amounts()
        ]
        row = record(place, self.fdc_id(), self.text(), None, entries)
        row["food_category"] = self.rarely({"description": self.category()}, None)
        row["food_nutrients"] += self.some([None, {"nutrient": None, "amount": 1.0}], 1)
        return self.rarely(
            row, row | {"food_nutrients": None}, row | {"food_nutrients": []}
        )

    def category(self):
        return self.rarely(self.pick(self.CATEGORIES[:3]), *self.CATEGORIES)

    def release(self, row_id):
        def make_nutrient_entry(nutrient, amount):
            nutrient_fields = {
                "name": self.rarely(nutrient.usda_name, 5),
                "unitName": self.pick(["g", [], None]),
            }
            is_finite = amount and abs(amount) < INFINITY
            json_amount = amount if is_finite else self.pick([None, "3", True, 2])
            return self.rarely(
                {
                    "nutrient": self.rarely(nutrient_fields, "x", [nutrient_fields]),
                    "amount": json_amount,
                },
                1,
                None,
            )

        def make_food():
            food = {
                "fdcId": self.rarely(self.fdc_id(), "12", 1.5),
                "description": self.rarely(self.text(), 9, {"a": "b"}, 'say "{hi}"\\'),
                "foodCategory": self.rarely(
                    {"description": self.category()}, "Dairy", None
                ),
                "foodNutrients": self.rarely(
                    [make_nutrient_entry(*pair) for pair in self.amounts()], {}, []
                ),
            }
            return self.rarely(food, {}, None, json.dumps(food), [food])

        body = json.dumps(
            {"FoundationFoods": [make_food() for _ in range(4)]},
            indent=self.pick([None, 1]),
        )
        malformed = (
            None,
            "",
            body[:-1],
            body + "x",
            body * 2,
            f"[{body}]",
            body.replace('"', "'"),
        )
        body = self.hot('{"FoundationFoods": 3}', self.hot(self.pick(malformed), body))
        return (
            row_id,
            self.pick("abcdefgh"),
            datetime(2025, 10, self.random.randint(1, 4)),
            body,
        )

    def listing(self, place):
        row = listing(
            place, self.code(), None, [(n.product_name, a) for n, a in self.amounts()]
        )
        row["nutriments"] += self.some(
            [None, {"name": "energy-kj", "serving": 90.0}, {}], 2
        )
        names = [
            {"lang": self.pick(["main", "en", "fr", None]), "text": self.text()}
            for _ in "ab"
        ]
        tag_index = self.random.randint(0, 9)
        tags = [tag for tag, _ in TAGS] + ["EN:MILKS", "x:0", "de:käse", "", None]
        ingredients = self.pick(["abcdefg", "defghijk", "abcdefghijklmnopqrstuvwxyz"])
        row |= {
            "product_name": self.rarely(names, None, [], [None]),
            "brands": self.hot(
                "Acme", self.pick([None, "", " ", "acme ", *self.WORDS])
            ),
            "categories_tags": self.rarely(
                self.some(tags, 4),
                None,
                [None],
                ["y:1", "y:2"],
                *[[f"x:{tag_index}", f"x:{tag_index + 1}"]] * 5,
            ),
            "main_category": self.category(),
            "ingredients_tags": self.rarely(
                self.shuffled(ingredients)[tag_index % 4 :] + ["", None, "d"], None
            ),
            "serving_quantity": self.pick([30.0, 0.0, None, NAN, -5.0]),
            "nutrition_score": self.pick([None, self.random.randint(-10, 30)]),
            "last_modified": self.rarely(
                datetime(2024, 1, self.random.randint(1, 5)), None
            ),
        }
        return self.rarely(row, row | {"nutriments": None})

    def flat_listing(self, place):
        names = [
            None,
            "",
            "7 up",
            "[1] x",
            "1664",
            '{"en": "b", "main": 3}',
            '[2, {"text": "a"}]',
        ]
        amounts = [
            None,
            "",
            " 1.5\xa0",
            "1,5",
            ".5",
            "3.",
            "-2E2",
            "3d",
            "NaN",
            "1e999",
            "٣",
            "4\n",
        ]
        row = (place, self.code(), self.pick(names), None, self.category())
        return (*row, *self.random.choices(amounts, k=7))

    def edit(self, index):
        edited_at = datetime(2025, 10, 25) + timedelta(hours=self.random.randint(0, 70))
        row = self.listing(None) | {
            "edit_id": (index * 37) % 1009,
            "edited_at": edited_at,
            "published_at": edited_at
            + timedelta(seconds=self.pick([0, 3600, 3600.000001, 1e6])),
            "is_deleted": self.pick([None, False, False, True]),
        }
        if index % 40 == 1:
            row["code"] = None
        constant_fields = {
            "product_name": None,
            "brands": "Acme",
            "categories_tags": ["en:oils"],
        }
        return self.hot(row | constant_fields, row)

    def dish(self, dish_id):
        dish_types = [
            None,
            "",
            "?!",
            " Ice Cream\t",
            "ice-cream",
            "crème",
            "7 up",
            "pan cake oil",
        ]
        return (
            dish_id,
            self.text(),
            self.hot("Cake", self.pick(dish_types)),
            self.category(),
        )

    def recipe_line(self):
        dish_id = self.hot(1, self.random.randint(0, 55))
        grams = self.rarely(
            self.random.randint(1, 400) / 2, None, 0.0, -5.0, NAN, INFINITY
        )
        sub_dish_id = self.rarely(None, self.random.randint(0, 60))
        line_no = self.pick([1, 2, None])
        return (
            dish_id,
            line_no,
            None if sub_dish_id and dish_id % 3 else self.fdc_id(),
            sub_dish_id,
            grams,
        )

    def nested_lines(self):
        """Build lines for a deep chain, a long cycle with a dependent dish and a self-reference."""
        edges = [
            (dish_id, dish_id + 1) for dish_id in (*range(100, 120), *range(200, 211))
        ]
        edges += [(100, 110), (211, 201), (300, 300)]
        food_lines = [
            (dish_id, 1, dish_id % 5, None, 10.0)
            for dish_id in (*range(100, 121), 200, 300)
        ]
        return food_lines + [
            (dish_id, 2, None, sub_dish_id, 25.0) for dish_id, sub_dish_id in edges
        ]

    def stored_foods(self):
        ids = sorted({self.code() for _ in range(300)} - {None})
        return [
            (3 * key, food_id, "old", None, None) for key, food_id in enumerate(ids)
        ]

    def aliases(self):
        usda = [(n.usda_name, n.column, n.unit) for n in NUTRIENTS if n.usda_name]
        products = [(n.product_name, n.column, "g") for n in NUTRIENTS[1:-1]]
        energy = [
            ("energy-kcal", "energy_kcal", "kcal"),
            ("energy-kj", "energy_kcal", "kJ"),
        ]
        return usda + products + energy


def write_worked_example(folder: Path) -> str:
    """Write input for three USDA foods and three products whose results can be computed by hand."""
    oil = [
        ("Energy", 800),
        ("Total lipid (fat)", 90),
        ("Sodium, Na", 2),
        ("Vitamin A, RAE", 10),
    ]
    vitamin_c = "Vitamin C, total ascorbic acid"
    apple = [
        ("Energy", 50, "kcal"),
        ("Energy", 200, "kJ"),
        (vitamin_c, 5),
        (vitamin_c, None),
    ]
    butter = [("energy-kcal", 700), ("fat", 80), ("sodium", 0.5), ("salt", 1.25)]
    cake = [
        ("energy-kcal", 250),
        ("vitamin-c", 0.125),
        ("fat", 3),
        ("fat", None),
        ("vitamin-d", 0),
    ]
    return write_tables(
        folder,
        usda_foods=[
            record(9, 1, "Copy", "Sweets"),
            record(
                1,
                1,
                " Olive OIL ",
                "Fats and Oils",
                [*oil, ("Vitamin E (alpha-tocopherol)", 14)],
            ),
            record(2, 2, "Apple", "Fruits", apple),
            record(3, 3, None, "Sweets"),
            record(4, 3, "Sugar", "Sweets"),
            record(5, 4, "Water"),
        ],
        off_products=[
            listing(
                1,
                "007",
                " Butter ",
                butter,
                brands="Acme",
                categories_tags=["x", "en:butters"],
            ),
            listing(2, "007", "Copy"),
            listing(
                3,
                "008",
                "",
                cake,
                brands="Acme, Co",
                categories_tags=["en:cakes", "en:milks"],
            ),
            listing(4, "009"),
        ],
    )
