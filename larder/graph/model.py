"""Property graph linking each food to its source, category, brand and nutrients."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from copy import copy
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from larder.functions.literals import collection_literal, identifier, quote, quote_all
from larder.functions.text import null_if_blank
from larder.operators.columns import get_merge_group_count, union_by_name
from larder.operators.constraints import enforce_constraints, unique
from larder.session import run_together
from larder.sources.datasets import Dataset, Version
from larder.sources.scratch import materialize
from larder.staging.enrich import one_row_per_id, one_stored_row_per_id

FOOD_GRAPH = "food_graph"

_DESCRIPTION_LENGTH = 200
_FOOD_PROPERTIES = ("description", "food_type")
_EDGE_DETAILS = ("source", "category")
_HAS_AMOUNT = "amount IS NOT NULL AND NOT isnan(amount)"


class LinkType(NamedTuple):
    """An edge type that links a food to at most one named node."""

    edge_type: str
    label: str
    enriched_column: str

    @property
    def name(self) -> str:
        return self.label.lower()

    @property
    def node_table(self) -> str:
        return f"{self.name}_nodes"

    @property
    def edge_table(self) -> str:
        return f"{self.edge_type.lower()}_edges"


LINK_TYPES = (
    LinkType("FROM_SOURCE", "Source", "source"),
    LinkType("IN_CATEGORY", "Category", "category"),
    LinkType("MANUFACTURED_BY", "Brand", "brands"),
)

FOOD_NODES = "food_nodes"
NUTRIENT_NODES = "nutrient_nodes"
NUTRIENT_EDGES = "has_nutrient_edges"
EDGE_TABLES = {link.edge_type: link.edge_table for link in LINK_TYPES} | {
    "HAS_NUTRIENT": NUTRIENT_EDGES
}
NODE_TABLES = (FOOD_NODES, NUTRIENT_NODES, *(link.node_table for link in LINK_TYPES))


def infer_unit(name: str) -> str | None:
    """Infer a nutrient's unit from its name."""
    name = name.lower()
    unit_matches = {
        "g": name.endswith("_g"),
        "kcal": "kcal" in name or "energy" in name,
        "mg": "mg" in name,
    }
    return next((unit for unit, is_match in unit_matches.items() if is_match), None)


class FoodGraph(ABC):
    """Interface to Food nodes and their direct neighbours, which is all that queries traverse.

    ``attributes`` are Food properties (``description``, ``food_type``) or link targets
    (``source``, ``category``, ``brand``). A link target is null if the food has no such edge.
    """

    spark: SparkSession

    @property
    @abstractmethod
    def units(self) -> dict[str, str | None]:
        """Mapping of Nutrient node names to units, with one entry per measure column."""

    @abstractmethod
    def foods(self, *attributes: str) -> DataFrame:
        """Return one row per Food node, with ``food_id`` and the requested attributes."""

    @abstractmethod
    def amounts(self, nutrients: Sequence[str], *attributes: str) -> DataFrame:
        """Return edges to these nutrients: ``food_id``, ``nutrient``, ``amount`` and attributes."""

    def largest_amounts(self, nutrient: str, limit: int, *attributes: str) -> DataFrame:
        """Return a nutrient's top ``limit`` edges by amount, breaking ties by lowest food ID."""
        return _top_edges_by_amount(self.amounts([nutrient], *attributes), limit)

    def nutrient_nodes(self) -> DataFrame:
        units = collection_literal(self.units, "map<string, string>")
        return self.spark.sql(f"SELECT explode({units}) AS (name, unit)")


class DerivedGraph(FoodGraph):
    """Graph derived from an enriched table. No joins are needed: one row has all a food's edges.

    Duplicate IDs are resolved by keeping the first row in load order. Every numeric column except
    ``file_pos`` is treated as a nutrient.
    """

    def __init__(self, rows: DataFrame, nutrients: Sequence[str]) -> None:
        self.spark = rows.sparkSession
        self._rows = rows
        self._nutrients = nutrients

    @classmethod
    def of(cls, enriched: DataFrame, *, stored: bool = False) -> "DerivedGraph":
        """Build the graph. If the table is ``stored``, pre-scan its IDs to avoid shuffling rows."""
        numeric_columns = [
            field.name
            for field in enriched.schema
            if isinstance(field.dataType, NumericType)
        ]
        deduplicate = one_stored_row_per_id if stored else one_row_per_id
        foods = deduplicate(enriched.filter("food_id IS NOT NULL"))
        nutrients = [name for name in numeric_columns if name != "file_pos"]
        return cls(foods.drop("file_pos", "categories_tags"), nutrients)

    @property
    def units(self) -> dict[str, str | None]:
        return {name: infer_unit(name) for name in self._nutrients}

    def foods(self, *attributes: str) -> DataFrame:
        return self._rows.selectExpr("food_id", *self._expressions(attributes))

    def amounts(self, nutrients: Sequence[str], *attributes: str) -> DataFrame:
        columns = [name for name in nutrients if name in self._nutrients]
        columns_sql = ", ".join(map(identifier, columns))
        wide_df = self._rows.selectExpr(
            "food_id",
            *self._expressions(attributes),
            f"cast(array({columns_sql}) AS array<double>) AS cells",
        )
        long_df = wide_df.selectExpr("*", "posexplode_outer(cells) AS (place, amount)")
        return long_df.filter(_HAS_AMOUNT).selectExpr(
            "food_id",
            f"{collection_literal(columns, 'array<string>')}[place] AS nutrient",
            "amount",
            *attributes,
        )

    def nodes(self) -> DataFrame:
        """Return all nodes in a common schema, with null for properties that a label lacks."""
        stack_args = ", ".join(
            f"{quote(link.label)}, {link.name}" for link in LINK_TYPES
        )
        linked_nodes = self.foods(*(link.name for link in LINK_TYPES)).selectExpr(
            f"stack({len(LINK_TYPES)}, {stack_args}) AS (label, node_name)"
        )
        return _union_nodes(
            self._food_nodes(), linked_nodes.dropna().distinct(), self.nutrient_nodes()
        )

    def publish(self, target: Dataset) -> "StoredGraph":
        """Overwrite the stored graph, provided that node names are unique per label."""
        graph = DerivedGraph(materialize(self._rows), self._nutrients)
        with target.publishing() as version:
            write_tasks = (
                partial(version.write, df, name) for name, df in graph._tables().items()
            )
            run_together(
                self.spark, partial(graph._write_amounts, version), *write_tasks
            )
            stored_graph = StoredGraph(version)
            node_keys = stored_graph.nodes().selectExpr(
                "concat(label, ':', node_name) AS name"
            )
            enforce_constraints({"nodes": (node_keys, [unique("name")])})
        return stored_graph

    def _write_amounts(self, version: Version) -> None:
        """Write one edge partition per nutrient column, avoiding Spark's partitioned-write sort."""

        def build_edges(amount_expr: str) -> DataFrame:
            edges = self._rows.selectExpr(
                "food_id",
                "string(NULL) AS target",
                f"double({amount_expr}) AS amount",
                *self._expressions(_EDGE_DETAILS),
            )
            return edges.filter(_HAS_AMOUNT)

        if partitions := {
            name: build_edges(identifier(name)) for name in self._nutrients
        }:
            version.write_parts(partitions, NUTRIENT_EDGES, "target")
        else:
            version.write(build_edges("NULL"), NUTRIENT_EDGES, "target")

    def _tables(self) -> dict[str, DataFrame]:
        tables = {FOOD_NODES: self._food_nodes(), NUTRIENT_NODES: self.nutrient_nodes()}
        for link in LINK_TYPES:
            edges = self.foods(link.name).toDF("food_id", "target").dropna()
            tables[link.edge_table] = edges
            tables[link.node_table] = edges.selectExpr("target AS name").distinct()
        return tables

    def _food_nodes(self) -> DataFrame:
        return self._rows.selectExpr(
            "food_id",
            *self._expressions(_FOOD_PROPERTIES),
            "nvl(category, '') AS category",
        )

    @staticmethod
    def _expressions(attributes: Iterable[str]) -> list[str]:
        expressions = {
            link.name: null_if_blank(link.enriched_column) for link in LINK_TYPES
        }
        expressions["description"] = (
            f"nvl(left(description, {_DESCRIPTION_LENGTH}), '')"
        )
        expressions["food_type"] = "food_type"
        return [f"{expressions[attribute]} AS {attribute}" for attribute in attributes]


class StoredGraph(FoodGraph):
    """A published graph. Traversals are joins on ``food_id``, with at most a few rows per key.

    Nutrient edges, by far the largest table, are partitioned by nutrient for partition pruning.
    Each food's ``source`` and ``category`` are denormalised onto these edges, which takes little
    space and lets queries compare sources and filter by category without shuffling every edge.
    """

    def __init__(self, version: Version) -> None:
        self.spark = version.spark
        self.tables = {
            name: version.read(name) for name in (*NODE_TABLES, *EDGE_TABLES.values())
        }

    @cached_property
    def units(self) -> dict[str, str | None]:
        return dict(self.tables[NUTRIENT_NODES].collect())

    def foods(self, *attributes: str) -> DataFrame:
        foods = self.tables[FOOD_NODES].select("food_id", *_FOOD_PROPERTIES)
        return self._with_links(foods, attributes).select("food_id", *attributes)

    def amounts(self, nutrients: Sequence[str], *attributes: str) -> DataFrame:
        edges = self.tables[NUTRIENT_EDGES].withColumnRenamed("target", "nutrient")
        edges = edges.filter(f"nutrient IN ({quote_all(nutrients) or 'NULL'})")
        if properties := [name for name in _FOOD_PROPERTIES if name in attributes]:
            edges = edges.join(
                self.tables[FOOD_NODES].select("food_id", *properties), "food_id"
            )
        return self._with_links(edges, attributes).select(
            "food_id", "nutrient", "amount", *attributes
        )

    def largest_amounts(self, nutrient: str, limit: int, *attributes: str) -> DataFrame:
        """Rank the edges first so that attributes are joined only for the top foods."""
        top_edges = _top_edges_by_amount(self.amounts([nutrient]), limit)
        subgraph = copy(self)
        subgraph.tables = self.tables | {
            name: self.tables[name].join(top_edges.select("food_id"), "food_id", "semi")
            for name in (FOOD_NODES, *EDGE_TABLES.values())
        }
        return subgraph.amounts([nutrient], *attributes)

    def nodes(self) -> DataFrame:
        """Return all nodes in a common schema, with null for properties that a label lacks."""
        linked_nodes = union_by_name(
            self.tables[link.node_table].selectExpr(
                f"'{link.label}' AS label", "name AS node_name"
            )
            for link in LINK_TYPES
        )
        return _union_nodes(
            self.tables[FOOD_NODES], linked_nodes, self.tables[NUTRIENT_NODES]
        )

    def edges(self) -> DataFrame:
        """Return all edges in a common schema. Only nutrient edges have an ``amount``."""
        all_edges = union_by_name(
            self.tables[table].selectExpr("*", f"'{edge_type}' AS edge_type")
            for edge_type, table in EDGE_TABLES.items()
        )
        return all_edges.select("food_id", "edge_type", "target", "amount")

    def size(self, **extra_tables: DataFrame) -> DataFrame:
        """Return one row with node counts per label, the edge count and extra table row counts."""
        return get_merge_group_count(
            {
                "foods": self.tables[FOOD_NODES],
                "categories": self.tables["category_nodes"],
                "brands": self.tables["brand_nodes"],
                "sources": self.tables["source_nodes"],
                "relationships": self.edges(),
                **extra_tables,
            }
        )

    def _with_links(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        for link in LINK_TYPES:
            if link.name in attributes and link.name not in rows.columns:
                edges = self.tables[link.edge_table].toDF("food_id", link.name)
                rows = rows.join(edges, "food_id", "left")
        return rows


def _top_edges_by_amount(edges: DataFrame, limit: int) -> DataFrame:
    return edges.orderBy(F.desc("amount"), "food_id").limit(limit)


def _union_nodes(
    foods: DataFrame, linked_nodes: DataFrame, nutrients: DataFrame
) -> DataFrame:
    return union_by_name(
        [
            foods.selectExpr(
                "'Food' AS label", "food_id AS node_name", "* EXCEPT (food_id)"
            ),
            linked_nodes,
            nutrients.selectExpr("'Nutrient' AS label", "name AS node_name", "unit"),
        ]
    )
