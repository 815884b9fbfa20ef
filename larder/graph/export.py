"""Export the stored graph as CSV files for bulk import into a graph database.

Each node label and edge type is written to its own directory. Headers use the usual import
notation: ``name:ID(Brand)`` is a node ID scoped to its label, ``:START_ID(Food)`` and
``:END_ID(Brand)`` are edge endpoints, and other columns are properties. Strings are always quoted
to distinguish them from nulls, which are empty fields. Quoted strings may span multiple lines.
"""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.functions.literals import identifier, quote
from larder.graph.model import (
    FOOD_NODES,
    LINK_TYPES,
    NUTRIENT_EDGES,
    NUTRIENT_NODES,
    StoredGraph,
)
from larder.operators.columns import union_by_name
from larder.operators.ordering import ROW_IN_PARTITION
from larder.session import run_together
from larder.settings import EXPORT_FILE_ROWS
from larder.sources.datasets import Dataset, Version


class FileSet(NamedTuple):
    """CSV layout for a node label or edge type. ``texts`` maps string columns to CSV headers."""

    kind: str
    name: str
    table: str
    texts: dict[str, str]
    has_amount: bool = False

    @property
    def header(self) -> str:
        type_header = ":LABEL" if self.kind == "node" else ":TYPE"
        return ",".join(
            [*self.texts.values(), *["amount:double"] * self.has_amount, type_header]
        )


def _nodes(label: str, table: str, key: str, *properties: str) -> FileSet:
    return FileSet(
        "node", label, table, {key: f"name:ID({label})"} | {p: p for p in properties}
    )


def _edges(edge_type: str, table: str, label: str) -> FileSet:
    endpoints = {"food_id": ":START_ID(Food)", "target": f":END_ID({label})"}
    return FileSet(
        "edge", edge_type, table, endpoints, has_amount=table == NUTRIENT_EDGES
    )


FILE_SETS = (
    _nodes("Food", FOOD_NODES, "food_id", "description", "food_type", "category"),
    _nodes("Nutrient", NUTRIENT_NODES, "name", "unit"),
    *(_nodes(link.label, link.node_table, "name") for link in LINK_TYPES),
    *(_edges(link.edge_type, link.edge_table, link.label) for link in LINK_TYPES),
    _edges("HAS_NUTRIENT", NUTRIENT_EDGES, "Nutrient"),
)


def export_graph(graph: StoredGraph, target: Dataset) -> Version:
    """Overwrite the export and return its version, with each file set under ``table_path(name)``.

    Multiline CSV files are not splittable, so large tables are written as multiple files.
    """
    rows_per_file = EXPORT_FILE_ROWS.get(graph.spark)

    def write_file_set(file_set: FileSet) -> None:
        lines = _to_csv_lines(graph.tables[file_set.table], file_set, rows_per_file)
        lines.write.option("maxRecordsPerFile", rows_per_file).text(
            version.table_path(file_set.name)
        )

    with target.publishing() as version:
        run_together(
            graph.spark, *(partial(write_file_set, file_set) for file_set in FILE_SETS)
        )
    return version


def read_exported(version: Version, file_set: FileSet) -> DataFrame:
    """Read an exported file set as CSV, using the stored table's column names."""
    columns = [
        *(f"{name} string" for name in file_set.texts),
        *["amount double"] * file_set.has_amount,
    ]
    # Use a null sentinel that matches no string, so only unquoted empty fields are read as null.
    return version.spark.read.csv(
        version.table_path(file_set.name),
        ", ".join([*columns, "marker string"]),
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    ).drop("marker")


def build_export_report(version: Version) -> DataFrame:
    """Read back each file set and report row and string counts and length and amount totals."""
    return union_by_name(
        read_exported(version, file_set).selectExpr(
            f"'{file_set.kind}' AS kind",
            f"'{file_set.name}' AS name",
            "count(*) AS row_count",
            " + ".join(f"count({column})" for column in file_set.texts)
            + " AS text_count",
            " + ".join(f"nvl(sum(length({column})), 0)" for column in file_set.texts)
            + " AS text_length",
            f"{'nvl(sum(abs(amount)), 0)' if file_set.has_amount else '0d'} AS amount_total",
        )
        for file_set in FILE_SETS
    )


def _to_csv_lines(df: DataFrame, file_set: FileSet, rows_per_file: int) -> DataFrame:
    """Format rows as CSV lines with a header per file, plus a header-only row for empty tables.

    Spark's CSV writer either quotes nulls too or fails to quote some strings that need it.
    """
    quoted_fields = (
        f"""nvl('"' || replace({identifier(c)}, '"', '""') || '"', '')"""
        for c in file_set.texts
    )
    fields = [
        *quoted_fields,
        *["nvl(string(amount), '')"] * file_set.has_amount,
        quote(file_set.name),
    ]
    header = quote(file_set.header)
    is_first_in_file = f"{ROW_IN_PARTITION} % {rows_per_file} = 0"
    line = rf"if({is_first_in_file}, {header} || '\n', '') || concat_ws(',', {', '.join(fields)})"
    return df.selectExpr(line).union(df.sparkSession.sql(f"SELECT {header}"))
