"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from larder.functions.literals import identifier


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator, which stops Spark from inlining it into later filters.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *_columns_except(df.columns, field_names), F.inline(F.array(struct_col))
    )


def pack_row(df: DataFrame, **temp_cols: str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased = (f"{expression} AS {name}" for name, expression in temp_cols.items())
    return df.selectExpr("struct(*) AS row", *aliased)


def unpack_row(df: DataFrame, **result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing columns with the same names."""
    passthrough_cols = _columns_except(
        df.schema["row"].dataType.names, list(result_cols)
    )
    aliased = (
        f"{expression} AS {identifier(name)}"
        for name, expression in result_cols.items()
    )
    return df.selectExpr(*(f"row.{name}" for name in passthrough_cols), *aliased)


def tie_breakers(packed: DataFrame) -> list[Column]:
    """Return sort keys for packed rows with equal text: ``doc_id``, then numeric and string columns."""
    fields = packed.schema["row"].dataType
    sortable_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType | StringType)
    ]
    # Use one struct, since Spark's constraint inference doubles its work with each sort key here.
    secondary_keys = ", ".join(
        f"row.{name}" for name in _columns_except(sortable_cols, ["text"])
    )
    return [F.expr("row.doc_id").asc_nulls_last(), F.expr(f"struct({secondary_keys})")]


def _columns_except(columns: list[str], excluded: list[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [identifier(name) for name in columns if name.lower() not in excluded_lower]
