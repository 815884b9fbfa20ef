"""Compare two versions of a table by primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.literals import identifier, quote


def diff_tables(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    deleted: str | None = None,
) -> DataFrame:
    """Return one row per key that was ``added``, ``removed`` or ``changed`` in any of ``columns``.

    The key must be unique and non-null. Comparisons are null-safe. For changed rows,
    ``changed_columns`` lists the differing columns in alphabetical order.

    If the SQL condition ``deleted`` is given, ``new`` is treated as an incremental update: keys
    missing from it are unchanged, and rows matching the condition delete their key.
    """
    fields = {name: identifier(name) for name in sorted(columns)}
    values = f"struct({', '.join(fields.values())})"
    new_values = f"if({deleted or 'false'}, NULL, {values})"
    joined = old.selectExpr(key, f"{values} AS old").join(
        new.selectExpr(key, f"{new_values} AS new"), key, "right" if deleted else "full"
    )
    changed_columns = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, {quote(name)})"
        for name, field in fields.items()
    )
    return joined.filter("NOT old <=> new").selectExpr(
        key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns})) AS changed_columns",
    )
