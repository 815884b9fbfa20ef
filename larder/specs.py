"""Reference SQL statements for validating query results with DuckDB.

Each statement is stored in the ``sql`` folder next to its query. It selects from the input tables
and from other statements, which it references by file name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def spec_sql(name: str) -> str:
    """Build the query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    refs = (
        ref
        for ref in _RELATION_PATTERN.findall(statements()[name])
        if ref in statements()
    )
    return list(
        dict.fromkeys(
            [*(dep for ref in refs for dep in _resolve_dependencies(ref)), name]
        )
    )
