"""Render Python values as Spark SQL literals and identifiers."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone


def quote(text: str) -> str:
    """Return a SQL string literal, escaping dollar signs to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))


def identifier(name: str) -> str:
    """Backtick-quote a column or table name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> str:
    """Return an array or map expression of the given type, which Spark constant-folds."""
    return f"from_json({quote(json.dumps(value))}, {quote(data_type)})"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Return a UTC timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat(sep=' ')}'"
