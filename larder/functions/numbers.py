"""Parse and validate numeric values in dirty columns."""

from larder.functions.literals import quote
from larder.functions.text import strip

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: str) -> str:
    """Check that a value is not NaN or infinite. One test suffices: Spark orders NaN above inf."""
    return f"abs({value}) < double('Infinity')"


def finite_or(value: str, fallback: str = "NULL") -> str:
    """Return the value, or ``fallback`` if it is null or not finite."""
    return f"if({is_finite(value)}, {value}, {fallback})"


def positive_or_null(value: str) -> str:
    """Null out non-positive values. In zero-filled tables, this leaves the reported values."""
    return f"if({value} > 0, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse the entire text as a finite decimal number, returning null if it is invalid.

    Stricter than a cast, which also accepts ``3d``, ``0x1p3`` and ``NaN``.
    """
    matched_text = (
        f"get(regexp_extract_all({strip(text)}, {quote(_DECIMAL_PATTERN)}, 0), 0)"
    )
    return finite_or(f"try_cast({matched_text} AS double)")
