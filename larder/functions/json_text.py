"""Strict JSON parsing for string columns.

``from_json`` alone ignores trailing text, coerces numbers to strings and nulls an entire array if
one element has the wrong type. To avoid this, validate the text with ``is_json``, declare leaf
fields as ``variant`` and arrays as ``array<string>``, and extract them with the functions below.
"""

from larder.functions.literals import quote

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_WHITESPACE = r"[ \t\r\n]*"
_VALUE_START = rf"\A{_JSON_WHITESPACE}(?:[\[{{\"0-9-]|true|false|null)"
_STRING_ELEMENT_WITH_BRACE = rf"([\[,]{_JSON_WHITESPACE}\")(?=\{{|\\u007[bB])"


def is_json(text: str) -> str:
    """Check whether the entire text is exactly one standard JSON value.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel only ends up at index 1 if the parser consumed the text as a single value.
    """
    sentinel = f"string(xxhash64({text}))"
    elements = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"({text} RLIKE {quote(_VALUE_START)} AND get({elements}, 1) <=> {sentinel})"


def starts_with_bracket(text: str, bracket: str) -> str:
    """Check whether the first character after any JSON whitespace is ``bracket``."""
    pattern = rf"\A{_JSON_WHITESPACE}\{bracket}"
    return f"{text} RLIKE {quote(pattern)}"


def parse_document(text: str, schema: str) -> str:
    """Parse well-formed JSON, leaving the elements of ``array<string>`` fields for later.

    String elements that start with a brace get a leading space, so that ``parse_element`` cannot
    take them for objects.
    """
    padded_text = f"regexp_replace({text}, {quote(_STRING_ELEMENT_WITH_BRACE)}, '$1 ')"
    return f"from_json({padded_text}, {quote(schema)})"


def parse_element(element: str, schema: str) -> str:
    """Parse an array element from ``parse_document`` into a struct; non-objects become null."""
    return (
        f"from_json(if(startswith({element}, '{{'), {element}, NULL), {quote(schema)})"
    )


def json_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def json_integer(variant: str) -> str:
    """Return the variant's value if it is a JSON integer of up to 64 bits, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def json_number(variant: str) -> str:
    """Return the variant's value if it is a JSON number, otherwise null."""
    return f"if(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS double))"
