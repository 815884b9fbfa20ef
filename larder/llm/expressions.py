"""SQL expression builders for text columns. Null text is treated as an empty string."""

from string import ascii_lowercase, ascii_uppercase


def utf8(text: str) -> str:
    """Return SQL that encodes a text as UTF-8 bytes."""
    return f"binary(nvl({text}, ''))"


def digest(content: str) -> str:
    """Return SQL for the 32-byte SHA-256 digest of a string or binary value."""
    return f"unhex(sha2(nvl(binary({content}), X''), 256))"


def words(text: str) -> str:
    """Return SQL that splits a text into words on ASCII whitespace."""
    return rf"regexp_extract_all(nvl({text}, ''), r'\S+', 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate(nvl({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings. Each is evaluated once and can reference earlier ones.

    Spark does not eliminate common subexpressions inside lambdas, so an array expression inlined
    in a lambda is recomputed for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
