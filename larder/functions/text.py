"""Normalise and tokenise free text."""

from larder.functions.literals import quote

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD = r"[\p{L}\p{Nd}]+"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` removes only spaces."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def normalize(text: str) -> str:
    """Lowercase the text and strip leading and trailing whitespace."""
    return f"lower({strip(text)})"


def null_if_blank(text: str) -> str:
    """Return the text unchanged, or null if it is empty or contains only whitespace."""
    return f"if({strip(text)} != '', {text}, NULL)"


def words(text: str) -> str:
    """Tokenise the text into runs of letters and decimal digits, preserving order."""
    return f"regexp_extract_all({text}, {quote(_WORD)}, 0)"


def label_set(labels: str) -> str:
    """Return a string array's distinct, non-empty elements sorted by code point; never null."""
    return f"coalesce(sort_array(array_except({labels}, array('', NULL))), array())"
