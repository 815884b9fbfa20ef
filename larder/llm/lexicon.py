"""Match lexicon terms in obfuscated text."""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from string import ascii_lowercase, digits

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters. Uppercase and lowercase are mapped separately.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈ" "авекмнорстухѕіјԁ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αεικνορτυχ" "ıøł",
    "abekmhopctyxsij" "abekmhopctyxsijd" "abezhikmnoptyx" "aeikvoptux" "iol",
)

# Digits and symbols used as leetspeak substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_RUN = re.compile("[0-9@$!]+")
_NON_ASCII_RUN = re.compile("[^\0-\x7f]+")

# Replaces ASCII punctuation with spaces, and maps l to i because 1 and I can represent either.
_SKELETON_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase + digits else ord(" ")
    for byte in range(256)
).replace(b"l", b"i")


class _NonAsciiTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if category == "Cf" or "\u0300" <= character <= "\u036f":
            self[code] = ""
        elif category[0] in "LMN":
            self[code] = (
                character.translate(_HOMOGLYPHS).casefold().translate(_HOMOGLYPHS)
            )
        else:
            self[code] = " "
        return self[code]


_NON_ASCII_TABLE = _NonAsciiTable()


def normalize_and_tokenize(text: str) -> list[str]:
    """Split a text into words, normalized so that confusable spellings compare equal.

    Normalizes case, width and style variants, invisible characters, homoglyphs, and leetspeak
    within words. Standalone numbers and the accents of precomposed letters are preserved.
    """
    if not text.isascii():
        composed = unicodedata.normalize("NFKC", text)
        text = _NON_ASCII_RUN.sub(
            lambda run: run[0].translate(_NON_ASCII_TABLE), composed
        )
    text = _LEETSPEAK_RUN.sub(_normalize_leetspeak, text.lower())
    return text.encode().translate(_SKELETON_TABLE).decode().split()


class TermMatcher:
    """An Aho-Corasick term matcher that ignores matches inside exception phrases.

    A term is a word or phrase. A trailing ``*`` makes it a prefix match.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_idx, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (key := pattern(term)).strip():
                self._automaton.add_word(key, (term_idx, len(key)))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> list[int]:
        """Return the term index of each match in a list of normalized words."""
        if not len(self._automaton):
            return []
        hits, exception_hits = [], []
        for end, (term_idx, length) in self._automaton.iter(f" {' '.join(words)} "):
            (exception_hits if term_idx is None else hits).append(
                (end, end - length, term_idx)
            )
        # Suffix minimum: the earliest start among each exception match and those ending after it.
        min_starts = [
            *accumulate((start for _, start, _ in reversed(exception_hits)), min)
        ][::-1]
        return [
            term_idx
            for end, start, term_idx in hits
            if (i := bisect_left(exception_hits, (end,))) == len(exception_hits)
            or min_starts[i] > start
        ]


def pattern(term: str) -> str:
    """Return the search string for a term in normalized text with a space around every word."""
    return (
        f" {' '.join(normalize_and_tokenize(term))}{'' if term.endswith('*') else ' '}"
    )


def _normalize_leetspeak(run: re.Match) -> str:
    """Decode a run next to a letter, dropping word-final ``@$!`` and word-initial ``@!``."""
    text, (start, end) = run.string, run.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not after_letter and not before_letter:
        return run[0]
    trimmed = run[0] if before_letter else run[0].rstrip("@$!")
    return (trimmed if after_letter else trimmed.lstrip("@!")).translate(
        _LEETSPEAK_TABLE
    )
