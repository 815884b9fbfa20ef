"""Quality filtering on text statistics: two fixed rules, then a learned decision list.

All statistics are computed in one per-row SQL expression, so applying the rules needs no shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.decision_list import Rule, rules_to_case_expr, learn_rules
from larder.llm.expressions import let, words
from larder.llm.rows import with_struct_fields
from larder.llm.training import sample_labelled_texts
from larder.operators.columns import with_columns

# Word n-gram size. If an n-gram occurs more than once, every occurrence counts as repeated.
_WINDOW = 5

_FAILS_BASE_RULES = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Features available to rules besides ``n_words``, as (numerator, denominator) pairs. Word length
# is excluded because a rule on it rejects good texts in some languages.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts and ratios computed over the whole ``text``. All are 0 for a null text.

    - ``n_words``, ``word_chars``: tokens split on ASCII whitespace, and their code points
    - ``n_symbols``, ``n_capitals``: code points among ``#*$%&|<>``, and upper-case letters
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs at least twice
    - ``n_stutters``: words equal to the previous word
    """
    counts = {
        "n_words": "size(tokens)",
        "word_chars": "length(letters)",
        "n_symbols": _count_matching("[#*$%&|<>]"),
        "n_capitals": _count_matching(r"\p{Lu}"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_stutters": "size(filter(tokens, (token, at) -> token = get(tokens, at - 1)))",
    }
    statistics = let(
        f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
        tokens=words("text"),
        letters="concat_ws('', tokens)",
        lines=r"filter(split(nvl(text, ''), '\n'), line -> line RLIKE r'\S')",
    )
    ratios = {
        name: f"{num} / greatest({denom}, 1)" for name, (num, denom) in _RATIOS.items()
    }
    return with_columns(with_struct_fields(documents, F.expr(statistics)), **ratios)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject texts similar to those with ``quality`` 0 in ``labels``.

    Training uses at most ``max_examples`` labelled documents. No rules are returned unless both
    classes are present.
    """
    examples = with_text_statistics(
        sample_labelled_texts(documents, labels, "quality", max_examples)
    )
    feature_names = [*_RATIOS, "n_words"]
    rows = sorted(
        examples.select(F.xxhash64("text"), "label", *feature_names).collect()
    )
    _, quality, *features = np.array(rows, float).reshape(-1, len(feature_names) + 2).T
    return learn_rules(dict(zip(feature_names, features)), quality == 0)


def apply_quality_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the text statistics, ``base_failed``, the first rejecting ``rule``, and ``kept``.

    A text fails the base rules if it has fewer than ten words, including null and empty texts, or
    if more than 20% of its words are in repeated n-grams. Each row is evaluated on its ``text``
    alone, so duplicates get the same result. Existing columns with the output names are replaced.
    """
    statistics = with_text_statistics(documents)
    evaluated = with_columns(
        statistics, base_failed=_FAILS_BASE_RULES, rule=rules_to_case_expr(rules)
    )
    return with_columns(evaluated, kept="NOT base_failed AND rule IS NULL")


def _count_matching(char_class: str) -> str:
    return f"length(concat_ws('', regexp_extract_all(letters, r'{char_class}+', 0)))"


def _count_repeated_words() -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. The sort is skipped if all hashes are distinct.
    """
    ngram = ", ".join(f"tokens[at + {offset}]" for offset in range(_WINDOW))
    entry = f"struct(code AS code, concat_ws(' ', {ngram}) AS gram, at AS at)"
    is_repeated = (
        "each.gram = get(ordered, no - 1).gram OR each.gram = get(ordered, no + 1).gram"
    )
    increments = (
        f"transform(starts, (at, no) -> least({_WINDOW}, get(starts, no + 1) - at))"
    )
    coverage = let(
        f"aggregate({increments}, 0, (total, more) -> total + more)",
        ordered=f"sort_array(transform(codes, (code, at) -> {entry}))",
        starts=f"sort_array(filter(ordered, (each, no) -> {is_repeated}).at)",
    )
    count_expr = let(
        f"if(size(array_distinct(codes)) = size(codes), 0, {coverage})",
        codes=f"transform(sequence(0, size(tokens) - {_WINDOW}), at -> hash({ngram}))",
    )
    return f"if(size(tokens) > {_WINDOW}, {count_expr}, 0)"
