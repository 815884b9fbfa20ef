"""Toxicity scoring with a weighted lexicon that can be extended and refitted on labelled documents.

The score is the sigmoid of a bias plus the weighted sum of term matches per 100 words.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from larder.llm.arrays import byte_sizes, chunk_by_size
from larder.llm.expressions import utf8
from larder.llm.lexicon import TermMatcher, normalize_and_tokenize, pattern
from larder.llm.rows import with_struct_fields
from larder.llm.training import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from larder.operators.columns import aggregate_by
from larder.sources.scratch import materialize_measured

# Smoothing constant added to each word count to limit the effect of one match in a short text.
_LENGTH_PRIOR = 30

# Prefix lengths used to generate candidate stems.
_STEM_SIZES = range(4, 8)

# Minimum log-likelihood ratio (in nats) against the overall toxic rate for a word or stem to be
# selected as a term. Most of the documents containing it must also be toxic.
_MIN_EVIDENCE = 6

_COUNT_BATCH_BYTES = 2 << 20
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "matched_terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases within which matches are ignored, and the model bias."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


# Common English abusive terms, tiered by likelihood of abuse, and benign phrases that contain them.
_SEVERE_TERMS = """asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecil*, kill yourself,
    moron*, piece of shit, scum, scumbag*"""
_RUDE_TERMS = (
    "disgusting, dumb, hate you, jerk, loser*, pathetic, shut up, stupid*, worthless"
)
_AMBIGUOUS_TERMS = "clown, clowns, creep, fool, freak, garbage, trash, ugly"
_EXCEPTION_PHRASES = """circus clown*, clown fish, dumb waiter, freak accident, garbage collect*,
    garbage truck*, idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, scope creep,
    soap scum, take out the trash, trash bag*, trash bin*, trash can*, ugly duckling"""

STARTER_LEXICON = Lexicon(
    {
        term.strip(): weight
        for terms, weight in (
            (_SEVERE_TERMS, 6.0),
            (_RUDE_TERMS, 5.0),
            (_AMBIGUOUS_TERMS, 3.0),
        )
        for term in terms.split(",")
    },
    [phrase.strip() for phrase in _EXCEPTION_PHRASES.split(",")],
)


def score_toxicity(
    documents_df: DataFrame, lexicon: Lexicon = STARTER_LEXICON
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted ``matched_terms`` for the full ``text``.

    Null and empty texts get the same score as a text with no matches. Each row is scored
    independently using only ``text``, so duplicates get identical results. Existing columns with
    the output names are overwritten.
    """

    @F.arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        matcher = TermMatcher(terms, lexicon.exceptions)
        for texts in batches:
            results = []
            for text in texts:
                rates = _match_rates(matcher, text.as_py())
                logit = lexicon.bias + sum(
                    weights[idx] * rate for idx, rate in rates.items()
                )
                results.append((sigmoid(logit), sorted(terms[idx] for idx in rates)))
            yield pa.array(results, _SCORE_RESULT_TYPE)

    return with_struct_fields(documents_df, score(F.expr(utf8("text"))))


def learn_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 40_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict the ``toxic`` label, and fit all weights.

    At most ``max_examples`` labelled documents are used. The weights are fitted jointly, so a word
    that only co-occurs with abusive terms gets a low weight. If either class is missing from the
    sample, ``seed_lexicon`` is returned unchanged.
    """
    sample_df = sample_labelled_texts(documents_df, labels_df, "toxic", max_examples)
    examples = materialize_measured(
        sample_df.selectExpr(
            f"{utf8('text')} AS content", "label", "xxhash64(text) AS draw"
        ),
        toxic="count_if(label)",
    )
    if not 0 < examples.totals["toxic"] < examples.rows:
        return seed_lexicon
    seed_patterns = set(map(pattern, seed_lexicon.weights))
    candidates = _select_predictive_terms(
        examples.frame, examples.totals["toxic"] / examples.rows
    )
    terms = [
        *seed_lexicon.weights,
        *(term for term in candidates if pattern(term) not in seed_patterns),
    ]

    features_df = examples.frame.mapInArrow(
        partial(_match_examples, terms=terms, exceptions=seed_lexicon.exceptions),
        "draw bigint, label boolean, terms array<bigint>, rates array<double>",
    )
    table = features_df.toArrow().sort_by("draw")
    term_indices = table["terms"].combine_chunks()
    rates = table["rates"].combine_chunks()
    coo_arrays = (
        term_indices.value_parent_indices(),
        term_indices.flatten(),
        rates.flatten(),
    )
    weights, bias = fit_logistic(
        SparseMatrix(*(array.to_numpy() for array in coo_arrays)),
        table["label"].to_numpy(),
        np.array([seed_lexicon.weights.get(term, 0.0) for term in terms]),
        seed_lexicon.bias,
        penalty=0.1,
        lowest=0.0,
    )
    term_weights = {
        term: weight for term, weight in zip(terms, weights.round(4).tolist()) if weight
    }
    return Lexicon(term_weights, seed_lexicon.exceptions, bias)


def _select_predictive_terms(examples_df: DataFrame, base_rate: float) -> list[str]:
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, "term string, texts bigint, toxic bigint"
    )
    counts_df = aggregate_by(
        partial_counts_df, ["term"], "sum(texts) AS texts", "sum(toxic) AS toxic"
    )
    log_likelihood_ratio = f"""toxic * ln(toxic / texts / {base_rate!r}D)
        + nvl((texts - toxic) * ln((1 - toxic / texts) / {1 - base_rate!r}D), 0)"""
    mostly_toxic = f"toxic / texts > {max(base_rate, 0.5)!r}D"
    predictive_df = counts_df.where(
        f"{mostly_toxic} AND {log_likelihood_ratio} >= {_MIN_EVIDENCE}"
    )
    return sorted(row.term for row in predictive_df.select("term").collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word and stem, overall and in toxic texts."""
    for batch in batches:
        for chunk in chunk_by_size(byte_sizes(batch["content"]), _COUNT_BATCH_BYTES):
            doc_counts, toxic_counts = Counter(), Counter()
            for row in batch[chunk].to_pylist():
                words = set(_tokenize(row["content"]))
                stems = {
                    word[:n] + "*"
                    for n in _STEM_SIZES
                    for word in words
                    if len(word) >= n
                }
                for counter in (
                    (doc_counts, toxic_counts) if row["label"] else (doc_counts,)
                ):
                    counter.update(words | stems)
            yield pa.record_batch(
                [
                    list(doc_counts),
                    list(doc_counts.values()),
                    [toxic_counts[term] for term in doc_counts],
                ],
                pa.schema(
                    {"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
                ),
            )


def _match_examples(
    batches: Iterator[pa.RecordBatch], terms: list[str], exceptions: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    matcher = TermMatcher(terms, exceptions)
    for batch in batches:
        batch_rates = [_match_rates(matcher, text.as_py()) for text in batch["content"]]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "terms": pa.array(
                    [list(rates) for rates in batch_rates], pa.list_(pa.int64())
                ),
                "rates": pa.array(
                    [list(rates.values()) for rates in batch_rates],
                    pa.list_(pa.float64()),
                ),
            }
        )


def _match_rates(matcher: TermMatcher, text: bytes) -> dict[int, float]:
    """Return the smoothed number of matches per 100 words, keyed by term index."""
    words = _tokenize(text)
    smoothed_length = len(words) + _LENGTH_PRIOR
    return {
        idx: 100 * count / smoothed_length
        for idx, count in Counter(matcher.find(words)).items()
    }


def _tokenize(text: bytes) -> list[str]:
    return normalize_and_tokenize(text.decode(errors="replace"))
