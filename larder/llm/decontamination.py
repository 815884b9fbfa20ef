"""Detect and remove benchmark contamination in training texts.

Benchmark items are compiled into a suffix automaton and each text is scanned map-side, so the
corpus is never shuffled. A benchmark too large for one automaton is processed in chunks.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from larder.llm.expressions import digest, utf8
from larder.llm.offsets import with_offsets
from larder.llm.rows import pack_row, unpack_row, with_struct_fields
from larder.llm.suffix_automaton import SuffixAutomaton
from larder.operators.columns import union_by_name, aggregate_by, with_columns
from larder.operators.joins import lookup
from larder.sources.scratch import materialize, materialize_measured

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": _SPANS_TYPE,
        "items": pa.list_(pa.string()),
        "cut": pa.binary(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag the words of each ``text`` that are part of an n-gram from a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item's ``text``, or the whole item if it is shorter. Adds:

    - ``n_words``, ``n_hit`` and ``hit_spans``: the word count, the matched word count and the
      maximal runs of matched words (zero-based)
    - ``items``: the sorted ``item_id`` values of the matched n-grams, as strings
    - ``contaminated``: whether there are matches covering at least ``max_percent`` of the words
    - ``clean_text``: the text with the matched spans removed

    Each automaton holds up to ``automaton_bytes`` of items, plus at most one more item.

    Returns one row per input row, including duplicates; ``doc_id`` may be null. A null text has no
    words and stays null. Items without words never match, items that share an id count as one, and
    items with a null id match but are not listed. Existing columns with the same names as the
    output columns are overwritten.
    """
    packed = pack_row(
        documents, content=utf8("text"), address=digest("text"), spread="doc_id"
    )
    *prior_chunks, last_chunk = _split_benchmark(benchmark, automaton_bytes)
    unmarked = with_columns(
        packed,
        spans=f"cast(NULL AS {from_arrow_type(_SPANS_TYPE).simpleString()})",
        earlier_items="cast(NULL AS array<string>)",
    )
    marked = unmarked
    if prior_chunks:
        hits = (
            _scan(unmarked, chunk, window).where("size(spans) > 0")
            for chunk in prior_chunks
        )
        materialized = (
            materialize(df.select("address", "spans", "items").distinct())
            for df in hits
        )
        merged = aggregate_by(
            union_by_name(materialized),
            ["address"],
            "flatten(collect_list(spans)) AS spans",
            "flatten(collect_list(items)) AS earlier_items",
        )
        prior_hits = materialize_measured(merged)
        marked = lookup(
            packed, prior_hits, ["address"], spread_by=["spread"], how="left"
        )
    n_hit = "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    return unpack_row(
        with_columns(_scan(marked, last_chunk, window), n_hit=n_hit),
        n_words="n_words",
        n_hit="n_hit",
        hit_spans="spans",
        items="sort_array(array_union(items, nvl(earlier_items, array())))",
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words",
        clean_text="nvl(string(cut), row.text)",
    )


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "string(item_id) AS item", f"{utf8('text')} AS content"
    )
    size_expr = "(length(content) + nvl(octet_length(item), 0) + 1L)"
    total_bytes = items.selectExpr(f"nvl(sum({size_expr}), 0)").first()[0]
    if total_bytes <= chunk_bytes:
        return [items]
    hashed = with_columns(items, everything="0", draw="xxhash64(item, content)")
    indexed = materialize(with_offsets(hashed, "everything", size_expr, ["draw"]))
    chunk_ids = range(-(-total_bytes // chunk_bytes))
    return [
        indexed.where(f"offset div {chunk_bytes} = {i}").select(items.columns)
        for i in chunk_ids
    ]


def _scan(df: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Match each row against ``items`` and merge the matches into its existing ``spans``."""
    return with_struct_fields(df, _build_scanner(items, window)("content", "spans"))


def _build_scanner(items: DataFrame, window: int) -> Callable:
    # Broadcast the raw items: the automaton is far larger, and as fast to rebuild as to unpickle.
    items_bc = items.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.collect()]
    )

    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenized = (
            (item_id, text.translate(_NORMALIZATION_TABLE).split())
            for item_id, text in items_bc.value
        )
        automaton = SuffixAutomaton(tokenized, window)
        for texts, prior_spans in batches:
            pairs = zip(texts, prior_spans.to_pylist())
            yield pa.array(
                [
                    _match_text(automaton, text.as_py(), spans or [])
                    for text, spans in pairs
                ],
                _MATCH_RESULT_TYPE,
            )

    return scan


def _match_text(
    automaton: SuffixAutomaton, text: bytes, prior_spans: list[dict]
) -> dict:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    hits = [(span["start"], span["stop"]) for span in prior_spans]
    item_sets = {}
    for start, stop, items in automaton.matches(words):
        hits.append((start, stop))
        item_sets[id(items)] = items
    spans = _merge_spans(hits)
    return {
        "n_words": len(words),
        "spans": spans,
        "items": list(set().union(*item_sets.values()) - {None}),
        "cut": _remove_word_spans(text, normalized, spans) if spans else None,
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _remove_word_spans(
    text: bytes, normalized: bytes, spans: list[tuple[int, int]]
) -> bytes:
    word_offsets = [word.span() for word in _WORD.finditer(normalized)]
    starts = [0, *(word_offsets[stop - 1][1] for _, stop in spans)]
    stops = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(starts, stops))
