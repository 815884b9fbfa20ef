"""Exact substring deduplication across a corpus, using suffix arrays.

A window is a substring of ``length`` bytes. Its anchor is a content-defined part of it, so equal
windows have equal anchors and the corpus can be partitioned into one small suffix array per
anchor. Adjacent windows usually share an anchor and are shuffled together as one segment.

1. Deduplicate identical texts and count only the anchor hashes. An anchor that occurs once proves
   its windows unique, so most of the corpus skips the next step.
2. Deduplicate the remaining segments and suffix-sort them by anchor, making equal windows adjacent.
   A skewed anchor with too many segments, such as at the edge of a common passage, is split using
   longer anchors. The few windows whose anchors are still skewed are counted individually.
3. Windows that were not proven unique are duplicates, and their bytes are removed.

Both counts are plain aggregations that also return the position of single occurrences, so even a
passage shared by a third of the corpus does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    byte_sizes,
    concat_bytes,
    chunk_by_size,
    concat_ranges,
    find_runs,
    splitmix64_mix,
    rebatch_by_group,
)
from larder.llm.expressions import digest, let, utf8
from larder.llm.rows import pack_row, unpack_row
from larder.llm.suffix_array import build_suffix_array
from larder.operators.columns import union_by_name, aggregate_by, with_columns
from larder.operators.joins import SkewedTable, lookup
from larder.settings import SHUFFLE_PARTITIONS
from larder.sources.scratch import (
    Measured,
    materialize,
    materialize_measured,
    releasing_shuffles,
)

_WORD_BYTES = 8

# Anchor size as a fraction of the window: for the first pass, and for splitting skewed anchors.
_ANCHOR_FRACTIONS = (0.4, 0.92)

# Per-task batch sizes in bytes, for segmentation and for suffix sorting.
_SEGMENT_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 19

# A range [start, stop) of windows in a text, indexed by the zero-based offset of their first byte.
_WINDOW_SCHEMA = "text_no bigint, start bigint, stop bigint, copies bigint"


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 200, max_segments: int = 128
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, even if they overlap or are in
    the same text, and no window spans documents. Adds ``removed_spans``, the maximal removed byte
    ranges, and ``kept_bytes``, the remainder; a span boundary can split a multi-byte character.
    ``max_segments`` limits the size of each suffix array and does not affect the result.

    Returns one row per input row. Null texts are treated as empty, and duplicate rows as copies of
    each other. ``doc_id`` is only used to distribute the work, so it may be null. Existing columns
    with the output names are replaced.
    """
    if length < _WORD_BYTES:
        raise ValueError(f"length must be at least {_WORD_BYTES}")
    rows = pack_row(
        documents, content=utf8("text"), address=digest("text"), spread="doc_id"
    )
    with releasing_shuffles(documents.sparkSession):
        retained_ranges = _find_retained_ranges(rows, length, max_segments)
    joined = lookup(
        rows, retained_ranges, ["address"], spread_by=["spread"], how="left"
    )
    part = "string(substring(whole, k.start + 1, k.stop - k.start))"
    parts = let(f"transform(kept, k -> {part})", whole="content")
    return unpack_row(
        joined,
        removed_spans=f"nvl({_gaps('kept', 'length(content)')}, array())",
        kept_bytes=f"nvl(binary(array_join({parts}, '')), content)",
    )


def _find_retained_ranges(rows: DataFrame, length: int, max_segments: int) -> Measured:
    """Return the byte ranges to retain for each distinct text that may have duplicate windows."""
    text_counts = rows.filter(f"length(content) >= {length}").groupBy("content").count()
    texts = materialize(
        text_counts.selectExpr(
            "monotonically_increasing_id() AS text_no",
            "content",
            f"{digest('content')} AS address",
            f"length(content) - {length - 1}L AS windows",
            "count > 1 AS copied",
        )
    )
    candidates = materialize(_find_candidate_windows(texts, length))
    window_ranges = texts.join(candidates, "text_no").selectExpr(
        "text_no", "content", "inline(doubtful)"
    )
    unique = _collect_ranges_per_text(
        _find_unique_windows(window_ranges, length, max_segments), "unique"
    )

    non_candidates = _gaps("nvl(doubtful, array())", "windows")
    repeated = _gaps(f"sort_array({non_candidates} || nvl(unique, array()))", "windows")
    covered = f"transform({repeated}, r -> struct(r.start AS start, r.stop + {length - 1} AS stop))"
    return materialize_measured(
        texts.join(candidates, "text_no", "left")
        .filter("copied OR doubtful IS NOT NULL")
        .join(unique, "text_no", "left")
        .selectExpr(
            "address",
            f"if(copied, array(), {_gaps(covered, f'windows + {length - 1}')}) AS kept",
        )
    )


def _find_candidate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return, for each text, the ranges of windows whose anchor occurs more than once."""
    full_ranges = texts.selectExpr(
        "text_no", "content", "0L AS start", "windows AS stop"
    )
    segments = _split_into_segments(
        _pieces(full_ranges, length), length, _ANCHOR_FRACTIONS[0], with_bytes=False
    )
    unique = _collect_ranges_per_text(
        _sum_copies_by_key(segments, "anchor").filter("copies = 1"), "lone"
    )
    candidates_expr = (
        f"explode(array({_gaps('nvl(lone, array())', 'windows')})) AS doubtful"
    )
    candidates = texts.join(unique, "text_no", "left").selectExpr(
        "text_no", candidates_expr
    )
    return candidates.filter("size(doubtful) > 0")


def _find_unique_windows(
    window_ranges: DataFrame, length: int, max_segments: int
) -> DataFrame:
    """Return the ranges of windows that occur exactly once in ``window_ranges``."""
    sortable = []
    remaining = _pieces(window_ranges, length)
    for anchor_fraction in _ANCHOR_FRACTIONS:
        segments = _split_into_segments(
            remaining, length, anchor_fraction, with_bytes=True
        )
        distinct = materialize(_sum_copies_by_key(segments, "anchor", "bytes"))
        sizes = distinct.groupBy("anchor").count()
        skewed_anchors = materialize_measured(
            sizes.filter(f"count > {max_segments}").select("anchor")
        )
        if not skewed_anchors.rows:
            sortable = [*sortable, distinct]
            remaining = distinct.limit(0)
            break
        by_anchor = SkewedTable(distinct, ["anchor"], ["text_no", "start"])
        sortable.append(by_anchor.join(skewed_anchors, "anti"))
        remaining = by_anchor.join(skewed_anchors, "semi")

    num_partitions = SHUFFLE_PARTITIONS.get(window_ranges.sparkSession)
    grouped = with_columns(
        union_by_name(sortable).repartition(num_partitions, "anchor"),
        fewest="min(copies) OVER (PARTITION BY anchor)",
        weight="sum(length(bytes)) OVER (PARTITION BY anchor)",
    )
    # Batch groups of similar size together, since the largest determines the number of sort steps.
    ordered = grouped.filter("fewest = 1").sortWithinPartitions("weight", "anchor")
    unique_by_sort = ordered.mapInArrow(
        partial(_scan_anchor_groups, length=length), _WINDOW_SCHEMA
    )

    exploded = with_columns(
        with_columns(remaining, at="explode(sequence(start, stop - 1))"),
        bytes=digest(f"substring(bytes, at - start + 1, {length})"),
        start="at",
        stop="at + 1",
    )
    unique_by_count = _sum_copies_by_key(exploded, "bytes").filter("copies = 1")
    return unique_by_sort.union(unique_by_count.select(unique_by_sort.columns))


def _pieces(window_ranges: DataFrame, length: int) -> DataFrame:
    """Extract the ``bytes`` of each window range from ``content``, in chunks of bounded size."""
    chunks = with_columns(
        window_ranges,
        start=f"explode(sequence(start, stop - 1, {_SEGMENT_BATCH_BYTES}))",
    )
    size = f"least(stop - start, {_SEGMENT_BATCH_BYTES}) + {length - 1}"
    return chunks.selectExpr(
        "text_no",
        "start",
        "1L AS copies",
        f"substring(content, start + 1, {size}) AS bytes",
    )


def _split_into_segments(
    chunks: DataFrame, length: int, anchor_fraction: float, with_bytes: bool
) -> DataFrame:
    anchor_bytes = max(int(length * anchor_fraction) // _WORD_BYTES, 1) * _WORD_BYTES
    segment_fn = partial(
        _segment_batches,
        length=length,
        anchor_bytes=anchor_bytes,
        with_bytes=with_bytes,
    )
    return chunks.mapInArrow(
        segment_fn, f"{_WINDOW_SCHEMA}, anchor bigint" + ", bytes binary" * with_bytes
    )


def _sum_copies_by_key(windows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The position columns are only valid when the sum is 1."""
    position_exprs = (f"min({name}) AS {name}" for name in ("text_no", "start", "stop"))
    return aggregate_by(windows, keys, "sum(copies) AS copies", *position_exprs)


def _collect_ranges_per_text(windows: DataFrame, alias: str) -> DataFrame:
    return aggregate_by(
        windows, ["text_no"], f"sort_array(collect_list(struct(start, stop))) {alias}"
    )


def _gaps(spans: str, end: str) -> str:
    """Build SQL for the complement of ``spans`` in [0, end). Starts and stops must both be sorted."""
    starts = "array_prepend(spans.stop, 0L)"
    stops = f"array_append(spans.start, bigint({end}))"
    gaps = f"zip_with({starts}, {stops}, (a, b) -> struct(a AS start, b AS stop))"
    return let(f"filter({gaps}, gap -> gap.start < gap.stop)", spans=spans)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_sizes = byte_sizes(batch["bytes"])
        for row_slice in chunk_by_size(all_sizes, _SEGMENT_BATCH_BYTES):
            chunks = batch[row_slice]
            sizes = all_sizes[row_slice]
            data = concat_bytes(chunks["bytes"])
            windows = _window_starts(sizes, length)
            run_starts, run_lengths, anchors = _find_anchor_runs(
                data, windows, length, anchor_bytes
            )
            columns = {
                **_to_text_windows(chunks, sizes, run_starts, run_lengths),
                "anchor": anchors,
            }
            if with_bytes:
                bounds = zip(
                    run_starts.tolist(),
                    (run_starts + run_lengths + length - 1).tolist(),
                )
                columns["bytes"] = pa.array([data[a:b] for a, b in bounds], pa.binary())
            yield pa.record_batch(columns)


def _find_anchor_runs(
    data: bytes, windows: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, window count and anchor hash of each run of windows sharing an anchor.

    The anchor starts at the window's minimizer: the 8-byte word with the lowest hash among the
    positions where an anchor fits.
    """
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1).copy()
    # The low bits carry the position through the sliding minimum and break ties.
    minima = words * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
        len(words), dtype="u8"
    )
    width = 1
    num_positions = length - anchor_bytes + 1
    while width < num_positions:
        shift = min(width, num_positions - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    anchor_starts = minima[windows].astype(np.uint32)
    run_starts, run_lengths = find_runs(anchor_starts[1:] != anchor_starts[:-1])
    anchors = np.zeros(len(run_starts), np.uint64)
    for offset in range(0, anchor_bytes, _WORD_BYTES):
        anchors = splitmix64_mix(anchors ^ words[anchor_starts[run_starts] + offset])
    return windows[run_starts], run_lengths, anchors.view(np.int64)


def _scan_anchor_groups(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for table, bounds in rebatch_by_group(batches, ["anchor"]):
        for groups in chunk_by_size(
            table["weight"].to_numpy()[bounds[:-1]], _SORT_BATCH_BYTES
        ):
            segments = table[bounds[groups.start] : bounds[groups.stop]]
            sizes = byte_sizes(segments["bytes"])
            unique = _find_unmatched_windows(
                segments, sizes, bounds[groups] - bounds[groups.start], length
            )
            if len(unique):
                run_starts, run_lengths = find_runs(np.diff(unique) > 1)
                yield pa.record_batch(
                    _to_text_windows(segments, sizes, unique[run_starts], run_lengths)
                )


def _find_unmatched_windows(
    segments: pa.Table, sizes: np.ndarray, group_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the windows of single-copy segments that match neither neighbour in the suffix array."""
    data = concat_bytes(segments["bytes"])
    is_window = np.zeros(len(data), bool)
    is_window[_window_starts(sizes, length)] = True
    suffix_array = build_suffix_array(data, np.add.reduceat(sizes, group_starts))
    suffix_array = suffix_array[is_window[suffix_array]]

    is_unique = is_window & (segments["copies"].to_numpy() == 1).repeat(sizes)
    window_view = sliding_window_view(np.frombuffer(data, np.uint8), length)
    step = _SORT_BATCH_BYTES // length + 1
    for start in range(0, len(suffix_array), step):
        neighbours = suffix_array[start : start + step + 1]
        windows = window_view[neighbours]
        is_equal = (windows[1:] == windows[:-1]).all(axis=1)
        is_unique[neighbours[1:][is_equal]] = is_unique[neighbours[:-1][is_equal]] = (
            False
        )
    return np.flatnonzero(is_unique)


def _window_starts(sizes: np.ndarray, length: int) -> np.ndarray:
    return concat_ranges(np.cumsum(sizes) - sizes, sizes - length + 1)


def _to_text_windows(
    rows: pa.Table | pa.RecordBatch,
    sizes: np.ndarray,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
) -> dict[str, np.ndarray]:
    """Map runs of offsets in the concatenated bytes of ``rows`` to window ranges in the source texts."""
    offsets = np.cumsum(sizes) - sizes
    row_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    text_ids, starts, copies = (
        rows[key].to_numpy()[row_indices] for key in ("text_no", "start", "copies")
    )
    starts += run_starts - offsets[row_indices]
    return {
        "text_no": text_ids,
        "start": starts,
        "stop": starts + run_lengths,
        "copies": copies,
    }
