"""NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return shifts + np.arange(len(shifts))


def find_runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of a sequence, given whether each neighbouring pair differs."""
    edges = np.concatenate(([0], breaks.nonzero()[0] + 1, [len(breaks) + 1]))
    return edges[:-1], edges[1:] - edges[:-1]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers one-to-one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_sizes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> bytes:
    """Binary values laid end to end."""
    return b"".join(values.to_pylist())


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that exceed ``limit`` in total size by at most their last item."""
    if len(sizes):
        numbers = (np.cumsum(sizes) - sizes) // limit
        for start, count in zip(*find_runs(numbers[1:] != numbers[:-1])):
            yield slice(int(start), int(start + count))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recut batches that are sorted by numeric keys so that no group is torn apart.

    Yields tables with the row numbers at which their groups start and the last one ends.
    """
    open_group = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*open_group, batch])
        columns = (table[key].to_numpy() for key in keys)
        starts, _ = find_runs(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        open_group = table.slice(starts[-1]).to_batches()
    if open_group:
        table = pa.Table.from_batches(open_group)
        yield table, np.array([0, len(table)])


def slices_from_boundaries(borders: np.ndarray) -> Iterator[slice]:
    """The slices between consecutive borders."""
    return (slice(start, stop) for start, stop in pairwise(borders.tolist()))
