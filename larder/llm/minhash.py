"""b-bit minwise hashing of word shingles (Li and König, 2010)."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from larder.llm.arrays import splitmix64_mix

# Maximum probability that the similarity estimate rejects a pair exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-7

# Number of shingles passed through all hash functions per batch.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter
    than ``shingle_words`` forms a single shingle, and a text without words has no shingles.

    With the defaults, LSH banding and the similarity estimate have a combined false negative rate
    of about 1e-7 for pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    bits: int = 4

    def __post_init__(self) -> None:
        if self.hashes % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "bands * band_rows must be a multiple of 64, and bits from 1 to 8"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        hashes = word_hashes[: len(words) - width + 1]
        for i in range(1, width):
            hashes = splitmix64_mix(hashes) + word_hashes[i : i + len(hashes)]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def minima(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum value of each hash function over a set of shingles."""
        values = shingle_hashes.astype(np.uint32)
        min_hashes = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _BLOCK_SIZE):
            permuted = self._multipliers * values[start : start + _BLOCK_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH key per band for each row of minima, using the untruncated values."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = splitmix64_mix(keys) + minima[:, row :: self.band_rows]
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of minima into bit planes of 64-bit words."""
        # The low bits of a product depend on few bits of the shingle, so XOR in the higher bits.
        low_bits = (minima ^ minima >> 11 ^ minima >> 19).astype(np.uint8)
        planes = (
            low_bits[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        )
        return np.packbits(planes, axis=2).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to other signatures, correcting for low-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        return self._corrected(self.hashes - mismatches)

    @cached_property
    def cutoff(self) -> float:
        """The minimum estimate to accept, chosen to stay within ``_FALSE_NEGATIVE_RATE``."""
        n = self.hashes
        p_match = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = (comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n + 1))
        return self._corrected(
            sum(tail <= _FALSE_NEGATIVE_RATE for tail in accumulate(pmf))
        )

    def _corrected(self, num_matches: int | np.ndarray) -> float | np.ndarray:
        p_collision = 0.5**self.bits
        return (num_matches / self.hashes - p_collision) / (1 - p_collision)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.hashes + 1, dtype=np.uint64)
        return (splitmix64_mix(seeds).astype(np.uint32) | 1)[:, None]
