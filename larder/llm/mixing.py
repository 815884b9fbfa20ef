"""Mix data sources to target weights, in blocks with a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples how many of its slots go to each source. A source's n-th slot gets the n-th block of
a per-epoch pseudorandom permutation, so blocks are sampled without replacement within an epoch.
Only sizes and indices are shuffled until the texts are requested.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import concat_ranges, splitmix64_mix
from larder.llm.expressions import let, words
from larder.llm.offsets import with_offsets
from larder.llm.rows import pack_row, tie_breakers, unpack_row
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.ordering import deduplicate_by_key
from larder.settings import SHUFFLE_PARTITIONS
from larder.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Each source needs a configured weight, so cardinality should be low. More sources raise an error.
_MAX_SOURCES = 100_000

_SHUFFLE_ROUNDS = 32
_ROW_KEY = "unhex(md5(to_json(struct(doc_id, source, xxhash64(text) AS text))))"


@dataclass(frozen=True)
class Mixture:
    """A mixture plan.

    ``layout`` holds each row's offset within its source; ``slots`` maps blocks to output positions.
    """

    corpus: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        columns = ["doc_id", "source_no", "offset", "size"]
        doc_usage = aggregate_by(
            self._pieces("left"), columns, "sum(nvl2(slot, words, 0)) AS taken"
        )
        empty_docs = self.layout.filter("size = 0").selectExpr(*columns, "0L AS taken")
        joined = doc_usage.union(empty_docs).join(
            F.broadcast(self.sources), "source_no"
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return whole documents, once per ``epoch`` that samples the block with their middle word.

        Documents are never split, so a source meets its target in expectation rather than to
        within a block.
        """
        middle_block = f"(offset + size div 2) div {self.block_words}"
        doc_blocks = with_columns(self.layout.filter("size > 0"), block=middle_block)
        sampled = doc_blocks.join(self.slots, ["source_no", "block"]).select(
            "key", "epoch"
        )
        return unpack_row(self._rows().join(sampled, "key"), epoch="epoch")

    def blocks(self) -> DataFrame:
        """Return the sampled blocks.

        The columns are ``shard``, ``slot``, ``source``, ``epoch``, ``block`` and ``tokens``.
        """
        position_cols = ["shard", "slot", "epoch", "block"]
        segment = f"struct({', '.join(position_cols)}, first, words)"
        sampled = aggregate_by(
            self._pieces("inner"), ["key", "offset"], f"collect_list({segment}) pieces"
        )
        fields = ", ".join(f"p.{name} AS {name}" for name in position_cols)
        slices_expr = let(
            f"transform(pieces, p -> struct({fields}, slice(tokens, p.first, p.words) AS part))",
            tokens=words("row.text"),
        )
        segments = (
            self._rows()
            .join(sampled, "key")
            .selectExpr("row.source", "offset", f"inline({slices_expr})")
        )
        tokens_expr = (
            "flatten(sort_array(collect_list(struct(offset, part))).part) AS tokens"
        )
        return aggregate_by(
            segments, ["shard", "slot", "source", "epoch", "block"], tokens_expr
        )

    def _rows(self) -> DataFrame:
        packed = pack_row(self.corpus, key=_ROW_KEY)
        return deduplicate_by_key(packed, ["key"], tie_breakers(packed))

    def _pieces(self, how: str) -> DataFrame:
        """Split documents into per-block segments starting at word ``first`` and join to slots."""
        length = self.block_words
        blocks_expr = (
            f"explode(sequence(offset div {length}, (offset + size - 1) div {length}))"
        )
        start_expr = f"greatest(offset, block * {length})"
        segments = with_columns(
            with_columns(self.layout.filter("size > 0"), block=blocks_expr),
            first=f"int({start_expr} - offset + 1)",
            words=f"int(least(offset + size, (block + 1) * {length}) - {start_expr})",
        )
        return segments.join(self.slots, ["source_no", "block"], how)


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture with ``share`` times the word count of ``documents``.

    ``weights`` is either a mapping from ``source`` to weight (0 if missing) or a function that
    takes all sources in code point order and returns their weights. Every source meets its target
    to within half a block. Only the last block of a source and the last shard can be partial.

    A null source is treated as a separate source and sorts last. Texts that are null or have no
    words are never sampled. Duplicate rows count as separate documents, ids may be null, and other
    columns are ignored. The result is deterministic for the same rows and seed, regardless of
    partitioning.
    """
    spark = documents.sparkSession
    size_expr = f"bigint(size({words('text')})) AS size"
    doc_sizes = materialize(
        documents.selectExpr("doc_id", "source", size_expr, f"{_ROW_KEY} AS key")
    )
    totals = aggregate_by(doc_sizes, ["source"], "sum(size)").orderBy(
        F.asc_nulls_last("source")
    )
    totals_table = totals.limit(_MAX_SOURCES + 1).toArrow()
    if len(totals_table) > _MAX_SOURCES:
        raise ValueError(
            f"More than {_MAX_SOURCES} sources cannot be weighted; group them first"
        )
    names, sizes = (column.to_pylist() for column in totals_table.columns)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        source_weights, [max_epochs * size for size in sizes], share * sum(sizes)
    )
    source_ids = pa.array(range(len(names)), pa.int64())
    sources = spark.createDataFrame(
        pa.table(
            [*totals_table.columns, pa.array(targets, pa.float64()), source_ids],
            names=["source", "source_size", "target", "source_no"],
        )
    )

    joined = doc_sizes.join(
        F.broadcast(sources), doc_sizes.source.eqNullSafe(sources.source)
    )
    hashed = joined.selectExpr(
        "doc_id", "key", "source_no", "size", f"xxhash64(key, {seed}L) draw"
    )
    layout = materialize(
        with_offsets(hashed, "source_no", "size", ["draw", "key"]).drop("draw")
    )

    schedule = _Schedule.of(
        np.array(sizes), np.array(targets), block_words, shard_blocks, seed
    )
    num_partitions = min(max(schedule.shards, 1), SHUFFLE_PARTITIONS.get(spark))
    slots = spark.range(schedule.shards, numPartitions=num_partitions).mapInArrow(
        schedule.fill,
        "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint",
    )
    # Materialize the slots, or Spark would estimate one row per shard and broadcast them.
    return Mixture(documents, sources, layout, materialize(slots), block_words)


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight of 0 or more")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    targets = [0.0] * len(caps)
    for i in sorted(exact_weights, key=lambda i: caps[i] / exact_weights[i]):
        target = min(caps[i], remaining * exact_weights[i] / remaining_weight)
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` given by its key.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which needs no lookup table.
    """
    indices, counts, keys = (
        array.astype(np.uint64) for array in (indices, counts, keys)
    )
    for _ in range(_SHUFFLE_ROUNDS):
        keys = splitmix64_mix(keys + np.uint64(1))
        partners = (keys % counts + counts - indices) % counts
        indices = np.where(
            splitmix64_mix(keys ^ np.maximum(indices, partners)) & 1, partners, indices
        )
    return indices.astype(np.int64)


@dataclass(frozen=True)
class _Schedule:
    """A sampling schedule with each source's full block count, total block count and slot quota."""

    full_blocks: np.ndarray
    blocks: np.ndarray
    quotas: np.ndarray
    shard_blocks: int
    seed: int

    @classmethod
    def of(
        cls,
        sizes: np.ndarray,
        targets: np.ndarray,
        length: int,
        shard_blocks: int,
        seed: int,
    ) -> "_Schedule":
        blocks = -(-sizes // length)
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        quotas = (epochs * blocks + np.rint(remainder / length)).astype(np.int64)
        return cls(sizes // length, blocks, quotas, shard_blocks, seed)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._slots, batch["id"].to_pylist())

    def _slots(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self._source_counts(shard)
        sources = np.arange(len(counts)).repeat(counts)
        epochs, blocks = np.divmod(concat_ranges(offsets, counts), self.blocks[sources])
        keys = splitmix64_mix((sources << 32 | epochs).astype(np.uint64)) + np.uint64(
            self.seed
        )
        # Keep a partial final block last, so that a partial epoch has a known word count.
        is_full = blocks < self.full_blocks[sources]
        blocks[is_full] = permute(
            blocks[is_full], self.full_blocks[sources[is_full]], keys[is_full]
        )
        slots = np.random.default_rng([self.seed, shard, shard]).permutation(
            len(sources)
        )
        return pa.record_batch(
            [np.full(len(sources), shard), slots, sources, epochs, blocks],
            names=["shard", "slot", "source_no", "epoch", "block"],
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count across all preceding shards, and in this shard.

        Quotas are recursively bisected with seeded sampling, so any task can compute any shard
        independently and the counts across shards still sum to the quotas.
        """
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.shards
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (mid - low) * self.shard_blocks, counts
            )
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to the quotas, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while unfilled := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts
