"""Near-duplicate detection with b-bit MinHash LSH and exact Jaccard verification.

1. Compute a MinHash sketch of every text in one pass, and deduplicate identical texts into one node.
2. Treat nodes that share an LSH band as candidates. Estimate their similarity from the packed
   signatures, and cluster those that may reach the threshold.
3. Fetch the texts of the clustered nodes only, once each. Verify the edges within each cluster on
   the full shingle sets. The resulting connected components are the duplicate groups.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import digest, utf8
from larder.llm.linking import connect_within_groups
from larder.llm.minhash import MinHash
from larder.llm.rows import pack_row, tie_breakers, unpack_row
from larder.operators.columns import aggregate_by
from larder.operators.joins import lookup, anti_join
from larder.operators.ordering import deduplicate_by_key
from larder.sources.scratch import (
    Measured,
    materialize,
    materialize_measured,
    releasing_shuffles,
)


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A group is a connected component of near duplicates. Its id is its smallest ``doc_id``, which
    is the document that is kept. A text that is null or has no words forms its own group.
    A row with a null id is assigned to its group but never supplies the group id. Duplicate rows
    get the same result, and rows that share only an id are separate documents. Other columns are
    ignored.
    """
    sketches, groups = _find_duplicate_groups(documents, method)
    component_ids = groups.select("address", "component_id")
    joined = lookup(
        sketches, component_ids, ["address"], spread_by=["doc_id"], how="left"
    )
    component = "nvl(component_id, doc_id)"
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component} AS component_id",
        f"doc_id <=> {component} AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicates`` group.

    Duplicate rows are reduced to one. Rows without words match nothing, so they are all kept.
    """
    _, groups = _find_duplicate_groups(documents, method)
    rows = pack_row(
        documents, address=digest("text"), worded=r"nvl(text RLIKE r'\S', false)"
    )
    deduplicated = deduplicate_by_key(
        rows.filter("worded"), ["address"], tie_breakers(rows)
    )
    representatives = anti_join(
        deduplicated, groups.frame.filter("NOT leads"), "address"
    )
    return unpack_row(representatives.unionByName(rows.filter("NOT worded")))


def _find_duplicate_groups(
    documents: DataFrame, method: MinHash
) -> tuple[DataFrame, Measured]:
    """Return each row's sketch, and the group of each distinct text with exact or near duplicates."""
    texts = documents.selectExpr(
        "doc_id", f"{digest('text')} address", f"{utf8('text')} content"
    )
    schema = f"""doc_id {texts.dtypes[0][1]}, address binary,
        n_shingles bigint, bands array<bigint>, signature binary"""
    with releasing_shuffles(documents.sparkSession):
        sketches = materialize(
            texts.mapInArrow(partial(_compute_signatures, method=method), schema)
        )
        non_empty = sketches.filter("n_shingles > 0")
        deduplicated = deduplicate_by_key(
            non_empty, ["address"], [F.asc_nulls_last("doc_id")]
        )
        nodes = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

        def find_isolated_nodes(members: DataFrame) -> DataFrame:
            return _mostly_private(
                _with_texts(nodes.join(members, "node"), texts), method
            )

        candidates = _find_candidate_buckets(nodes).join(nodes, "node")
        clusters = connect_within_groups(
            candidates.selectExpr("group", "node", "signature AS payload"),
            partial(_build_signature_matcher, method=method),
            find_isolated_nodes,
        )
        clustered = _with_texts(nodes.join(clusters.frame, "node"), texts)
        components = connect_within_groups(
            clustered.selectExpr(
                "component AS group", "node", "signature || content AS payload"
            ),
            partial(_build_exact_matcher, method=method),
            find_isolated_nodes,
        )
        exact_duplicates = non_empty.groupBy("address").count().filter("count > 1")
        return sketches, _assign_component_ids(nodes, components, exact_duplicates)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, one bucket per distinct member set."""
    members = nodes.selectExpr("explode(bands) AS group", "node")
    buckets = aggregate_by(
        members, ["group"], "count(*) AS size", "bit_xor(xxhash64(node)) AS listing"
    )
    distinct = aggregate_by(
        buckets.filter("size > 1"), ["size", "listing"], "min(group) AS group"
    )
    bucket_keys = materialize_measured(distinct.select("group"))
    return lookup(members, bucket_keys, ["group"], spread_by=["node"], how="semi")


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each node's ``content``. The join key includes the id to skip other copies of the text."""
    row_key = F.xxhash64("doc_id")
    keyed_nodes = materialize_measured(
        nodes.withColumn("doc_id", row_key).drop("bands")
    )
    joined = texts.withColumn("doc_id", row_key).join(
        keyed_nodes.frame, ["address", "doc_id"]
    )
    return joined.dropDuplicates(["node"])


def _mostly_private(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the nodes with too many unique shingles to be a near duplicate of any other input node."""
    shingles = nodes.select("node", "content").mapInArrow(
        partial(_list_shingles, method=method), "node bigint, hashes array<bigint>"
    )
    shingle_counts = aggregate_by(
        shingles.selectExpr(
            "node", "size(hashes) AS size", "explode(hashes) AS shingle"
        ),
        ["shingle"],
        "count(*) AS owners",
        "min(node) AS node",
        "min(size) AS size",
    )
    unique_counts = shingle_counts.filter("owners = 1").groupBy("node", "size").count()
    return unique_counts.filter(
        f"100 * (size - count) < {method.percent}L * size"
    ).select("node")


def _assign_component_ids(
    nodes: DataFrame, components: Measured, exact_duplicates: DataFrame
) -> Measured:
    """Return the ``component_id`` per ``address``, with ``leads`` marking the group's representative."""
    members = materialize(
        nodes.join(components.frame, "node", "left")
        .join(exact_duplicates, "address", "left")
        .filter("component IS NOT NULL OR count IS NOT NULL")
        .selectExpr("address", "doc_id", "nvl(component, node) AS component")
    )
    leader_expr = "min_by(address, struct(doc_id IS NULL, doc_id, address)) AS leader"
    component_ids = materialize_measured(
        aggregate_by(members, ["component"], "min(doc_id) name", leader_expr)
    )
    joined = lookup(members, component_ids, ["component"], spread_by=["address"])
    return materialize_measured(
        joined.selectExpr(
            "address", "name AS component_id", "address = leader AS leads"
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.empty(len(batch), np.int64)
        minima = np.empty((len(batch), method.hashes), np.uint32)
        for row, text in enumerate(batch["content"]):
            hashes = method.shingle_hashes(text.as_py())
            sizes[row], minima[row] = len(hashes), method.minima(hashes)
        keys = method.band_keys(minima).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "address": batch["address"],
                "n_shingles": sizes,
                "bands": pa.ListArray.from_arrays(
                    range(0, len(keys) + 1, method.bands), keys
                ),
                "signature": pa.array(
                    map(bytes, method.signatures(minima)), pa.binary()
                ),
            }
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, text in zip(batch["node"].to_pylist(), batch["content"]):
            hashes = method.shingle_hashes(text.as_py()).view(np.int64)
            yield pa.record_batch({"node": [node], "hashes": [hashes]})


def _build_signature_matcher(signatures: list[bytes], method: MinHash) -> Callable:
    words = np.frombuffer(b"".join(signatures), np.uint64)
    planes = words.reshape(len(signatures), method.bits, -1)
    return lambda query, candidates: candidates[
        method.estimate(planes[query], planes[candidates]) >= method.cutoff
    ]


def _build_exact_matcher(payloads: list[bytes], method: MinHash) -> Callable:
    """Build a matcher that filters by estimated similarity, then by exact Jaccard similarity.

    Each payload is a signature followed by its text.
    """
    signature_size = method.hashes * method.bits // 8
    match_signatures = _build_signature_matcher(
        [payload[:signature_size] for payload in payloads], method
    )
    shingle_ids = {}

    @cache
    def encode_shingles(index: int) -> np.ndarray:
        shingles = method.shingles(payloads[index][signature_size:])
        return np.array(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        )

    def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        candidates = match_signatures(query, candidates)
        if not len(candidates):
            return candidates
        query_shingles = encode_shingles(query)
        candidate_shingles = [encode_shingles(i) for i in candidates.tolist()]
        sizes = np.array([len(shingles) for shingles in candidate_shingles])
        in_query = np.zeros(len(shingle_ids), bool)
        in_query[query_shingles] = True
        overlap = np.add.reduceat(
            in_query[np.concatenate(candidate_shingles)], np.cumsum(sizes) - sizes
        )
        return candidates[
            100 * overlap >= method.percent * (len(query_shingles) + sizes - overlap)
        ]

    return find_matches
