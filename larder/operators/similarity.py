"""Exact Jaccard similarity joins on token sets. A match requires at least two shared tokens.

Each set is preprocessed into a row with its ``id``, its original ``size``, and the ``tokens`` it
can share with another set, rarest first. ``bits`` is a 64-bit XOR bitmap of those tokens.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import union_by_name, aggregate_by, with_columns
from larder.operators.joins import lookup, tiled_join
from larder.operators.ordering import deduplicate_by_key, top_n_per_group
from larder.session import run_together
from larder.sources.scratch import Measured, materialize, materialize_measured

# Sets with at most this many shareable tokens are matched by enumerating their 2 ** n subsets.
_MAX_SHORT_SET_SIZE = 8

# Maximum number of right sets compared with a left set per signature.
_CANDIDATES_PER_SIGNATURE = 4

# A signature followed by n tokens has 2 ** n extensions. If n exceeds this limit, join against all
# of its right sets instead, unless they outnumber the extensions.
_MAX_REST = 10


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs with ``left_id < right_id`` whose ``similarity`` meets the threshold.

    ``sets`` must have a unique ``id`` and distinct ``tokens``. It is scanned more than once.
    """
    counts = aggregate_by(_explode_tokens(sets), ["token"], "count(*) AS frequency")
    vocabulary = materialize_measured(counts.filter("frequency > 1"))
    prepared = _store(_prepare_token_sets(sets, vocabulary, threshold))
    signatures = (
        _build_prefix_signatures(prepared, side, threshold)
        for side in ("left", "right")
    )
    pairs = _filter_candidate_pairs(
        _all_meetings(*signatures).filter("left_id < right_id"), threshold
    )
    return _verified(pairs, prepared, prepared, threshold)


def find_best_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the most similar right set for each left set, if it meets the threshold.

    Both inputs must have a unique ``id`` and distinct ``tokens`` without spaces, and are scanned
    more than once. Right sets are deduplicated, keeping the lowest id. Pairs of short sets are
    never enumerated, and pairs involving a long set are limited to a few per signature.
    """
    tokens_by_side = union_by_name(
        _explode_tokens(sets).selectExpr("token", f"{side_index} AS side")
        for side_index, sets in enumerate([left, right])
    )
    counts = aggregate_by(
        tokens_by_side,
        ["token"],
        "count(*) AS frequency",
        "min(side) < max(side) AS shared",
    )
    vocabulary = materialize_measured(counts.filter("shared").drop("shared"))
    left_sets, right_sets = run_together(
        left.sparkSession,
        lambda: _store(_prepare_token_sets(left, vocabulary, threshold)),
        lambda: _store(
            deduplicate_by_key(
                _prepare_token_sets(right, vocabulary, threshold),
                ["size", "tokens"],
                ["id"],
            )
        ),
    )

    def filter_short(sets: Measured) -> Measured:
        return sets.narrowed(
            sets.frame.filter(f"size(tokens) <= {_MAX_SHORT_SET_SIZE}")
        )

    def filter_long(sets: Measured) -> Measured:
        return sets.narrowed(sets.frame.filter(f"size(tokens) > {_MAX_SHORT_SET_SIZE}"))

    matches = [
        _subset_join(
            filter_short(left_sets).frame, filter_short(right_sets).frame, threshold
        )
    ]
    if left_sets.totals["long"]:
        matches.append(_signature_search(filter_long(left_sets), right_sets, threshold))
    if right_sets.totals["long"]:
        matches.append(
            _signature_search(
                filter_short(left_sets), filter_long(right_sets), threshold
            )
        )
    return _select_best_matches(matches)


def _explode_tokens(sets: DataFrame) -> DataFrame:
    return sets.selectExpr("id", "size(tokens) AS size", "explode(tokens) AS token")


def _min_overlap_sql(threshold: Fraction) -> str:
    """Return SQL for the minimum token overlap a set needs in order to match."""
    return f"int(greatest(ceil(size * {threshold.numerator} / {threshold.denominator}), 2))"


def _meets_threshold_sql(threshold: Fraction, overlap: str) -> str:
    union_size = f"left_size + right_size - ({overlap})"
    return f"({overlap}) * {threshold.denominator} >= ({union_size}) * {threshold.numerator}"


def _filter_and_score_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return pairs.filter(_meets_threshold_sql(threshold, "overlap")).selectExpr(
        "left_id",
        "right_id",
        "overlap / (left_size + right_size - overlap) AS similarity",
    )


def _prepare_token_sets(
    sets: DataFrame, vocabulary: Measured, threshold: Fraction
) -> DataFrame:
    shareable_tokens = lookup(
        _explode_tokens(sets), vocabulary, ["token"], spread_by=["id"]
    )
    sorted_sets = aggregate_by(
        shareable_tokens,
        ["id", "size"],
        "sort_array(collect_list(struct(frequency, token))).token AS tokens",
        "bit_xor(1L << (hash(token) & 63)) AS bits",
    )
    return sorted_sets.filter(f"size(tokens) >= {_min_overlap_sql(threshold)}")


def _store(prepared: DataFrame) -> Measured:
    return materialize_measured(
        prepared, long=f"count_if(size(tokens) > {_MAX_SHORT_SET_SIZE})"
    )


def _build_prefix_signatures(
    sets: Measured, side: str, threshold: Fraction
) -> DataFrame:
    """Build token-pair signatures for prefix and positional filtering (Xiao et al. 2008).

    If two sets share at least k tokens, at least k - 2 follow their two rarest shared tokens.
    Only pairs from each set's prefix need to be joined, and these rarely contain frequent tokens.
    ``best`` is the overlap upper bound, reached if the signature and all later tokens are shared.
    """
    prefix = f"slice(tokens, 1, size(tokens) - {_min_overlap_sql(threshold)} + 2)"
    second_tokens = sets.frame.selectExpr(
        "*", f"posexplode({prefix}) AS (place, second)"
    )
    return second_tokens.selectExpr(
        "*", "explode(slice(tokens, 1, place)) AS first"
    ).selectExpr(
        "xxhash64(first, second) AS signature",
        f"id AS {side}_id",
        f"size AS {side}_size",
        f"bits AS {side}_bits",
        f"size(tokens) - place + 1 AS {side}_best",
    )


def _extend_signatures(
    rows: DataFrame, sets: Measured, side: str, length: int
) -> DataFrame:
    """Generate every extension of each ``length``-token signature by one later token."""
    suffix = f"slice({side}_tokens, {length} - {side}_best, {side}_best - {length})"
    extendable = _with_tokens(
        rows.filter(f"{side}_best > {length}"), sets, side, ["signature"]
    )
    return with_columns(
        extendable.selectExpr("*", f"posexplode({suffix}) AS (skipped, token)"),
        **{
            "signature": "xxhash64(signature, token)",
            f"{side}_best": f"{side}_best - skipped",
        },
    ).select(rows.columns)


def _with_tokens(
    rows: DataFrame, sets: Measured, side: str, spread_by: list[str]
) -> DataFrame:
    tokens = sets.narrowed(
        sets.frame.selectExpr(f"id AS {side}_id", f"tokens AS {side}_tokens")
    )
    return lookup(rows, tokens, [f"{side}_id"], spread_by=spread_by)


def _all_meetings(asking: DataFrame, offered: DataFrame) -> DataFrame:
    return tiled_join(
        asking, offered, ["signature"], left_id="left_id", right_id="right_id"
    )


def _filter_candidate_pairs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune pairs that cannot meet the threshold. The filter runs in the join, before the shuffle.

    The bitmaps' Hamming distance is a lower bound on the number of differing tokens (Sandes et al.
    2017). This removes nearly all chance candidates, which grow quadratically with the input.
    """
    bitmap_bound = "(left_size + right_size - bit_count(left_bits ^ right_bits)) >> 1"
    filtered = candidates.filter(
        _meets_threshold_sql(threshold, f"least(left_best, right_best, {bitmap_bound})")
    )
    return materialize(
        filtered.select("left_id", "right_id", "left_size", "right_size").distinct()
    )


def _verified(
    pairs: DataFrame, left: Measured, right: Measured, threshold: Fraction
) -> DataFrame:
    for side, sets in (("left", left), ("right", right)):
        pairs = _with_tokens(pairs, sets, side, ["left_id", "right_id"])
    overlap = "size(array_intersect(left_tokens, right_tokens)) AS overlap"
    return _filter_and_score_pairs(pairs.selectExpr("*", overlap), threshold)


def _select_best_matches(matches: list[DataFrame]) -> DataFrame:
    return deduplicate_by_key(
        union_by_name(matches), ["left_id"], [F.desc("similarity"), "right_id"]
    )


def _signature_search(
    left: Measured, right: Measured, threshold: Fraction
) -> DataFrame:
    """Find each left set's best match, comparing only a few candidates per signature.

    Each signature indexes its smallest right sets. Any other set can only score higher by sharing
    another token, so signatures that hit the candidate limit are extended by one token on both
    sides until they fall below the limit or cannot improve on the left set's current best match.
    """
    left_signatures = _build_prefix_signatures(left, "left", threshold)
    right_signatures = _build_prefix_signatures(right, "right", threshold)
    matches = []
    for length in count(2):
        order_by = ["right_size", F.desc("right_best"), "right_id"]
        index = materialize_measured(
            top_n_per_group(
                right_signatures, ["signature"], order_by, _CANDIDATES_PER_SIGNATURE
            )
        )
        candidates = lookup(
            left_signatures, index, ["signature"], spread_by=["left_id"]
        )
        new_matches = _verified(
            _filter_candidate_pairs(candidates, threshold), left, right, threshold
        )
        matches = [materialize(_select_best_matches([*matches, new_matches]))]

        at_limit = candidates.filter(
            f"place = {_CANDIDATES_PER_SIGNATURE} AND left_best > {length}"
        )
        best_scores = matches[0].selectExpr("left_id", "similarity AS to_beat")
        size_bounds = at_limit.selectExpr(
            *left_signatures.columns, "right_size AS least_size"
        )
        upper_bound = "left_best / (left_size + greatest(least_size - left_best, 0))"
        can_improve = (
            f"{upper_bound} >= {float(threshold)}D AND {upper_bound} > nvl(to_beat, 0)"
        )
        unresolved = materialize_measured(
            size_bounds.join(best_scores, "left_id", "left").filter(can_improve),
            longest=f"max(left_best) - {length}",
        )
        if not unresolved.rows:
            return matches[0]

        to_extend = unresolved.frame
        if unresolved.totals["longest"] > _MAX_REST:
            to_extend, to_join = _split_by_cost(to_extend, right_signatures, length)
            extra_candidates = _all_meetings(to_join, right_signatures)
            matches.append(
                _verified(
                    _filter_candidate_pairs(extra_candidates, threshold),
                    left,
                    right,
                    threshold,
                )
            )
        left_signatures = (
            _extend_signatures(to_extend, left, "left", length)
            .filter(can_improve)
            .select(left_signatures.columns)
        )
        active_signatures = unresolved.narrowed(
            to_extend.dropDuplicates(["signature"])
        ).select("signature")
        active_right = lookup(
            right_signatures,
            active_signatures,
            ["signature"],
            spread_by=["right_id"],
            how="semi",
        )
        extended_right = _extend_signatures(active_right, right, "right", length)
        right_signatures = materialize(
            extended_right.filter(f"right_best / right_size >= {float(threshold)}D")
        )


def _split_by_cost(
    asking: DataFrame, offered: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``length``-token signatures into those cheaper to extend and those cheaper to join."""
    suffix_limits = aggregate_by(
        offered, ["signature"], "log2(count(*)) AS affordable_rest"
    )
    hot_signatures = materialize_measured(
        suffix_limits.filter(f"affordable_rest > {_MAX_REST}")
    )
    with_limits = lookup(
        asking, hot_signatures, ["signature"], spread_by=["left_id"], how="left"
    )
    should_extend = f"left_best - {length} <= nvl(affordable_rest, {_MAX_REST})"
    return with_limits.filter(should_extend), with_limits.filter(f"NOT {should_extend}")


def _subset_join(left: DataFrame, right: DataFrame, threshold: Fraction) -> DataFrame:
    """Match sets by joining on subsets. Each left set's top match and its similarity are exact.

    Among right sets containing a subset, the smallest is the most similar to a left set sharing
    that subset. The index therefore needs only one row per subset, however many sets contain it.
    """

    def explode_subsets(sets: DataFrame, side: str) -> DataFrame:
        masks = sets.selectExpr(
            "*", "explode(sequence(1, (1 << size(tokens)) - 1)) AS mask"
        )
        token_exprs = (
            f"if(bit_get(mask, {bit}) = 1, tokens[{bit}], NULL)"
            for bit in range(_MAX_SHORT_SET_SIZE)
        )
        return masks.filter(
            f"bit_count(mask) >= {_min_overlap_sql(threshold)}"
        ).selectExpr(
            f"concat_ws(' ', {', '.join(token_exprs)}) AS subset",
            "bit_count(mask) AS overlap",
            f"id AS {side}_id",
            f"size AS {side}_size",
        )

    smallest_per_subset = deduplicate_by_key(
        explode_subsets(right, "right"), ["subset"], ["right_size", "right_id"]
    )
    index = materialize_measured(smallest_per_subset.drop("overlap"))
    candidates = lookup(
        explode_subsets(left, "left"), index, ["subset"], spread_by=["left_id"]
    )
    return _filter_and_score_pairs(candidates, threshold)
