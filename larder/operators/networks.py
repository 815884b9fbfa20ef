"""PageRank, label propagation and community detection on weighted, undirected graphs."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import union_by_name, aggregate_by
from larder.operators.components import connected_components
from larder.operators.joins import SkewedTable, lookup
from larder.operators.ordering import deduplicate_by_key
from larder.sources.scratch import Measured, materialize, materialize_measured

# Iterations that run as one query before the state is materialized.
_PAGE_RANK_STEPS = 7
_PROPAGATION_STEPS = 4


class WeightedGraph:
    """A graph built from an edge list with positive weights, no self-loops and no duplicate pairs.

    ``routes`` has a row from each ``node`` to each ``neighbour``, plus a zero-weight self-loop that
    preserves the node's own state. Hubs are salted when the state is too large to broadcast.
    """

    def __init__(self, edges: DataFrame) -> None:
        routes = edges.toDF("a", "b", "w").selectExpr(
            "stack(4, a, b, w, b, a, w, a, a, 0L, b, b, 0L) AS (node, neighbour, weight)"
        )
        self.routes = materialize(routes.distinct())
        self.arcs = self.routes.filter("weight > 0")
        self.nodes = materialize_measured(
            aggregate_by(
                self.arcs, ["node"], "count(*) AS degree", "sum(weight) AS strength"
            ),
            strength="sum(strength)",
        )
        self.total_strength = self.nodes.totals["strength"] or 1
        self._senders = _senders(self.routes)

    def send(self, state: Measured) -> DataFrame:
        """Join each node's state to its outgoing edges, including its self-loop."""
        return self._senders.join(state)


def page_rank(
    graph: WeightedGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``, guaranteed accurate to within ``tolerance``.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration
    applies and needs under a third of the steps of power iteration. If every node's residual is at
    most r * (1 - damping) * (1 / N + its share of total strength), its error is at most
    r * (its score + that share), which gives the convergence criterion.
    """
    uniform_prob = 1 / max(graph.nodes.rows, 1)
    strength_share = f"strength / {graph.total_strength}d"
    restart_prob = f"{(1 - damping) * uniform_prob}d"
    error_bound = (
        f"max(abs(plain - old) / ({uniform_prob}d + {strength_share})) / {1 - damping}d"
        f" * (1 + max({strength_share} / greatest(plain, {restart_prob})))"
    )
    initial_score = f"{restart_prob} + {damping}d * {strength_share}"
    state = graph.nodes.frame.selectExpr(
        "*", f"{initial_score} AS score", f"{initial_score} AS old"
    )
    size_estimate = graph.nodes.widened(3 * 8)
    weights = _chebyshev_weights(damping)
    error = 1.0
    while error > tolerance * (1 - tolerance):
        for weight in islice(weights, _PAGE_RANK_STEPS):
            state = aggregate_by(
                graph.send(size_estimate.narrowed(state)),
                ["neighbour"],
                "count(*) - 1 AS degree",
                "sum(weight) AS strength",
                "max(if(weight = 0, score, NULL)) AS old",
                "max(if(weight = 0, old, NULL)) AS older",
                f"{restart_prob} + {damping}d * sum(score * weight / strength) AS plain",
            ).selectExpr(
                "neighbour AS node",
                "* EXCEPT (neighbour, older)",
                f"older + {weight}d * (plain - older) AS score",
            )
        checkpoint = materialize_measured(state, error=error_bound)
        state = checkpoint.frame
        error = checkpoint.totals["error"] or 0.0
    return state.selectExpr("node", "degree", "strength", "plain AS score")


def propagate_labels(graph: WeightedGraph, seeds: DataFrame) -> DataFrame:
    """Assign each node a ``label`` by weighted vote of its neighbours one hop nearer to a seed.

    ``seeds`` has every ``node`` with its label or null. ``hops`` is the distance to the nearest
    labelled seed; both are null where there is no path. Ties go to the label that sorts first.
    Edges to labelled nodes are pruned between rounds, so long chains are cheap to process.
    """
    progress_metrics = {"farthest": "max(hops)", "open": "count_if(hops IS NULL)"}
    checkpoint = materialize_measured(
        seeds.selectExpr("node", "label", "if(label IS NOT NULL, 0, NULL) AS hops"),
        **progress_metrics,
        longest="nvl(max(octet_length(label)), 0)",
    )
    max_label_bytes = checkpoint.totals["longest"]
    routes, labelled_dfs, hops = graph.routes, [], 0
    while checkpoint.totals["open"] and checkpoint.totals["farthest"] == hops:
        if hops:
            labelled_dfs.append(checkpoint.frame.filter("hops IS NOT NULL"))
            unlabelled_df = checkpoint.frame.filter("hops IS NULL").selectExpr(
                "node AS neighbour"
            )
            unlabelled = checkpoint.narrowed(unlabelled_df)
            routes = materialize(
                lookup(
                    routes, unlabelled, ["neighbour"], spread_by=["node"], how="semi"
                )
            )
        senders = _senders(routes)
        state = checkpoint.widened(max_label_bytes)
        for _ in range(_PROPAGATION_STEPS):
            state = state.narrowed(_count_votes(senders.join(state)))
        checkpoint = materialize_measured(state.frame, **progress_metrics)
        hops += _PROPAGATION_STEPS
    return union_by_name([*labelled_dfs, checkpoint.frame])


def detect_communities(graph: WeightedGraph, min_gain: float = 0.01) -> DataFrame:
    """Assign each ``node`` a ``community``, identified by a node ID, by optimizing modularity.

    Initial communities are formed by linking every node to its highest-weight neighbour. Nodes then
    move to the best neighbouring community, as in the Louvain method, for as long as a pass raises
    modularity by at least ``min_gain``. A pass that lowers it is discarded.
    """
    heaviest_edges = deduplicate_by_key(
        graph.arcs, ["node"], [F.desc("weight"), "neighbour"]
    )
    best = _CommunityAssignment(
        graph, connected_components(heaviest_edges, "node", "neighbour")
    )
    while True:
        candidate = _CommunityAssignment(graph, best.after_moves())
        gain = candidate.modularity - best.modularity
        if gain > 0:
            best = candidate
        if gain < min_gain:
            break
    if best.modularity >= 0:
        return best.members.frame
    return connected_components(graph.arcs, "node", "neighbour").frame.toDF(
        "node", "community"
    )


class _CommunityAssignment:
    """An assignment of nodes to communities, with each node's edge weight to each community."""

    def __init__(self, graph: WeightedGraph, members: Measured) -> None:
        self._network = graph
        self.members = members.narrowed(members.frame.toDF("node", "community"))
        self._ties = materialize(
            aggregate_by(
                graph.send(self.members),
                ["neighbour", "community"],
                "sum(weight) AS tie",
                "min(weight) = 0 AS at_home",
            ).withColumnRenamed("neighbour", "node")
        )
        total_strength = f"{graph.total_strength}d"
        self._shares = materialize_measured(
            aggregate_by(
                self._ties,
                ["community"],
                f"sum(if(at_home, tie, 0)) / {total_strength} AS inside",
                f"sum(tie) / {total_strength} AS ends",
            ),
            modularity="sum(inside - ends * ends)",
        )
        self.modularity = self._shares.totals["modularity"] or 0.0

    def after_moves(self) -> Measured:
        candidates = lookup(self._ties, self._shares, ["community"], spread_by=["node"])
        candidates = lookup(
            candidates, self._network.nodes, ["node"], spread_by=["community"]
        )
        share_without_node = (
            f"ends - if(at_home, strength, 0) / {self._network.total_strength}d"
        )
        move_score = (
            f"struct(tie - strength * ({share_without_node}), at_home, community)"
        )
        return materialize_measured(
            aggregate_by(
                candidates, ["node"], f"max_by(community, {move_score}) AS community"
            )
        )


def _senders(routes: DataFrame) -> SkewedTable:
    return SkewedTable(routes, ["node"], spread_by=["neighbour"])


def _count_votes(messages: DataFrame) -> DataFrame:
    """Pick labels by weighted vote. A labelled node keeps its own, as its self-loop sorts first."""
    candidates = messages.filter("label IS NOT NULL OR weight = 0").selectExpr(
        "neighbour AS node", "label", "hops + int(weight > 0) AS hops", "weight"
    )
    votes = aggregate_by(
        candidates,
        ["node", "label", "hops"],
        "min(weight) > 0 AS foreign",
        "sum(weight) AS votes",
    )
    order_by = [F.asc_nulls_last("hops"), "foreign", F.desc("votes"), "label"]
    return deduplicate_by_key(votes, ["node"], order_by).select("node", "label", "hops")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
