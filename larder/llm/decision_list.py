"""Decision lists learned by sequential covering with reduced-error pruning.

Following Cohen's "Fast effective rule induction" (1995), each rule is grown on two thirds of the
uncovered rows and pruned on the remaining third. The rows it covers are then removed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from larder.functions.literals import quote

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The condition ``statistic > value`` if ``above`` is set, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, table: Table) -> np.ndarray:
        return (table[self.statistic] > self.value) == self.above


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with counts of the training rows it was the first to cover."""

    thresholds: tuple[Threshold, ...]
    covered: int
    correct: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def rules_to_case_expr(rules: list[Rule]) -> str:
    """Build a SQL ``CASE`` expression that returns the text of the first matching rule, or null."""
    cases = (
        f"WHEN {' AND '.join(f'{cond}D' for cond in rule.thresholds)} THEN {quote(str(rule))}"
        for rule in rules
    )
    return f"CASE {' '.join(cases)} END" if rules else "string(NULL)"


def learn_rules(
    table: Table, labels: np.ndarray, min_precision: float = 0.9, min_rows: int = 3
) -> list[Rule]:
    """Learn an ordered list of rules that predict positive ``labels``. Rows must be shuffled.

    Each iteration grows candidate rules from the best thresholds on every statistic and keeps the
    highest-scoring one. A rule with precision ``min_precision`` scores zero before the length
    penalty. Learning stops when no rule has both a positive score and at least ``min_rows`` true
    positives among the uncovered rows.
    """
    error_cost = min_precision / (1 - min_precision)

    def score_rule(rule: Rule) -> float:
        return (
            rule.correct
            - error_cost * (rule.covered - rule.correct)
            - 2 * len(rule.thresholds)
        )

    rules = []
    while True:
        holdout = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            holdout[np.flatnonzero(class_mask)[2::3]] = True
        candidates = []
        for initial in _rank_thresholds_by_gain(table, labels, ~holdout):
            if pruned := _prune_rule(
                _grow_rule(initial, table, labels, ~holdout), table, labels, holdout
            ):
                covered = _matches_all(pruned, table)
                candidates.append(
                    Rule(pruned, int(covered.sum()), int(labels[covered].sum()))
                )
        supported = (rule for rule in candidates if rule.correct >= min_rows)
        best = max(supported, key=score_rule, default=None)
        if best is None or score_rule(best) <= 0:
            return rules
        rules.append(best)
        uncovered = ~_matches_all(best.thresholds, table)
        table, labels = {
            name: values[uncovered] for name, values in table.items()
        }, labels[uncovered]


def _matches_all(thresholds: tuple[Threshold, ...], table: Table) -> np.ndarray:
    return np.all([threshold.holds(table) for threshold in thresholds], axis=0)


def _grow_rule(
    initial: Threshold, table: Table, labels: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    """Greedily add thresholds until none has positive gain, e.g. when only positives remain."""
    mask = mask & initial.holds(table)
    ranked = _rank_thresholds_by_gain(table, labels, mask)
    return [initial, *(_grow_rule(ranked[0], table, labels, mask) if ranked else ())]


def _rank_thresholds_by_gain(
    table: Table, labels: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    candidates = [
        candidate
        for name, values in table.items()
        for candidate in _find_best_thresholds(name, values[mask], labels[mask])
    ]
    return [
        threshold
        for _, threshold in sorted(candidates, key=lambda x: x[0], reverse=True)
    ]


def _find_best_thresholds(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return the best positive-gain threshold per direction, scored by FOIL gain, then margin."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not labels.any():
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    candidates = []
    for above in (True, False):
        covered = len(values) - rows_below if above else rows_below
        positives = labels.sum() - positives_below if above else positives_below
        gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
        best_idx = int(gains.argmax())
        if gains[best_idx] > 0:
            low, high = unique_values[best_idx : best_idx + 2].tolist()
            score = (gains[best_idx], (high - low) / values.std())
            candidates.append(
                (score, Threshold(name, above, _rounded_midpoint(low, high)))
            )
    return candidates


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint, rounded to as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if x < high and abs(x - midpoint) <= (high - low) / 10), low
    )


def _prune_rule(
    thresholds: list[Threshold], table: Table, labels: np.ndarray, mask: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest best-scoring prefix on ``mask``; empty if none exceeds 50% precision."""
    best_length, best_score = 0, 0.0
    for length, threshold in enumerate(thresholds, start=1):
        mask = mask & threshold.holds(table)
        score = (2 * (mask & labels).sum() - mask.sum()) / max(mask.sum(), 1)
        if score > best_score:
            best_length, best_score = length, score
    # Keep the last threshold per statistic and direction; it is tighter, so the rest are redundant.
    return tuple(
        {
            (cond.statistic, cond.above): cond for cond in thresholds[:best_length]
        }.values()
    )
