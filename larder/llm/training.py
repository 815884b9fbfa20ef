"""Utilities for training small models on a bounded sample of labelled rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import aggregate_by

_TOLERANCE = 1e-5
_MAX_STEPS = 3000


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for up to ``max_examples`` IDs, sampled by hash.

    Null IDs and null labels are dropped. An ID with multiple labels or texts takes the maximum of
    each. The result is deduplicated by text.
    """
    valid_labels_df = labels_df.filter(
        f"doc_id IS NOT NULL AND {label_col} IS NOT NULL"
    )
    deduplicated_df = aggregate_by(
        valid_labels_df, ["doc_id"], f"max(int({label_col})) > 0 AS label"
    )
    sample_df = deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    joined_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    texts_df = aggregate_by(
        joined_df, ["doc_id", "label"], "nvl(max(text), '') AS text"
    )
    return aggregate_by(texts_df, ["text"], "max(label) AS label")


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    prior: np.ndarray,
    prior_bias: float = 0.0,
    penalty: float = 1.0,
    bias_penalty: float = 0.1,
    lowest: float = -np.inf,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights, bounded below by ``lowest``, and its bias.

    L2 penalties shrink the weights and bias towards their priors, which are returned if there are
    no training rows. The solver is Nesterov's accelerated gradient method with adaptive restarts
    and a conservative step size per weight.
    """
    num_examples, bias_idx = len(labels), len(prior)
    rows = np.concatenate((features.rows, np.arange(num_examples))).astype(np.int64)
    columns = np.concatenate(
        (features.columns, np.full(num_examples, bias_idx))
    ).astype(np.int64)
    values = np.concatenate((features.values, np.ones(num_examples)))
    prior = np.append(prior, prior_bias)
    penalty = np.append(np.full(bias_idx, penalty), bias_penalty)
    lower_bounds = np.append(np.full(bias_idx, lowest), -np.inf)

    row_norms = np.bincount(rows, np.abs(values), num_examples)
    curvature = (
        np.bincount(columns, np.abs(values) * row_norms[rows], bias_idx + 1) / 4
        + penalty
    )
    weights = prior
    lookahead = prior
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[columns], num_examples))
            - labels
        )
        gradient = np.bincount(
            columns, values * errors[rows], bias_idx + 1
        ) + penalty * (lookahead - prior)
        next_weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        projected_gradient = (lookahead - next_weights) * curvature
        delta = next_weights - weights
        momentum_steps = 0 if projected_gradient @ delta > 0 else momentum_steps + 1
        weights = next_weights
        lookahead = next_weights + delta * momentum_steps / (momentum_steps + 3)
        if np.abs(projected_gradient).max() <= _TOLERANCE * num_examples:
            break
    return weights[:bias_idx], float(weights[bias_idx])
