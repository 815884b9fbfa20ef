"""Regression models that predict nutrition scores and impute missing nutrients."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from larder.functions.numbers import is_finite, positive_or_null
from larder.models.features import (
    ALL_NAMES,
    IS_HOLDOUT,
    amount_tokens,
    distinct_tokens,
    with_hashed_features,
    labelled_token,
    word_tokens,
)
from larder.operators.columns import with_columns
from larder.session import run_together
from larder.sources.scratch import materialize_measured
from larder.staging.products import ENTRY_NAMES, with_declared_amounts
from larder.vocabulary import NUTRIENT_COLUMNS

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**16

# The solver stops once the relative change in loss falls below this tolerance.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500

_SCORE_NUTRIENTS = (
    "energy_kcal",
    "protein_g",
    "fat_g",
    "fiber_g",
    "sugar_g",
    "sodium_mg",
    "salt_g",
)
_SCORE_ENTRIES = {name: ENTRY_NAMES[name] for name in _SCORE_NUTRIENTS} | {
    "saturated_fat_g": "saturated-fat",
    "energy_kj": "energy-kj",
}


def predict_scores(products: DataFrame) -> DataFrame:
    """Return each product's reported and predicted nutrition score, and log the holdout error.

    Nutrition scores sum points per nutrient band, which a linear model over binned amounts can
    learn. Names and tags act as fallback features when nutrients are missing.
    """
    tokens = distinct_tokens(
        amount_tokens(_SCORE_ENTRIES, 3), word_tokens(ALL_NAMES), "categories_tags"
    )
    examples = with_declared_amounts(products, **_SCORE_ENTRIES).selectExpr(
        "code",
        "nutrition_score",
        f"nutrition_score IS NOT NULL AND {IS_HOLDOUT} AS held_out",
        f"{tokens} AS tokens",
    )
    predictions = _fit_and_predict(
        examples, {"predicted_score": "if(held_out, NULL, nutrition_score)"}
    )
    result = materialize_measured(
        predictions.select("code", "nutrition_score", "held_out", "predicted_score"),
        error="avg(if(held_out, abs(predicted_score - nutrition_score), NULL))",
    )
    log.info("Mean absolute error of held-out scores: %s", result.totals["error"])
    return result.frame


def impute_nutrients(
    products: DataFrame,
    nutrients: Sequence[str] = ("fiber_g", "magnesium_mg", "vitamin_c_mg"),
) -> DataFrame:
    """Return reported and estimated values per product and nutrient, and log the holdout errors.

    Each nutrient is log-transformed and regressed on the category, tags, name and other nutrients.
    """
    tokens = distinct_tokens(
        labelled_token("category", "category"),
        "categories_tags",
        word_tokens("description"),
        amount_tokens(NUTRIENT_COLUMNS, 1),
    )
    examples = products.filter("food_id IS NOT NULL").selectExpr(
        "food_id",
        f"{IS_HOLDOUT} AS set_aside",
        f"{tokens} AS tokens",
        *(f"{positive_or_null(name)} AS reported_{name}" for name in nutrients),
    )
    labels = {
        name: f"if(NOT set_aside AND {is_finite(f'reported_{name}')}, ln(reported_{name}), NULL)"
        for name in nutrients
    }
    stack_args = ", ".join(
        f"'{name}', reported_{name}, set_aside AND reported_{name} IS NOT NULL, exp({name})"
        for name in nutrients
    )
    result = materialize_measured(
        _fit_and_predict(examples, labels).selectExpr(
            "food_id",
            f"stack({len(nutrients)}, {stack_args}) AS (nutrient, reported, held_out, estimate)",
        ),
        **{
            name: f"avg(if(held_out AND nutrient = '{name}', abs(ln(estimate / reported)), NULL))"
            for name in nutrients
        },
    )
    log.info("Mean absolute log error of held-out estimates: %s", result.totals)
    return result.frame


def _fit_and_predict(examples: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Add one prediction column per label, training on the rows where that label is not null.

    Each model excludes its own column's amount tokens to prevent target leakage. Predictions are
    clipped to the range of the training labels, and are null if there are no training labels.
    """
    label_ranges = {
        name: f"array(min({label}), max({label}))" for name, label in labels.items()
    }
    materialized = materialize_measured(examples, **label_ranges)
    trainable = {
        name: label
        for name, label in labels.items()
        if None not in materialized.totals[name]
    }
    vectors = materialized.frame
    for name in trainable:
        feature_tokens = f"filter(tokens, token -> NOT startswith(token, '{name}='))"
        vectors = with_hashed_features(
            vectors, feature_tokens, f"{name}_features", _NUM_FEATURES
        )
    fit_jobs = (
        partial(_fit_regressor, vectors, name, label)
        for name, label in trainable.items()
    )
    predictions = PipelineModel(
        run_together(examples.sparkSession, *fit_jobs)
    ).transform(vectors)
    clipped = {
        name: (
            f"least(greatest({name}, {low}d), {high}d)"
            if name in trainable
            else "double(NULL)"
        )
        for name, (low, high) in materialized.totals.items()
    }
    return with_columns(predictions, **clipped)


def _fit_regressor(vectors: DataFrame, name: str, label: str) -> Transformer:
    training = with_columns(vectors, label=f"double({label})").filter(
        "label IS NOT NULL"
    )
    estimator = LinearRegression(
        featuresCol=f"{name}_features",
        predictionCol=name,
        solver="l-bfgs",
        regParam=10 / training.count(),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(training)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The model of %s has not converged after %d passes", name, _MAX_ITERATIONS
        )
    return model
