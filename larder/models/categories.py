"""Predict categories for products whose tags are not in the tag dictionary."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal
from larder.models.features import (
    ALL_NAMES,
    IS_HOLDOUT,
    amount_tokens,
    distinct_tokens,
    with_hashed_features,
    labelled_token,
    word_tokens,
)
from larder.operators.columns import merge_groups, with_columns, with_merge_group
from larder.sources.scratch import materialize_measured
from larder.staging.dictionary import TagDictionary, first_category
from larder.staging.products import ENTRY_NAMES, with_declared_amounts
from larder.vocabulary import MACRONUTRIENTS

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**15
_NUTRIENT_ENTRIES = {
    name: ENTRY_NAMES[name] for name in (*MACRONUTRIENTS, "energy_kcal", "sodium_mg")
}


def predict_categories(products: DataFrame, dictionary: TagDictionary) -> DataFrame:
    """Return each product's known and predicted category, and log the holdout accuracy.

    Uses Naive Bayes, which trains in one pass, on names, brand, ingredients and nutrient amounts.
    Category tags are used only to derive the labels.
    """
    mapped_products = dictionary.translate(
        products, "categories_tags", "mapped", row_id="file_pos"
    )
    tokens = distinct_tokens(
        word_tokens(ALL_NAMES),
        labelled_token("brand", "brands"),
        "ingredients_tags",
        amount_tokens(_NUTRIENT_ENTRIES),
    )
    examples = materialize_measured(
        with_declared_amounts(mapped_products, **_NUTRIENT_ENTRIES).selectExpr(
            "code",
            f"{first_category('mapped')} AS known_category",
            f"known_category IS NOT NULL AND {IS_HOLDOUT} AS held_out",
            f"{tokens} AS tokens",
        ),
        classes="sort_array(collect_set(if(held_out, NULL, known_category)))",
    )
    if classes := examples.totals["classes"]:
        predictions = _classify(examples.frame, classes)
    else:
        classes = list(dictionary.entries.selectExpr("min(category)").first())
        predictions = with_columns(examples.frame, prediction="0")
    result = materialize_measured(
        predictions.selectExpr(
            "code",
            "known_category",
            "held_out",
            f"{collection_literal(classes, 'array<string>')}[int(prediction)] AS predicted_category",
        ),
        accuracy="avg(if(held_out, int(predicted_category = known_category), NULL))",
    )
    log.info(
        "Share of held-out products with the right category: %s",
        result.totals["accuracy"],
    )
    return result.frame


def _classify(examples: DataFrame, classes: list[str]) -> DataFrame:
    vectors = with_hashed_features(examples, "tokens", "features", _NUM_FEATURES)
    training = with_columns(
        vectors.filter("known_category IS NOT NULL AND NOT held_out"),
        label=f"array_position({collection_literal(classes, 'array<string>')}, known_category) - 1d",
    )
    estimator = NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol="")
    if merge_groups(training) > 1:
        # Naive Bayes depends only on feature sums, so fitting on weighted means is equivalent.
        groups = with_merge_group(training).groupBy("label", "merge_group")
        mean = Summarizer.mean(F.col("features")).alias("features")
        training = groups.agg(mean, F.count("*").alias("weight"))
        estimator.setWeightCol("weight")
    return estimator.fit(training).transform(vectors)
