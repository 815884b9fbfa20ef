"""Cluster foods by macronutrient profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import aggregate_by, with_columns
from larder.sources.datasets import Dataset
from larder.sources.scratch import materialize, materialize_measured
from larder.staging.selections import filter_plausible_profiles
from larder.vocabulary import MACRONUTRIENTS

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000

# Grid cells per RMS distance of the foods from their mean. Cells are about 1 g wide on real data.
_CELLS_PER_SPREAD = 40


def cluster_profiles(
    enriched: DataFrame, centroid_dataset: Dataset, k: int = 12
) -> DataFrame:
    """Assign each food to one of ``k`` k-means clusters, and publish their centroids and sizes.

    K-means trains on the weighted cells of a fine grid, whose count levels off as the data grows.
    Each food is then assigned by its own values, and the centroids are recomputed as exact means.
    """
    foods = materialize_measured(
        filter_plausible_profiles(enriched).select(
            "source", "file_pos", "food_id", *MACRONUTRIENTS
        ),
        spread=f"sqrt({' + '.join(f'var_pop({name})' for name in MACRONUTRIENTS)})",
    )
    if spread := foods.totals["spread"]:
        assigned = _assign(
            foods.frame, k, cell_width=max(spread / _CELLS_PER_SPREAD, 1e-9)
        )
    else:
        assigned = with_columns(foods.frame, cluster_id="0")
    mean_exprs = (f"avg({name}) AS avg_{name}" for name in MACRONUTRIENTS)
    centroids = centroid_dataset.publish(
        aggregate_by(assigned, ["cluster_id"], "count(*) AS food_count", *mean_exprs)
    )
    id_columns = ("source", "file_pos", "food_id", "cluster_id")
    if not spread:
        return assigned.selectExpr(*id_columns, "0d AS distance")
    squared_distance = " + ".join(
        f"pow({name} - avg_{name}, 2)" for name in MACRONUTRIENTS
    )
    # Safe to broadcast: there are at most ``k`` centroids.
    with_centroids = assigned.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.selectExpr(
        *id_columns, f"sqrt({squared_distance}) AS distance"
    )


def _assign(foods: DataFrame, k: int, cell_width: float) -> DataFrame:
    cells = materialize(
        foods.groupBy(*(F.floor(F.col(name) / cell_width) for name in MACRONUTRIENTS))
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in MACRONUTRIENTS),
        )
        .select("weight", *MACRONUTRIENTS)
    )
    features = array_to_vector(F.array(*MACRONUTRIENTS))
    estimator = KMeans(
        k=k, weightCol="weight", seed=1, tol=cell_width / 2, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(cells.withColumn("features", features)).setPredictionCol(
        "cluster_id"
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The cluster centres are still moving after %d passes", _MAX_ITERATIONS
        )
    return model.transform(foods.withColumn("features", features))
