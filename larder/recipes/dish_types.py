"""Match foods from both sources to dish types by description."""

from pyspark.sql import DataFrame

from larder.functions.literals import collection_literal
from larder.functions.text import normalize, words
from larder.operators.columns import aggregate_by
from larder.operators.joins import lookup
from larder.sources.scratch import materialize_measured
from larder.vocabulary import OPEN_FOOD_FACTS, USDA


def sodium_per_dish_type(enriched: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the count and average sodium of matching foods per dish type and source.

    A food matches if its description contains the dish type's tokens consecutively. Descriptions
    are split into n-grams of the same lengths as the dish types, so matching is an equi-join
    rather than a cross join.
    """
    distinct_types = dishes.selectExpr(
        f"{normalize('dish_type')} AS dish_type"
    ).distinct()
    dish_types = materialize_measured(
        distinct_types.selectExpr(
            "dish_type", f"array_join({words('dish_type')}, ' ') AS phrase"
        ).filter("phrase != ''"),
        lengths="collect_set(size(split(phrase, ' ')))",
    )
    foods = enriched.selectExpr(
        "source", "file_pos", "sodium_mg", f"{words('description')} AS words"
    )
    ngrams = foods.selectExpr(
        "* EXCEPT (words)",
        f"explode({_ngrams_sql('words', dish_types.totals['lengths'])}) AS phrase",
    )
    matches = lookup(
        ngrams,
        dish_types.select("phrase"),
        ["phrase"],
        spread_by=["file_pos"],
        how="semi",
    )
    usda_filter, off_filter = (
        f"FILTER (WHERE source = '{source}')" for source in (USDA, OPEN_FOOD_FACTS)
    )
    phrase_stats = aggregate_by(
        matches,
        ["phrase"],
        f"count(*) {usda_filter} AS usda_count",
        f"count(*) {off_filter} AS off_count",
        f"avg(sodium_mg) {usda_filter} AS avg_sodium_usda",
        f"avg(sodium_mg) {off_filter} AS avg_sodium_openfoodfacts",
    )
    report = dish_types.frame.join(phrase_stats, "phrase", "left").drop("phrase")
    return report.fillna(0, subset=["usda_count", "off_count"])


def _ngrams_sql(tokens: str, lengths: list[int]) -> str:
    """Build a SQL expression for the distinct n-grams of ``tokens`` with the given lengths."""
    start_tokens = f"slice({tokens}, 1, greatest(size({tokens}) - n + 1, 0))"
    ngrams = f"transform({start_tokens}, (first, at) -> array_join(slice({tokens}, at + 1, n), ' '))"
    return f"array_distinct(flatten(transform({collection_literal(lengths, 'array<int>')}, n -> {ngrams})))"
