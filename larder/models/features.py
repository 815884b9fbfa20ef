"""Bag-of-tokens product features that tolerate missing and implausible values."""

from collections.abc import Collection

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from larder.functions.literals import quote_all
from larder.functions.numbers import is_finite
from larder.functions.text import normalize, words
from larder.operators.columns import with_columns

# Hold out about 20% of products, selected by position in the source file rather than by content.
IS_HOLDOUT = "pmod(xxhash64(file_pos), 5) = 0"

ALL_NAMES = "array_join(product_name.text, ' ')"


def word_tokens(text: str) -> str:
    """Return SQL that splits the text into lowercase word tokens."""
    return words(f"lower({text})")


def labelled_token(prefix: str, text: str) -> str:
    """Return SQL that encodes the text as one token, prefixed to avoid collisions with words."""
    return f"array(concat('{prefix}=', {normalize(text)}))"


def amount_tokens(columns: Collection[str], bins_per_doubling: int = 2) -> str:
    """Return SQL for one token per column, holding its log-scale bin, ``zero`` or ``none``."""
    bin_expr = (
        f"CASE WHEN amount = 0 THEN 'zero' WHEN amount > 0 AND {is_finite('amount')}"
        f" THEN string(floor({bins_per_doubling} * log2(amount))) ELSE 'none' END"
    )
    names = f"array({quote_all(columns)})"
    amounts = f"array({', '.join(columns)})"
    return (
        f"zip_with({names}, {amounts}, (name, amount) -> concat(name, '=', {bin_expr}))"
    )


def distinct_tokens(*token_lists: str) -> str:
    """Return SQL that merges nullable token arrays, dropping duplicate, empty and null tokens."""
    arrays = ", ".join(f"nvl({tokens}, array())" for tokens in token_lists)
    return f"array_except(concat({arrays}), array('', NULL))"


def with_hashed_features(
    examples: DataFrame, tokens: str, output_column: str, num_features: int
) -> DataFrame:
    """Add a hashed feature vector, which bounds the model size without dropping any tokens."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol=output_column, numFeatures=num_features
    )
    return hashing_tf.transform(with_columns(examples, _tokens=tokens)).drop("_tokens")
