"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

All per-URL logic runs as a single SQL expression, with the model weights inlined as a literal.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.literals import collection_literal, quote
from larder.llm.expressions import ascii_lower, let
from larder.llm.rows import with_struct_fields
from larder.llm.training import SparseMatrix, fit_logistic

_URL_PATTERN = "r'://([^/?#]*)([^?#]*)'"
_HOST = ascii_lower(f"regexp_extract(url, {_URL_PATTERN}, 1)")
_PATH = f"nvl(regexp_extract(url, {_URL_PATTERN}, 2), '')"

_NGRAM_SIZES = (3, 4, 5)

# Blocked URLs are heavily overrepresented in labelled data compared with a crawl. Regularize the
# bias towards these log odds so that a URL is only blocked based on its n-grams.
_PRIOR_BIAS = -1.5


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for URLs on ``host`` or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket. Scores above 0.5 mean block."""

    weights: Sequence[float]
    bias: float

    def score(self) -> str:
        """Return a SQL expression that scores a URL from its ``host`` and ``path``."""
        weights = collection_literal(list(self.weights), "array<double>")
        weight_sum = (
            f"aggregate(buckets, 0D, (total, bucket) -> total + {weights}[bucket])"
        )
        logit = f"{self.bias!r}D + {weight_sum} / sqrt(greatest(size(buckets), 1))"
        return let(
            f"1 / (1 + exp(-({logit})))", buckets=_ngram_buckets(len(self.weights))
        )


def starter_urls(spark: SparkSession) -> DataFrame:
    """Load synthetic labelled URLs for gambling, adult, scam, advertising and benign sites."""
    with Path(__file__).with_name("starter_urls.csv").open(
        encoding="utf-8"
    ) as csv_file:
        rows = collection_literal(
            list(csv.DictReader(csv_file)),
            "array<struct<url: string, verdict: string>>",
        )
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rows})")


def train_url_model(
    labelled_df: DataFrame, num_buckets: int = 1 << 15, max_examples: int = 10_000
) -> UrlModel:
    """Train a model on ``url`` and ``verdict`` from up to ``max_examples`` rows, sampled by hash.

    Rows are deduplicated, and those without a URL or a valid verdict are dropped. A model trained
    on empty input allows every URL.
    """
    valid_df = labelled_df.filter("url IS NOT NULL AND verdict IN ('allow', 'block')")
    deduplicated_df = valid_df.select("url", "verdict").distinct()
    sample_df = deduplicated_df.orderBy(F.xxhash64("url"), "verdict").limit(
        max_examples
    )
    buckets_expr = let(_ngram_buckets(num_buckets), host=_HOST, path=_PATH)
    examples = sample_df.selectExpr(
        f"{buckets_expr} AS buckets", "verdict = 'block' AS blocked"
    ).collect()
    feature_counts = np.array([len(row.buckets) for row in examples], np.int64)
    features = SparseMatrix(
        np.arange(len(examples)).repeat(feature_counts),
        np.array([bucket for row in examples for bucket in row.buckets]),
        1 / np.sqrt(feature_counts.repeat(feature_counts)),
    )
    labels = np.array([row.blocked for row in examples])
    weights, bias = fit_logistic(
        features,
        labels,
        np.zeros(num_buckets),
        _PRIOR_BIAS,
        penalty=0.02,
        bias_penalty=10.0,
    )
    return UrlModel(weights.round(6).tolist(), bias)


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or
    fragment. A URL that is null or lacks ``://`` gets an empty host and path, so its score depends
    only on the model bias. The longest matching rule takes precedence, with ties broken by rule
    order.

    Each row is classified independently, so duplicates get identical results. Existing columns with
    the output names are overwritten.
    """
    rule_branches = "".join(
        f"if(endswith('.' || host, {quote(f'.{rule.host}')})"
        f" AND startswith(path, {quote(rule.path)}),"
        f" array({quote(rule.name)}, '{rule.verdict}'), NULL), "
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    verdict_expr = "nvl(rule[1], if(score > 0.5, 'block', 'allow'))"
    result_expr = let(
        f"struct(host, path, rule[0] AS rule, {verdict_expr} AS verdict, score)",
        host=_HOST,
        path=_PATH,
        rule=f"coalesce({rule_branches}array(string(NULL), NULL))",
        score=model.score(),
    )
    return with_struct_fields(pages_df, F.expr(result_expr))


def _ngram_buckets(num_buckets: int) -> str:
    """Return SQL that hashes the padded character n-grams of ``host`` and ``path`` into buckets."""
    ngram_hashes = " || ".join(
        f"transform(slice(letters, 1, greatest(size(letters) - {size - 1}, 0)),"
        f" (letter, at) -> int(pmod(xxhash64(part, slice(letters, at + 1, {size})), {num_buckets})))"
        for size in _NGRAM_SIZES
    )
    part_exprs = (
        let(
            ngram_hashes,
            part=f"'{part}'",
            letters=f"split('{padding}' || lower({part}) || '{padding}', '')",
        )
        for part, padding in (("host", "."), ("path", "/"))
    )
    return f"array_union({', '.join(part_exprs)})"
