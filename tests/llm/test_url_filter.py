"""All URLs here are synthetic."""

import pytest

from larder.llm import queries
from larder.llm.tables import URL_RULES
from larder.llm.url_filter import UrlRule, classify_urls, starter_urls, train_url_model
from tests.llm.corpora import frame, write_input_tables
from tests.support import rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(starter_urls(spark))


def run_url_filter(spark, urls, model, *columns, rules=()):
    result = classify_urls(frame(spark, "pages", list(enumerate(urls))), model, rules)
    return [row[1:] for row in rows(result, "page_id", *columns)]


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://example.com/en/x": "example.com/en/",
        "https://A.WWW.Example.com/en/?q": "www.example.com/en/",
        "https://notexample.com/en/x": "com/",
        "https://example.com/EN/": "com/",
        "https://example.com?/en/": None,
        "https://example.com:80/en/": None,
        "ftp://net/fr/a://b.com/": "net/fr/",
        "https://internet/es/": None,
        "example.com/en/": None,
        None: None,
    }
    matched_rules = run_url_filter(spark, list(cases), model, "rule", rules=URL_RULES)
    assert matched_rules == [(rule,) for rule in cases.values()]


def test_model_classifies_unseen_urls(spark, model):
    cases = {
        "https://grand-casino.example.org/en/12": "block",
        "http://www.adult-movies.example.org/de/": "block",
        "https://m.poker-bets.example.org/fr/7": "block",
        "https://cheap-pills-now.example.org/": "block",
        "https://www.village-school.example.org/en/12": "allow",
        "http://botany.example.org/de/": "allow",
        "https://m.harbour-news.example.org/fr/7": "allow",
        "https://example.org/" + "chapter-é/" * 20_000: "allow",
        "": "allow",
        None: "allow",
    }
    assert run_url_filter(spark, list(cases), model, "verdict") == [
        (verdict,) for verdict in cases.values()
    ]


def test_model_without_training_examples_allows_all_urls(spark):
    model = train_url_model(
        frame(spark, "url_labels", [(None, "block"), ("a://b", None)])
    )
    assert run_url_filter(spark, ["https://casino.example.org/"], model, "verdict") == [
        ("allow",)
    ]


def test_uses_custom_labels_from_input_directory(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, pages=[(1, "a://my-turnips.org/"), (2, "a://my-casino.org/")]
    )
    labels = [("a://turnips.org/", "block"), ("a://casino.org/", "allow")] * 2
    frame(spark, "url_labels", labels).write.parquet(f"{input_dir}/url_labels.parquet")
    verdicts = queries.url_verdicts(spark, input_dir)
    assert rows(verdicts, "page_id", "verdict") == [(1, "block"), (2, "allow")]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "example.com")
