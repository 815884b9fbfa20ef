"""Edge-case tests for row-level functions. The malformed strings are synthetic test data."""

import json
import sys
from datetime import datetime, timedelta, timezone

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from larder.functions.json_text import is_json
from larder.functions.literals import collection_literal, quote, timestamp_literal
from larder.functions.names import name_from_text, preferred_name
from larder.functions.numbers import parse_decimal
from larder.functions.stats import correlation, sample_stddev, stable_round
from larder.functions.text import (
    WHITE_SPACE,
    label_set,
    normalize,
    null_if_blank,
    words,
)
from tests.catalogues import frame


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", all_chars))


def test_normalize_trims_and_lowercases_unicode_and_preserves_inner_whitespace(spark):
    assert_maps(
        spark,
        normalize("x"),
        {
            f"{WHITE_SPACE}A  É{WHITE_SPACE}": "a  é",
            WHITE_SPACE: "",
            "ΟΔΟΣ": "οδος",
            None: None,
        },
    )


def test_null_if_blank_only_replaces_blank_strings(spark):
    assert_maps(
        spark, null_if_blank("x"), {" A ": " A ", "\xa0\n": None, "": None, None: None}
    )


def test_words_are_runs_of_letters_and_decimal_digits(spark):
    assert_maps(
        spark, words("x"), {"crème_2½-特選٣": ["crème", "2", "特選٣"], "?!": []}
    )


def test_label_set_drops_nulls_empty_strings_and_duplicates(spark):
    label_lists = [["b", None, "", "a", "b", " "], None, [None]]
    assert evaluate(spark, label_set("x"), label_lists, "array<string>") == [
        [" ", "a", "b"],
        [],
        [],
    ]


def test_parse_decimal_is_stricter_than_a_cast(spark):
    valid = {"1.5": 1.5, "\xa0-.5\n": -0.5, "3.": 3.0, "+2E-1": 0.2, "007": 7.0}
    invalid = [
        "",
        ".",
        "1,5",
        "3d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "٣",
        "1 2",
        None,
    ]
    assert_maps(spark, parse_decimal("x"), valid | dict.fromkeys(invalid))


def test_literals_round_trip_quotes_backslashes_and_variables(spark):
    text = "it's \\ \\' ${env:HOME} \"{x}\" \n %_ 🍙"
    timestamp = datetime(2026, 1, 25, 14, tzinfo=timezone(timedelta(hours=2)))
    df = spark.range(1).selectExpr(
        quote(text),
        collection_literal([text], "array<string>"),
        timestamp_literal(timestamp),
    )
    assert tuple(df.first()) == (text, [text], datetime(2026, 1, 25, 12))


def test_is_json_accepts_only_a_single_well_formed_value(spark):
    valid = ["0", "-1.5e3", " null\n", '"a"', "[]", '{"a": 1, "a": {"b": [2]}}']
    invalid = [
        "",
        "7 up",
        "[1] x",
        "{} {}",
        "1, 2",
        "1]",
        "0042",
        "[NaN]",
        "{'a': 1}",
        "[1,]",
        '"\t"',
    ]
    assert_maps(
        spark, is_json("x"), dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_extracts_names_from_plain_text_and_json(spark):
    unchanged = {
        text: text
        for text in ("7 up", "[1] x", "", " Tea ", "true blue", '{"text": "a"')
    }
    without_name = dict.fromkeys(
        [None, "1664", "true", '"quoted"', "[]", '{"text": null, "en": "b"}']
    )
    without_name['{"text": {"a": 1, "a": 2}, "en": "b"}'] = None
    with_name = [
        '{"en": "b", "main": "a"}',
        '{"main": 1, "en": "a"}',
        '{"text": "b", "text": "\\u0061"}',
        '[1, null, [{"text": "b"}], "{\\"text\\": \\"b\\"}", {"text": 5}, {"text": "a"}]',
        '[{"lang": "EN", "text": "b"}, {"lang": "main", "text": ""}, {"lang": "en", "text": "a"}]',
    ]
    cases = (
        unchanged
        | without_name
        | dict.fromkeys(with_name, "a")
        | {'{"text": "", "en": "b"}': ""}
    )
    assert_maps(spark, name_from_text("x"), cases)
    assert_maps(
        spark, name_from_text("x", keep_scalars=True), {"1664": "1664", "[]": None}
    )


json_keys = st.sampled_from(["lang", "text", "main", "en"])
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from(["", "main", "en", ',"{', "é\n"]),
    lambda children: st.lists(children) | st.dictionaries(json_keys, children),
    max_leaves=12,
)


@given(st.lists(json_values, min_size=40, max_size=60))
def test_json_name_extraction_matches_python_reference(spark, values):
    def get_expected_name(value):
        if isinstance(value, dict):
            keys = ["text"] if "text" in value else ["main", "en"]
            return next(
                (value[key] for key in keys if isinstance(value.get(key), str)), None
            )
        entries = (
            [e for e in value if isinstance(e, dict)] if isinstance(value, list) else []
        )
        entries.sort(
            key=lambda entry: (entry.get("lang") != "main", entry.get("lang") != "en")
        )
        return next(
            (
                e["text"]
                for e in entries
                if isinstance(e.get("text"), str) and e["text"]
            ),
            None,
        )

    names = evaluate(spark, name_from_text("x"), map(json.dumps, values))
    assert names == list(map(get_expected_name, values))


@pytest.mark.parametrize(
    ("kind", "value", "name"),
    [
        (
            "array<struct<lang: string, text: string>>",
            [("fr", "b"), None, ("en", " ")],
            " ",
        ),
        ("struct<text: string, en: string>", (None, "b"), None),
        ("struct<en: string, main: string>", ("b", None), "b"),
        ("struct<fr: string>", ("b",), None),
        ("map<string, string>", [("en", "b"), ("main", "a")], "a"),
        ("map<string, string>", [("en", "b"), ("text", "")], ""),
    ],
)
def test_preferred_name_dispatches_on_column_type(spark, kind, value, name):
    data_type = frame(spark, f"x {kind}", []).schema["x"].dataType
    assert evaluate(spark, preferred_name("x", data_type), [value, None], kind) == [
        name,
        None,
    ]


def test_constant_columns_have_zero_stddev_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1d AS flat", "double(id) AS rising"
    )
    statistics = df.selectExpr(
        sample_stddev("flat"),
        correlation("flat", "rising"),
        correlation("rising", "-rising"),
    )
    assert tuple(statistics.first()) == (0, None, pytest.approx(-1))
    assert df.limit(1).selectExpr(sample_stddev("flat")).first()[0] is None


def test_rounding_ignores_floating_point_error_near_a_tie(spark):
    near_tie = [0.125 - 1e-14, 0.125, 0.125 + 1e-14]
    assert (
        evaluate(spark, stable_round("x", 2, half_even=True), near_tie, "double")
        == [0.12] * 3
    )
