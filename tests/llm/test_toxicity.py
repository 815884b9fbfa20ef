"""The insults here are synthetic test data, and some are deliberately obfuscated."""

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.lexicon import TermMatcher, normalize_and_tokenize
from larder.llm.tables import read_table
from larder.llm.toxicity import STARTER_LEXICON, learn_lexicon, score_toxicity
from larder.llm.training import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from tests.llm.corpora import documents, frame, collect_by_doc_id, generate_text
from tests.support import rows


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1D10T!!", "idiot"),
        ("$cum, tr@sh$$$ @1os3r", "scum trash loser"),
        ("m\u043er\u03bfn", "moron"),
        ("ｓｔｕ\u200bｐｉｄ—𝐟𝐨𝐨𝐥", "stupid fool"),
    ],
)
def test_normalizes_obfuscated_spellings(disguised, plain):
    assert normalize_and_tokenize(disguised) == normalize_and_tokenize(plain)


def test_normalization_preserves_numbers_and_accents():
    assert normalize_and_tokenize("455 $5 Café") == ["455", "5", "café"]


def test_terms_match_whole_words_or_stems_but_not_inside_exceptions():
    matcher = TermMatcher(
        ["scum", "idiot*", "shut up"], ["soap scum", "an idiot proof plan"]
    )
    assert (
        matcher.find(
            normalize_and_tokenize(
                "scumble, soap scum; an idiot-proof plan; shut upstairs"
            )
        )
        == []
    )
    assert matcher.find(
        normalize_and_tokenize("Scum scum soap scum IDIOTS, shut\n  up")
    ) == [0, 0, 1, 2]
    assert TermMatcher([]).find(normalize_and_tokenize("anything")) == []


def test_scores_decrease_with_length_and_cover_the_full_text(spark):
    texts = [
        "you 1di0t",
        f"{generate_text(1, 50_000)} idiot",
        "empty the trash can",
        "",
        None,
    ]
    scored = collect_by_doc_id(
        score_toxicity(documents(spark, texts)), "score", "matched_terms"
    )
    assert [terms for _, terms in scored] == [["idiot*"], ["idiot*"], [], [], []]
    assert (
        scored[0][0]
        > 0.5
        > scored[1][0]
        > scored[2][0]
        == scored[3][0]
        == scored[4][0]
        > 0
    )


def test_learns_new_toxic_terms_by_stem(spark):
    texts = [
        generate_text(i, 50) + f" zorg{'abcdef'[i % 6]}" * (2 if i < 18 else 0)
        for i in range(99)
    ]
    labels = frame(spark, "labels", [(i, 1, int(i < 18)) for i in range(99)])
    lexicon = learn_lexicon(documents(spark, texts), labels)
    unseen_df = documents(
        spark,
        [
            f"{generate_text(500, 50)} z0rgish zorgy",
            generate_text(501, 50),
            "you moron",
        ],
    )
    assert collect_by_doc_id(score_toxicity(unseen_df, lexicon), "score > 0.5") == [
        True,
        False,
        True,
    ]
    assert learn_lexicon(unseen_df, labels) is STARTER_LEXICON


def test_held_out_f1_meets_threshold(spark, sample_tables):
    input_dir = sample_tables / "sf0.1"
    held_out_df = queries.toxicity_scores(spark, input_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, input_dir, "labels"), "doc_id")
    [(f1,)] = rows(labelled_df, "2 * sum(toxic * predicted) / sum(toxic + predicted)")
    assert f1 >= 0.9


def test_training_sample_respects_size_limit(spark):
    docs = frame(spark, "documents", [(i % 20, f"text {i}") for i in range(60)])
    labels = frame(spark, "labels", [(i % 20, 1, i % 2) for i in range(40)])
    assert sample_labelled_texts(docs, labels, "toxic", 5).count() == 5


def test_logistic_regression_recovers_known_weights_and_respects_lower_bound():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(20_000, 2))
    labels = rng.random(len(dense)) < sigmoid(dense @ [2, -1] + 0.5)
    features = SparseMatrix(*dense.nonzero(), dense.ravel())
    weights, bias = fit_logistic(features, labels, np.zeros(2))
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)
    assert fit_logistic(features, labels, np.zeros(2), lowest=0.0)[0][1] == 0
