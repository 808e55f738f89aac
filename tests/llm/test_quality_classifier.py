"""Test quality classifier accuracy on unseen texts, using synthetic low-quality examples."""

import pyarrow as pa
import pytest

from rxforge.llm.arrays import softmax
from rxforge.llm.quality_classifier import SubwordConfig, fit_quality, score_quality
from rxforge.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    numbered,
    make_edge_case_corpus,
    words,
)


def text(number):
    """Generate a text; every fifth is low quality. Words are unique, so only subwords carry signal."""
    return " ".join(
        word + ("ing" if number % 5 else "$$$") for word in words(30, number)
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [(number, int(number % 5 > 0)) for number in range(200)]
    )
    return fit_quality(
        numbered(spark, map(text, range(200))), labels_df, texts_per_label=30
    )


def test_scores_unseen_words_by_subword_features(spark, model):
    rows = score_quality(
        numbered(spark, map(text, range(1_000, 1_100))), model
    ).collect()
    assert all(row.score > 0.8 if row.doc_id % 5 else row.score < 0.2 for row in rows)


def test_detects_repetition_of_unseen_words(spark):
    def make_text(number):
        return " ".join(
            word for word in words(9, number) for _ in range(1 if number % 2 else 4)
        )

    docs_df = numbered(spark, map(make_text, range(100)))
    model = fit_quality(
        docs_df, make_labels_df(spark, [(number, number % 2) for number in range(80)])
    )
    holdout_rows = score_quality(docs_df.where("doc_id >= 80"), model).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in holdout_rows)


def test_score_matches_softmax_of_mean_embedding(spark, model):
    texts = [text(1), f"{text(5)} {text(6)} é é", ""]
    for row in score_quality(numbered(spark, texts).coalesce(1), model).collect():
        features, weights = model.subwords.shares(pa.array([row.text]))
        expected = softmax(
            model.output @ (weights @ model.embeddings[features]) + model.bias
        )[1]
        assert row.score == pytest.approx(expected, abs=1e-5)


def test_ngrams_use_characters_not_bytes():
    # "<größe>" has 5 + 4 + 3 n-grams, plus the whole-word and end-of-text features.
    assert len(SubwordConfig().shares(pa.array(["größe"]))[0]) == 14


def test_uninformative_texts_score_the_positive_class_prior(spark):
    docs_df = numbered(spark, ["all the same"] * 200)
    labels_df = make_labels_df(
        spark, [(number, int(number >= 20)) for number in range(200)]
    )
    score = (
        score_quality(docs_df, fit_quality(docs_df, labels_df, texts_per_label=20))
        .first()
        .score
    )
    assert score == pytest.approx(0.9, abs=0.05)


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = make_edge_case_corpus(spark, "score")
    invalid_labels = [(None, 1), (2, None), (3, 9)]
    labels_df = make_labels_df(
        spark, [(1, 0), (4, 1), (4, 1), (4, 0), (5, 1), (7, 0), *invalid_labels]
    )
    rows = score_quality(docs_df, fit_quality(docs_df, labels_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_colliding_columns_preserved(rows)

    untrained_model = fit_quality(numbered(spark, []), make_labels_df(spark, []))
    assert (
        score_quality(numbered(spark, ["anything"]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(numbered(spark, []), untrained_model).collect() == []
