"""Tests for language identification, using brute-force segmentation and synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rxforge.llm.language_id import (
    Lattice,
    Vocabulary,
    fit_languages,
    identify_languages,
    filter_by_language,
    compute_piece_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus,
    numbered,
    make_edge_case_corpus,
    generate_text,
)

ALPHABETS = {"aa": "aeinrstdhl", "bb": "aeinrstuéç", "cc": "aeinrstgßü"}


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            for rest in enumerate_segmentations(word[end:], pieces):
                yield [pieces.index(word[:end]), *rest]


def make_labelled_rows(seeds):
    return [
        (seed, generate_text(25, seed, letters=letters), language)
        for language, letters in ALPHABETS.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    return fit_languages(
        make_corpus(spark, make_labelled_rows(range(30))),
        vocabulary,
        texts_per_language=20,
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(
        [b"ab", b" a", b"bab", b" aba", b"abab", b"bba", "é".encode()]
    )
    pieces = vocabulary.pieces.to_pylist()
    words = ["ababab", "b", "abéba"]
    counts = (
        np.random.default_rng(0).integers(10**6, 10**7, (len(pieces), 2)).astype(float)
    )
    lattice = Lattice(pa.array(words), vocabulary)
    weights = compute_piece_weights(counts, vocabulary)

    expected = np.zeros(len(pieces))
    for index, word in enumerate(words):
        segmentations = list(enumerate_segmentations(f" {word}".encode(), pieces))
        probs = np.array(
            [(counts / counts.sum(0))[piece_ids].prod(0) for piece_ids in segmentations]
        )
        actual = lattice.log_likelihoods(weights)[index]
        assert actual == pytest.approx(np.log(probs.sum(0)), abs=1e-3)
        for piece_ids, posterior in zip(segmentations, probs[:, 0] / probs[:, 0].sum()):
            np.add.at(expected, piece_ids, (index + 1) * posterior)
    actual = lattice.expected_counts(weights[:, 0], np.array([1, 2, 3]))
    assert actual == pytest.approx(expected, abs=1e-3)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = identify_languages(
        make_corpus(spark, make_labelled_rows(range(100, 150))), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text(spark, model):
    text = generate_text(2_000, 1, letters=ALPHABETS["aa"]) + generate_text(
        9_000, 2, letters=ALPHABETS["bb"]
    )
    assert identify_languages(numbered(spark, [text]), model).first().lang_pred == "bb"


def test_filter_drops_low_confidence_and_unselected_languages(spark, model):
    docs = make_corpus(
        spark,
        [
            *make_labelled_rows([77]),
            (1, "1234 !?"),
            (2, "a"),
            (3, None),
            (4, "ещё один"),
        ],
    )
    assert sorted(row.lang for row in filter_by_language(docs, model).collect()) == [
        "aa",
        "bb",
        "cc",
    ]
    assert [
        row.lang for row in filter_by_language(docs, model, languages=["cc"]).collect()
    ] == ["cc"]


def test_ties_are_broken_alphabetically(spark, vocabulary):
    docs = make_corpus(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    rows = identify_languages(docs, fit_languages(docs, vocabulary, rounds=1)).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("mm", pytest.approx(0.5, 1e-3))
    ] * 2


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    docs = make_edge_case_corpus(spark, "lang_pred", "SCORE")
    rows = identify_languages(docs, fit_languages(docs, vocabulary, rounds=1)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        has_letter = bool((row.text or "").strip())
        assert row.lang_pred in (("de", "en") if has_letter else ("und",))
        assert math.isfinite(row.score) and (row.score > 0) == has_letter

    untrained_model = fit_languages(numbered(spark, []), vocabulary)
    assert identify_languages(numbered(spark, ["words"]), untrained_model).first()[
        -2:
    ] == ("und", 0)
    assert filter_by_language(numbered(spark, []), untrained_model).collect() == []
