"""Tests for the Pitman-Yor sampler and model against exact distributions and posteriors."""

import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.llm.pitman_yor import SamplerConfig, score_texts
from rxforge.llm.restaurants import TABULATED_CUSTOMERS, PitmanYorPrior
from tests.llm.corpora import EDGE_CASE_ROWS, numbered, make_edge_case_corpus, words
from tests.support import assert_same_rows

PRIOR = PitmanYorPrior(discount=0.75, strength=2)
SHORT_CHAIN = SamplerConfig(PRIOR, PRIOR, burn_in=0, samples=2)


@cache
def log_stirling(customers):
    """Return the log generalized Stirling numbers for `customers`, indexed by table count."""
    log_weights = np.array([-np.inf, 0])
    for seated in range(1, customers):
        log_existing_table = log_weights + np.log(
            seated - PRIOR.discount * np.arange(seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_weights)
        )
    return log_weights


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def compute_unigram_scores(rows, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ), counts.total(), unigram_score


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 512, 1_000])
@pytest.mark.parametrize("weight", [0.05, 3, 80, 5_000])
def test_table_counts_match_exact_distribution(customers, weight):
    log_weights = log_stirling(customers) + np.arange(customers + 1) * math.log(weight)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    size, rng = 20_000, np.random.default_rng(0)
    tables = PRIOR.draw_tables(
        np.full(size, customers), np.full(size, float(weight)), rng
    )
    empirical_pmf = np.bincount(tables, minlength=customers + 1) / size
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 0.03


def test_mean_table_count_is_accurate_beyond_precomputed_range():
    customers = TABULATED_CUSTOMERS + 1
    size = 5_000
    rng = np.random.default_rng(0)
    for weight in np.geomspace(1e-9, 1e7, 60):
        log_weights = log_stirling(customers) + np.arange(customers + 1) * math.log(
            weight
        )
        exact_mean = np.exp(log_weights - np.logaddexp.reduce(log_weights)) @ np.arange(
            customers + 1
        )
        tables = PRIOR.draw_tables(np.full(size, customers), np.full(size, weight), rng)
        assert tables.mean() == pytest.approx(exact_mean, rel=0.02)


def compute_exact_predictions(train_texts, eval_text):
    """Return each token's posterior mean probability, marginalizing over all seating arrangements."""
    bigram_counts = Counter(
        pair for text in train_texts for pair in pairwise(["end", *tokenize(text)])
    )
    vocabulary, (d, theta) = list({word for _, word in bigram_counts}), (
        PRIOR.discount,
        PRIOR.strength,
    )

    def compute_log_weight(customers, tables):
        log_numerator = sum(math.log(theta + d * i) for i in range(sum(tables)))
        log_denominator = sum(math.log(theta + i) for i in range(sum(customers)))
        return (
            log_numerator
            - log_denominator
            + sum(log_stirling(c)[t] for c, t in zip(customers, tables))
        )

    def get_counts(context, counts):
        return [
            count
            for (previous_word, _), count in counts.items()
            if previous_word == context
        ]

    log_weights, probs = [], []
    for table_counts in product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        tables = Counter(dict(zip(bigram_counts, table_counts)))
        parent_counts = [
            sum(count for (_, w), count in tables.items() if w == word)
            for word in vocabulary
        ]
        bigram_log_weight = sum(
            compute_log_weight(
                get_counts(context, bigram_counts), get_counts(context, tables)
            )
            for context in vocabulary
        )
        for parent_tables in product(*(range(1, count + 1) for count in parent_counts)):
            log_weights.append(
                bigram_log_weight
                + compute_log_weight(parent_counts, parent_tables)
                - sum(parent_tables) * math.log(len(vocabulary) + 1)
            )
            base_mass = (theta + d * sum(parent_tables)) / (len(vocabulary) + 1)
            discounted_parent_counts = Counter(
                {
                    word: c - d * t
                    for word, c, t in zip(vocabulary, parent_counts, parent_tables)
                }
            )
            probs.append([])
            for context, word in pairwise(["end", *tokenize(eval_text)]):
                parent_prob = (discounted_parent_counts[word] + base_mass) / (
                    theta + sum(parent_counts)
                )
                backoff_mass = (
                    theta + d * sum(get_counts(context, tables))
                ) * parent_prob
                discounted_count = (
                    bigram_counts[context, word] - d * tables[context, word]
                )
                probs[-1].append(
                    (discounted_count + backoff_mass)
                    / (theta + sum(get_counts(context, bigram_counts)))
                )
    return np.average(probs, 0, np.exp(log_weights))


@pytest.mark.slow
def test_averaged_predictions_approximate_exact_posterior(spark):
    train_texts = ["a b a b a b", "a a"]
    eval_texts = ["a b", "b b", "unseen"]
    config = SamplerConfig(PRIOR, PRIOR, burn_in=1, samples=20)
    result = score_texts(
        numbered(spark, [*train_texts, *eval_texts]), F.col("doc_id") < 2, config
    )
    for text, row in zip(
        eval_texts, result.where("doc_id >= 2").orderBy("doc_id").collect()
    ):
        expected = np.log10(compute_exact_predictions(train_texts, text)).sum()
        assert row.score == pytest.approx(expected, abs=0.07)


def test_learns_contexts_across_blocks_and_shards(spark):
    rng = random.Random(0)
    vocabulary = words(60, "vocabulary")
    transitions = {word: rng.sample(vocabulary, 3) for word in vocabulary}

    def generate_markov_text():
        tokens = [vocabulary[0]]
        while len(tokens) < 100:
            tokens.append(rng.choice(transitions[tokens[-1]]))
        return " ".join(tokens)

    texts = [generate_markov_text() for _ in range(100)] + [
        " ".join(rng.choices(vocabulary, k=100))
    ]
    docs = numbered(spark, texts)
    rows = sorted(
        score_texts(
            docs, F.col("doc_id") < 90, SHORT_CHAIN, block_bytes=5_000
        ).collect()
    )
    assert_same_rows(
        [row[:5] for row in rows], compute_unigram_scores(enumerate(texts), texts[:90])
    )
    assert all(3 < row.perplexity < 3.5 for row in rows[90:100])
    assert rows[-1].perplexity > 500


def test_scores_are_exact_when_table_counts_are_deterministic(spark, pooled_parcels):
    # Every word is unique, so each has exactly one table and sampling is deterministic.
    train_tokens = list(dict.fromkeys(words(40, "text")))
    eval_sequences = [
        train_tokens[:3],
        train_tokens[::-1],
        ["unseen", train_tokens[9], train_tokens[10]],
    ]
    docs = numbered(spark, map(" ".join, [train_tokens, *eval_sequences]))
    rows = sorted(
        score_texts(docs, F.col("doc_id") == 0, SHORT_CHAIN, block_bytes=50).collect()
    )
    expected = [
        np.log10(
            compute_exact_predictions([" ".join(train_tokens)], " ".join(tokens))
        ).sum()
        for tokens in eval_sequences
    ]
    assert [row.score for row in rows[1:]] == pytest.approx(expected, abs=1e-4)


def test_edge_case_rows_are_counted_without_deduplication(spark):
    rows = score_texts(
        make_edge_case_corpus(spark, "score"), F.col("doc_id") != 5, SHORT_CHAIN
    ).collect()
    train_texts = [
        text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id not in (5, None)
    ]
    assert_same_rows(
        [row[:5] for row in rows],
        compute_unigram_scores([r[:2] for r in EDGE_CASE_ROWS], train_texts),
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert len({row.score for row in rows if row.doc_id == 4}) == 1


def test_handles_empty_training_set_and_empty_input(spark):
    config = SamplerConfig(burn_in=0, samples=1)
    untrained_scores = score_texts(numbered(spark, ["two words"]), F.lit(False), config)
    assert untrained_scores.collect() == [(0, 3, 0, 0, 0, 0, 1)]
    assert score_texts(numbered(spark, []), F.lit(True), config).collect() == []
