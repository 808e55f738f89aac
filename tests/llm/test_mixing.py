"""Tests for source mixing: target entropy, epoch limits and token quotas."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    numbered,
    make_edge_case_corpus,
    generate_text,
)

DOCUMENT_COUNTS = {"web": 900, "books": 100, None: 25}
SIZES = 10.0 * np.array(list(DOCUMENT_COUNTS.values()))
ONCE = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def entropy(exponent):
    return -weights(exponent) @ np.log2(weights(exponent))


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    return make_corpus(
        spark,
        [(n, generate_text(10, n), "en", source) for n, source in enumerate(sources)],
    )


def test_exponent_meets_target_entropy_subject_to_epoch_limit():
    assert choose_exponent(SIZES, ONCE, 1_000, entropy(0.3), 4) == pytest.approx(0.3)
    assert choose_exponent(SIZES, ONCE, 1_000, 0, 4) == 1
    assert choose_exponent(SIZES, ONCE, 1_000, 99, 4) == pytest.approx(0, abs=1e-9)
    constrained_exponent = choose_exponent(SIZES, ONCE, 10_000, entropy(0.3), 2)
    assert (10_000 * weights(constrained_exponent) / SIZES).max() == pytest.approx(2)
    with pytest.raises(ValueError, match="fit into 4 epochs"):
        choose_exponent(SIZES, ONCE, 50_000, None, 4)


def test_mix_fills_quotas_and_interleaves_sources(docs):
    # The square roots of the source sizes have a 6:2:1 ratio.
    rows = mix_sources(docs, budget=8_100, target_entropy=entropy(0.5)).collect()
    assert Counter(row.source for row in rows) == {"web": 540, "books": 180, None: 90}
    first_decile_counts = Counter(row.source for row in rows if row.position < 0.1)
    assert first_decile_counts == {"web": 54, "books": 18, None: 9}

    occurrences = Counter((row.source, row.doc_id) for row in rows)
    repeat_histogram = Counter(
        (source, count) for (source, _), count in occurrences.items()
    )
    expected = {
        ("web", 1): 540,
        ("books", 1): 20,
        ("books", 2): 80,
        (None, 3): 10,
        (None, 4): 15,
    }
    assert repeat_histogram == expected
    sorted_rows = sorted(
        (row for row in rows if row.source is None), key=lambda row: row.position
    )
    first, second = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_mix(df, seed):
        return sorted(
            mix_sources(df, 500, seed=seed).select("doc_id", "position").collect()
        )

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(3), 1)
        != collect_mix(docs, 2)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = mix_sources(
        make_edge_case_corpus(spark, "epoch", "weight"), target_entropy=0
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter([4, 4, 5, 5, None, 6, 7])
    assert_colliding_columns_preserved(rows)
    assert mix_sources(numbered(spark, [])).collect() == []
    assert (
        mix_sources(numbered(spark, ["uncounted"]), tokens=F.lit(None)).collect() == []
    )
