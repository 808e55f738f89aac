"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

import random
from itertools import combinations, product

from rxforge.llm.decontamination import MatchConfig, drop_contaminated, find_overlaps
from rxforge.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    numbered,
    make_edge_case_corpus,
    generate_text,
    words,
)


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def brute_force_overlap(text, item):
    """Return (first word index, last word index, max matches) over windows with enough matches."""
    equal_pairs = {
        (i, j)
        for i, j in product(range(len(text)), range(len(item)))
        if text[i] == item[j]
    }
    window_matches = [
        [i for i in range(start, start + 16) if (i, i - shift) in equal_pairs]
        for shift in {i - j for i, j in equal_pairs}
        for start in range(-15, len(text))
    ]
    hits = [window for window in window_matches if len(window) >= min(12, len(item))]
    return hits and (min(map(min, hits)), max(map(max, hits)), max(map(len, hits)))


def test_masks_tolerate_any_four_substitutions_in_sixteen_words():
    config = MatchConfig()
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for shift in range(config.window - len(mask) + 1)
    ]
    for replaced in combinations(
        range(config.window), config.window - config.min_matches
    ):
        assert any(placement.isdisjoint(replaced) for placement in placements)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        words(length, f"item {length}") for length in (5, 7, 8, 11, 12, 14, 16, 25, 40)
    ]
    texts = []
    for doc_id in range(200):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        excerpt = item[rng.randint(0, 1) :]
        passage = ["other" if rng.random() < noise_rate else word for word in excerpt]
        texts.append(
            [*words(rng.randint(0, 3), doc_id), *passage, *words(doc_id % 3, "after")]
        )

    docs = numbered(spark, map(" ".join, texts))
    rows = sorted(
        find_overlaps(
            docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        overlaps = [
            (item_id, brute_force_overlap(text, item))
            for item_id, item in enumerate(items)
        ]
        assert row.leaks == [
            (item_id, *overlap) for item_id, overlap in overlaps if overlap
        ]
    assert 40 < sum(row.contaminated for row in rows) < 160


def test_matches_ignore_formatting_and_do_not_span_documents(spark, monkeypatch):
    monkeypatch.setattr("rxforge.llm.frames.BROADCAST_BYTES", 0)
    item = words(20, "item")
    texts = [
        ",\n".join(item).upper(),
        " ".join(item[:10]),
        " ".join(item[10:]),
        "yes it is",
    ]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item)), (2, "Yes, it is.")])
    clean_rows = drop_contaminated(
        numbered(spark, texts).coalesce(1), benchmark_df
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3]


def test_handles_edge_case_rows_and_empty_input(spark):
    suffix = LONG_TEXT[-200:]
    benchmark_df = make_benchmark_df(
        spark, [(1, None), (2, ""), (None, suffix), (3, suffix), (3, suffix)]
    )
    rows = find_overlaps(
        make_edge_case_corpus(spark, "leaks", "contaminated"), benchmark_df
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    assert [(row.doc_id, leak.item_id) for row in rows for leak in row.leaks] == [
        (6, None),
        (6, 3),
    ]

    docs = numbered(spark, [generate_text(30, 1)])
    assert find_overlaps(docs, make_benchmark_df(spark, [])).first()[-2:] == (False, [])
    assert find_overlaps(numbered(spark, []), benchmark_df).collect() == []
