"""Tests for chunk deduplication against a brute-force reference implementation."""

import random
from itertools import combinations, product

import pyarrow as pa
import pytest

from rxforge.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus,
    numbered,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows


def lines(count, seed):
    return [f"é {generate_text(5, (seed, index))}" for index in range(count)]


def get_chunk_spans(text, chunking=ChunkingConfig()):
    (chunks,) = chunking.chunks(pa.array(["other\ntext", text]))[1:].to_pylist()
    return [(chunk["start"], chunk["start"] + chunk["size"]) for chunk in chunks]


def chunks(text, chunking=ChunkingConfig()):
    return [text.encode()[start:end] for start, end in get_chunk_spans(text, chunking)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    passages = [lines(12, f"passage {index}") for index in range(3)]
    return [
        "\n".join(
            [*lines(rng.randint(0, 4), n), *rng.choice(passages), *rng.choice(passages)]
        )
        for n in range(30)
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=4, radius=2)]
)
def test_chunks_cover_text_and_are_shift_resistant(chunking):
    passage = lines(300, "passage")
    original, shifted = (
        chunks("\n".join(prefix + passage), chunking)
        for prefix in ([], lines(1, "top"))
    )
    assert b"\n".join(original).decode() == "\n".join(passage)
    assert min(chunk.count(b"\n") for chunk in original) >= chunking.radius
    assert len(original) > 40 and len(set(original) - set(shifted)) <= 2


def brute_force_deduplicate(texts, chunking):
    """Deduplicate by comparing every chunk and every run of lines exceeding `passage_words` words."""
    seen = set()
    word_threshold = chunking.passage_words
    for text in texts:
        text_lines, chunk_spans, removed_indices = (
            text.encode().split(b"\n"),
            get_chunk_spans(text, chunking),
            [],
        )
        offsets = [
            sum(len(line) + 1 for line in text_lines[:n])
            for n in range(len(text_lines) + 1)
        ]

        def is_passage(start, end):
            return (
                word_threshold is not None
                and len(b" ".join(text_lines[start:end]).split()) > word_threshold
            )

        continuation_indices = set()
        for start, end in combinations(range(len(text_lines) + 1), 2):
            is_chunk = (offsets[start], offsets[end] - 1) in chunk_spans
            run = tuple(text_lines[start:end])
            if is_chunk or is_passage(start, end):
                if run in seen:
                    removed_indices += range(start, end)
                    if is_chunk or not (
                        is_passage(start + 1, end) and is_passage(start, end - 1)
                    ):
                        continuation_indices.update(range(start + 1, end))
                seen.add(run)
        remaining_lines = [
            line
            for index, line in enumerate(text_lines)
            if index not in removed_indices
        ]
        yield b"\n".join(remaining_lines).decode(), len(
            set(removed_indices) - continuation_indices
        )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(passage_words=None)]
)
def test_keeps_only_first_occurrence_of_each_chunk(spark, texts, chunking):
    expected = list(brute_force_deduplicate(texts, chunking))
    docs = numbered(spark, texts).repartition(5)
    result = remove_repeated_chunks(docs, chunking).orderBy("doc_id")
    assert result.select("text", "removed_chunks").collect() == expected
    assert sum(len(text) for text, _ in expected) < sum(map(len, texts)) / 2


def test_hash_collisions_do_not_remove_distinct_chunks(spark, texts):
    result = remove_repeated_chunks(
        numbered(spark, texts), ChunkingConfig(hash_bits=3)
    ).collect()
    assert sum(row.removed_chunks for row in result) > 0
    remaining_lines = {line for row in result for line in row.text.splitlines()}
    assert remaining_lines == {line for text in texts for line in text.splitlines()}


def test_removes_single_line_passages_but_keeps_short_lines(spark):
    passage = generate_text(51, "passage")
    rows = [
        (None, f"{passage}\nHome"),
        (1, f"a\n{passage}\nHome"),
        (2, f"b\r\n\r\n{passage}\r\nHome\r\n"),
        (3, f"Home\n{passage}"),
        (4, f"a\n{passage}\nHome"),
        (5, f"{passage}\na"),
    ]
    result = remove_repeated_chunks(make_corpus(spark, rows)).select("doc_id", "text")
    # A short line is removed only if it repeats along with the passage, as in the null-ID row.
    expected = {
        None: "",
        1: rows[1][1],
        2: "b\r\n\r\nHome\r\n",
        3: "Home",
        4: "",
        5: "a",
    }
    assert dict(result.collect()) == expected


def test_removes_entire_multiline_passage_at_any_position(spark):
    line_word_counts = [
        (44, 42),
        (1, 50),
        (44, 42, 3),
        (2, 60, 2),
        (13,) * 4,
        (1, 30, 30, 1, 1),
        (9,) * 6,
    ]
    texts, expected = [], []
    for case, (counts, position) in enumerate(product(line_word_counts, [0, 2, 4])):
        passage = [
            generate_text(count, ("passage", case, line))
            for line, count in enumerate(counts)
        ]
        original = "\n".join(
            [*lines(1, ("top", case)), *passage, *lines(2, ("bottom", case))]
        )
        unique_lines = lines(4, ("own", case))
        texts += [
            original,
            "\n".join(unique_lines[:position] + passage + unique_lines[position:]),
        ]
        expected += [original, "\n".join(unique_lines)]
    result = remove_repeated_chunks(numbered(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in result] == expected


def test_passage_threshold_is_exclusive_and_line_break_variants_do_not_mask_duplicates(
    spark,
):
    first = generate_text(25, "one")
    second = generate_text(25, "other")
    longer = generate_text(26, "more")
    bodies = [
        *[f"{first}\n{second}"] * 2,
        f"{first}\r{longer}",
        *[f"{first}\n{longer}"] * 2,
    ]
    texts = [f"top {n}\n{body}\nbottom {n}" for n, body in enumerate(bodies)]
    result = remove_repeated_chunks(numbered(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [*texts[:4], "top 4\nbottom 4"]


def test_removed_chunk_is_counted_once_despite_duplicate_rows_or_long_lines(spark):
    short = "one line\nanother"
    long = f"{generate_text(60, 'one')}\n{generate_text(60, 'another')}"
    rows = [(1, short), (2, long), *[(3, short)] * 40, (4, long)]
    result = remove_repeated_chunks(make_corpus(spark, rows)).select(
        "doc_id", "text", "removed_chunks"
    )
    assert sorted(result.collect()) == [
        (1, short, 0),
        (2, long, 0),
        *[(3, "", 1)] * 40,
        (4, "", 1),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = remove_repeated_chunks(
        make_edge_case_corpus(spark, "removed_chunks")
    ).collect()
    assert_same_rows([row[:4] for row in rows], EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    assert remove_repeated_chunks(numbered(spark, [])).collect() == []
