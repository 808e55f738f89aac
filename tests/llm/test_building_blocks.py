"""Tests for tokenization, hashing, message passing, sampling and connected components."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxforge.llm.components import connected_components
from rxforge.llm.frames import (
    Stored,
    bounded_sample,
    salted_join,
    add_salt,
    collect_salts,
)
from rxforge.llm.parcels import Message, Post, PartialTotal, totals
from rxforge.llm.words import lower_case, split_words, text_slices
from rxforge.operators.frames import create_small_dataframe
from rxforge.session import get_shared_dir

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x0b\x00é\u00a0🙂", max_size=40), max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_split_words_matches_bytes_split_without_hash_collisions(texts):
    expected = [(text or "").encode().split() for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    distinct, indices = words.distinct()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert distinct.take(indices).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(words.hashes()))
        == len(set(all_words))
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_slices_cover_every_text_once(texts):
    parts = text_slices(pa.array(texts, pa.string()), limit=20)
    assert [text for part in parts for text in texts[part]] == texts


def test_lower_case_handles_invalid_utf8():
    # The first value is deliberately invalid UTF-8.
    texts = pa.array([b"A\xff\xc3", "É".encode()]).view(pa.string())
    assert lower_case(texts).to_pylist() == ["a\ufffd\ufffd", "é"]


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_responses_preserve_request_order_regardless_of_fan_out(spark, fan_out):
    router = Post(groups=11, fan_out=fan_out)

    def partition_numbers(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield Message("numbers", numbers % 7, {"number": numbers})
            yield PartialTotal("sum", numbers.sum())

    def send_requests(inbox):
        numbers = np.sort(inbox["numbers"]["number"])
        yield Message("questions", numbers % 11, {"number": numbers})

    def send_responses(inbox):
        yield inbox.reply(
            "squares", inbox["questions"], square=inbox["questions"]["number"] ** 2
        )

    def read_responses(inbox):
        numbers = np.sort(inbox["numbers"]["number"])
        return pa.table(
            {"id": numbers, "square": inbox.answers("squares", numbers % 11)["square"]}
        )

    partitioned = router.send(spark.range(500), partition_numbers)
    responses = router.exchange(
        send_responses, router.exchange(send_requests, partitioned)
    )
    squares = router.receive(
        read_responses, "id long, square long", partitioned, responses
    ).collect()
    assert sorted(squares) == [(number, number**2) for number in range(500)]
    assert totals(partitioned) == {"sum": sum(range(500))}


def test_salted_join_spreads_hot_key_and_preserves_rows(spark):
    salted_df = add_salt(
        spark.range(900).selectExpr("id", "if(id % 3 = 0, null, id) AS key"), "id"
    )
    sizes_df = salted_df.groupBy("key").agg(F.count("*").alias("size"), collect_salts())
    assert len(sizes_df.where("key IS NULL").first().salts) > 16
    joined_rows = salted_join(salted_df, sizes_df, ["key"]).collect()
    assert Counter(row.size for row in joined_rows) == {300: 300, 1: 600}


def test_sample_is_bounded_per_stratum_and_ignores_duplicates_and_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "if(id < 3, 'rare', 'common') AS kind", "least(id, 999) n"
    )
    first, second = (
        bounded_sample(input_df, 20, "kind").collect()
        for input_df in (df, df.coalesce(1))
    )
    assert Counter(row.kind for row in set(first)) == {"rare": 3, "common": 20}
    assert sorted(first) == sorted(second)


def test_stored_rows_persist_in_shared_dir_until_discarded(spark):
    stored = Stored(spark.range(5))
    data_dir = Path(stored.rows.inputFiles()[0].removeprefix("file:")).parent
    assert data_dir.parent == Path(get_shared_dir(spark).removeprefix("file:"))
    stored.discard()
    assert not data_dir.exists() and data_dir.parent.exists()


def test_intermediate_results_are_removed_from_shared_dir(spark):
    def double_ids(df):
        return Stored(Stored(df).rows.selectExpr("2 * id AS id")).rows

    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    source = Stored(spark.range(3))
    dirs_before = set(shared_dir.glob("run-*"))
    result = Stored.outcome_of(
        lambda: double_ids(Stored.outcome_of(double_ids, source.rows).rows)
    )
    assert sorted(result.rows.collect()) == [(0,), (4,), (8,)]
    assert len(set(shared_dir.glob("run-*")) ^ dirs_before) == 1


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(10, 60), 50)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 120))]
    edges_df = create_small_dataframe(
        spark, [(max(e), min(e)) for e in edges] * 2, "node long, component long"
    )
    expected = dict.fromkeys(range(11, 60), 10) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
