"""Test row numbers, ranks and quantiles on multi-partition DataFrames against plain Python."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.operators import ordering
from rxforge.operators.frames import create_small_dataframe
from tests.awkward import PILL, WIDE_LETTER
from tests.support import settings

_random = random.Random(3)
ROWS = [
    (
        key,
        _random.choice(["a", "a", "b", None]),
        _random.choice([7, key % 100 - 50, None]),
    )
    for key in _random.sample(range(5_000), 600)
]
VALUES = [value for *_, value in ROWS if value is not None]


@pytest.fixture
def table(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_small_dataframe(
            spark, ROWS, "key int, kind string, value int"
        ).repartition(5)


def test_row_numbers_are_consecutive_across_partitions(table):
    numbered_df, row_count = ordering.add_row_numbers(table, [F.desc("key")], start=0)
    keys = sorted((key for key, *_ in ROWS), reverse=True)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert row_count == len(ROWS)
    assert dict(numbered_df.select("position", "key").collect()) == dict(
        enumerate(keys)
    )


def test_running_sums_accumulate_across_partitions(table):
    running_sums_df, totals = ordering.add_running_sums(
        table, ["key"], {"so_far": F.col("key")}
    )
    keys = sorted(key for key, *_ in ROWS)
    assert totals == {"so_far": sum(keys)}
    assert dict(running_sums_df.select("key", "so_far").collect()) == dict(
        zip(keys, accumulate(keys))
    )


@pytest.mark.parametrize("dense", [False, True])
def test_ties_share_rank_and_nulls_are_unranked(table, dense):
    comparison_values = set(VALUES) if dense else VALUES
    expected = {
        key: (
            None
            if value is None
            else 1 + sum(other > value for other in comparison_values)
        )
        for key, _, value in ROWS
    }
    ranked_df = ordering.with_rank(table, "value", "rank", dense)
    assert dict(ranked_df.select("key", "rank").collect()) == expected


def test_quantiles_are_interpolated_within_each_group(table):
    probabilities = {
        "lowest": 0,
        "third": 0.33,
        "median": 0.5,
        "p99": 0.99,
        "highest": 1,
    }
    groups = ordering.exact_quantiles(
        table, "value", probabilities, by=["kind"]
    ).collect()
    assert {group.kind for group in groups} == {"a", "b", None}
    for kind, *quantiles in groups:
        values = [
            value
            for _, row_kind, value in ROWS
            if row_kind == kind and value is not None
        ]
        assert list(map(float, quantiles)) == pytest.approx(
            np.quantile(values, [*probabilities.values()])
        )


def test_categories_are_encoded_in_code_point_order(spark):
    names = ["", "B", "a", WIDE_LETTER, PILL]
    df = create_small_dataframe(
        spark, [(name,) for name in [*names, *names, None]], "name string"
    )
    codes = dict(ordering.with_category_codes(df, {"name": "code"}).collect())
    assert codes == {name: code for code, name in enumerate(names)} | {None: -1}
