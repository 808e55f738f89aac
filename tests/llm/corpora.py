"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.operators.frames import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns or need escaping.
COLLIDING_COLUMNS = (
    *(
        "key",
        "doc",
        "page",
        "salt",
        "salts",
        "site",
        "node",
        "digest",
        "copies",
        "component",
    ),
    *("block", "draw", "hash", "place", "seed", "levels", "number", "a.b", "back`tick"),
)


def words(
    count: int, seed: object, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(count: int, seed: object, **options: str) -> str:
    return " ".join(words(count, seed, **options))


LONG_TEXT = "\n".join(generate_text(40, f"long {line}") for line in range(5_000))

# Covers nulls in every column, blank text, a duplicate row, an ID with two texts, and huge texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n", "en", None),
    (4, "said twice", "en", "web"),
    (4, "said twice", "en", "web"),
    (5, "one text of five", "en", "books"),
    (5, "Größe \u0000 语言 🙂\u00a0x", "de", "books"),
    (None, "nobody's text", None, None),
    (None, None, None, None),
    (6, LONG_TEXT, "en", "books"),
    (7, "x" * 200_000, "en", "web"),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame, filling omitted `lang` and `source` values with null."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus(spark, enumerate(texts))


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add passthrough columns an operator must keep, and stale `output_cols` it must overwrite."""
    passthrough_cols = [
        F.create_map(F.lit("name"), F.lit(name)).alias(name)
        for name in COLLIDING_COLUMNS
    ]
    return df.select(
        "*", *passthrough_cols, *(F.lit("stale").alias(name) for name in output_cols)
    )


def make_edge_case_corpus(spark: SparkSession, *output_cols: str) -> DataFrame:
    return with_colliding_columns(make_corpus(spark, EDGE_CASE_ROWS), *output_cols)


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert all(
        row[name] == {"name": name} for row in rows for name in COLLIDING_COLUMNS
    )
    assert not any("stale" in tuple(row) for row in rows)
