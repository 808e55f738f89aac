"""Detect benchmark passages in a corpus, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions, so words at its 0 positions may differ.
Documents and benchmark items are joined on their seeds, and each hit is verified by comparing the
surrounding text word by word. Case and ASCII punctuation are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    assign_buckets,
    window_hashes,
)
from rxforge.llm.frames import (
    Stored,
    alias_passthrough_columns,
    document_key,
    restore_passthrough_columns,
)
from rxforge.llm.words import map_slices, split_normalized_words, text_slices

# If 12 of 16 words match, at least one of these masks can be placed with every 1 on a match.
MASKS = (
    "11110101",
    "1110000111",
    "10100011011",
    "11001000111",
    "110000101011",
    "1101001001001",
)

# Bits per benchmark seed and maximum size of the bitmap that filters out most seeds before the join.
_BITMAP_BITS_PER_SEED = 1024
_MAX_BITMAP_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: at least `min_matches` matching words among `window` aligned words.

    Items with fewer than `min_matches` words must match in full. Items with fewer than
    `min_item_words` are ignored, since common phrases are not evidence of contamination.
    """

    window: int = 16
    min_matches: int = 12
    masks: Sequence[str] = MASKS
    min_item_words: int = 5

    def __post_init__(self):
        if not 0 < self.min_item_words <= self.min_matches <= self.window <= 32:
            raise ValueError("Need 0 < min_item_words <= min_matches <= window <= 32")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of overlaps with `benchmark` (`item_id`, `text`).

    Each leak has the `item_id`, the zero-based document positions of the first and last matching
    words (`first_word`, `last_word`), and the maximum `matches` in any window. All rows are
    returned, including duplicates. Null and empty texts on either side never match. Items with the
    same id, including null, are reported as one.
    """
    return (
        docs.select(document_key().alias("key"), *alias_passthrough_columns(docs))
        .join(_compute_overlaps(docs, benchmark, config), "key", "left")
        .withColumn("contaminated", F.isnotnull("leaks"))
        .withColumn("leaks", F.coalesce("leaks", F.array()))
        .select(*restore_passthrough_columns(docs, "contaminated", "leaks"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_overlaps` would flag, leaving the rest unchanged."""
    keyed_docs = docs.select(
        document_key().alias("key"), *alias_passthrough_columns(docs)
    )
    return keyed_docs.join(
        _compute_overlaps(docs, benchmark, config), "key", "anti"
    ).select(*restore_passthrough_columns(docs))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        F.struct(
            "item_id", F.arrow_udf(_count_words, "int")("text").alias("words")
        ).alias("key"),
        "text",
    )
    items = Stored(items).rows.where(F.col("key.words") >= config.min_item_words)
    masks = _select_masks(items, config)
    item_seeds = _extract_seeds(items, masks, config.window).select(
        "seed",
        "key.item_id",
        F.least("key.words", F.lit(config.min_matches)).alias("needed"),
        F.col("context").alias("item_context"),
    )
    item_seeds = Stored(item_seeds.distinct())

    texts = docs.select(document_key().alias("key"), "text")
    doc_seeds = _extract_seeds(
        texts, masks, config.window, _build_seed_bitmap(item_seeds.rows)
    )
    overlaps = (
        _verify_hits(doc_seeds.join(item_seeds.for_join(), "seed"), config.window)
        .groupBy("key", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max("matches").alias("matches"),
        )
    )
    overlap = F.struct("item_id", "first_word", "last_word", "matches")
    doc_leaks = overlaps.groupBy("key").agg(
        F.sort_array(F.collect_list(overlap)).alias("leaks")
    )
    return Stored(doc_leaks).for_join()


def _count_words(texts: pa.Array) -> pa.Array:
    return map_slices(
        lambda chunk: pa.array(np.diff(split_normalized_words(chunk).bounds), "int32"),
        texts,
    )


def _select_masks(items: DataFrame, config: MatchConfig) -> list[str]:
    """Return the configured masks, plus an all-ones mask for each item length too short for them."""
    short_items = items.where(F.col("key.words") < min(map(len, config.masks)))
    lengths = sorted(
        row.words for row in short_items.select("key.words").distinct().collect()
    )
    return [*config.masks, *("1" * length for length in lengths)]


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bounded-size bitmap with the bit for each seed set."""
    num_bits = min(_BITMAP_BITS_PER_SEED * (seeds.count() + 1), _MAX_BITMAP_BITS)
    bit_idx = F.shiftright(F.shiftrightunsigned("seed", 32) * num_bits, 32)
    nonzero_blocks = (
        seeds.select(bit_idx.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(math.ceil(num_bits / 64), "<i8")
    bitmap[nonzero_blocks["index"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_seeds(
    texts: DataFrame,
    masks: Sequence[str],
    window: int,
    bitmap: np.ndarray | None = None,
) -> DataFrame:
    """Return each `seed` that passes the bitmap filter, with its `key`, `position` and `context`.

    The context holds the hashes of words fewer than `window` positions away, zero-padded at the
    text boundaries.
    """
    offsets = np.arange(1 - window, window)

    def extract_batch_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        mask_results = [
            _apply_mask(hashes, words.bounds, mask, bitmap) for mask in masks
        ]
        starts, seeds = map(np.concatenate, zip(*mask_results))
        positions, seed_counts = np.unique(starts, return_counts=True)
        row_idx = np.searchsorted(words.bounds, positions, "right") - 1
        row_starts = words.bounds[row_idx]
        row_ends = words.bounds[row_idx + 1]
        context_idx = positions[:, None] + offsets
        in_bounds = (row_starts[:, None] <= context_idx) & (
            context_idx < row_ends[:, None]
        )
        context = (hashes.astype(np.int32) | 1).take(
            context_idx, mode="clip"
        ) * in_bounds
        return pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "position": (positions - row_starts).astype(np.int32),
                "context": to_list_array(
                    context.ravel(), len(offsets) * np.arange(len(row_idx) + 1)
                ),
                "seeds": to_list_array(
                    seeds[np.argsort(starts)].view(np.int64),
                    sizes_to_bounds(seed_counts),
                ),
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                extract_batch_seeds(batch[chunk])
                for chunk in text_slices(batch["text"])
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, position int, context array<int>, seeds array<long>"
    return (
        texts.mapInArrow(process_batches, schema)
        .withColumn("seed", F.explode("seeds"))
        .drop("seeds")
    )


def _apply_mask(
    hashes: np.ndarray, bounds: np.ndarray, mask: str, bitmap: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions and seeds where `mask` fits in a text and passes the bitmap filter."""
    offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
    seeds = window_hashes(hashes, offsets) + np.uint64(int(mask, 2))
    if bitmap is None:
        starts = np.arange(len(seeds))
    else:
        bit_idx = assign_buckets(seeds, 8 * len(bitmap))
        starts = np.flatnonzero(
            bitmap[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
        )
    starts = starts[
        starts + len(mask) <= bounds[np.searchsorted(bounds, starts, "right")]
    ]
    return starts, seeds[starts]


def _verify_hits(hits: DataFrame, window: int) -> DataFrame:
    """Return the hits in a window with enough matching words, along with the matched span."""
    doc_words = F.col("context")
    item_words = F.col("item_context")

    def bitwise_or(bitmasks: list[Column]) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), bitmasks)

    def bits_if(condition: Column, bits: Column | int) -> Column:
        return F.when(condition, bits).otherwise(0).cast("long")

    match_bits = bitwise_or(
        [
            bits_if((doc_words[i] == item_words[i]) & (doc_words[i] != 0), 1 << i)
            for i in range(2 * window - 1)
        ]
    )
    windows = [
        F.col("equal").bitwiseAND((2**window - 1) << start) for start in range(window)
    ]
    confirmed_bits = bitwise_or(
        [bits_if(F.bit_count(bits) >= F.col("needed"), bits) for bits in windows]
    )
    bit_string = F.bin("confirmed")
    context_start = F.col("position") - window + 1
    # Generators stop the optimizer from inlining these large expressions at every reference.
    return (
        hits.withColumn("equal", F.explode(F.array(match_bits)))
        .withColumn("confirmed", F.explode(F.array(confirmed_bits)))
        .where(F.col("confirmed") != 0)
        .select(
            "key",
            "item_id",
            (context_start + F.instr(F.reverse(bit_string), "1") - 1).alias(
                "first_word"
            ),
            (context_start + F.length(bit_string) - 1).alias("last_word"),
            F.array_max(F.array(*map(F.bit_count, windows))).alias("matches"),
        )
    )
