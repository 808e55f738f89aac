"""Mix the sources of a corpus using temperature sampling.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the original
distribution, and 0 weights all sources equally. Bisection finds the exponent that reaches a target
entropy without exceeding the epoch limit for any source. Each source then fills its quota of the
token budget by iterating over its documents in blocks, which are reordered every epoch.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.llm.frames import (
    Stored,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from rxforge.llm.words import map_slices, split_words

# Interpolation factor for the default target entropy, from original (0) to uniform (1) weights.
DEFAULT_SAMPLING_EXPONENT = 0.75


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a row per sampled document copy, with `n_tokens`, `weight`, `epoch` and `position`.

    `budget` is the output size in tokens and defaults to the corpus size. `tokens` gives each row's
    token count and defaults to the word count of `text`. `weight` is the target share of the row's
    `source`, met to within one document; `epoch` is the zero-based pass over that source. Ordering
    by `position`, which ranges from 0 to 1, interleaves the sources according to their weights.

    A null source is treated as its own source. Rows with no tokens are dropped, and duplicate rows
    are counted separately. A corpus with no tokens produces an empty result.
    """
    tokens = (
        F.arrow_udf(_count_words, "long")("text")
        if tokens is None
        else tokens.cast("long")
    )
    # Using sqrt(n) blocks keeps both block count and block size small, even with a single source.
    block_count = math.isqrt(docs.count()) + 1
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    prepared_df = docs.select(
        *alias_passthrough_columns(docs),
        # Wrap the join key in a struct to make the joins null-safe.
        F.struct("source").alias("source"),
        F.greatest(tokens, F.lit(0)).alias("n_tokens"),
        sample_hash.alias("draw"),
        F.pmod(sample_hash, F.lit(block_count)).alias("block"),
    )

    blocks_df = prepared_df.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks_df = Stored(blocks_df.where(F.col("block_tokens") > 0)).rows
    quotas_df = _compute_quotas(blocks_df, budget, target_entropy, max_epochs)
    schedule_df = Stored(_schedule_blocks(blocks_df, quotas_df, seed)).rows

    block_window = Window.partitionBy("source", "block").orderBy("draw")
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_df = (
        prepared_df.join(schedule_df, ["source", "block"])
        .withColumn("middle", cumulative_tokens - F.col("n_tokens") / 2)
        .select("*", F.inline("visits"))
        .withColumn(
            "position", (F.col("tokens_before") + F.col("middle")) / F.col("quota")
        )
        .where((F.col("position") < 1) & (F.col("n_tokens") > 0))
    )
    return sampled_df.select(
        *restore_passthrough_columns(docs, "n_tokens", "weight", "epoch", "position")
    )


def choose_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Return the sampling exponent in [0, 1], given `source_counts[i]` sources of size `sizes[i]`.

    It brings the entropy of the weights, in bits, as close to the target as `max_epochs` allows.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

    def required_epochs(exponent: float) -> float:
        return (budget * weights(exponent) / sizes).max()

    if not 0 < budget <= max_epochs * (source_counts @ sizes):
        raise ValueError(
            f"The budget must be positive and fit into {max_epochs} epochs"
        )
    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_SAMPLING_EXPONENT * (
            entropy(0) - entropy(1)
        )
    return max(_bisect(entropy, target_entropy), _bisect(required_epochs, max_epochs))


def _bisect(decreasing_func: Callable[[float], float], limit: float) -> float:
    """Return the lowest exponent where `decreasing_func` is at most `limit`, or 1 if none exists."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if decreasing_func(mid) <= limit else (mid, high)
    return high


def _count_words(texts: pa.Array) -> pa.Array:
    return map_slices(lambda batch: pa.array(np.diff(split_words(batch).bounds)), texts)


def _compute_quotas(
    blocks_df: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute `source_tokens`, the sampling `weight` and the token `quota` for each source."""
    totals_df = blocks_df.groupBy("source").agg(
        F.sum("block_tokens").alias("source_tokens")
    )
    # Safe to collect for any number of sources: n tokens allow at most sqrt(2n) distinct sizes.
    histogram = (
        totals_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    budget = float(source_counts @ sizes if budget is None else budget)
    exponent = 1.0
    if len(sizes):
        exponent = choose_exponent(
            sizes, source_counts, budget, target_entropy, max_epochs
        )
    weight = F.pow("source_tokens", F.lit(exponent)) / float(
        source_counts @ sizes**exponent
    )
    return totals_df.withColumns({"weight": weight, "quota": weight * budget})


def _schedule_blocks(
    blocks_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Build each block's schedule, `visits`: the `epoch` and source token offset of every read."""
    source_tokens = F.col("source_tokens")
    epoch = F.col("epoch")
    epochs = F.sequence(F.lit(0), F.floor(F.col("quota") / source_tokens).cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64("source", "epoch", "block", F.lit(seed)), "block"
    )
    token_offset = (
        epoch * source_tokens
        + F.sum("block_tokens").over(epoch_window)
        - F.col("block_tokens")
    )
    return (
        blocks_df.join(quotas_df, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("tokens_before", token_offset)
        .where(F.col("tokens_before") < F.col("quota"))
        .groupBy("source", "block", "weight", "quota")
        .agg(F.collect_list(F.struct("epoch", "tokens_before")).alias("visits"))
    )
