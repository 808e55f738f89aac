"""Exact top-k inner product search using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, and every block is cogrouped
with every shard. Each group builds an inverted index of its shard and accumulates the weighted
postings of each query term into a dense score matrix. A partial sort selects the top k per shard,
and a window function merges the results across shards.

Vectors are sparse rows: `vec_id`, distinct `terms`, and their integer `weights`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.llm.arrays import from_list_array, row_sums, bounds_to_row_indices
from rxforge.llm.frames import Stored, get_shuffle_partitions

# Limit the size of the score matrix so that it fits in the CPU cache.
_MAX_SCORES_PER_BATCH = 1 << 17

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "query_hash", "vec_id", "score"), pa.int64())
)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert `vec_id` and a dense `embedding` to sparse rows with weights floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    levels = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    terms = F.transform("levels", lambda level, term: F.when(level != 0, term))
    return (
        embeddings.where(is_finite)
        .select("vec_id", levels.alias("levels"))
        .select(
            "vec_id",
            F.array_compact(terms).alias("terms"),
            F.array_remove("levels", 0).alias("weights"),
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 8192,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Candidates with the query's own id are excluded, and ties go to the smaller id. A candidate with
    no terms in common scores 0, and scores are clamped to the range of a long. Rows containing
    nulls are dropped and exact duplicates are removed; different vectors with the same id remain
    separate rows. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)

    def replicate(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        partition_cols = (
            F.pmod("vector_hash", F.lit(num_buckets)).cast("int").alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )
        # Fix the partition count so that AQE does not coalesce these small but CPU-heavy tasks.
        num_partitions = get_shuffle_partitions(vectors)
        return vectors.select("*", *partition_cols).repartition(
            num_partitions, "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(block, shard, k), _HITS_SCHEMA)

    hits = (
        replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            replicate(candidates, "shard", num_shards, "block", num_blocks).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search, "query_id long, query_hash long, vec_id long, score long")
    )
    return hits.select("query_id", _rank(), "vec_id", "score").where(F.col("rank") <= k)


def _rank() -> Column:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return F.row_number().over(rank_window).alias("rank")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), "terms", F.col("weights").cast("array<long>")
    )
    valid_df = typed_df.dropna().where(
        ~F.exists("terms", F.isnull) & ~F.exists("weights", F.isnull)
    )
    return Stored(
        valid_df.distinct().withColumn("vector_hash", F.xxhash64(*typed_df.columns))
    ).rows


class _InvertedIndex:
    """An inverted index mapping each term to its postings (row indices and weights)."""

    def __init__(self, vectors: pa.Table):
        (terms, bounds), (weights, _) = from_list_array(
            vectors["terms"]
        ), from_list_array(vectors["weights"])
        self.row_count = len(vectors)
        self.longest = math.sqrt(
            row_sums(weights.astype(float) ** 2, bounds).max(initial=0)
        )
        order = np.argsort(terms, kind="stable")
        self.terms, start_offsets = np.unique(terms[order], return_index=True)
        self._bounds = np.append(start_offsets, len(terms))
        self._rows = bounds_to_row_indices(bounds)[order]
        self._weights = weights[order]

    def at(self, position: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        span = slice(*self._bounds[position : position + 2])
        return self._rows[span], self._weights[span].astype(dtype)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    if not len(shard):
        return
    shard = shard.sort_by("vec_id")
    index = _InvertedIndex(shard)
    vec_ids = shard["vec_id"].to_numpy()
    batch_size = max(_MAX_SCORES_PER_BATCH // len(shard), 1)
    for offset in range(0, len(block), batch_size):
        queries = block.slice(offset, batch_size)
        query_ids = queries["vec_id"].to_numpy()
        query_hashes = queries["vector_hash"].to_numpy()
        scores = _compute_inner_products(_InvertedIndex(queries), index)
        query_rows, shard_rows = _select_top_k(scores, query_ids[:, None] != vec_ids, k)
        columns = [
            query_ids[query_rows],
            query_hashes[query_rows],
            vec_ids[shard_rows],
            scores[query_rows, shard_rows],
        ]
        yield pa.record_batch(columns, schema=_HITS_SCHEMA)


def _compute_inner_products(
    queries: _InvertedIndex, index: _InvertedIndex
) -> np.ndarray:
    """Compute all inner products, one row per query, using the narrowest overflow-safe dtype."""
    score_bound = queries.longest * index.longest
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((index.row_count, queries.row_count), dtype)
    _, *positions = np.intersect1d(
        queries.terms, index.terms, True, return_indices=True
    )
    for query_term_pos, index_term_pos in zip(*positions):
        query_rows, query_weights = queries.at(query_term_pos, dtype)
        dense_query_weights = np.zeros(queries.row_count, dtype)
        dense_query_weights[query_rows] = query_weights
        candidate_rows, candidate_weights = index.at(index_term_pos, dtype)
        scores[candidate_rows] += candidate_weights[:, None] * dense_query_weights
    if dtype is object:
        scores = scores.clip(-(2**63), 2**63 - 1)
    return np.ascontiguousarray(scores.T, np.int64)


def _select_top_k(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of the top `k` eligible scores per row, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    partitioned = np.partition(np.where(eligible, scores, np.iinfo(np.int64).min), -k)
    cutoff = partitioned[:, -k, None]
    is_above = eligible & (scores > cutoff)
    is_tied = eligible & (scores == cutoff)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(1) <= k - is_above.sum(1, keepdims=True))
    )
