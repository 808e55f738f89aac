"""Weighted points backed by a DataFrame, with distributed sum and argmin for clustering."""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.models.layout import get_aggregation_partitions, get_training_partitions
from rxforge.session import checkpoint_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PointBatch(NamedTuple):
    """A batch of points, each with coordinates, a weight (source row count) and a numeric tag."""

    coordinates: np.ndarray
    weights: np.ndarray
    tags: np.ndarray


def _to_point_batch(batch: pa.RecordBatch) -> PointBatch:
    *coordinates, weights, tags = (column.to_numpy() for column in batch.columns)
    return PointBatch(np.column_stack(coordinates), weights, tags)


class Points:
    """A checkpointed DataFrame of points that NumPy functions process in batches.

    `row_count` is the number of source rows, which equals the total weight of the points.
    Use as a context manager to also cache the points in memory.
    """

    def __init__(
        self,
        df: DataFrame,
        coordinates: Sequence[Column],
        weight: Column,
        tag: Column,
        row_count: int,
    ):
        columns = [*coordinates, weight, tag]
        double_cols = [
            col.cast("double").alias(f"v{index}") for index, col in enumerate(columns)
        ]
        spark = df.sparkSession
        num_partitions = min(
            get_training_partitions(spark, row_count),
            get_aggregation_partitions(spark, row_count),
        )
        repartitioned = df.select(*double_cols).repartition(num_partitions)
        self._table, metrics = checkpoint_with_metrics(
            repartitioned, points=F.count("*")
        )
        self.point_count = metrics["points"]
        self.row_count = row_count

    def __enter__(self) -> "Points":
        self._table.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._table.unpersist()

    def total(self, batch_fn: Callable[[PointBatch], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of `batch_fn` over all batches; its output shape must be fixed."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(batch_fn(_to_point_batch(batch)) for batch in batches)
            ).astype(float)
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

        partial_sums = self._table.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow()
        return np.bincount(*(column.to_numpy() for column in sums.columns))

    def winners(self, score_fn: Callable[[PointBatch], np.ndarray]) -> np.ndarray:
        """Return one row per trial: the minimum score, followed by that point's coordinates.

        `score_fn` must return an array of shape (n_trials, n_points).
        """

        def find_batch_minima(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(_to_point_batch, batches):
                scores = score_fn(batch)
                best = np.column_stack(
                    [scores.min(axis=1), batch.coordinates[scores.argmin(axis=1)]]
                )
                yield pa.record_batch(
                    {"race": np.arange(len(best)), "entry": best.tolist()}
                )

        batch_minima = self._table.mapInArrow(
            find_batch_minima, "race bigint, entry array<double>"
        )
        global_minima = batch_minima.groupBy("race").agg(F.min("entry")).collect()
        return np.array([entry for _, entry in sorted(global_minima)])


def hash_to_uniform(*identity: Column | str) -> Column:
    """Hash the `identity` columns to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64(*identity), F.lit(2**52)) / 2**52


def derive_uniform_draws(draws: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Derive one row of uniform draws per random seed from the points' `hash_to_uniform` values."""
    products = (seeds[:, None] | np.uint64(1)) * (draws * 2**52).astype(np.uint64)
    return ((products >> np.uint64(12)) + 0.5) / 2**52


def squared_distances(coordinates: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as an array of shape (n_points, n_centroids)."""
    return sum((x[:, None] - c) ** 2 for x, c in zip(coordinates.T, centroids.T))


def nearest_centroid_indices(
    coordinates: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    return squared_distances(coordinates, centroids).argmin(axis=1)


def nearest_centroid_column(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Express `nearest_centroid_indices` as a struct column of `squared_distance` and `index`."""

    def build_candidate_sql(index: int, centroid: Sequence[float]) -> str:
        diffs = [
            f"(`{name}` - ({float(value)!r}D))"
            for name, value in zip(feature_cols, centroid)
        ]
        sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({sum_of_squares} AS squared_distance, {index} AS index)"

    candidates = ", ".join(
        build_candidate_sql(i, centroid) for i, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates}))")
