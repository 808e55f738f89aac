"""K-means in which all runs, for all values of k, share each pass over the data.

MLlib fits one run at a time, so the best of ten runs for eight values of k would scan the table
thousands of times, and it cannot start from a given assignment. Here every run is initialised
with greedy k-means++ (Arthur and Vassilvitskii, 2007) and iterates Lloyd's algorithm to
convergence, both over all points. Only centres and their sums are collected from the executors.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from rxforge.models.points import (
    PointBatch,
    Points,
    derive_uniform_draws,
    nearest_centroid_indices,
    squared_distances,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 300

# A run has converged once a pass reduces its inertia by less than this fraction.
TOLERANCE = 1e-4

# Floating-point sums vary slightly with row order, which must not affect tie-breaking.
_CENTRE_DIGITS = 12
_NOISE_TOLERANCE = 1e-10


class Clustering(NamedTuple):
    """Cluster centres, the total point weight assigned to each, and the sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float = np.inf


class Refinement(NamedTuple):
    """The clusters active in the last iteration, their centres, and the iteration count."""

    clusters: list[int]
    centres: np.ndarray
    rounds: int


class _Run(NamedTuple):
    cluster_count: int
    number: int


def fit(
    points: Points, cluster_counts: Sequence[int], num_runs: int, seed: int
) -> dict[int, Clustering]:
    """Return the best clustering for each k, with fewer clusters if too few distinct points exist.

    `points` must be distinct, standardised and tagged with a uniform random value.
    """
    runs = [_Run(k, run_index) for k in cluster_counts for run_index in range(num_runs)]
    results = _run_until_converged(points, _init_centres(points, runs, seed))
    return {k: _sort_clusters(best) for k, best in _select_best_runs(results).items()}


def refine_clusters(
    points: Points, cluster_count: int, max_iterations: int
) -> Refinement:
    """Run Lloyd's algorithm from the labels in the points' tags until no assignment changes."""

    def get_initial_labels(batch: PointBatch) -> np.ndarray:
        return batch.tags.astype(int)

    def reassign(old_assigner: Callable, new_assigner: Callable) -> np.ndarray:
        def aggregate_batch(batch: PointBatch) -> np.ndarray:
            labels = new_assigner(batch)
            return _cluster_sums(
                batch, labels, cluster_count, labels != old_assigner(batch)
            )

        return points.total(aggregate_batch).reshape(cluster_count, -1)

    assigner = get_initial_labels
    sums = reassign(get_initial_labels, get_initial_labels)
    iterations = 0
    while True:
        iterations += 1
        clusters = np.flatnonzero(sums[:, 0])
        centres = _compute_centres(sums[clusters])
        if iterations < max_iterations:
            old_assigner, assigner = assigner, _make_assigner(clusters, centres)
            sums = reassign(old_assigner, assigner)
        if iterations >= max_iterations or not sums[:, 1].any():
            return Refinement(clusters.tolist(), centres, iterations)


def _make_assigner(
    clusters: np.ndarray, centres: np.ndarray
) -> Callable[[PointBatch], np.ndarray]:
    return lambda batch: clusters[nearest_centroid_indices(batch.coordinates, centres)]


def _init_centres(
    points: Points, runs: Sequence[_Run], seed: int
) -> dict[_Run, np.ndarray]:
    """Run greedy k-means++, picking the sampled candidate with the lowest inertia at each step."""
    rngs = {run: np.random.default_rng([seed, *run]) for run in runs}
    run_centres: dict[_Run, list[np.ndarray]] = {run: [] for run in runs}
    pending = run_centres
    while pending:
        candidates = _sample_candidates(points, pending, rngs)
        for run, inertias in _compute_candidate_inertias(
            points, pending, candidates
        ).items():
            is_best = inertias <= inertias.min() * (1 + _NOISE_TOLERANCE)
            run_centres[run].append(candidates[run][is_best.argmax()])
        pending = {
            r: run_centres[r]
            for r in candidates
            if len(run_centres[r]) < r.cluster_count
        }
    return {run: np.array(centres) for run, centres in run_centres.items()}


def _min_squared_distances(
    batch: PointBatch, centres: Sequence[np.ndarray]
) -> np.ndarray:
    return squared_distances(batch.coordinates, np.array(centres)).min(axis=1)


def _sample_candidates(
    points: Points,
    run_centres: Mapping[_Run, list],
    rngs: Mapping[_Run, np.random.Generator],
) -> dict[_Run, np.ndarray]:
    """Sample candidates by weight times squared distance, omitting runs with no points left.

    Each point gets an exponential random key at that rate, so the minimum is a weighted sample.
    """
    seeds = {
        run: rngs[run].bit_generator.random_raw(2 + int(np.log(run.cluster_count)))
        for run in run_centres
    }

    def compute_sampling_keys(batch: PointBatch) -> np.ndarray:
        keys = []
        for run, centres in run_centres.items():
            rates = batch.weights * (
                _min_squared_distances(batch, centres) if centres else 1
            )
            with np.errstate(divide="ignore"):
                keys.append(
                    -np.log(derive_uniform_draws(batch.tags, seeds[run])) / rates
                )
        return np.vstack(keys)

    samples_by_run = _split_by_run(points.winners(compute_sampling_keys), seeds)
    # Keep only one candidate for the first centre, or every run would start near the mean.
    return {
        run: samples[: None if run_centres[run] else 1, 1:]
        for run, samples in samples_by_run.items()
        if np.isfinite(samples[0, 0])
    }


def _compute_candidate_inertias(
    points: Points,
    run_centres: Mapping[_Run, list],
    candidates: Mapping[_Run, np.ndarray],
) -> dict[_Run, np.ndarray]:
    """Compute the inertia that would result from adding each candidate to its run's centres."""
    trials = [
        [*run_centres[run], point]
        for run, samples in candidates.items()
        for point in samples
    ]
    if len(trials) == len(candidates):
        return dict.fromkeys(candidates, np.zeros(1))

    def aggregate_batch(batch: PointBatch) -> np.ndarray:
        return np.array(
            [
                batch.weights @ _min_squared_distances(batch, centres)
                for centres in trials
            ]
        )

    return _split_by_run(points.total(aggregate_batch), candidates)


def _split_by_run(
    rows: np.ndarray, template: Mapping[_Run, np.ndarray]
) -> dict[_Run, np.ndarray]:
    """Split stacked `rows` by run, matching each run's row count in `template`."""
    return dict(
        zip(
            template, np.split(rows, np.cumsum([len(arr) for arr in template.values()]))
        )
    )


def _run_until_converged(
    points: Points, active: Mapping[_Run, np.ndarray]
) -> dict[_Run, Clustering]:
    """Apply Lloyd passes to all runs at once until each has converged."""
    results = {}
    for _ in range(MAX_PASSES):
        run_centres, active = active, {}
        for run, sums in _run_lloyd_pass(points, run_centres).items():
            centres = run_centres[run]
            sizes = sums[:, 0]
            inertia = float(sums[:, 1].sum())
            if (
                run not in results
                or results[run].inertia - inertia > inertia * TOLERANCE
            ):
                active[run] = centres.copy()
                active[run][sizes > 0] = _compute_centres(sums[sizes > 0])
            results[run] = Clustering(centres, sizes, inertia)
        if not active:
            break
    return results


def _run_lloyd_pass(
    points: Points, runs: Mapping[_Run, np.ndarray]
) -> dict[_Run, np.ndarray]:
    """Compute `_cluster_sums` for each run's centres, with squared distances as the extra value."""

    def aggregate_batch(batch: PointBatch) -> np.ndarray:
        norms = (batch.coordinates**2).sum(axis=1)
        sums = []
        for centres in runs.values():
            # A point's squared norm is the same for all centres, so it can be added after the min.
            scores = -2 * centres @ batch.coordinates.T + (centres**2).sum(
                axis=1, keepdims=True
            )
            distances = np.maximum(scores.min(axis=0) + norms, 0)
            sums.append(
                _cluster_sums(batch, scores.argmin(axis=0), len(centres), distances)
            )
        return np.concatenate(sums)

    return _split_by_run(
        points.total(aggregate_batch).reshape(sum(map(len, runs.values())), -1), runs
    )


def _cluster_sums(
    batch: PointBatch, labels: np.ndarray, k: int, extra: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: total weight and weighted sums of `extra` and each coordinate."""
    values = (1, extra, *batch.coordinates.T)
    return np.column_stack(
        [np.bincount(labels, batch.weights * value, k) for value in values]
    )


def _compute_centres(sums: np.ndarray) -> np.ndarray:
    return (sums[:, 2:] / sums[:, :1]).round(_CENTRE_DIGITS)


def _select_best_runs(results: Mapping[_Run, Clustering]) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering for each k, keeping the first run on ties."""
    best_by_k = {}
    for (k, _), result in results.items():
        if k not in best_by_k or result.inertia < best_by_k[k].inertia * (
            1 - _NOISE_TOLERANCE
        ):
            best_by_k[k] = result
    return best_by_k


def _sort_clusters(clustering: Clustering) -> Clustering:
    """Drop empty clusters and sort the rest by centre so that cluster IDs are deterministic."""
    centres, sizes, inertia = clustering
    order = [index for index in np.lexsort(centres.T[::-1]) if sizes[index] > 0]
    return Clustering(centres[order], sizes[order], inertia)
