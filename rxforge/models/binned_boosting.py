"""Train a `GBTRegressor` model on a large table.

Boosting scans all rows for every level of every tree. MLlib keeps several objects per row and
aggregates every node. Here Spark aggregates histograms over compact blocks, and only for the
smaller of two siblings; the other is derived by subtraction from the parent. Binning, splits and
step sizes follow MLlib's rules and yield a standard MLlib model; only the random sampling differs.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.models.binned_rows import MAX_BINS, BinnedRows, NodeSplit
from rxforge.models.points import hash_to_uniform
from rxforge.operators.frames import create_small_dataframe
from rxforge.session import new_run_dir
from rxforge.sources import filesystem

_PLAIN_SETTINGS = {
    "maxIter",
    "maxDepth",
    "stepSize",
    "subsamplingRate",
    "minInstancesPerNode",
    "weightCol",
    "seed",
}

# Sample size for computing bin edges. As in MLlib, the squared bin count is used if it is larger.
_MIN_ROWS_FOR_EDGES = 10_000

_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


@dataclass
class _Tree:
    """A tree's splits and their gains, plus each node's row count, weight and mean residual."""

    forks: list[NodeSplit] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    nodes: list[tuple[int, float, float]] = field(default_factory=list)


def supports_settings(params: Mapping) -> bool:
    """Return whether `fit` supports all of the given `GBTRegressor` params."""
    remaining = {
        name: value for name, value in params.items() if name not in _PLAIN_SETTINGS
    }
    return (
        remaining.pop("lossType", "squared") == "squared"
        and remaining.pop("maxBins", MAX_BINS) <= MAX_BINS
        and remaining.pop("featureSubsetStrategy", "all").startswith(("all", "0."))
        and not remaining
    )


def fit(
    estimator: GBTRegressor,
    train_df: DataFrame,
    input_cols: Sequence[Column],
    key: Sequence[str],
    row_count: int,
) -> GBTRegressionModel:
    """Train on all `row_count` rows. `input_cols` must be doubles and `key` must be unique."""
    weight_cols = [estimator.getWeightCol()] if estimator.isSet("weightCol") else []
    prepared_df = train_df.select(
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols)),
        F.xxhash64(*key, F.lit(estimator.getSeed())).alias("tag"),
        F.col(estimator.getLabelCol()).cast("double").alias("label"),
        *(F.col(name).cast("double").alias("weight") for name in weight_cols),
    )
    max_bins = min(estimator.getMaxBins(), row_count)
    sample_fraction = max(max_bins**2, _MIN_ROWS_FOR_EDGES) / row_count
    sample = (
        prepared_df.where(hash_to_uniform("tag") < sample_fraction)
        .toArrow()
        .sort_by("tag")
    )
    weights = sample["weight"].to_numpy() if weight_cols else None
    edges = [
        _edges(col.to_numpy(), weights, max_bins)
        for col in sample.columns[: len(input_cols)]
    ]

    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    trees = []
    with BinnedRows(prepared_df, edges, row_count) as rows:
        for tree_id in range(estimator.getMaxIter()):
            tree = _grow_tree(rows, estimator, rng)
            step = math.prod(_get_residual_scale_and_weight(estimator, tree_id))
            rows.subtract(
                tree.forks, dict(enumerate(step * mean for *_, mean in tree.nodes))
            )
            trees.append(tree)
    return _to_mllib_model(train_df.sparkSession, estimator, trees, edges)


def _get_residual_scale_and_weight(
    estimator: GBTRegressor, tree_id: int
) -> tuple[float, float]:
    """Return (1, 1) for the first tree, which fits the labels, and (2, step size) for the rest."""
    return (2.0, estimator.getStepSize()) if tree_id else (1.0, 1.0)


def _edges(values: np.ndarray, weights: np.ndarray | None, max_bins: int) -> np.ndarray:
    """Return the midpoints that split `values` into at most `max_bins` bins of similar weight."""
    distinct_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(distinct_values) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edges = []
    for midpoint, before, after in zip(midpoints, cum_weights, cum_weights[1:]):
        target = cum_weights[-1] * (len(edges) + 1) / max_bins
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
    return np.array(edges)


def _grow_tree(
    rows: BinnedRows, estimator: GBTRegressor, rng: np.random.Generator
) -> _Tree:
    """Fit one tree to the current residuals, with at most one pass over the rows per level."""
    sample_spec = (
        *rng.integers(2**32, size=2).tolist(),
        estimator.getSubsamplingRate(),
    )
    strategy = estimator.getFeatureSubsetStrategy()
    feature_count = len(rows.bin_counts)
    subset_size = (
        feature_count
        if strategy == "all"
        else math.ceil(float(strategy) * feature_count)
    )

    def to_node_stats(sums: np.ndarray) -> tuple[int, float, float]:
        weight = int(sums[-2]) * rows.weight_unit
        return (
            int(sums[0]),
            weight,
            int(sums[-1]) * rows.residual_unit / weight if weight else 0.0,
        )

    level = rows.histograms([], {0: math.inf}, sample_spec)
    tree = _Tree(nodes=[to_node_stats(level[0][:, : rows.bin_counts[0]].sum(axis=1))])
    for depth in range(1, estimator.getMaxDepth() + 1):
        split_nodes = []
        for node, histogram in sorted(level.items()):
            feature_mask = rng.permutation(feature_count) < subset_size
            gain, feature, split_bin, left, right = _find_best_split(
                histogram,
                rows.bin_counts,
                feature_mask,
                estimator.getMinInstancesPerNode(),
            )
            if gain > 0:
                children = len(tree.nodes), len(tree.nodes) + 1
                split_nodes.append(
                    (node, *(children if left[0] < right[0] else children[::-1]))
                )
                tree.forks.append((node, feature, split_bin))
                tree.gains.append(gain * (rows.residual_unit / rows.weight_unit) ** 2)
                tree.nodes += [to_node_stats(left), to_node_stats(right)]
        if not split_nodes or depth == estimator.getMaxDepth():
            break
        node_sizes = {smaller: tree.nodes[smaller][0] for _, smaller, _ in split_nodes}
        hists = rows.histograms(tree.forks, node_sizes, sample_spec)
        level = hists | {
            large: level[parent] - hists[small] for parent, small, large in split_nodes
        }
    return tree


def _find_best_split(
    histogram: np.ndarray,
    bin_counts: Sequence[int],
    feature_mask: np.ndarray,
    min_rows: int,
) -> tuple[float, int, int, np.ndarray, np.ndarray]:
    """Return the best split's variance reduction, feature, bin, and left and right sums."""
    offsets = np.cumsum([0, *bin_counts[:-1]])
    features = np.repeat(np.arange(len(bin_counts)), bin_counts)
    left = np.hstack(
        [hist.cumsum(axis=1) for hist in np.hsplit(histogram, offsets[1:])]
    )
    total = left[:, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left[-1] / left[-2] - right[-1] / right[-2]
        gains = mean_diffs**2 * (left[-2] / total[-2]) * (right[-2] / total[-2])
    gains = np.where(
        feature_mask[features] & (np.minimum(left[0], right[0]) >= min_rows), gains, 0
    )
    best = gains.argmax()
    feature = int(features[best])
    return (
        float(gains[best]),
        feature,
        int(best - offsets[feature]),
        left[:, best],
        right[:, best],
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: list[_Tree],
    edges: list[np.ndarray],
) -> GBTRegressionModel:
    """Save the trees in MLlib's format and load them, the only way MLlib accepts fitted trees."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        base = {"uid": estimator.uid, "timestamp": 0, "sparkVersion": spark.version}
        model = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            **base,
            **extra_fields,
        }
        return json.dumps({**model, "paramMap": params, "defaultParamMap": {}})

    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale, weight = _get_residual_scale_and_weight(estimator, tree_id)
        tree_rows.append(
            (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        )
        node_rows += [(tree_id, node) for node in _serialize_nodes(tree, scale, edges)]
    path = new_run_dir(spark)
    create_small_dataframe(spark, tree_rows, _SAVED_TREES_SCHEMA).write.parquet(
        f"{path}/treesMetadata"
    )
    create_small_dataframe(spark, node_rows, _SAVED_NODES_SCHEMA).write.parquet(
        f"{path}/data"
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(trees)
    )
    filesystem.write_text(spark, f"{path}/metadata/part-00000", metadata)
    return GBTRegressionModel.load(path)


def _serialize_nodes(tree: _Tree, scale: float, edges: list[np.ndarray]) -> list[tuple]:
    """Convert the tree's nodes to MLlib's saved format.

    Impurities are NaN because squared residuals are not aggregated. Scoring does not use them.
    """
    splits = [(-1.0, -1, -1, (-1, [], -1))] * len(tree.nodes)
    for index, ((node, feature, split_bin), gain) in enumerate(
        zip(tree.forks, tree.gains)
    ):
        rule = feature, [edges[feature][split_bin]], -1
        splits[node] = gain * scale**2, 2 * index + 1, 2 * index + 2, rule
    return [
        (
            node,
            scale * mean,
            math.nan,
            [weight, scale * mean * weight, math.nan],
            count,
            *split,
        )
        for node, ((count, weight, mean), split) in enumerate(zip(tree.nodes, splits))
    ]
