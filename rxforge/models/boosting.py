"""Reproducible MLlib gradient-boosted regression trees that handle nulls and long tails."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.numbers import population_variance
from rxforge.models import binned_boosting
from rxforge.models.layout import get_training_partitions
from rxforge.session import checkpoint, new_run_dir
from rxforge.sources import filesystem

# Replaces null. It is below every real value, so a single split can isolate the nulls.
MISSING_SENTINEL = -1e15

# Number of log-scale buckets per doubling of a long-tailed feature's value.
_STEPS_PER_DOUBLING = 4

# A column has a long tail if it is more than twice as skewed as an exponential distribution.
_LONG_TAIL_SKEWNESS = 4

# MLlib's trainer has less overhead per pass than `binned_boosting`, but is far slower per row.
_MAX_MLLIB_PARTITIONS = 24


class Features(NamedTuple):
    """A model's feature columns, and the subset that is long-tailed.

    MLlib splits at quantiles, so the top percentile of values shares one bin even though it may
    hold most of the variance. Each long-tailed column is therefore added a second time, bucketed
    on a log scale coarse enough for every bucket to get its own bin.
    """

    names: Sequence[str]
    long_tailed: Sequence[str] = ()

    def with_long_tails_of(self, train_df: DataFrame) -> "Features":
        """Return a copy that flags the columns that are long-tailed in `train_df`."""
        # Unpivot and group by column; the generated code for one wide agg is too large to compile.
        unpivoted_df = train_df.select(
            F.posexplode(F.array(*self.names).cast("array<double>"))
        )
        skew = F.when(population_variance("col") > 0, F.skewness("col"))
        skews = dict(unpivoted_df.groupBy("pos").agg(skew).collect())
        is_long_tailed = [
            (skews.get(i) or 0) > _LONG_TAIL_SKEWNESS for i in range(len(self.names))
        ]
        return Features(self.names, list(compress(self.names, is_long_tailed)))

    def inputs(self) -> list[Column]:
        log_buckets = [
            F.floor(F.log2(name) * _STEPS_PER_DOUBLING) for name in self.long_tailed
        ]
        columns = [
            column.cast("double") for column in (*map(F.col, self.names), *log_buckets)
        ]
        return [F.coalesce(column, F.lit(MISSING_SENTINEL)) for column in columns]

    def vector(self) -> Column:
        return array_to_vector(F.array(*self.inputs()))


@dataclass(frozen=True)
class BoostedTrees:
    """A model over named feature columns. Without training rows it has no trees and predicts 0."""

    features: Features
    trees: GBTRegressionModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Features,
        label_col: str,
        key: Sequence[str],
        row_count: int,
        **params,
    ) -> "BoostedTrees":
        """Train on all `row_count` rows with the given `GBTRegressor` params.

        MLlib samples rows by position within a partition. Partitioning and sorting by the unique
        `key` makes the model independent of input order, cluster size and executor loss. Large
        tables use `binned_boosting`, which fits the same model but samples by `key` directly.
        """
        if not row_count:
            return cls(features, None)
        estimator = GBTRegressor(labelCol=label_col, **params)
        num_partitions = get_training_partitions(train_df.sparkSession, row_count)
        if (
            num_partitions > _MAX_MLLIB_PARTITIONS
            and binned_boosting.supports_settings(params)
        ):
            trees = binned_boosting.fit(
                estimator, train_df, features.inputs(), key, row_count
            )
            return cls(features, trees)
        partitioned_df = train_df.repartition(num_partitions, *key)
        weight_cols = [params["weightCol"]] if "weightCol" in params else []
        vectors_df = partitioned_df.sortWithinPartitions(*key).select(
            features.vector().alias("features"), label_col, *weight_cols
        )
        # Truncate the lineage first: every tree level runs a job that ships it with each task.
        return cls(features, estimator.fit(checkpoint(vectors_df)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the model's output as a `prediction` column."""
        if self.trees is None:
            return df.withColumn("prediction", F.lit(0.0))
        vectors_df = df.withColumn("features", self.features.vector())
        return self.trees.transform(vectors_df).drop("features")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total error reduction across all splits."""
        names, long_tailed = self.features
        importances = dict.fromkeys(names, 0.0)
        input_names = [*names, *long_tailed]
        reductions = {} if self.trees is None else _compute_error_reductions(self.trees)
        for index, reduction in reductions.items():
            importances[input_names[index]] += reduction / sum(reductions.values())
        return importances

    def save(self, spark: SparkSession, path: str) -> None:
        if self.trees is not None:
            self.trees.write().overwrite().save(f"{path}/trees")
        metadata = {
            "features": self.features._asdict(),
            "has_trees": self.trees is not None,
        }
        filesystem.write_text(
            spark, f"{path}/model.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        trees = (
            GBTRegressionModel.load(f"{path}/trees") if metadata["has_trees"] else None
        )
        return cls(Features(**metadata["features"]), trees)


def _compute_error_reductions(model: GBTRegressionModel) -> dict[int, float]:
    """Compute the squared error reduction per input feature from the model's saved nodes.

    MLlib's own importances sum raw gains, which overweights all trees but the first. The first
    tree fits the labels with weight 1. Each later tree fits twice the residual and is added at
    step size s, so it reduces the error by only s(1 - s) times its gain.
    """
    spark = SparkSession.active()
    model_path = new_run_dir(spark)
    step_size = model.getStepSize()
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    gain_scale = F.when(F.col("treeID") == 0, 1).otherwise(step_size * (1 - step_size))
    reduction = F.col("gain") * F.col("impurityStats")[0] * gain_scale
    splits_by_feature = nodes_df.where(F.col("leftChild") >= 0).groupBy(
        "split.featureIndex"
    )
    return dict(sorted(splits_by_feature.agg(F.sum(reduction)).collect()))
