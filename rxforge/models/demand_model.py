"""The demand model behind the forecast dashboard: boosted trees on the demand features.

Some features leak information from the target month, and the holdout set is the last drugs by
name rather than the latest months. The model is therefore more explanatory than predictive;
`rxforge.models.outlook` forecasts from historical data only.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.errors import ForecastErrors
from rxforge.functions.numbers import to_money, sum_money, or_zero, total
from rxforge.models.boosting import BoostedTrees, Features
from rxforge.operators.demand import PANEL_KEY, SERIES_KEY
from rxforge.operators.frames import last_per_key, create_small_dataframe, union_all
from rxforge.operators.ordering import add_row_numbers, with_rank
from rxforge.session import checkpoint
from rxforge.sources.datasets import FEATURE_IMPORTANCE

FEATURES = Features(
    names=(
        "month",
        "quarter",
        "year",
        "day_of_week",
        "is_quarter_end",
        "lag_1",
        "lag_3",
        "lag_6",
        "rolling_mean_3",
        "rolling_std_3",
        "drug_encoded",
        "territory_encoded",
        "avg_unit_price",
        "n_transactions",
    )
)

# The number of trees, and the other hyperparameters keyed by MLlib param name.
TREES = 200
TREE_SETTINGS = {
    "lossType": "squared",
    "maxDepth": 6,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "maxBins": 128,
    "seed": 42,
}
HOLDOUT_SHARE = Fraction(1, 5)


class Split(NamedTuple):
    """A train/holdout split of the feature rows. Training rows have a negative `observation`."""

    rows: DataFrame
    training_rows: int

    @property
    def training(self) -> DataFrame:
        return self.rows.where(F.col("observation") < 0)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.where(F.col("observation") >= 0)


def split_by_position(
    features: DataFrame, holdout_fraction: Fraction = HOLDOUT_SHARE
) -> Split:
    """Hold out the last rows ordered by drug, territory and month, rounding the holdout size up."""
    numbered_df, row_count = add_row_numbers(
        features, PANEL_KEY, "observation", start=0
    )
    train_count = row_count - math.ceil(row_count * holdout_fraction)
    shifted_df = numbered_df.withColumn(
        "observation", F.col("observation") - train_count
    )
    return Split(shifted_df, train_count)


def train(split: Split, trees: int = TREES) -> BoostedTrees:
    params = {**TREE_SETTINGS, "maxIter": trees}
    features = FEATURES.with_long_tails_of(split.training)
    return BoostedTrees.fit(
        split.training, features, "units_sold", PANEL_KEY, split.training_rows, **params
    )


def predict_units(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add `prediction`, clipped to be non-negative, and `predicted`, its floor."""
    return (
        model.predict(rows)
        .withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
        .withColumn("predicted", F.floor("prediction"))
    )


def build_holdout_forecasts(model: BoostedTrees, split: Split) -> DataFrame:
    """Return actual and predicted units for the holdout set."""
    return predict_units(model, split.holdout).select(
        *PANEL_KEY,
        "observation",
        F.col("units_sold").alias("actual"),
        "predicted",
        F.round(F.col("units_sold") - F.col("prediction"), 2).alias("residual"),
    )


def compute_metrics(model: BoostedTrees, split: Split) -> DataFrame:
    """Return a single row of error metrics for the holdout set."""
    errors = ForecastErrors(F.col("units_sold"), F.col("prediction"))
    metrics_df = predict_units(model, split.holdout).agg(
        F.lit(split.training_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.count_if(F.col("units_sold") == 0).alias("zero_actuals"),
        F.round(errors.mae(), 2).alias("mae"),
        F.round(errors.mape(), 4).alias("mape"),
        F.round(100 * errors.mape(), 2).alias("mape_pct"),
        F.round(errors.mape_nonzero(), 4).alias("mape_nonzero"),
        F.round(errors.r2(), 4).alias("r2"),
    )
    return metrics_df.withColumn(
        "forecast_accuracy_pct", F.round(100 - F.col("mape_pct"), 2)
    )


def feature_importance(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Rank the features by their percentage of the model's total gain, highest first."""
    percents = {
        name: round(100 * fraction, 2) for name, fraction in model.importances().items()
    }
    ranking = sorted(percents, key=lambda name: (-percents[name], name))
    rows = [
        (name, percents[name], position)
        for position, name in enumerate(ranking, start=1)
    ]
    return create_small_dataframe(spark, rows, FEATURE_IMPORTANCE.schema).orderBy(
        "position"
    )


def territory_forecasts(model: BoostedTrees, features: DataFrame) -> DataFrame:
    """Predict the latest month of each series and rank territories by forecast revenue."""
    latest_df = predict_units(model, last_per_key(features, SERIES_KEY, "year_month"))
    # Cast to six decimals first so floating-point error in the mean price cannot affect rounding.
    revenue = to_money(
        (F.col("predicted") * F.col("avg_unit_price")).cast("decimal(28,6)")
    )
    territories_df = latest_df.groupBy("territory_id").agg(
        total("predicted").alias("total_forecasted_units"),
        sum_money(revenue).alias("total_forecasted_revenue"),
        F.count("*").alias("n_drugs"),
        total("units_sold").alias("latest_actual_units"),
    )
    return with_rank(
        checkpoint(territories_df), "total_forecasted_revenue", "rank", dense=True
    )


def compare_with_history(panel_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Return monthly units per drug, both as observed and with holdout rows set to predictions."""
    variance = F.sum("predicted") - F.sum("actual")
    return (
        union_all([panel_df, forecasts_df])
        .groupBy("drug_name", "year_month")
        .agg(
            total("units_sold").alias("history_units"),
            F.count("observation").alias("holdout_rows"),
            F.sum("actual").alias("actual_units"),
            F.sum("predicted").alias("predicted_units"),
            variance.alias("variance_to_actuals"),
            (total("units_sold") + or_zero(variance)).alias("forecast_line_units"),
        )
    )
