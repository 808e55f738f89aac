"""Demand forecasting without look-ahead bias: a backtest and a forecast for future months.

Series differ in scale by orders of magnitude, so both models normalize each series by its recent
level and learn the ratio of monthly demand to that level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.dates import month_index
from rxforge.models.boosting import BoostedTrees, Features
from rxforge.operators.demand import PANEL_KEY, SERIES_KEY
from rxforge.operators.frames import join_lookup
from rxforge.session import checkpoint, checkpoint_with_metrics

# Normalized targets vary far less than raw units, so a small ensemble is enough.
GBT_PARAMS = {
    "maxIter": 25,
    "maxDepth": 4,
    "stepSize": 0.15,
    "minInstancesPerNode": 20,
    "seed": 42,
}

# Number of most recent months with sales that are averaged to get a series' level.
LEVEL_WINDOW_ROWS = 12

# Cap on the `idle` feature (months since the last sale).
MAX_IDLE_MONTHS = 12

_HISTORY_FEATURES = (
    "level",
    "last_1",
    "last_3",
    "last_6",
    "transactions",
    "age",
    "regularity",
)


def backtest(panel: DataFrame, months: int = 3) -> DataFrame:
    """Return one-step-ahead forecasts for the panel's last `months`, training on earlier data."""
    panel, last_month = _with_last_month(panel)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year_month")
    next_month = F.lead("year_month").over(series_window)
    examples = (
        _with_history_features(panel)
        .select(
            *SERIES_KEY,
            next_month.alias("year_month"),
            F.lead("units_sold").over(series_window).alias("actual"),
            F.col("units_sold").alias("naive"),
            *_HISTORY_FEATURES,
            F.month(next_month).alias("month"),
            (month_index(next_month) - month_index("year_month")).alias("months_ahead"),
        )
        .withColumn("log_factor", F.log((F.col("actual") + 1) / F.col("level")))
        .where(F.col("actual").isNotNull())
    )
    is_holdout = F.col("year_month") > F.add_months(last_month, -months)
    examples, counts = checkpoint_with_metrics(
        examples, training=F.count_if(~is_holdout)
    )
    model = BoostedTrees.fit(
        examples.where(~is_holdout),
        Features([*_HISTORY_FEATURES, "month", "months_ahead"]),
        "log_factor",
        PANEL_KEY,
        counts["training"],
        **GBT_PARAMS,
    )
    predicted = F.greatest(F.col("level") * F.exp("prediction") - 1, F.lit(0.0))
    return model.predict(examples.where(is_holdout)).select(
        *PANEL_KEY, "actual", "naive", predicted.alias("predicted")
    )


def forecast_future_demand(
    panel: DataFrame, territories: DataFrame, months: int = 3
) -> DataFrame:
    """Forecast units and revenue for each series over the `months` after the panel ends.

    Months without sales are included in training as zeros, so inactive series are forecast to
    stay inactive and the forecasts sum to a realistic total.
    """
    origins = build_forecast_origins(panel, months)
    # Weight by level so that errors cancel out in units rather than in ratios.
    train_df = origins.where(F.col("actual").isNotNull()).withColumn(
        "departure", F.col("actual") / F.col("level") - 1
    )
    model = BoostedTrees.fit(
        train_df,
        Features([*_HISTORY_FEATURES, "idle", "horizon", "month"]),
        "departure",
        (*SERIES_KEY, "forecast_month", "horizon"),
        train_df.count(),
        weightCol="level",
        **GBT_PARAMS,
    )
    units = F.greatest(F.col("level") * (1 + F.col("prediction")), F.lit(0.0))
    forecasts = model.predict(origins.where("is_current")).withColumn(
        "forecast_units", units
    )
    regions = territories.select("territory_id", "region")
    return join_lookup(forecasts, regions, ["territory_id"]).select(
        *SERIES_KEY,
        "region",
        "horizon",
        "forecast_month",
        "unit_price",
        "forecast_units",
        (F.col("forecast_units") * F.col("unit_price")).alias("forecast_revenue"),
    )


def aggregate_by_region(forecasts: DataFrame) -> DataFrame:
    """Sum the output of `forecast_future_demand` by region, drug and month for supply planning."""
    return forecasts.groupBy("region", "drug_name", "forecast_month").agg(
        F.sum("forecast_units").alias("forecast_units"),
        F.sum("forecast_revenue").alias("forecast_revenue"),
    )


def _with_last_month(panel: DataFrame) -> tuple[DataFrame, Column]:
    panel, metrics = checkpoint_with_metrics(panel, month=F.max("year_month"))
    return panel, F.lit(metrics["month"]).cast("date")


def _with_history_features(panel: DataFrame) -> DataFrame:
    """Add point-in-time history features for each series as of the end of each month."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year_month")

    def rolling_mean(column: str, window_size: int) -> Column:
        return F.avg(column).over(series_window.rowsBetween(1 - window_size, 0))

    level = rolling_mean("units_sold", LEVEL_WINDOW_ROWS) + 1
    age = (
        month_index("year_month")
        - month_index(F.first("year_month").over(series_window))
        + 1
    )
    return panel.withColumns(
        {
            "level": level,
            **{
                f"last_{n}": (rolling_mean("units_sold", n) + 1) / level
                for n in (1, 3, 6)
            },
            "transactions": rolling_mean("n_transactions", LEVEL_WINDOW_ROWS),
            "age": F.least(age, F.lit(LEVEL_WINDOW_ROWS)),
            "regularity": F.row_number().over(series_window) / age,
        }
    )


def build_forecast_origins(panel: DataFrame, months: int) -> DataFrame:
    """Build one row per series, forecast origin month and horizon.

    `actual` holds the units sold in the target month, or null if it is after the panel ends.
    `is_current` flags rows whose origin is the panel's last month. Only months with sales are
    checkpointed, because the exploded origins are cheaper to recompute than to read back.
    """
    panel, last_month = _with_last_month(panel)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year_month")
    sale = F.struct("year_month", "units_sold")
    lead_cols = [f"later_{offset}" for offset in range(1, months + 1)]
    features_df = _with_history_features(panel).withColumns(
        {
            "unit_price": F.last("avg_unit_price", ignorenulls=True).over(
                series_window
            ),
            **{
                name: F.lead(sale, offset).over(series_window)
                for offset, name in enumerate(lead_cols, 1)
            },
        }
    )
    gap_end = F.coalesce(F.add_months("later_1.year_month", -1), last_month)
    gap_months = month_index(gap_end) - month_index("year_month")
    target_month = F.col("forecast_month")
    units = [
        F.when(F.col(c)["year_month"] == target_month, F.col(c)["units_sold"])
        for c in lead_cols
    ]
    return (
        checkpoint(
            features_df.drop(
                "units_sold", "revenue", "n_transactions", "avg_unit_price"
            )
        )
        .withColumn("idle", F.explode(F.sequence(F.lit(0), gap_months)))
        .withColumn("horizon", F.explode(F.lit(list(range(1, months + 1)))))
        .withColumn(
            "forecast_month",
            F.add_months("year_month", F.col("idle") + F.col("horizon")),
        )
        .select(
            *SERIES_KEY,
            "horizon",
            "forecast_month",
            "unit_price",
            *_HISTORY_FEATURES,
            F.least("idle", F.lit(MAX_IDLE_MONTHS)).alias("idle"),
            F.month(target_month).alias("month"),
            F.when(target_month <= last_month, F.coalesce(*units, F.lit(0))).alias(
                "actual"
            ),
            (F.add_months("year_month", "idle") == last_month).alias("is_current"),
        )
    )
