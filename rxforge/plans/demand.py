"""Demand and forecast reports.

When run on raw sources, reports that need the demand model train it first. When run on the output
folder of `demand_forecasting` or `full_analytics_run`, they load the saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from rxforge.models import demand_model, outlook
from rxforge.operators import demand
from rxforge.plans.ingestion import melt_monthly_units
from rxforge.plans.tables import Tables
from rxforge.sources.folders import output_folder


def monthly_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into monthly demand per drug and territory."""
    return demand.build_monthly_panel(Tables(spark, data_dir).sales)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand with the model's calendar, lag, rolling and categorical features."""
    return Tables(spark, data_dir).demand_features


def outlet_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling demand features per pharmacy and drug class."""
    return demand.build_outlet_demand_features(melt_monthly_units(spark, data_dir))


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors per drug for the three-month moving average baseline."""
    return demand.compute_baseline_forecast_errors(
        monthly_demand_panel(spark, data_dir)
    )


def demand_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug's monthly demand to separate trend from seasonal peaks."""
    return demand.decompose_seasonality(monthly_demand_panel(spark, data_dir))


def demand_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's error metrics on the holdout set as a single row."""
    tables = Tables(spark, data_dir)
    return demand_model.compute_metrics(tables.demand_model, tables.demand_split)


def demand_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the demand model's features by importance."""
    return demand_model.feature_importance(spark, Tables(spark, data_dir).demand_model)


def territory_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's latest unit and revenue forecasts per territory, with ranks."""
    return Tables(spark, data_dir).territory_forecasts


def demand_time_backtest(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Backtest forecasts for the last `months` against a naive baseline, using only prior data."""
    return outlook.backtest(monthly_demand_panel(spark, data_dir), months)


def demand_three_month_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, months: int = 3
) -> DataFrame:
    """Forecast the next `months` by drug and territory; export forecasts and regional totals."""
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    panel = demand.build_monthly_panel(tables.sales)
    forecasts = output.export(
        "demand_outlook",
        outlook.forecast_future_demand(panel, tables.territories, months),
    )
    output.export(
        "demand_outlook_by_region", outlook.aggregate_by_region(forecasts), "csv"
    )
    return forecasts
