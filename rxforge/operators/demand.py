"""Monthly demand series, forecasting features and baseline metrics.

Window functions here run over monthly aggregates, so a series has at most one row per calendar
month regardless of the sales volume of its drug or territory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.dates import calendar_parts, month_index, month_start
from rxforge.functions.errors import ForecastErrors
from rxforge.functions.numbers import (
    mean,
    sum_money,
    or_zero,
    ratio,
    round_float,
    total,
)
from rxforge.operators.ordering import with_category_codes
from rxforge.session import checkpoint
from rxforge.sources.datasets import DEMAND_FEATURES

SERIES_KEY = ("drug_name", "territory_id")
PANEL_KEY = (*SERIES_KEY, "year_month")

LAGS = (1, 3, 6)
ROLLING_WINDOW_ROWS = 3


def build_monthly_panel(
    sales: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate sales that have a territory by `series` and month. Supports batch and streaming."""
    return (
        sales.where(F.col("territory_id").isNotNull())
        .groupBy(*series, month_start("sale_date").alias("year_month"))
        .agg(
            total("units_sold").alias("units_sold"),
            sum_money("revenue").alias("revenue"),
            F.count("*").alias("n_transactions"),
            mean("unit_price").alias("avg_unit_price"),
        )
    )


def demand_features(sales: DataFrame) -> DataFrame:
    """Build calendar, lag, rolling and categorical features, dropping each series' first month."""
    return build_panel_features(checkpoint(build_monthly_panel(sales)))


def build_panel_features(panel: DataFrame) -> DataFrame:
    """Compute `demand_features` from the output of `build_monthly_panel`.

    `panel` is scanned multiple times, so it should be cached or checkpointed.
    """
    encoded_cols = {"drug_name": "drug_encoded", "territory_id": "territory_encoded"}
    month = F.col("year_month")
    is_quarter_end = F.quarter(F.date_add(month, 1)) != F.quarter(month)
    return (
        with_lag_features(with_category_codes(panel, encoded_cols), SERIES_KEY)
        .withColumns(calendar_parts(month, "month", "quarter", "year", "day_of_week"))
        .withColumn("is_quarter_end", is_quarter_end.cast("int"))
        .select(*DEMAND_FEATURES.columns)
    )


def build_outlet_demand_features(outlet_sales: DataFrame) -> DataFrame:
    """Build lag and rolling features per pharmacy and drug class from long-format monthly sales."""
    series = ("outlet_id", "drug_name")
    panel = (
        outlet_sales.select(*series, "sale_date", "units_sold")
        .distinct()
        .groupBy(*series, month_start("sale_date").alias("year_month"))
        .agg(total("units_sold").alias("units_sold"))
        .withColumns(calendar_parts("year_month", "month", "quarter", "year"))
    )
    return with_lag_features(panel, series)


def with_lag_features(panel: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add lag and rolling features of `units_sold`, dropping each series' first row (no history).

    Lags are measured in rows, not calendar months, and rolling windows include the current row.
    """
    series_window = Window.partitionBy(*series).orderBy("year_month")
    rolling_window = series_window.rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
    features = {
        f"lag_{lag}": F.lag("units_sold", lag).over(series_window) for lag in LAGS
    }
    features[f"rolling_mean_{ROLLING_WINDOW_ROWS}"] = F.avg("units_sold").over(
        rolling_window
    )
    features[f"rolling_std_{ROLLING_WINDOW_ROWS}"] = F.stddev_samp("units_sold").over(
        rolling_window
    )
    return panel.withColumns(features).where(F.col("lag_1").isNotNull())


def compute_average_growth(
    panel: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute mean month-over-month `revenue` growth per series, treating missing months as 0.

    Growth from 0 is undefined and skipped, so each gap contributes only its initial drop to 0.
    This avoids generating rows for the missing months.
    """
    series_window = Window.partitionBy(*series).orderBy("year_month")
    month = month_index("year_month")
    months_to_next = F.lead(month).over(series_window) - month
    next_revenue = F.when(
        months_to_next == 1, F.lead("revenue").over(series_window)
    ).when(months_to_next > 1, 0)
    growth_df = panel.withColumn(
        "change", 100 * ratio(next_revenue - F.col("revenue"), "revenue")
    )
    month_count = (F.max(month) - F.min(month) + 1).cast("bigint")
    return growth_df.groupBy(*series).agg(
        month_count.alias("months"),
        (month_count - F.count("*")).alias("empty_months"),
        F.count("change").alias("changes"),
        or_zero(round_float(F.avg("change"))).alias("avg_growth_pct"),
    )


def compute_baseline_forecast_errors(panel: DataFrame) -> DataFrame:
    """Compute per-drug error metrics for a moving-average baseline over the previous three rows."""
    prior_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year_month")
        .rowsBetween(-ROLLING_WINDOW_ROWS, -1)
    )
    errors = ForecastErrors(F.col("units_sold"), F.col("prediction"))
    return (
        panel.withColumn("prediction", F.avg("units_sold").over(prior_window))
        .where(F.col("prediction").isNotNull())
        .groupBy("drug_name")
        .agg(
            F.count("*").alias("scored_rows"),
            errors.mae().alias("mae"),
            errors.mape_nonzero().alias("mape_nonzero"),
            errors.r2().alias("r2"),
            F.sum("units_sold").alias("actual_units"),
            F.sum("prediction").alias("predicted_units"),
        )
    )


def decompose_seasonality(panel: DataFrame) -> DataFrame:
    """Decompose each drug's monthly units into a centred 12-month trend and a seasonal index.

    Uses classical multiplicative decomposition, treating months without sales as 0. The index is
    null unless the drug has a trend value for each of the twelve calendar months.
    """
    month = F.col("year_month")
    units = F.col("units_sold")
    monthly_units = panel.groupBy("drug_name", month).agg(
        F.sum(units).alias("units_sold")
    )
    series = monthly_units.groupBy("drug_name").agg(
        F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH")).alias(
            "months"
        ),
        F.map_from_entries(F.collect_list(F.struct(month, units))).alias("sold"),
    )
    zero_filled = series.withColumn("year_month", F.explode("months")).select(
        "drug_name", month, or_zero(F.col("sold")[month]).alias("units_sold")
    )

    drug_window = Window.partitionBy("drug_name")
    outer_window, inner_window = (
        drug_window.orderBy(month).rowsBetween(-n, n) for n in (6, 5)
    )
    trend = (F.sum(units).over(outer_window) + F.sum(units).over(inner_window)) / 24
    detrended = ratio(units, "trend")
    factors = [
        F.avg(F.when(F.month(month) == m, detrended)).over(drug_window)
        for m in range(1, 13)
    ]
    factor_sum = F.aggregate("factors", F.lit(0.0), lambda acc, factor: acc + factor)
    seasonal_index = ratio(F.element_at("factors", F.month(month)), factor_sum / 12)
    return (
        zero_filled.withColumn(
            "trend", F.when(F.count("*").over(outer_window) == 13, trend)
        )
        .withColumn("factors", F.array(*factors))
        .withColumn("seasonal_index", seasonal_index)
        .withColumn("adjusted_units", ratio(units, "seasonal_index"))
        .drop("factors")
    )
