"""Territory reports. Periods run from `start` (inclusive) to `end` (exclusive)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxforge.functions.dates import Period
from rxforge.operators import sales, territories
from rxforge.plans.tables import QUOTA_PERIOD, Tables


def quota_attainment(
    spark: SparkSession,
    data_dir: str,
    start: date = QUOTA_PERIOD.start,
    end: date = QUOTA_PERIOD.end,
) -> DataFrame:
    """Compare each territory's period revenue to its annual quota and assign an attainment band."""
    tables = Tables(spark, data_dir)
    sales_df = tables.cleaned("pharma_sales", Period(start, end))
    return territories.quota_attainment(sales_df, tables.territories)


def busy_territories_below_quota(
    spark: SparkSession,
    data_dir: str,
    start: date = QUOTA_PERIOD.start,
    end: date = QUOTA_PERIOD.end,
) -> DataFrame:
    """Return all territories, flagging those below quota despite an above-median contact count."""
    tables = Tables(spark, data_dir)
    period = Period(start, end)
    sales_df = tables.cleaned("pharma_sales", period)
    activities_df = tables.cleaned("rep_activity", period)
    return territories.flag_high_activity_below_quota(
        sales_df, tables.territories, activities_df
    )


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, prescriptions, HCPs and field activity for each territory."""
    tables = Tables(spark, data_dir)
    return territories.scorecard(
        tables.territories,
        tables.sales,
        tables.hcps,
        tables.prescriptions,
        tables.activities,
    )


def territory_rx_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prescription value and prescriptions per HCP for each territory."""
    tables = Tables(spark, data_dir)
    return territories.compute_rx_efficiency(
        tables.territories, tables.hcps, tables.prescriptions
    )


def territory_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each territory's prescription value by specialty."""
    tables = Tables(spark, data_dir)
    return territories.compute_specialty_mix(tables.hcps, tables.prescriptions)


def territory_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of HCPs engaged in each territory to its target."""
    tables = Tables(spark, data_dir)
    return territories.compute_penetration(tables.territories, tables.activities)


def territory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories with sales by revenue, including attainment, contribution and quota gap."""
    tables = Tables(spark, data_dir)
    return territories.kpis(tables.sales, tables.territories)


def territory_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of each territory with sales, including unknown territories."""
    return sales.territory_revenue_share(Tables(spark, data_dir).sales)
