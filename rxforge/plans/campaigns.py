"""Reports on promotion campaigns."""

from pyspark.sql import DataFrame, SparkSession

from rxforge.operators import campaigns
from rxforge.plans.tables import Tables


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's reported prescription lift, revenue lift and ROI."""
    return campaigns.lift(Tables(spark, data_dir).campaigns)


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's reach rate, and its cost and incremental revenue per HCP reached."""
    return campaigns.efficiency(Tables(spark, data_dir).campaigns)


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotion channels by incremental revenue, ROI and mean reach."""
    return campaigns.channel_roi(Tables(spark, data_dir).campaigns)


def promotion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by ROI and report lift, cost per incremental prescription and reach."""
    return campaigns.kpis(Tables(spark, data_dir).campaigns)


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each campaign as successful, neutral or failed based on its ROI."""
    return campaigns.outcomes(Tables(spark, data_dir).campaigns)


def campaign_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, neutral and failed campaigns."""
    return campaigns.status_counts(Tables(spark, data_dir).campaigns)


def campaign_observed_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual demand before and during each campaign to validate agency-reported lift."""
    tables = Tables(spark, data_dir)
    return campaigns.observed_lift(tables.campaigns, tables.sales, tables.prescriptions)
