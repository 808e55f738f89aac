"""Entry points for the streaming jobs.

Each job reads files from `landing_dir` and maintains its tables in `store_dir`. With a trigger
`interval`, such as "5 minutes", it runs until stopped; otherwise it exits once it has caught up.
"""

from pyspark.sql import DataFrame, SparkSession

from rxforge.plans.tables import Tables
from rxforge.streaming.activity import RepWeeklyActivity
from rxforge.streaming.job import FILES_PER_BATCH
from rxforge.streaming.prescriptions import PrescriberRfm
from rxforge.streaming.sales import MonthlyDemand, QuotaAttainment, SalesIngestion


def stream_sales_intake(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming sales, quarantine invalid rows and count rows by outcome."""
    return SalesIngestion(spark, store_dir).run(
        landing_dir, file_format, files_per_batch, interval
    )


def stream_monthly_demand(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly demand per drug and territory as sales arrive, with no late-data cutoff."""
    return MonthlyDemand(spark, store_dir).run(
        landing_dir, file_format, files_per_batch, interval
    )


def stream_quota_attainment(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    data_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track yearly revenue against the territory quotas in `data_dir` as sales arrive."""
    job = QuotaAttainment(spark, store_dir, Tables(spark, data_dir).territories)
    return job.run(landing_dir, file_format, files_per_batch, interval)


def stream_hcp_rfm(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update each prescriber's recency, frequency and monetary value as prescriptions arrive."""
    return PrescriberRfm(spark, store_dir).run(
        landing_dir, file_format, files_per_batch, interval
    )


def stream_rep_weekly_activity(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update each rep's weekly activity, reach and outcomes as activity records arrive."""
    job = RepWeeklyActivity(spark, store_dir)
    return job.run(landing_dir, file_format, files_per_batch, interval)
