"""Overall sales reports: totals, trends, brands and prices."""

from pyspark.sql import DataFrame, SparkSession

from rxforge.operators import demand, sales
from rxforge.operators.cleaning import clean_drug_catalog
from rxforge.plans.tables import Tables
from rxforge.sources.datasets import DRUG_REFERENCE
from rxforge.sources.folders import Folder


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of revenue, units, transactions, active territories/brands and mean price."""
    return sales.scorecard(Tables(spark, data_dir).sales)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and units, with growth over the previous month that had sales."""
    return sales.monthly_trend(Tables(spark, data_dir).sales)


def brand_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by revenue and compute each brand's share of the portfolio."""
    return sales.brand_revenue_share(Tables(spark, data_dir).sales)


def series_average_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly revenue growth per drug and territory, zero-filling missing months."""
    return demand.compute_average_growth(
        demand.build_monthly_panel(Tables(spark, data_dir).sales)
    )


def drug_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max selling price per drug to help detect invalid prices."""
    return sales.price_ranges(Tables(spark, data_dir).sales)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min and max price and five approximate quantiles per drug and year."""
    return sales.price_corridors(Tables(spark, data_dir).sales)


def manufacturer_class_revenue(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by manufacturer and pharmacologic class, including uncataloged drugs.

    The drug catalog is read from `catalog_dir` if provided, otherwise from `data_dir`.
    """
    catalog_df = clean_drug_catalog(
        Folder(spark, catalog_dir or data_dir).read(DRUG_REFERENCE)
    )
    return sales.manufacturer_class_revenue(Tables(spark, data_dir).sales, catalog_df)
