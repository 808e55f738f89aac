"""Datasets for the dashboard pages, and ad hoc queries over the same measures."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.measures import definitions
from rxforge.measures.evaluation import LEVEL, evaluate
from rxforge.measures.release import Bound, run_release_checks
from rxforge.models.demand_model import compare_with_history
from rxforge.operators import profiling
from rxforge.plans.tables import SOURCES, Tables
from rxforge.sources.datasets import FACT_DATES

OVERVIEW_MEASURES = (
    "total_revenue",
    "total_rx_value",
    "rx_value_per_hcp",
    "total_activities",
    "positive_outcome_rate",
    "roi_multiple",
)


def ad_hoc_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = OVERVIEW_MEASURES,
    by: Sequence[str] = ("region", "year"),
    where: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Evaluate dashboard `measures`, grouped by the attributes in `by` and filtered by `where`.

    `where` maps each attribute to a list of allowed values or to a range such as
    {"from": "2025-01-01", "to": "2025-03-31"}. Filters and groupings propagate from the territory,
    HCP, segment and calendar dimensions to the fact tables. Attributes unrelated to a measure's
    table, such as region for campaigns, do not affect that measure.
    """
    return evaluate(Tables(spark, data_dir), measures, by, where)


def ad_hoc_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL `statement` on temp views of the cleaned tables, named by source."""
    tables = Tables(spark, data_dir)
    for name, source in SOURCES.items():
        if tables.folder.locate(source.raw):
            tables.cleaned(name).createOrReplaceTempView(name)
    return spark.sql(statement)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension for dashboard filters, with daily fact row counts."""
    tables = Tables(spark, data_dir)
    return profiling.build_calendar_dimension(
        {name: tables.cleaned(name) for name in FACT_DATES}
    )


def executive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute executive page measures by month and brand. Monthly subtotals have a null brand."""
    measures_df = evaluate(
        Tables(spark, data_dir),
        list(definitions.EXECUTIVE),
        by=["month_start", "drug_name"],
        subtotals=[["month_start"]],
    )
    return measures_df.drop(LEVEL).withColumnRenamed("month_start", "sales_month")


def territory_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute territory page measures per known territory, with regional and grand totals."""
    measures_df = evaluate(
        Tables(spark, data_dir),
        ["total_revenue", "total_units_sold", *definitions.TERRITORY],
        by=["region", "territory_id"],
        where={"is_known_territory": [True]},
        subtotals=[["region"], []],
    )
    level_names = F.lit(["territory", "region", "total"])
    return (
        measures_df.withColumn(LEVEL, level_names[F.col(LEVEL)])
        .fillna(0, ["total_units_sold"])
        .drop("territory_count")
    )


def hcp_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prescriber page measures by specialty and tier, for segmented HCPs only."""
    measures_df = evaluate(
        Tables(spark, data_dir), list(definitions.PRESCRIBER), by=["specialty", "tier"]
    )
    return measures_df.withColumnsRenamed(
        {"segmented_hcp_count": "hcp_count", "total_monetary": "total_rx_value"}
    )


def rep_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field force page measures by territory and year."""
    measures = list(definitions.FIELD_FORCE)
    return evaluate(Tables(spark, data_dir), measures, by=["territory_id", "year"])


def promotion_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion page measures by channel and start quarter, with a grand total."""
    measures_df = evaluate(
        Tables(spark, data_dir),
        list(definitions.PROMOTION),
        by=["channel", "quarter_start"],
        subtotals=[[]],
    )
    flagged_df = measures_df.withColumn(LEVEL, F.col(LEVEL) > 0)
    return flagged_df.withColumnsRenamed(
        {LEVEL: "is_total", "quarter_start": "start_quarter"}
    )


def forecast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast page measures by region, with variance over the model's full holdout set."""
    measures_df = evaluate(
        Tables(spark, data_dir), list(definitions.FORECAST), by=["region"]
    )
    return measures_df.withColumnRenamed("forecast_territory_count", "territory_count")


def forecast_vs_actual_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted monthly units per drug for the forecast page's line chart."""
    tables = Tables(spark, data_dir)
    return compare_with_history(tables.demand_history, tables.demand_forecasts)


def dashboard_release_checks(
    spark: SparkSession,
    data_dir: str,
    bounds: Mapping[str, tuple[Bound, Bound]] | None = None,
) -> DataFrame:
    """Run the ten dashboard sanity checks. `bounds` maps rule names to (lower, upper) bounds."""
    return run_release_checks(Tables(spark, data_dir), bounds)
