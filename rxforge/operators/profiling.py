"""Profile the cleaned tables: value counts, a calendar dimension and validation metrics.

`tables` always maps the six source table names to their cleaned DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.columns import ColumnOrName, as_column
from rxforge.functions.dates import calendar_parts
from rxforge.operators import campaigns, reps, sales
from rxforge.operators.frames import explode_records, count_table_rows, union_all
from rxforge.sources.datasets import FACT_DATES

CATEGORICAL_COLUMNS = {
    "pharma_sales": ("drug_name",),
    "territories": ("region",),
    "hcp_master": ("specialty", "tier", "state", "territory_id"),
    "rep_activity": ("activity_type", "outcome"),
    "prescriptions": ("therapeutic_class",),
    "promotion_campaigns": ("channel",),
    "reps": ("territory_id",),
}
_DAILY_COUNT_COLUMNS = {
    "pharma_sales": "sale_count",
    "prescriptions": "prescription_count",
    "rep_activity": "activity_count",
}


def profile_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each categorical value and of each fact table's min and max dates."""
    tables = {**tables, "reps": reps.build_rep_directory(tables["rep_activity"])}

    def count_values(table: str) -> DataFrame:
        columns = [
            *CATEGORICAL_COLUMNS[table],
            *([FACT_DATES[table]] if table in FACT_DATES else []),
        ]
        attributes = [
            F.when(F.grouping(name) == 0, f"{table}.{name}") for name in columns
        ]
        value = F.coalesce(*(F.col(name).cast("string") for name in columns))
        return (
            tables[table]
            .groupingSets([[name] for name in columns], *columns)
            .agg(
                F.coalesce(*attributes).alias("attribute"),
                F.count("*").alias("occurrences"),
            )
            .select("attribute", value.alias("value"), "occurrences")
        )

    counts = union_all(map(count_values, CATEGORICAL_COLUMNS))
    # All values of a date attribute share a window partition; each categorical value has its own.
    is_date = F.col("attribute").isin(
        [f"{table}.{name}" for table, name in FACT_DATES.items()]
    )
    value = F.col("value")
    window = Window.partitionBy("attribute", F.when(~is_date, value))
    is_min_or_max = value.isin(F.min(value).over(window), F.max(value).over(window))
    return (
        counts.withColumn("listed", ~is_date | is_min_or_max)
        .where("listed")
        .drop("listed")
    )


def build_calendar_dimension(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per day in the fact date range, with calendar attributes and fact counts."""
    facts = union_all(
        tables[table].select(F.col(name).alias("day"), F.lit(table).alias("fact"))
        for table, name in FACT_DATES.items()
    )
    daily_counts = facts.groupBy("day").agg(
        *(
            F.count_if(F.col("fact") == table).alias(name)
            for table, name in _DAILY_COUNT_COLUMNS.items()
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    days = daily_counts.withColumn("gap_end", gap_end).withColumn(
        "calendar_date", F.explode(F.sequence("day", "gap_end"))
    )
    date_parts = calendar_parts(
        "calendar_date", "year", "quarter", "month", "day_of_week", "month_start"
    )
    counts = {
        name: F.when(F.col("calendar_date") == F.col("day"), F.col(name)).otherwise(0)
        for name in _DAILY_COUNT_COLUMNS.values()
    }
    return days.withColumns(date_parts | counts).select(
        "calendar_date", *date_parts, *counts
    )


def compute_validation_metrics(
    tables: Mapping[str, DataFrame], key_checks: DataFrame
) -> DataFrame:
    """Compute summary metrics for sanity checks, as rows of `section`, `item` and `value`.

    `key_checks` is the result of `quality.summarize_key_checks` for the same tables.
    """
    hcps = tables["hcp_master"]
    pharma_sales = tables["pharma_sales"]
    month = F.date_format("sales_month", "yyyy-MM")
    penetration = reps.compute_hcp_penetration(tables["rep_activity"], hcps)
    return union_all(
        [
            _to_report_rows(count_table_rows(tables), "table_name", rows="row_count"),
            _to_report_rows(key_checks, "check_name", missing_keys="missing_values"),
            _to_report_rows(
                sales.monthly_trend(pharma_sales, digits=1),
                month,
                monthly_revenue="revenue",
                monthly_change_pct="revenue_mom_growth_pct",
            ),
            _to_report_rows(
                sales.territory_revenue_share(pharma_sales),
                "territory_id",
                territory_share_pct="revenue_share_pct",
            ),
            _to_report_rows(hcps.groupBy("tier").count(), "tier", hcp_tier="count"),
            _to_report_rows(
                penetration, F.lit("all"), hcp_penetration_pct="penetration_pct"
            ),
            _to_report_rows(
                campaigns.status_counts(tables["promotion_campaigns"]),
                "status",
                campaign_status="campaign_count",
            ),
        ]
    )


def _to_report_rows(
    df: DataFrame, item: ColumnOrName, **section_columns: str
) -> DataFrame:
    """Unpivot `df` into report rows. Each keyword maps a section name to its value column."""

    def build_record(section: str, column: str) -> dict[str, Column]:
        value = F.col(column).cast("double")
        return {"section": F.lit(section), "item": as_column(item), "value": value}

    return df.select(
        explode_records(
            build_record(section, column) for section, column in section_columns.items()
        )
    )
