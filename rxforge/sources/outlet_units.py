"""Pharmacy unit sales, reported in wide format with one column per drug class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.functions.dates import month_start, parse_iso_date, parse_month_first_date
from rxforge.functions.numbers import clip, total
from rxforge.operators.frames import explode_records

# Pharmacies report neither territories nor prices, so these placeholders fill the sales schema.
OUTLET_TERRITORY = "KAGGLE-MONTHLY"
OUTLET_UNIT_PRICE = 1.0


def unpivot_monthly_sales(wide_df: DataFrame) -> DataFrame:
    """Unpivot to the sales schema: one row per dated report and drug class, keeping duplicates."""
    exploded_classes = explode_records(
        {"drug_name": F.lit(name.upper()), "units_sold": F.col(name)}
        for name in _classes(wide_df)
    )
    return (
        _nan_to_null(wide_df)
        .withColumn("sale_date", parse_iso_date("datum"))
        .where(F.col("sale_date").isNotNull())
        .select("outlet_id", "sale_date", exploded_classes)
        .select(
            "outlet_id",
            "sale_date",
            "drug_name",
            F.lit(OUTLET_TERRITORY).alias("territory_id"),
            "units_sold",
            F.lit(OUTLET_UNIT_PRICE).alias("unit_price"),
            (clip("units_sold", 0) * OUTLET_UNIT_PRICE).alias("revenue"),
        )
    )


def aggregate_weekly_to_monthly(wide_df: DataFrame) -> DataFrame:
    """Sum units and count weeks with a non-null value per outlet, drug class and month.

    Each week is assigned to the month of its report date. Rows are aggregated before unpivoting,
    so the shuffles carry one row per report instead of one per drug class.
    """
    class_cols = _classes(wide_df)
    reports = (
        _nan_to_null(wide_df.distinct())
        .withColumn("week", parse_month_first_date("datum"))
        .where(F.col("week").isNotNull())
    )
    # Count distinct weeks with a day-of-month bitmask to avoid a distinct aggregation.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("week")
    )
    week_masks = {
        name: F.bit_or(F.col(name).isNotNull().cast("int") * day_bit)
        for name in class_cols
    }
    monthly_df = reports.groupBy(
        "outlet_id", month_start("week").alias("year_month")
    ).agg(
        F.array(
            *(
                F.struct(
                    F.lit(name.upper()).alias("drug_name"),
                    total(name).alias("units_sold"),
                    F.bit_count(week_masks[name]).cast("bigint").alias("weeks"),
                )
                for name in class_cols
            )
        ).alias("classes")
    )
    long_df = monthly_df.select("outlet_id", "year_month", F.inline("classes"))
    return long_df.select("outlet_id", "drug_name", "year_month", "units_sold", "weeks")


def _classes(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns if name not in ("outlet_id", "datum")]


def _nan_to_null(wide_df: DataFrame) -> DataFrame:
    return wide_df.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in _classes(wide_df)}
    )
