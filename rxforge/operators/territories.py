"""Territory performance: quotas, prescription value and field coverage.

Fact tables are pre-aggregated to one row per join key before joining to dimensions, so
high-volume territories or prescribers do not cause join skew.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.numbers import (
    clip,
    to_money,
    sum_money,
    percent,
    ratio,
    rounded_ratio,
    total,
)
from rxforge.operators.ordering import exact_quantiles, with_rank
from rxforge.session import checkpoint, checkpoint_with_metrics

# Attainment band labels, and the minimum fraction of quota that qualifies as "Near Quota".
AT_QUOTA = "At/Above Quota"
NEAR_QUOTA = "Near Quota"
BELOW_QUOTA = "Below Quota"
NEAR_QUOTA_SHARE = Decimal("0.9")

_LABEL_COLUMNS = ("territory_id", "territory_name", "region")


def attainment_band(revenue_col: str, quota_col: str = "annual_quota") -> Column:
    """Classify revenue into a quota attainment band. A null quota maps to the lowest band."""
    return (
        F.when(F.col(revenue_col) >= F.col(quota_col), AT_QUOTA)
        .when(F.col(revenue_col) >= F.col(quota_col) * NEAR_QUOTA_SHARE, NEAR_QUOTA)
        .otherwise(BELOW_QUOTA)
    )


def summarize_hcp_base(
    hcps: DataFrame, prescriptions: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate HCP counts and prescription totals by territory and `group_cols`.

    HCPs without prescriptions are included.
    """
    rx_by_hcp = prescriptions.groupBy("hcp_id").agg(
        F.count("*").alias("lines"), F.sum("total_value").alias("value")
    )
    return (
        hcps.join(rx_by_hcp, "hcp_id", "left")
        .groupBy("territory_id", *group_cols)
        .agg(
            F.count("*").alias("hcp_count"),
            total("lines").alias("prescription_count"),
            sum_money("value").alias("prescription_value"),
        )
    )


def quota_attainment(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Compare revenue to quota per territory. `sales` must be pre-filtered to the quota period."""
    revenue = sales.groupBy("territory_id").agg(
        F.sum("revenue").alias("actual_revenue")
    )
    return _join_territory_totals(territories, revenue).select(
        *_LABEL_COLUMNS,
        "actual_revenue",
        "annual_quota",
        to_money(F.col("actual_revenue") - F.col("annual_quota")).alias("quota_gap"),
        percent("actual_revenue", "annual_quota").alias("quota_attainment_pct"),
        attainment_band("actual_revenue").alias("attainment_band"),
    )


def compute_yearly_attainment(
    daily_revenue: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute attainment per known territory and year, including the date the quota was reached.

    `daily_revenue` must have one row per `territory_id` and `sale_date`.
    """
    ytd_window = Window.partitionBy("territory_id", "year").orderBy("sale_date")
    return (
        daily_revenue.join(
            territories.select("territory_id", "annual_quota"), "territory_id"
        )
        .withColumn("year", F.year("sale_date"))
        .withColumn(
            "reached", F.sum("revenue").over(ytd_window) >= F.col("annual_quota")
        )
        .groupBy("territory_id", "year", "annual_quota")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.min(F.when(F.col("reached"), F.col("sale_date"))).alias("reached_on"),
        )
        .select(
            "territory_id",
            "year",
            "revenue",
            "annual_quota",
            percent("revenue", "annual_quota").alias("quota_attainment_pct"),
            attainment_band("revenue").alias("attainment_band"),
            "reached_on",
        )
    )


def flag_high_activity_below_quota(
    sales: DataFrame, territories: DataFrame, activities: DataFrame
) -> DataFrame:
    """Flag territories in the "Below Quota" band whose activity count is above the median."""
    attainment = quota_attainment(sales, territories)
    combined = checkpoint(
        _join_territory_totals(attainment, _aggregate_activities(activities))
    )
    median = exact_quantiles(combined, "activity_count", {"median": 0.5}).scalar()
    is_high_activity = F.col("activity_count") > F.col("median_activity_count")
    is_below_quota = (F.col("attainment_band") == BELOW_QUOTA) & F.col(
        "annual_quota"
    ).isNotNull()
    return combined.withColumn("median_activity_count", median.cast("double")).select(
        "territory_id",
        "region",
        "actual_revenue",
        "attainment_band",
        "activity_count",
        "active_reps",
        ratio("actual_revenue", "activity_count").alias("revenue_per_activity"),
        "median_activity_count",
        (is_high_activity & is_below_quota).alias("flagged"),
    )


def scorecard(
    territories: DataFrame,
    sales: DataFrame,
    hcps: DataFrame,
    prescriptions: DataFrame,
    activities: DataFrame,
) -> DataFrame:
    """Combine sales, prescription, HCP and field activity metrics into one row per territory."""
    sales_totals = sales.groupBy("territory_id").agg(
        F.sum("revenue").alias("sales_revenue"), F.sum("units_sold").alias("units_sold")
    )
    hcp_totals = summarize_hcp_base(hcps, prescriptions).select(
        "territory_id", "prescription_value", "prescription_count", "hcp_count"
    )
    return _join_territory_totals(
        territories.select(*_LABEL_COLUMNS),
        sales_totals,
        hcp_totals,
        _aggregate_activities(activities),
    )


def compute_rx_efficiency(
    territories: DataFrame, hcps: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Compute each territory's prescription value and count per HCP (null if it has no HCPs)."""
    return (
        territories.join(
            summarize_hcp_base(hcps, prescriptions), "territory_id", "left"
        )
        .fillna(0, ["prescription_value", "prescription_count"])
        .select(
            *_LABEL_COLUMNS,
            "hcp_count",
            F.col("prescription_value").alias("total_rx_value"),
            F.col("prescription_count").alias("total_prescriptions"),
            rounded_ratio("prescription_value", "hcp_count").alias("rx_value_per_hcp"),
            rounded_ratio("prescription_count", "hcp_count").alias(
                "prescriptions_per_hcp"
            ),
        )
    )


def compute_specialty_mix(hcps: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Compute each specialty's prescription value share and rank within each territory."""
    territory_window = Window.partitionBy("territory_id")
    share = percent(
        "prescription_value", F.sum("prescription_value").over(territory_window)
    )
    rank = F.rank().over(territory_window.orderBy(F.desc("prescription_value")))
    return summarize_hcp_base(hcps, prescriptions, "specialty").withColumns(
        {
            "territory_value_share_pct": share,
            "specialty_rank_in_territory": rank.cast("bigint"),
        }
    )


def compute_penetration(territories: DataFrame, activities: DataFrame) -> DataFrame:
    """Compare the number of distinct HCPs contacted in each territory to its target."""
    engaged_counts = activities.groupBy("territory_id").agg(
        F.count_distinct("hcp_id").alias("engaged_hcp_count")
    )
    return _join_territory_totals(
        territories.select(*_LABEL_COLUMNS, "target_hcp_count"), engaged_counts
    ).withColumns(
        {
            "hcp_gap_to_target": F.col("target_hcp_count") - F.col("engaged_hcp_count"),
            "target_penetration_pct": percent("engaged_hcp_count", "target_hcp_count"),
        }
    )


def kpis(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute rank, attainment, revenue share and remaining quota for territories with sales."""
    territory_sales = (
        sales.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            total("units_sold").alias("total_units"),
            F.count("*").alias("n_transactions"),
            F.count_distinct("drug_name").alias("n_drugs"),
        )
        .join(territories, "territory_id", "left")
    )
    revenue = F.col("total_revenue")
    quota = F.col("annual_quota")
    territory_sales, grand_totals = checkpoint_with_metrics(
        territory_sales, revenue=F.sum(revenue)
    )
    return with_rank(territory_sales, "total_revenue", "rank", dense=True).select(
        *territory_sales.columns,
        rounded_ratio(revenue, clip(quota, 1), digits=4).alias("quota_attainment"),
        "rank",
        percent(revenue, F.lit(grand_totals["revenue"])).alias(
            "revenue_contribution_pct"
        ),
        to_money(clip(quota - revenue, 0)).alias("untapped_potential"),
    )


def _aggregate_activities(activities: DataFrame) -> DataFrame:
    return activities.groupBy("territory_id").agg(
        F.count("*").alias("activity_count"),
        F.count_distinct("rep_id").alias("active_reps"),
    )


def _join_territory_totals(territories: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join aggregates that have one row per territory, filling missing values with 0."""
    for totals_df in totals:
        metric_cols = [name for name in totals_df.columns if name != "territory_id"]
        territories = territories.join(totals_df, "territory_id", "left").fillna(
            0, metric_cols
        )
    return territories
