"""Sales rep metrics: activity, HCP coverage, outcomes and prescription lift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.columns import first_non_null
from rxforge.functions.numbers import (
    clip,
    to_exact_decimal,
    sum_money,
    or_zero,
    percent,
    ratio,
    rounded_mean,
    rounded_ratio,
    total,
)
from rxforge.operators.frames import join_lookup, full_outer_join_all, union_all
from rxforge.operators.ordering import exact_quantiles
from rxforge.operators.territories import summarize_hcp_base
from rxforge.sources.datasets import REP_FEATURES

# Activity types and outcomes, spelled as the field force reports them.
VISIT = "Visit"
PHONE_CALL = "Phone Call"
VIRTUAL_MEETING = "Virtual Meeting"
SAMPLE_DROP = "Sample Drop"
POSITIVE = "Positive"
FOLLOW_UP = "Follow-up Required"

# A rep whose territory or name changes has multiple assignments.
ASSIGNMENT_KEY = ("rep_id", "rep_name", "territory_id")


def count_type(activity_type: str) -> Column:
    return F.count_if(F.col("activity_type") == activity_type)


def count_outcome(outcome: str) -> Column:
    return F.count_if(F.col("outcome") == outcome)


def _positive_pct() -> Column:
    return percent(count_outcome(POSITIVE), F.count("*"))


def _first_assignment() -> list[Column]:
    return [
        first_non_null(name, "activity_id").alias(name)
        for name in ("rep_name", "territory_id")
    ]


def build_rep_directory(activities: DataFrame) -> DataFrame:
    """Return one row per rep with their first non-null name and territory by `activity_id`."""
    return activities.groupBy("rep_id").agg(*_first_assignment())


def compute_productivity(activities: DataFrame) -> DataFrame:
    """Compute activity volume, HCP reach, activity mix and positive outcome rate per assignment."""
    return activities.groupBy(*ASSIGNMENT_KEY).agg(
        F.count("*").alias("total_activities"),
        F.count_distinct("hcp_id").alias("unique_hcps_touched"),
        rounded_mean("duration_minutes", digits=1).alias("avg_duration_minutes"),
        count_type(VISIT).alias("visits"),
        count_type(PHONE_CALL).alias("phone_calls"),
        count_type(VIRTUAL_MEETING).alias("virtual_meetings"),
        _positive_pct().alias("positive_outcome_rate_pct"),
    )


def compute_territory_value(
    activities: DataFrame, sales: DataFrame, hcps: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Join each assignment's activity metrics to its territory's sales and prescription totals."""
    activity_metrics = activities.groupBy(*ASSIGNMENT_KEY).agg(
        F.count("*").alias("total_activities"),
        _positive_pct().alias("positive_outcome_rate_pct"),
    )
    sales_totals = sales.groupBy("territory_id").agg(
        F.sum("revenue").alias("territory_sales_revenue")
    )
    rx_totals = summarize_hcp_base(hcps, prescriptions).select(
        "territory_id", F.col("prescription_value").alias("territory_rx_value")
    )
    joined = join_lookup(
        activity_metrics,
        sales_totals.join(rx_totals, "territory_id", "full"),
        ["territory_id"],
    )
    return joined.fillna(0, ["territory_sales_revenue", "territory_rx_value"])


def summarize_sample_drops(activities: DataFrame) -> DataFrame:
    """Summarize sample drop volume and positive outcome rate per assignment."""
    return (
        activities.where(F.col("activity_type") == SAMPLE_DROP)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.count("*").alias("sample_drop_events"),
            F.sum("samples_left").alias("total_samples_distributed"),
            rounded_mean("samples_left").alias("avg_samples_per_drop"),
            _positive_pct().alias("positive_sample_outcome_rate_pct"),
        )
    )


def hcp_coverage(activities: DataFrame, hcps: DataFrame) -> DataFrame:
    """Compute HCPs contacted per assignment as a percentage of the territory's HCP count."""
    contacted_counts = (
        activities.where(F.col("hcp_id").isNotNull())
        .groupBy(*ASSIGNMENT_KEY)
        .agg(F.count_distinct("hcp_id").alias("hcp_covered"))
    )
    territory_counts = hcps.groupBy("territory_id").agg(
        F.count("*").alias("territory_hcp_count")
    )
    return (
        join_lookup(contacted_counts, territory_counts, ["territory_id"])
        .where(F.col("territory_hcp_count").isNotNull())
        .select(
            *ASSIGNMENT_KEY,
            "territory_hcp_count",
            "hcp_covered",
            percent("hcp_covered", "territory_hcp_count").alias("hcp_coverage_pct"),
        )
    )


def compute_hcp_penetration(activities: DataFrame, hcps: DataFrame) -> DataFrame:
    """Return one row with distinct contacted HCPs as a percentage of the HCP master count.

    The contacted count includes HCPs missing from the master data.
    """
    contacted = activities.agg(F.count_distinct("hcp_id").alias("contacted_hcps"))
    counts = full_outer_join_all(
        [contacted, hcps.agg(F.count("*").alias("total_hcps"))]
    )
    return counts.withColumn(
        "penetration_pct", percent("contacted_hcps", "total_hcps", digits=1)
    )


def summarize_rep_variation(activities: DataFrame) -> DataFrame:
    """Return the min, median and max activity count, HCP reach and positive rate across reps."""
    metrics = {
        "activities": F.count("activity_type"),
        "unique_hcps": F.count_distinct("hcp_id"),
        "positive_rate": ratio(count_outcome(POSITIVE), F.count("*")),
    }
    rep_metrics = activities.groupBy("rep_id").agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return exact_quantiles(
        rep_metrics.unpivot([], list(metrics), "metric", "value"),
        "value",
        {"min_value": 0, "median_value": 0.5, "max_value": 1},
        by=["metric"],
    )


def features(
    activities: DataFrame, prescriptions: DataFrame, hcps: DataFrame
) -> DataFrame:
    """Build activity, outcome, coverage and territory value features, with one row per rep."""
    activity_metrics = activities.groupBy("rep_id").agg(
        *_first_assignment(),
        F.count("activity_type").alias("total_activities"),
        count_type(VISIT).alias("total_visits"),
        count_type(PHONE_CALL).alias("total_calls"),
        count_type(VIRTUAL_MEETING).alias("total_meetings"),
        count_type(SAMPLE_DROP).alias("total_sample_drops"),
        rounded_mean("duration_minutes", digits=1).alias("avg_duration"),
        total("samples_left").alias("total_samples"),
        count_outcome(POSITIVE).alias("positive_outcomes"),
        count_outcome(FOLLOW_UP).alias("followup_outcomes"),
        F.count_distinct("hcp_id").alias("unique_hcps_covered"),
        # The date range bounds the set size, and a second distinct count would triple the shuffle.
        F.size(F.collect_set("activity_date")).cast("bigint").alias("active_days"),
    )
    territory_totals = summarize_hcp_base(hcps, prescriptions).select(
        "territory_id",
        F.col("prescription_value").alias("territory_rx_revenue"),
        F.col("hcp_count").alias("territory_total_hcps"),
    )
    positive_rate = or_zero(
        rounded_ratio("positive_outcomes", "total_activities", digits=4)
    )
    influenced_revenue = F.col("territory_rx_revenue") * to_exact_decimal(
        positive_rate, digits=4
    )
    return (
        join_lookup(activity_metrics, territory_totals, ["territory_id"])
        .fillna(0, ["territory_rx_revenue", "territory_total_hcps"])
        .withColumns(
            {
                "positive_outcome_rate": positive_rate,
                "avg_activities_per_day": rounded_ratio(
                    "total_activities", "active_days"
                ),
                "est_rx_lift_per_visit": rounded_ratio(
                    influenced_revenue, clip("total_visits", 1)
                ),
                "hcp_coverage_pct": percent(
                    "unique_hcps_covered", clip("territory_total_hcps", 1)
                ),
            }
        )
        .select(*REP_FEATURES.columns)
    )


def compute_visit_lift(
    activities: DataFrame, prescriptions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compare HCP prescriptions in the `window_days` before and after each visit, per rep.

    To avoid a range join between visits and prescriptions, this builds a timeline with one row per
    HCP and active day, computes rolling sums over two windows, and joins visits on HCP and day.
    """
    visits = (
        activities.where(
            (F.col("activity_type") == VISIT) & F.col("hcp_id").isNotNull()
        )
        .groupBy("rep_id", "hcp_id", F.unix_date("activity_date").alias("day"))
        .agg(F.count("*").alias("visits"))
    )
    rx_events = prescriptions.select(
        "hcp_id",
        F.unix_date("prescription_date").alias("day"),
        F.lit(1).alias("rx"),
        "total_value",
    )
    timeline = (
        union_all([rx_events, visits.drop("rep_id")])
        .groupBy("hcp_id", "day")
        .agg(
            F.sum("rx").alias("rx"),
            F.sum("total_value").alias("value"),
            # Referencing the counts here too lets Spark compute `visits` once and reuse it.
            (F.sum("visits") > 0).alias("visited"),
        )
    )
    hcp_window = Window.partitionBy("hcp_id").orderBy("day")
    pre_window = hcp_window.rangeBetween(-window_days, -1)
    post_window = hcp_window.rangeBetween(1, window_days)
    rolling_sums = timeline.withColumns(
        {
            "rx_before": F.sum("rx").over(pre_window),
            "rx_after": F.sum("rx").over(post_window),
            "value_before": F.sum("value").over(pre_window),
            "value_after": F.sum("value").over(post_window),
        }
    ).where("visited")
    visit_count = F.col("visits")
    return (
        join_lookup(visits, rolling_sums, ["hcp_id", "day"])
        .groupBy("rep_id")
        .agg(
            F.sum(visit_count).alias("visits"),
            total(visit_count * F.col("rx_before")).alias("rx_before"),
            total(visit_count * F.col("rx_after")).alias("rx_after"),
            sum_money(visit_count * F.col("value_before")).alias("value_before"),
            sum_money(visit_count * F.col("value_after")).alias("value_after"),
        )
        .withColumn(
            "lift_per_visit",
            ratio(F.col("value_after") - F.col("value_before"), "visits"),
        )
    )
