"""Sales rep performance reports.

An assignment is a (rep ID, name, territory) combination, so a rep who moved has several.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxforge.functions.dates import Period
from rxforge.operators import rep_scores, reps
from rxforge.plans.tables import QUOTA_PERIOD, Tables


def rep_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rep, with their earliest reported name and territory."""
    return reps.build_rep_directory(Tables(spark, data_dir).activities)


def rep_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact counts, HCP reach, contact mix and positive outcomes per assignment."""
    return reps.compute_productivity(Tables(spark, data_dir).activities)


def rep_territory_value(
    spark: SparkSession,
    data_dir: str,
    start: date = QUOTA_PERIOD.start,
    end: date = QUOTA_PERIOD.end,
) -> DataFrame:
    """Return activity and outcomes per assignment, with territory sales and prescriptions.

    Sales are filtered from `start` (inclusive) to `end` (exclusive).
    """
    tables = Tables(spark, data_dir)
    sales_df = tables.cleaned("pharma_sales", Period(start, end))
    return reps.compute_territory_value(
        tables.activities, sales_df, tables.hcps, tables.prescriptions
    )


def rep_sample_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize samples distributed and the positive outcome rate of drops per assignment."""
    return reps.summarize_sample_drops(Tables(spark, data_dir).activities)


def rep_hcp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the territory's HCPs reached by each assignment."""
    tables = Tables(spark, data_dir)
    return reps.hcp_coverage(tables.activities, tables.hcps)


def hcp_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the share of HCPs reached across all reps."""
    tables = Tables(spark, data_dir)
    return reps.compute_hcp_penetration(tables.activities, tables.hcps)


def rep_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in contacts, HCP reach and positive outcomes across reps."""
    return reps.summarize_rep_variation(Tables(spark, data_dir).activities)


def visit_prescription_lift(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute prescription lift per rep, comparing the `days` before and after each HCP visit."""
    tables = Tables(spark, data_dir)
    return reps.compute_visit_lift(tables.activities, tables.prescriptions, days)


def rep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity, outcome, coverage and territory value features used to score reps."""
    return Tables(spark, data_dir).rep_features


def top_reps(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` reps by productivity score."""
    return rep_scores.get_top_reps(Tables(spark, data_dir).rep_scorecard, count)


def rep_top_vs_bottom(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Compare the top and bottom `count` reps on six metrics."""
    return rep_scores.compare_top_and_bottom(Tables(spark, data_dir).scored_reps, count)


def rep_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the rep count, mean score, mean reach and size of each tier."""
    return rep_scores.summarize_scores(Tables(spark, data_dir).rep_scorecard)


def rep_score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Build a histogram of productivity scores with `bins` equal-width bins."""
    return rep_scores.build_score_histogram(Tables(spark, data_dir).scored_reps, bins)
