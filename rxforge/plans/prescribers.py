"""Reports on prescribers and their segments.

When run on raw sources, segment reports fit the segmentation model first. When run on the output
folder of `hcp_segmentation` or `full_analytics_run`, they load the saved segments and model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.models import segmentation
from rxforge.models.segmentation import SegmentModel
from rxforge.operators import prescribers
from rxforge.plans.tables import SEGMENT_MODEL, Tables
from rxforge.sources.folders import output_folder


def hcp_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's recency, frequency and monetary (RFM) features and profile."""
    return Tables(spark, data_dir).rfm_features


def prescriber_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prescribers by descending value with cumulative shares to show revenue concentration."""
    return prescribers.compute_value_concentration(
        Tables(spark, data_dir).prescriptions
    )


def approx_prescriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct prescribers per drug and quarter. Subtotal rows have null grouping keys."""
    return prescribers.estimate_reach(Tables(spark, data_dir).prescriptions)


def hcp_growth_targets(
    spark: SparkSession, data_dir: str, per_territory: int = 5
) -> DataFrame:
    """Return each territory's top HCPs by growth potential, with their last contact date."""
    tables = Tables(spark, data_dir)
    return prescribers.find_growth_targets(
        tables.hcps, tables.prescriptions, tables.activities, per_territory
    )


def rfm_standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the six clustering features for each prescriber."""
    return segmentation.standardize_features(Tables(spark, data_dir).rfm)


def segment_count_sweep(
    spark: SparkSession, data_dir: str, fewest: int = 2, most: int = 9
) -> DataFrame:
    """Compute inertia and silhouette score for each candidate cluster count to help choose k."""
    return segmentation.sweep_segment_counts(
        Tables(spark, data_dir).rfm, range(fewest, most + 1)
    )


def seedless_hcp_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic segments using k-means initialized from value quintiles (no seed)."""
    return segmentation.compute_deterministic_segments(Tables(spark, data_dir).rfm)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, feature means and share of prescription revenue."""
    return segmentation.summarize_segments(Tables(spark, data_dir).segments)


def segmentation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score, cluster count and cluster sizes as a single row."""
    tables = Tables(spark, data_dir)
    return segmentation.compute_segmentation_metrics(
        tables.segments, tables.segment_model
    )


def segment_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each segment's prescribers by frequency and value for the value matrix chart."""
    return segmentation.build_value_matrix(Tables(spark, data_dir).segments)


def segment_drug_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prescriptions by therapeutic class and drug, with value per named segment."""
    tables = Tables(spark, data_dir)
    return segmentation.compute_drug_mix(tables.segments, tables.prescriptions)


def segment_field_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contacts to prescription value by region and segment to guide effort allocation."""
    tables = Tables(spark, data_dir)
    return segmentation.compute_field_effort(
        tables.segments, tables.activities, tables.territories
    )


def segment_migration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, days: int = 90
) -> DataFrame:
    """Report which prescribers moved up or down a segment in the last `days`, using a saved model.

    The model is loaded from `model_dir`. If none exists yet, the model for `data_dir` is saved
    there first, so later runs with the same `model_dir` produce comparable results.
    """
    tables = Tables(spark, data_dir)
    model_folder = output_folder(spark, model_dir)
    if not model_folder.has(SEGMENT_MODEL):
        tables.segment_model.save(spark, model_folder.path(SEGMENT_MODEL))
    model = SegmentModel.load(spark, model_folder.path(SEGMENT_MODEL))
    cutoff = F.date_sub(F.lit(tables.latest_rx_date), days)
    previous_rfm = prescribers.compute_rfm_as_of(tables.prescriptions, cutoff)
    return segmentation.compute_segment_migration(model, previous_rfm, tables.rfm)


def hcp_profile_slice(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[str] = (),
    specialties: Sequence[str] = ("Cardiology", "Oncology", "General Practice"),
    tiers: Sequence[str] = ("Tier 1", "Tier 2"),
    territories: Sequence[str] = (),
) -> DataFrame:
    """Return filtered prescriber details sorted by descending value. Empty filters are ignored."""
    return prescribers.filter_by_profile(
        Tables(spark, data_dir).segments,
        segment=segments,
        specialty=specialties,
        tier=tiers,
        territory_id=territories,
    )
