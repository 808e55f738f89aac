"""Prescriber analytics: RFM features, value concentration, reach and growth targets."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.columns import all_of, matches_selection
from rxforge.functions.numbers import to_money, sum_money, ratio, rounded_mean, total
from rxforge.operators.frames import join_lookup, union_all
from rxforge.operators.ordering import (
    add_running_sums,
    exact_quantiles,
    add_row_numbers,
)
from rxforge.session import checkpoint, checkpoint_with_metrics

PROFILE_ATTRIBUTES = ("specialty", "tier", "years_experience", "territory_id")
PEER_GROUP = ("specialty", "tier")

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


class RfmSnapshot(NamedTuple):
    features: DataFrame
    day: date | None


def compute_current_rfm(prescriptions: DataFrame) -> RfmSnapshot:
    """Compute recency, frequency and monetary (RFM) features per HCP as of the latest Rx date."""
    history, metrics = checkpoint_with_metrics(
        _aggregate_prescription_history(prescriptions), day=F.max("last_date")
    )
    return RfmSnapshot(
        _build_rfm_features(history, F.lit(metrics["day"])), metrics["day"]
    )


def compute_rfm_as_of(prescriptions: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute point-in-time RFM features from prescriptions on or before `as_of_date`."""
    return _build_rfm_features(
        _aggregate_prescription_history(
            prescriptions.where(F.col("prescription_date") <= as_of_date)
        ),
        as_of_date,
    )


def _build_rfm_features(history: DataFrame, as_of_date: Column) -> DataFrame:
    return history.select(
        "hcp_id",
        F.datediff(as_of_date, "last_date").alias("recency"),
        "frequency",
        "monetary",
        "avg_rx_value",
        "unique_drugs",
        "total_quantity",
        F.datediff("last_date", "first_date").alias("prescription_span"),
    )


def _aggregate_prescription_history(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.groupBy("hcp_id").agg(
        F.count("*").alias("frequency"),
        sum_money("total_value").alias("monetary"),
        rounded_mean("total_value").alias("avg_rx_value"),
        F.count_distinct("drug_name").alias("unique_drugs"),
        total("quantity").alias("total_quantity"),
        F.min("prescription_date").alias("first_date"),
        F.max("prescription_date").alias("last_date"),
    )


def with_profile(prescribers: DataFrame, hcps: DataFrame) -> DataFrame:
    """Add profile attributes, which are null for prescribers missing from the master data."""
    return prescribers.join(
        hcps.select("hcp_id", *PROFILE_ATTRIBUTES), "hcp_id", "left"
    )


def compute_value_concentration(prescriptions: DataFrame) -> DataFrame:
    """Rank prescribers by descending value, with cumulative shares of HCP count and value."""
    hcp_totals = prescriptions.groupBy("hcp_id").agg(
        sum_money("total_value").alias("monetary")
    )
    ranked, totals = add_running_sums(
        hcp_totals,
        [F.desc("monetary"), "hcp_id"],
        {"position": F.lit(1), "running_value": F.col("monetary")},
    )
    return ranked.withColumns(
        {
            "running_value": to_money("running_value"),
            "running_hcp_share": ratio("position", F.lit(totals["position"])),
            "running_value_share": ratio(
                "running_value", F.lit(totals["running_value"])
            ),
        }
    )


def estimate_reach(prescriptions: DataFrame) -> DataFrame:
    """Estimate distinct prescribers by drug and quarter. Null keys mark subtotals and the total.

    HyperLogLog sketches are built once per drug and quarter, then merged for the subtotals.
    """
    quarter = F.trunc("prescription_date", "quarter").alias("quarter_start")
    sketches = prescriptions.groupBy("drug_name", quarter).agg(
        F.count("*").alias("lines"),
        # Hash the IDs first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("hcp_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    keys = ("drug_name", "quarter_start")
    aggregates = (
        total("lines").alias("prescription_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_hcps"),
    )
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *aggregates
    )
    return union_all([subtotals, sketches.agg(*aggregates)])


def find_growth_targets(
    hcps: DataFrame,
    prescriptions: DataFrame,
    activities: DataFrame,
    max_per_territory: int = 5,
) -> DataFrame:
    """Return each territory's HCPs furthest below the median value for their specialty and tier."""
    hcp_totals = prescriptions.groupBy("hcp_id").agg(
        sum_money("total_value").alias("rx_value")
    )
    hcps_with_value = checkpoint(
        hcps.select("hcp_id", "territory_id", *PEER_GROUP)
        .join(hcp_totals, "hcp_id", "left")
        .fillna(0, ["rx_value"])
    )
    medians = exact_quantiles(
        hcps_with_value, "rx_value", {"peer_median": 0.5}, by=PEER_GROUP
    )
    # Spark pushes the row number limit down into each task before the shuffle.
    headroom_window = Window.partitionBy("territory_id").orderBy(
        F.desc("headroom"), "hcp_id"
    )
    targets = (
        join_lookup(hcps_with_value, medians, PEER_GROUP)
        .withColumn("headroom", F.col("peer_median") - F.col("rx_value"))
        .where((F.col("headroom") > 0) & F.col("territory_id").isNotNull())
        .withColumn("position", F.row_number().over(headroom_window))
        .where(F.col("position") <= max_per_territory)
    )
    last_contacts = activities.groupBy("hcp_id").agg(
        F.max("activity_date").alias("last_contact_date")
    )
    return targets.join(last_contacts, "hcp_id", "left").select(
        "territory_id",
        "position",
        "hcp_id",
        *PEER_GROUP,
        "rx_value",
        F.col("peer_median").cast("double"),
        F.col("headroom").cast("double"),
        "last_contact_date",
    )


def filter_by_profile(
    segments: DataFrame, **selections: Collection[str | None]
) -> DataFrame:
    """Filter prescribers by every non-empty selection and number them by descending value."""
    columns = (
        "specialty",
        "tier",
        "territory_id",
        "segment",
        "monetary",
        "frequency",
        "recency",
    )
    predicate = all_of(
        *(matches_selection(name, values) for name, values in selections.items())
    )
    profiles = segments.where(predicate).select("hcp_id", *columns)
    return add_row_numbers(profiles, [F.desc("monetary"), "hcp_id"]).rows
