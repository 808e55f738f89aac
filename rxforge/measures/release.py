"""Data quality checks to run on dashboard metrics before they are published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.functions.numbers import percent, round_float, rounded_mean
from rxforge.measures.evaluation import evaluate
from rxforge.measures.star import SourceFrames
from rxforge.operators import campaigns
from rxforge.operators.frames import explode_records, full_outer_join_all

# A bound is either a number or the column name of an expected value computed from the data.
Bound = float | str

DEFAULT_BOUNDS: dict[str, tuple[Bound, Bound]] = {
    "territories": ("defined_territories", "defined_territories"),
    "reps": ("planned_reps", "planned_reps"),
    "segmented_hcps": ("known_hcps", "known_hcps"),
    "segments": (5, 5),
    "contribution_pct": (100, 100),
    "max_penetration_pct": (0, 100),
    "max_reach_pct": (0, 100),
    "min_duration": (10, 90),
    "max_duration": (10, 90),
    "waterfall": ("incremental_revenue", "incremental_revenue"),
}


def run_release_checks(
    tables: SourceFrames, bounds: Mapping[str, tuple[Bound, Bound]] | None = None
) -> DataFrame:
    """Return one row per rule with its actual value, its bounds and a `passed` flag.

    `bounds` overrides the default bounds for the specified rules.
    """
    bounds = DEFAULT_BOUNDS | dict(bounds or {})
    if unknown_rules := bounds.keys() - DEFAULT_BOUNDS.keys():
        raise ValueError(f"Unknown release rules: {', '.join(sorted(unknown_rules))}")

    def to_double(bound: Bound) -> Column:
        return (F.col(bound) if isinstance(bound, str) else F.lit(bound)).cast("double")

    rules = explode_records(
        {
            "rule": F.lit(rule),
            "actual": to_double(rule),
            "low": to_double(low),
            "high": to_double(high),
        }
        for rule, (low, high) in bounds.items()
    )
    in_bounds = F.col("actual").between(F.col("low"), F.col("high"))
    return (
        _compute_check_metrics(tables)
        .select(rules)
        .withColumn("passed", F.coalesce(in_bounds, F.lit(False)))
    )


def _compute_check_metrics(tables: SourceFrames) -> DataFrame:
    """Return a single row with the actual and data-derived expected values for all rules."""
    rep_durations = tables.activities.groupBy("rep_id").agg(
        rounded_mean("duration_minutes").alias("duration")
    )
    segment_totals = tables.segments.groupBy("segment").agg(
        F.count("*").alias("hcps"), F.sum("monetary").alias("revenue")
    )
    segmented_revenue = F.when(F.col("segment").isNotNull(), F.col("revenue"))
    penetration = evaluate(
        tables,
        ["target_penetration", "territory_count"],
        by=["territory_id"],
        where={"is_known_territory": [True]},
    )
    return full_outer_join_all(
        [
            tables.sales.agg(F.count_distinct("territory_id").alias("territories")),
            tables.territories.agg(
                F.count("*").alias("defined_territories"),
                F.sum("assigned_rep_count").alias("planned_reps"),
            ),
            tables.hcps.agg(F.count("*").alias("known_hcps")),
            rep_durations.agg(
                F.count("*").alias("reps"),
                F.min("duration").alias("min_duration"),
                F.max("duration").alias("max_duration"),
            ),
            segment_totals.agg(
                F.coalesce(F.sum("hcps"), F.lit(0)).alias("segmented_hcps"),
                F.count("segment").alias("segments"),
                percent(F.sum(segmented_revenue), F.sum("revenue")).alias(
                    "contribution_pct"
                ),
            ),
            penetration.agg(
                round_float(100 * F.max("target_penetration")).alias(
                    "max_penetration_pct"
                )
            ),
            tables.campaigns.agg(
                F.max(campaigns.reach_pct()).alias("max_reach_pct"),
                F.sum(campaigns.added_revenue()).alias("waterfall"),
            ),
            evaluate(tables, ["incremental_revenue"]),
        ]
    )
