"""Compute relative rep scores, assign performance tiers and summarize the field force."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.functions.numbers import (
    to_exact_decimal,
    percent,
    rounded_mean,
    rounded_ratio,
    total,
)
from rxforge.operators.frames import explode_records, create_small_dataframe, union_all
from rxforge.operators.ordering import exact_quantiles
from rxforge.session import checkpoint_with_metrics

# Weight of each metric in the productivity score.
SCORE_WEIGHTS = {
    "total_activities": 0.15,
    "unique_hcps_covered": 0.20,
    "positive_outcome_rate": 0.20,
    "est_rx_lift_per_visit": 0.25,
    "territory_rx_revenue": 0.20,
}
NEUTRAL_SCORE = 50.0

# Performance tiers, from the lowest score quartile to the highest.
TIERS = ("Underperformer", "Average", "Above Average", "Top Performer")

# Metrics used to compare the top and bottom reps, keyed by report label.
COMPARED_METRICS = {
    "Avg Activities": "total_activities",
    "Avg HCPs Covered": "unique_hcps_covered",
    "Avg Visits": "total_visits",
    "Positive Outcome Rate": "positive_outcome_rate",
    "Avg Duration (min)": "avg_duration",
    "Productivity Score": "productivity_score",
}


def with_scores(
    features: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Min-max scale each metric to 0..100 across reps and add the weighted `productivity_score`.

    A missing or constant metric cannot differentiate reps, so it gets the neutral score of 50.
    """
    values = {
        metric: to_exact_decimal(
            metric if metric in features.columns else F.lit(None), digits=4
        )
        for metric in weights
    }
    min_max_exprs = {
        metric: F.array(F.min(value), F.max(value)) for metric, value in values.items()
    }
    features, ranges = checkpoint_with_metrics(features, **min_max_exprs)
    scores = {
        f"{metric}_score": _min_max_scale(values[metric], *ranges[metric])
        for metric in weights
    }
    weighted_sum = sum(
        to_exact_decimal(f"{metric}_score") * Decimal(str(weight))
        for metric, weight in weights.items()
    )
    return features.withColumns(scores).withColumn(
        "productivity_score", F.round(weighted_sum, 2).cast("double")
    )


def _min_max_scale(value: Column, low: Decimal | None, high: Decimal | None) -> Column:
    if low == high:
        return F.lit(NEUTRAL_SCORE)
    # Multiply by 100 because `percent` keeps two decimals of its operands and rates have four.
    return percent((value - low) * 100, F.lit((high - low) * 100))


def with_tiers(scored: DataFrame) -> DataFrame:
    """Add `performance_tier` by score quartile. Scores on a boundary fall in the lower tier."""
    *lower_tiers, top_tier = TIERS
    probabilities = {
        f"edge_{index}": (index + 1) / len(TIERS) for index in range(len(lower_tiers))
    }
    score = to_exact_decimal("productivity_score")
    edges = exact_quantiles(
        scored.select(score.alias("score")), "score", probabilities
    ).first()
    tiers = [
        F.when(score <= F.lit(edge), tier) for edge, tier in zip(edges, lower_tiers)
    ]
    return scored.withColumn("performance_tier", F.coalesce(*tiers, F.lit(top_tier)))


def get_top_reps(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` reps by productivity score, numbered from 1."""
    order_by = [F.desc("productivity_score"), "rep_id"]
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    columns = (
        "rep_id",
        "rep_name",
        "territory_id",
        "productivity_score",
        "performance_tier",
    )
    return scorecard.orderBy(*order_by).limit(n).select(position, *columns)


def compare_top_and_bottom(scored: DataFrame, n: int = 5) -> DataFrame:
    """Return each metric's mean for the top `n` and bottom `n` reps, and the difference."""
    groups = union_all(
        scored.orderBy(sort_order("productivity_score"), "rep_id")
        .limit(n)
        .withColumn("is_top", F.lit(is_top))
        for is_top, sort_order in ((True, F.desc), (False, F.asc))
    )
    values = explode_records(
        {"metric": F.lit(label), "value": to_exact_decimal(name, 4)}
        for label, name in COMPARED_METRICS.items()
    )
    top = F.when(F.col("is_top"), F.col("value"))
    bottom = F.when(~F.col("is_top"), F.col("value"))
    diff_numerator = F.sum(top) * F.count(bottom) - F.sum(bottom) * F.count(top)
    return (
        groups.select("is_top", values)
        .groupBy("metric")
        .agg(
            rounded_mean(top).alias("top_avg"),
            rounded_mean(bottom).alias("bottom_avg"),
            rounded_ratio(diff_numerator, F.count(top) * F.count(bottom)).alias(
                "difference"
            ),
        )
    )


def summarize_scores(scorecard: DataFrame) -> DataFrame:
    """Return one row with the rep count, mean score, mean HCP coverage and count per tier."""
    tier_counts = [
        F.count_if(F.col("performance_tier") == tier).alias(
            f"{tier.lower().replace(' ', '_')}_count"
        )
        for tier in reversed(TIERS)
    ]
    return scorecard.agg(
        F.count("*").alias("total_reps"),
        rounded_mean(to_exact_decimal("productivity_score")).alias(
            "avg_productivity_score"
        ),
        *tier_counts,
        rounded_mean("unique_hcps_covered", digits=1).alias("avg_hcp_coverage"),
    )


def build_score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Count reps per equal-width score bin, keeping empty bins. The last bin is right-inclusive."""
    schema = "bin int, bin_start double, bin_end double, rep_count bigint"
    score = to_exact_decimal("productivity_score")
    low, high = scored.agg(F.min(score), F.max(score)).first()
    if low is None:
        return create_small_dataframe(scored.sparkSession, [], schema)
    if low == high:
        low, high = low - Decimal("0.5"), high + Decimal("0.5")
    edges = [float(low + (high - low) * index / bins) for index in range(bins + 1)]
    empty_bins = [(index, edges[index], edges[index + 1], 0) for index in range(bins)]
    bin_index = F.least(
        F.floor((score - low) * bins / (high - low)), F.lit(bins - 1)
    ).cast("int")
    binned_reps = scored.select(bin_index.alias("bin"), F.lit(1).alias("rep_count"))
    return (
        union_all(
            [
                create_small_dataframe(scored.sparkSession, empty_bins, schema),
                binned_reps,
            ]
        )
        .groupBy("bin")
        .agg(
            F.max("bin_start").alias("bin_start"),
            F.max("bin_end").alias("bin_end"),
            total("rep_count").alias("rep_count"),
        )
    )
