"""Segment prescribers by behaviour and profile the resulting segments.

The `rfm` argument holds RFM features with one row per prescriber, and is scanned multiple times.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rxforge.functions.numbers import (
    to_exact_decimal,
    to_money,
    sum_money,
    or_zero,
    percent,
    ratio,
    rounded_mean,
    total,
    population_variance,
)
from rxforge.models import kmeans
from rxforge.models.points import Points, nearest_centroid_column, hash_to_uniform
from rxforge.models.silhouette import mean_silhouettes
from rxforge.operators.frames import join_lookup, create_small_dataframe
from rxforge.operators.ordering import add_row_numbers
from rxforge.sources import filesystem
from rxforge.sources.datasets import SEGMENTATION_METRICS

FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_rx_value",
    "unique_drugs",
    "total_quantity",
)
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

# Segment names from best to worst, and the weights of the score used to rank clusters.
SEGMENT_NAMES = ("Champions", "Loyal HCPs", "High Potential", "At Risk", "Low Value")
FREQUENCY_WEIGHT = 0.3
MONETARY_WEIGHT = 0.4
RECENCY_WEIGHT = -0.3

SEGMENT_COUNT = len(SEGMENT_NAMES)
N_INIT = 10
SEED = 42

_SEGMENT_VALUE_COLUMNS = (
    "champions_value",
    "loyal_value",
    "high_potential_value",
    "at_risk_value",
    "low_segment_value",
)


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature, with nulls treated as 0."""

    means: list[float]
    deviations: list[float]
    hcp_count: int

    @classmethod
    def fit(cls, rfm: DataFrame) -> "Scaling":
        features = [_feature_or_zero(name) for name in FEATURES]
        means = F.array(*(or_zero(F.avg(feature)) for feature in features))
        stddevs = F.array(
            *(F.sqrt(population_variance(feature)) for feature in features)
        )
        return cls(*rfm.agg(means, stddevs, F.count("*")).first())

    def scores(self) -> dict[str, Column]:
        """Return a z-score column per feature. Zero-variance features always score 0."""
        return {
            z_col: (_feature_or_zero(name) - mean) / stddev if stddev else F.lit(0.0)
            for z_col, name, mean, stddev in zip(
                Z_SCORE_COLUMNS, FEATURES, self.means, self.deviations
            )
        }


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: feature scaling, centroids and segment names.

    It has `segment_count` centroids, or fewer if there were too few distinct feature vectors.
    """

    scaling: Scaling
    centres: list[list[float]]
    names: list[str]
    segment_count: int

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add each prescriber's `cluster` and `segment`."""
        return _with_segment_names(
            _with_cluster(rfm, self.scaling, self.centres), self.names
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        params = json.loads(filesystem.read_text(spark, path))
        return cls(Scaling(**params.pop("scaling")), **params)


def fit_segments(rfm: DataFrame, segment_count: int = SEGMENT_COUNT) -> SegmentModel:
    """Cluster prescribers with k-means and label the clusters by weighted RFM score."""
    scaling = Scaling.fit(rfm)
    if not scaling.hcp_count:
        return SegmentModel(
            scaling, [[0.0] * len(FEATURES)], [SEGMENT_NAMES[0]], segment_count
        )
    with _to_weighted_points(rfm, scaling) as points:
        clusterings = kmeans.fit(points, [segment_count], N_INIT, SEED)
    centroids = clusterings[segment_count].centres.tolist()
    names = label_clusters(_with_cluster(rfm, scaling, centroids), len(centroids))
    return SegmentModel(scaling, centroids, names, segment_count)


def standardize_features(rfm: DataFrame) -> DataFrame:
    """Return z-scores of the six clustering features for each prescriber."""
    return rfm.withColumns(Scaling.fit(rfm).scores()).select("hcp_id", *Z_SCORE_COLUMNS)


def get_segment_names(segment_count: int) -> list[str]:
    """Return segment names from best to worst, numbering any beyond `SEGMENT_NAMES`."""
    fallback_names = (
        f"Segment {index + 1}" for index in range(len(SEGMENT_NAMES), segment_count)
    )
    return [*SEGMENT_NAMES[:segment_count], *fallback_names]


def label_clusters(clustered: DataFrame, cluster_count: int) -> list[str | None]:
    """Return the segment name for each cluster index, or None for an empty cluster.

    Monetary value and recency are normalized by the highest cluster mean. Frequency is not
    normalized, so it usually dominates the ranking.
    """
    rfm_cols = ("frequency", "monetary", "recency")
    means = [F.avg(_feature_or_zero(name)).alias(name) for name in rfm_cols]
    clusters = clustered.groupBy("cluster").agg(*means).collect()

    def normalize(cluster: Row, name: str) -> float:
        max_mean = max(row[name] for row in clusters)
        return cluster[name] / max_mean if max_mean else 0.0

    def score_cluster(cluster: Row) -> float:
        return (
            FREQUENCY_WEIGHT * cluster.frequency
            + MONETARY_WEIGHT * normalize(cluster, "monetary")
            + RECENCY_WEIGHT * normalize(cluster, "recency")
        )

    ranking = sorted(clusters, key=lambda row: (-score_cluster(row), row.cluster))
    names = dict(
        zip((row.cluster for row in ranking), get_segment_names(cluster_count))
    )
    return [names.get(cluster) for cluster in range(cluster_count)]


def sweep_segment_counts(
    rfm: DataFrame, k_values: Sequence[int] = range(2, 10)
) -> DataFrame:
    """Compute inertia and silhouette score for each k above 1 and below the distinct point count."""
    scaling = Scaling.fit(rfm)
    points = _to_weighted_points(rfm, scaling)
    valid_k_values = [k for k in k_values if 1 < k < points.point_count]
    rows = []
    if valid_k_values:
        with points:
            clusterings = kmeans.fit(points, valid_k_values, N_INIT, SEED)
            silhouettes = mean_silhouettes(points, list(clusterings.values()))
        rows = [
            (k, scaling.hcp_count, clustering.inertia, round(silhouette, 4))
            for (k, clustering), silhouette in zip(clusterings.items(), silhouettes)
        ]
    schema = "k int, hcp_count bigint, inertia double, silhouette double"
    return create_small_dataframe(rfm.sparkSession, rows, schema)


def compute_deterministic_segments(
    rfm: DataFrame, segment_count: int = SEGMENT_COUNT, max_iterations: int = 20
) -> DataFrame:
    """Segment without a random seed, initializing k-means from monetary quantile buckets."""
    scaling = Scaling.fit(rfm)
    refined = kmeans.Refinement([0], np.zeros((1, len(FEATURES))), 0)
    if scaling.hcp_count:
        ranked = add_row_numbers(rfm, ["monetary", "hcp_id"], start=0).rows
        initial_cluster = F.expr(f"position * {segment_count} div {scaling.hcp_count}")
        z_scores = list(scaling.scores().values())
        with Points(
            ranked, z_scores, F.lit(1), initial_cluster, scaling.hcp_count
        ) as points:
            refined = kmeans.refine_clusters(points, segment_count, max_iterations)
    clustered = (
        rfm.withColumns(scaling.scores())
        .withColumn("winner", nearest_centroid_column(Z_SCORE_COLUMNS, refined.centres))
        .withColumn("cluster", F.lit(refined.clusters)[F.col("winner.index")])
    )
    return _with_segment_names(
        clustered, label_clusters(clustered, segment_count)
    ).select(
        "hcp_id",
        "cluster",
        "segment",
        F.sqrt("winner.squared_distance").alias("distance"),
        F.lit(refined.rounds).alias("rounds"),
    )


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's size, feature means and revenue share."""
    profiles = segments.groupBy("segment").agg(
        F.count("*").alias("hcp_count"),
        rounded_mean("recency").alias("avg_recency"),
        rounded_mean("frequency").alias("avg_frequency"),
        rounded_mean("monetary").alias("avg_monetary"),
        rounded_mean(to_exact_decimal("avg_rx_value")).alias("avg_rx_value"),
        sum_money("monetary").alias("total_revenue"),
        rounded_mean("unique_drugs").alias("avg_unique_drugs"),
    )

    def percent_of_total(name: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per segment.
        return percent(name, F.sum(name).over(Window.partitionBy()))

    return profiles.withColumns(
        {
            "revenue_contribution_pct": percent_of_total("total_revenue"),
            "hcp_pct": percent_of_total("hcp_count"),
        }
    )


def compute_segmentation_metrics(segments: DataFrame, model: SegmentModel) -> DataFrame:
    """Return one row with the cluster count, silhouette score and size of each segment."""
    sizes = dict(segments.groupBy("segment").count().collect())
    silhouette = None
    if len(sizes) > 1:
        cluster_sizes = [sizes[name] for name in model.names]
        clustering = kmeans.Clustering(np.array(model.centres), np.array(cluster_sizes))
        with _to_weighted_points(segments, model.scaling) as points:
            silhouette = round(mean_silhouettes(points, [clustering])[0], 4)
    segment_sizes = [sizes.get(name, 0) for name in SEGMENT_NAMES]
    row = (model.segment_count, silhouette, sum(sizes.values()), *segment_sizes)
    return create_small_dataframe(
        segments.sparkSession, [row], SEGMENTATION_METRICS.schema
    )


def compute_segment_migration(
    model: SegmentModel, previous_rfm: DataFrame, rfm: DataFrame
) -> DataFrame:
    """Compare each prescriber's current and previous segment, assigned by the same model."""
    snapshot_cols = ("recency", "frequency", "monetary", "segment")
    previous = model.assign(previous_rfm).select(
        "hcp_id", *(F.col(name).alias(f"earlier_{name}") for name in snapshot_cols)
    )
    current = model.assign(rfm).select(
        "hcp_id", F.col("segment").alias("current_segment")
    )
    ranking = F.lit(get_segment_names(model.segment_count))
    old_rank, new_rank = (
        F.array_position(ranking, F.col(f"{t}_segment")) for t in ("earlier", "current")
    )
    direction = (
        F.when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    movement = F.when(old_rank.isNull(), "new").otherwise(direction)
    return previous.join(current, "hcp_id", "right").withColumn("movement", movement)


def compute_drug_mix(segments: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Aggregate prescriptions by therapeutic class and drug, pivoting value by named segment."""
    drug_keys = ("therapeutic_class", "drug_name")
    per_prescriber = prescriptions.groupBy(*drug_keys, "hcp_id").agg(
        F.count("*").alias("lines"),
        F.count("total_value").alias("valued_lines"),
        F.sum("total_value").alias("value"),
    )
    segment_values = [
        sum_money(F.when(F.col("segment") == segment, F.col("value"))).alias(name)
        for segment, name in zip(SEGMENT_NAMES, _SEGMENT_VALUE_COLUMNS)
    ]
    return (
        join_lookup(per_prescriber, segments.select("hcp_id", "segment"), ["hcp_id"])
        .groupBy(*drug_keys)
        .agg(
            F.sum("lines").alias("prescription_count"),
            F.count("*").alias("prescriber_count"),
            sum_money("value").alias("total_rx_value"),
            ratio(F.sum("value"), F.sum("valued_lines")).alias(
                "avg_rx_per_transaction"
            ),
            *segment_values,
        )
    )


def compute_field_effort(
    segments: DataFrame, activities: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute each segment's share of prescription value and rep contacts within its region."""
    hcp_contacts = activities.groupBy("hcp_id").agg(
        F.count("*").alias("contacts"), F.sum("duration_minutes").alias("minutes")
    )
    with_region = join_lookup(
        segments, territories.select("territory_id", "region"), ["territory_id"]
    )
    totals = (
        join_lookup(with_region, hcp_contacts, ["hcp_id"])
        .groupBy("region", "segment")
        .agg(
            F.count("*").alias("hcp_count"),
            F.count_if(F.isnull("contacts")).alias("uncontacted_hcps"),
            F.sum("monetary").alias("rx_value"),
            F.sum("contacts").alias("contacts"),
            F.sum("minutes").alias("contact_minutes"),
        )
    )
    # Zero-fill missing segments: explode each row over all named segments, summing only the match.
    all_segments = F.explode(
        F.array_union(F.lit(list(SEGMENT_NAMES)), F.array("segment"))
    )
    is_match = F.col("segment") == F.col("listed")
    zero_filled = (
        totals.withColumn("listed", all_segments)
        .groupBy("region", F.col("listed").alias("segment"))
        .agg(
            *(
                total(F.when(is_match, F.col(name))).alias(name)
                for name in totals.columns[2:]
            )
        )
    )
    region_window = Window.partitionBy("region")
    return zero_filled.withColumns(
        {
            "rx_value": to_money("rx_value"),
            "region_hcps": F.sum("hcp_count").over(region_window),
            "region_rx_value": to_money(F.sum("rx_value").over(region_window)),
            "region_contacts": F.sum("contacts").over(region_window),
            "value_share": or_zero(
                ratio("rx_value", F.sum("rx_value").over(region_window))
            ),
            "effort_share": or_zero(
                ratio("contacts", F.sum("contacts").over(region_window))
            ),
        }
    )


def build_value_matrix(segments: DataFrame) -> DataFrame:
    """Build a 2D histogram of frequency and monetary value per segment, with power-of-two bins.

    Plotting one point per prescriber does not scale, while the number of bins stays small.
    """

    def bin_lower_bound(name: str) -> Column:
        exponent = F.length(F.bin(F.floor(name).cast("bigint"))) - 1
        return (
            F.when(F.col(name) >= 1, F.pow(F.lit(2), exponent))
            .otherwise(0)
            .cast("bigint")
        )

    bin_cols = [
        bin_lower_bound(name).alias(f"{name}_from")
        for name in ("frequency", "monetary")
    ]
    return segments.groupBy("segment", *bin_cols).agg(
        F.count("*").alias("hcp_count"), sum_money("monetary").alias("total_revenue")
    )


def _feature_or_zero(feature: str) -> Column:
    return or_zero(F.col(feature).cast("double"))


def _to_weighted_points(rfm: DataFrame, scaling: Scaling) -> Points:
    """Deduplicate feature vectors into points weighted by prescriber count."""
    distinct_df = rfm.groupBy(
        *(_feature_or_zero(name).alias(name) for name in FEATURES)
    ).count()
    z_scores = list(scaling.scores().values())
    uniform_draw = hash_to_uniform(*FEATURES, F.lit(SEED))
    return Points(
        distinct_df, z_scores, F.col("count"), uniform_draw, scaling.hcp_count
    )


def _with_cluster(
    rfm: DataFrame, scaling: Scaling, centroids: list[list[float]]
) -> DataFrame:
    scaled = rfm.withColumns(scaling.scores())
    return scaled.withColumn(
        "cluster", nearest_centroid_column(Z_SCORE_COLUMNS, centroids)["index"]
    ).drop(*Z_SCORE_COLUMNS)


def _with_segment_names(clustered: DataFrame, names: list[str | None]) -> DataFrame:
    return clustered.withColumn(
        "segment", F.lit(names).cast("array<string>")[F.col("cluster")]
    )
