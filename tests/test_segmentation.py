"""Test segmentation against in-memory reference implementations of k-means and the silhouette score."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.models import segmentation
from rxforge.models.layout import ROWS_PER_TASK_SETTING
from rxforge.models.points import Points
from rxforge.models.segmentation import FEATURES, SEGMENT_NAMES, SegmentModel
from rxforge.plans import prescribers
from rxforge.plans.tables import SEGMENT_MODEL, Tables
from rxforge.sources import datasets
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    stage_sizes,
    run_report_sql,
    write_source,
)


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def run_lloyd_kmeans(points, labels, max_iterations):
    """Return the final labels, each point's distance to its centroid, and the iteration count."""
    for iteration in range(1, max_iterations + 1):
        clusters = np.unique(labels)
        distances = pairwise_distances(
            points, np.array([points[labels == c].mean(0) for c in clusters])
        )
        labels, previous_labels = clusters[distances.argmin(axis=1)], labels
        if (labels == previous_labels).all() or iteration == max_iterations:
            return labels, distances.min(axis=1), iteration


def compute_best_inertia(points, k):
    """Return the lowest inertia across ten k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        _, distances, _ = run_lloyd_kmeans(
            points, pairwise_distances(points, centroids).argmin(axis=1), 300
        )
        inertias.append((distances**2).sum())
    return min(inertias)


def compute_silhouette_scores(points, clusterings):
    scores = []
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        scores.append(
            [
                compute_point_silhouette(distances, labels, labels[index])
                for labels in clusterings
            ]
        )
    return np.mean(scores, axis=0)


def compute_point_silhouette(distances, labels, label):
    sizes = np.bincount(labels)
    sums = np.bincount(labels, distances)
    intra_dist = sums[label] / max(sizes[label] - 1, 1)
    inter_dist = np.delete(sums / sizes, label).min()
    return (
        (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        if sizes[label] > 1
        else 0
    )


def silhouette(points, labels):
    return compute_silhouette_scores(points, [labels])[0]


def name_clusters_by_score(features, labels):
    clusters = np.unique(labels)
    recency, frequency, monetary = np.array(
        [features[labels == c, :3].mean(0) for c in clusters]
    ).T
    scores = (
        0.3 * frequency
        + 0.4 * monetary / monetary.max()
        - 0.3 * recency / recency.max()
    )
    names = dict(zip(clusters[np.argsort(-scores, kind="stable")], SEGMENT_NAMES))
    return [names[label] for label in labels]


def build_feature_matrix(rows):
    return np.array([[float(row[name] or 0) for name in FEATURES] for row in rows])


def standardize(features):
    return (features - features.mean(axis=0)) / features.std(axis=0)


def test_segments_are_independent_of_row_order(spark, sample_dir):
    rfm = Tables(spark, sample_dir).rfm
    first_model, second_model = (
        segmentation.fit_segments(df) for df in (rfm, rfm.repartition(7))
    )
    assert_same_rows(
        first_model.assign(rfm).collect(), second_model.assign(rfm).collect()
    )


def test_sweep_inertia_matches_reference_kmeans(spark, sample_dir):
    points = standardize(
        build_feature_matrix(run_report_sql("hcp_rfm_features", sample_dir))
    )
    sweep = prescribers.segment_count_sweep(spark, sample_dir).collect()
    assert [(row.k, row.hcp_count) for row in sweep] == [
        (k, len(points)) for k in range(2, 10)
    ]
    for row in sweep:
        assert row.inertia == pytest.approx(
            compute_best_inertia(points, row.k), rel=0.1
        )


def test_sweep_and_metrics_match_exact_silhouette(spark, medium_dir):
    rows = Tables(spark, medium_dir).segments.collect()
    exact_score = silhouette(
        standardize(build_feature_matrix(rows)), np.array([row.cluster for row in rows])
    )
    sizes = Counter(row.segment for row in rows)
    expected_score = pytest.approx(exact_score, abs=0.002)
    metrics = prescribers.segmentation_metrics(spark, medium_dir).collect()
    assert metrics == [
        (5, expected_score, len(rows), *(sizes[name] for name in SEGMENT_NAMES))
    ]
    assert (
        prescribers.segment_count_sweep(spark, medium_dir, 5, 5).first().silhouette
        == expected_score
    )


def test_seedless_segments_match_lloyds_algorithm(spark, data_dir):
    rfm = sorted(
        run_report_sql("hcp_rfm_features", data_dir),
        key=lambda r: (r["monetary"], r["hcp_id"]),
    )
    features = build_feature_matrix(rfm)
    labels, distances, n_iter = run_lloyd_kmeans(
        standardize(features), 5 * np.arange(len(rfm)) // len(rfm), 20
    )
    expected = [
        (row["hcp_id"], *result, n_iter)
        for row, *result in zip(
            rfm, labels, name_clusters_by_score(features, labels), distances
        )
    ]
    assert_same_rows(
        prescribers.seedless_hcp_segments(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rows = [
        (f"H{profile}-{copy}", 1, profile + 1, 10)
        for profile in range(distinct)
        for copy in range(4)
    ]
    rfm = make_df(spark, datasets.RFM_FEATURES, rows)
    model = segmentation.fit_segments(rfm)
    sizes = Counter(row.segment for row in model.assign(rfm).collect())
    assert sizes == dict.fromkeys(SEGMENT_NAMES[:distinct], 4)
    metrics = segmentation.compute_segmentation_metrics(
        model.assign(rfm), model
    ).first()
    assert metrics[:3] == (5, 1.0 if distinct > 1 else None, len(rows))
    k_values = [row.k for row in segmentation.sweep_segment_counts(rfm).collect()]
    assert k_values == list(range(2, distinct))


def test_constant_features_standardize_to_zero_across_partitions(spark):
    constants = [f"1 AS {name}" for name in FEATURES]
    rfm = spark.range(0, 3 * 49, numPartitions=3).selectExpr("id AS hcp_id", *constants)
    assert segmentation.Scaling.fit(rfm).deviations == [0] * 6
    assert segmentation.standardize_features(rfm).drop(
        "hcp_id"
    ).distinct().collect() == [(0,) * 6]


def test_segments_beyond_the_fifth_are_numbered_and_rank_last(spark):
    rfm = make_df(
        spark, datasets.RFM_FEATURES, [(f"H{n}", 0, 10 * n, 0) for n in range(1, 7)]
    )
    model = segmentation.fit_segments(rfm, 6)
    segments = model.assign(rfm).orderBy(F.desc("frequency"))
    assert [row.segment for row in segments.collect()] == [*SEGMENT_NAMES, "Segment 6"]
    migrations = segmentation.compute_segment_migration(
        model, rfm.withColumn("frequency", F.lit(10)), rfm
    )
    assert Counter(row.movement for row in migrations.collect()) == {"same": 1, "up": 5}


def test_migration_scores_previous_snapshot_with_saved_model(spark, data_dir, tmp_path):
    migrations = prescribers.segment_migration(
        spark, data_dir, str(tmp_path / "model")
    ).collect()
    model = SegmentModel.load(spark, str(tmp_path / "model" / SEGMENT_MODEL))
    current_rfm = run_report_sql("hcp_rfm_features", data_dir)
    features = build_feature_matrix(current_rfm)

    def predict_segment(row):
        point = (build_feature_matrix([row]) - features.mean(axis=0)) / features.std(
            axis=0
        )
        return model.names[pairwise_distances(point, np.array(model.centres)).argmin()]

    prescriptions = run_report_sql("clean_prescriptions", data_dir)
    cutoff = max(rx["prescription_date"] for rx in prescriptions) - timedelta(90)
    prescriptions = [rx for rx in prescriptions if rx["prescription_date"] <= cutoff]
    recency_offset_days = (
        cutoff - max(rx["prescription_date"] for rx in prescriptions)
    ).days
    raw_rows = [
        {**rx, "line_no": 1, "prescription_date": str(rx["prescription_date"])}
        for rx in prescriptions
    ]
    write_source(tmp_path, datasets.RAW_PRESCRIPTIONS, raw_rows)
    write_source(tmp_path, datasets.RAW_HCPS, [])
    previous_rfm_by_hcp = {
        row["hcp_id"]: row | {"recency": row["recency"] + recency_offset_days}
        for row in run_report_sql("hcp_rfm_features", str(tmp_path))
    }

    def build_expected_migration(current):
        previous = previous_rfm_by_hcp.get(current["hcp_id"])
        if previous is None:
            return (
                current["hcp_id"],
                None,
                None,
                None,
                None,
                predict_segment(current),
                "new",
            )
        rank_gain = SEGMENT_NAMES.index(
            predict_segment(previous)
        ) - SEGMENT_NAMES.index(predict_segment(current))
        values = (
            previous[name] for name in ("hcp_id", "recency", "frequency", "monetary")
        )
        return (
            *values,
            predict_segment(previous),
            predict_segment(current),
            ["same", "up", "down"][np.sign(rank_gain)],
        )

    assert_same_rows(migrations, map(build_expected_migration, current_rfm))


def test_points_aggregation_caps_task_count_by_parallelism(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: "2"}):
        points = Points(spark.range(1_000), [F.col("id")], F.lit(1), F.lit(0), 1_000)
    with stage_sizes(spark) as task_counts:
        assert points.total(lambda block: block.coordinates.sum(axis=0)).tolist() == [
            499_500
        ]
    assert max(task_counts) <= max(spark.sparkContext.defaultParallelism, 8)
