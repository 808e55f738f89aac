"""Test that bundling features into one byte preserves per-feature splits and histograms."""

import numpy as np
import pytest

from rxforge.models import binned_rows
from rxforge.models.bundles import FeatureBundles

BIN_COUNTS = [12, 100, 4, 30, 7]


def make_correlated_bins(seed):
    """Generate bins for a month, a value, and three derived features: quarter, coarse value, weekday."""
    month, value = np.random.default_rng(seed).integers([[12], [100]], size=(2, 4_000))
    return np.array(
        [month, value, month // 3, np.sqrt(value) * 3, month * 3 % 7]
    ).astype(np.uint8)


@pytest.mark.parametrize(
    "stay_related, sizes", [(True, [12, 100]), (False, [12, 100, 30])]
)
def test_bundles_correlated_features_losslessly(spark, stay_related, sizes):
    first_bins = make_correlated_bins(1)
    second_bins = make_correlated_bins(2)
    if not stay_related:
        second_bins[3] = first_bins[3]
    bundles = FeatureBundles(
        spark.sparkContext.parallelize([first_bins, second_bins], 2), BIN_COUNTS
    )
    assert bundles.sizes == sizes

    bins = np.hstack([first_bins, second_bins])
    residuals = np.arange(8_000.0) % 19 - 9
    block = binned_rows.Block(
        bins=bundles.packed(bins),
        tags=np.zeros(8_000, np.uint32),
        residuals=residuals,
        weights=np.empty(0),
    )
    for feature, split_bins in enumerate(bins):
        split = 0, *bundles.cuts(feature, 2)
        [(_, histograms)] = binned_rows._compute_histograms(
            [split], [1], (1, 0, 1.0), sizes, (1, 1), block
        )
        expected = [
            np.hstack(
                [
                    np.bincount(feature_bins, weights * (split_bins <= 2))
                    for feature_bins in bins
                ]
            )
            for weights in (1, residuals)
        ]
        assert np.array_equal(bundles.by_feature(histograms), expected)
