"""Bundle correlated features so that they are stored and aggregated together.

Features such as date parts, or a value and its logarithm, have few distinct combinations. A bundle
dictionary-encodes them, so its features share one byte per row and one histogram. The encoding is
lossless: each feature's bins, splits and sums can be derived from those of its bundle.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_VALUES = 256

# Each combination is packed into a 64-bit key, one byte per feature.
_MAX_FEATURES = 8

# Candidate bundles come from one block, so leave headroom for combinations found only in others.
_MAX_PROPOSED_COMBINATIONS = 224

# Features count as correlated if they form at most this many combinations per individual bin.
_MAX_COMBINATIONS_PER_BIN = 2


class FeatureBundles:
    """Feature bundles for `blocks`, an RDD of bin matrices with one row per feature.

    `sizes` holds the number of combinations in each bundle, and `packed` converts a block to one
    row per bundle.
    """

    def __init__(self, blocks: RDD, bin_counts: Sequence[int]):
        groups = blocks.map(_group_related_features).first()
        distinct_keys = blocks.map(partial(_find_distinct_keys, groups)).treeReduce(
            _union_keys
        )
        bundles = []
        for group, keys in zip(groups, distinct_keys):
            if len(keys) <= _BYTE_VALUES:
                bundles.append((group, keys))
            else:
                bundles += [
                    ([i], np.arange(bin_counts[i], dtype=np.uint64)) for i in group
                ]
        self.sizes = [len(keys) for _, keys in bundles]
        self.packed = partial(_pack_bins, bundles)

        # Map each feature to its bundle and to its bin in each of that bundle's combinations.
        self._places = {
            feature: (
                bundle,
                (keys >> np.uint64(8 * byte)).astype(np.uint8).astype(int),
            )
            for bundle, (group, keys) in enumerate(bundles)
            for byte, feature in enumerate(reversed(group))
        }
        bundle_offsets = np.cumsum([0, *self.sizes])
        feature_offsets = np.cumsum([0, *bin_counts])
        self._sources, self._targets = np.hstack(
            [
                (
                    bundle_offsets[bundle] + np.arange(len(bins)),
                    feature_offsets[feature] + bins,
                )
                for feature, (bundle, bins) in self._places.items()
            ]
        )
        self._bin_total = feature_offsets[-1]

    def cuts(self, feature: int, split_bin: int) -> tuple[int, ...]:
        """Return the feature's bundle, then the combinations after which the split changes side."""
        bundle, bins = self._places[feature]
        return (
            bundle,
            *np.flatnonzero(np.diff(bins <= split_bin, append=False)).tolist(),
        )

    def by_feature(self, histogram: np.ndarray) -> np.ndarray:
        """Convert a histogram from one column per combination to one column per feature bin."""
        sums = np.zeros((len(histogram), self._bin_total), histogram.dtype)
        for feature_sums, bundle_sums in zip(sums, histogram):
            np.add.at(feature_sums, self._targets, bundle_sums[self._sources])
        return sums


def _group_related_features(bins: np.ndarray) -> list[list[int]]:
    """Greedily assign each feature to the first group where the joint cardinality stays low."""
    groups, codes = [], []
    for feature, feature_bins in enumerate(bins):
        for i, group in enumerate(groups):
            pairs = codes[i] * _BYTE_VALUES + feature_bins
            is_present = np.bincount(pairs) > 0
            num_bins = sum(
                np.count_nonzero(np.bincount(arr)) for arr in (codes[i], feature_bins)
            )
            max_cardinality = min(
                _MAX_COMBINATIONS_PER_BIN * num_bins, _MAX_PROPOSED_COMBINATIONS
            )
            if len(group) < _MAX_FEATURES and is_present.sum() <= max_cardinality:
                group.append(feature)
                codes[i] = is_present.cumsum()[pairs]
                break
        else:
            groups.append([feature])
            codes.append(feature_bins.astype(int))
    return groups


def _keys(bins: np.ndarray) -> np.ndarray:
    return sum(
        row.astype(np.uint64) << np.uint64(8 * byte)
        for byte, row in enumerate(bins[::-1])
    )


def _find_distinct_keys(
    groups: Sequence[list[int]], bins: np.ndarray
) -> list[np.ndarray]:
    """Return each group's distinct keys, capped at one over the limit to detect overflow."""
    return [np.unique(_keys(bins[group]))[: _BYTE_VALUES + 1] for group in groups]


def _union_keys(
    first: Sequence[np.ndarray], second: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.union1d(*pair)[: _BYTE_VALUES + 1] for pair in zip(first, second)]


def _pack_bins(
    bundles: Sequence[tuple[list[int], np.ndarray]], bins: np.ndarray
) -> np.ndarray:
    return np.array(
        [keys.searchsorted(_keys(bins[group])) for group, keys in bundles], np.uint8
    )
