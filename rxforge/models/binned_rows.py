"""Binned training rows in blocks of at most one byte per feature, and their tree histograms.

Values are quantized to integers before aggregation, so sums are exact and independent of row
order and the number of tasks.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import islice
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from rxforge.models.bundles import FeatureBundles
from rxforge.models.layout import get_aggregation_partitions
from rxforge.session import get_shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256

_BATCHES_PER_BLOCK = 12
_TASKS_PER_REDUCER = 16
_TREES_PER_CHECKPOINT = 25

# Up to this many histograms across all tasks are merged on the driver to avoid a shuffle stage.
_MAX_UNSHUFFLED_HISTOGRAMS = 16

# A worker holds more Python objects than this only when it has just imported libraries.
_MAX_UNFROZEN_OBJECTS = 20_000

# A feature's tail is its lowest or highest bins whose cumulative row count is within both limits.
_MAX_TAIL_ROWS = 25_000
_MAX_TAIL_SHARE = 0.005

# A feature crosstab is only faster while it is dense and fits in the CPU cache.
_MIN_ROWS_PER_CELL = 3
_MAX_CELLS = 2**15

# A quantized total uses this many of a double's 53 bits, leaving headroom for residuals to grow.
_TOTAL_BITS = 49

# (node, feature, last bin that goes left). Split k of a tree creates nodes 2k+1 and 2k+2.
# A split on a bundle lists every bin after which the side changes, so it may have several.
NodeSplit = tuple[int, ...]

# A random multiplier and offset that permute the row tags, and the fraction of rows to sample.
SampleSpec = tuple[int, int, float]

# A block's `bins` have a row per feature or bundle, and a column per example. Its `weights` are
# empty if all are 1. It is a stdlib type so that executors can unpickle it without this package.
Block = SimpleNamespace
_BLOCK_FIELDS = ("bins", "tags", "residuals", "weights")


class BinnedRows:
    """Context manager that caches all `row_count` binned rows and residuals on the executors.

    `train_df` has one feature column per entry in `edges`, followed by a pseudorandom `tag`, the
    `label` and an optional `weight`.

    Many splits only separate a few outliers from a large node. The driver therefore keeps a copy
    of the rows in each feature's tails, so nodes containing only those rows need no full scan.
    """

    def __init__(
        self, train_df: DataFrame, edges: Sequence[np.ndarray], row_count: int
    ):
        get_shared_dir(train_df.sparkSession)
        num_tasks = get_aggregation_partitions(train_df.sparkSession, row_count)
        schema = ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        batches = train_df.mapInArrow(partial(_bin_batches, edges), schema).repartition(
            num_tasks
        )
        self._blocks = batches.rdd.mapPartitions(partial(_build_blocks, len(edges)))
        self._superseded = []
        self._tasks = num_tasks
        self._is_weighted = "weight" in train_df.columns
        self._trees = 0
        self.bin_counts = [len(feature_edges) + 1 for feature_edges in edges]

    def __enter__(self) -> "BinnedRows":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        total_weight, sum_squares = self._blocks.map(
            _sum_weights_and_squared_residuals
        ).sum()
        self.weight_unit = (
            _quantization_step(total_weight) if self._is_weighted else 1.0
        )
        self.residual_unit = _quantization_step(math.sqrt(total_weight * sum_squares))
        self._bundles = FeatureBundles(
            self._blocks.map(attrgetter("bins")), self.bin_counts
        )
        self._tails = self._collect_tails()
        self._change(partial(_map_bins, self._bundles.packed))
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded.append(self._blocks)
        self._release()

    def histograms(
        self, forks: Sequence[NodeSplit], sizes: Mapping[int, float], draw: SampleSpec
    ) -> dict:
        """Return each node's count, weight and weighted residual per bin over its sampled rows.

        These are the first row and last two rows of a matrix; if unweighted, the count doubles as
        the weight. The bins of all features are concatenated as columns. `sizes` maps each node to
        its sampled row count, or infinity if unknown.
        """
        forks = self._on_bundles(forks)
        widths = self._bundles.sizes
        units, sums = (self.weight_unit, self.residual_unit), {}
        if small_nodes := [
            node for node, size in sizes.items() if size <= len(self._tails.tags)
        ]:
            tail_hists = _compute_histograms(
                forks, small_nodes, draw, widths, units, self._tails
            )
            sums = {
                node: hist
                for node, hist in tail_hists
                if hist[0, : widths[0]].sum() == sizes[node]
            }
        if remaining_nodes := [node for node in sizes if node not in sums]:
            aggregate_block = partial(
                _compute_histograms, forks, remaining_nodes, draw, widths, units
            )
            sums |= self._total(aggregate_block, len(remaining_nodes))
            self._release()
        return {node: self._bundles.by_feature(hist) for node, hist in sums.items()}

    def subtract(self, forks: Sequence[NodeSplit], leaves: Mapping[int, float]) -> None:
        """Subtract each row's leaf value from its residual."""
        self._change(partial(_update_residuals, self._on_bundles(forks), leaves))
        self._trees += 1
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def _on_bundles(self, forks: Sequence[NodeSplit]) -> list[NodeSplit]:
        return [(node, *self._bundles.cuts(*split)) for node, *split in forks]

    def _change(self, transform: Callable[[Block], Block]) -> None:
        self._tails = transform(self._tails)
        self._superseded.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

    def _total(
        self, aggregate_block: Callable[[Block], Iterator], node_count: int
    ) -> dict:
        hists = self._blocks.mapPartitions(_with_gc_freeze).flatMap(aggregate_block)
        if self._tasks * node_count <= _MAX_UNSHUFFLED_HISTOGRAMS:
            return hists.reduceByKeyLocally(np.add)
        return hists.reduceByKey(
            np.add, math.ceil(self._tasks / _TASKS_PER_REDUCER)
        ).collectAsMap()

    def _collect_tails(self) -> Block:
        counts = self._blocks.map(_count_rows_by_bin).treeReduce(np.add)
        prefix_sums = counts.cumsum(axis=1)
        suffix_sums = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        max_rows = min(_MAX_TAIL_ROWS, _MAX_TAIL_SHARE * counts[0].sum())
        is_tail = np.minimum(prefix_sums, suffix_sums) <= max_rows
        parts = [
            vars(part)
            for part in self._blocks.map(partial(_filter_by_bins, is_tail)).collect()
        ]
        return Block(
            **{
                name: np.hstack([part[name] for part in parts])
                for name in _BLOCK_FIELDS
            }
        )

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def _quantization_step(total: float) -> float:
    return 2.0 ** (math.frexp(total)[1] - _TOTAL_BITS)


def _bin_batches(
    edges: Sequence[np.ndarray], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = [
            col_edges.searchsorted(col.to_numpy())
            for col_edges, col in zip(edges, batch.columns)
        ]
        arrays = (
            np.array(bins, np.uint8),
            batch["tag"].to_numpy().astype(np.uint32),
            batch["label"].to_numpy(),
            (
                batch["weight"].to_numpy()
                if "weight" in batch.schema.names
                else np.empty(0)
            ),
        )
        yield pa.record_batch([[array.tobytes()] for array in arrays], _BLOCK_FIELDS)


def _build_blocks(features: int, batches: Iterator) -> Iterator[Block]:
    while group := list(islice(batches, _BATCHES_PER_BLOCK)):
        bins, tags, residuals, weights = zip(*group)
        yield Block(
            bins=np.hstack(
                [np.frombuffer(buf, np.uint8).reshape(features, -1) for buf in bins]
            ),
            tags=np.frombuffer(b"".join(tags), np.uint32),
            residuals=np.frombuffer(b"".join(residuals)),
            weights=np.frombuffer(b"".join(weights)),
        )


def _with_gc_freeze(blocks: Iterator[Block]) -> Iterator[Block]:
    """Freeze tracked objects so the worker's GC does not rescan imported modules after each task."""
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    return blocks


def _sum_weights_and_squared_residuals(block: Block) -> np.ndarray:
    weights = block.weights if block.weights.size else np.ones_like(block.residuals)
    return np.array([weights.sum(), (weights * block.residuals**2).sum()])


def _count_rows_by_bin(block: Block) -> np.ndarray:
    return np.array([np.bincount(bins, minlength=MAX_BINS) for bins in block.bins])


def _filter_by_bins(is_wanted: np.ndarray, block: Block) -> Block:
    """Keep the rows where any feature falls in a bin selected by `is_wanted`."""
    mask = np.any(
        [bin_mask[bins] for bin_mask, bins in zip(is_wanted, block.bins)], axis=0
    )
    return Block(
        **{
            name: arr[..., mask] if arr.size else arr
            for name, arr in vars(block).items()
        }
    )


def _map_bins(convert: Callable[[np.ndarray], np.ndarray], block: Block) -> Block:
    return Block(**vars(block) | {"bins": convert(block.bins)})


def _compute_leaf_masks(
    block: Block, forks: Sequence[NodeSplit], among: np.ndarray
) -> dict[int, np.ndarray]:
    """Return a mask for each leaf, selecting the rows in `among` that reach it."""
    masks = {0: among}
    for index, (node, feature, *cuts) in enumerate(forks):
        parent = masks.pop(node)
        left = parent & reduce(
            np.not_equal, (block.bins[feature] <= cut for cut in cuts)
        )
        masks[2 * index + 1], masks[2 * index + 2] = left, parent ^ left
    return masks


def _compute_histograms(
    forks: Sequence[NodeSplit],
    nodes: Sequence[int],
    draw: SampleSpec,
    bin_counts: Sequence[int],
    units: tuple[float, float],
    block: Block,
) -> Iterator[tuple[int, np.ndarray]]:
    (factor, offset, fraction), (weight_unit, residual_unit) = draw, units
    is_sampled = block.tags * np.uint32(factor | 1) + np.uint32(offset) <= int(
        fraction * (2**32 - 1)
    )
    masks = _compute_leaf_masks(block, forks, is_sampled)
    indices_by_node = [np.flatnonzero(masks[node]) for node in nodes]
    row_indices = np.concatenate(indices_by_node)
    end_offsets = np.cumsum([len(indices) for indices in indices_by_node]).tolist()

    terms = [None]
    residuals = block.residuals[row_indices]
    if block.weights.size:
        weights = block.weights[row_indices]
        terms.append(np.ceil(weights / weight_unit))
        residuals = residuals * weights
    terms.append(np.rint(residuals / residual_unit))

    sums = []
    max_cells = min(len(row_indices) // (_MIN_ROWS_PER_CELL * len(nodes)), _MAX_CELLS)
    for shape, cells in _build_crosstabs(block.bins, bin_counts, max_cells):
        size = math.prod(shape)
        cells = cells.take(row_indices).astype(np.intp)
        for node_index, node_cells in enumerate(np.split(cells, end_offsets)[1:-1], 1):
            node_cells += node_index * size
        crosstab = np.array(
            [np.bincount(cells, term, len(nodes) * size) for term in terms]
        )
        for bin_count in shape[:-1]:
            crosstab = crosstab.reshape(len(terms), len(nodes), bin_count, -1)
            sums.append(crosstab.sum(axis=3))
            crosstab = crosstab.sum(axis=2)
        sums.append(crosstab.reshape(len(terms), len(nodes), -1))
    return zip(nodes, np.concatenate(sums, axis=2).astype(np.int64).swapaxes(0, 1))


def _build_crosstabs(
    bins: np.ndarray, bin_counts: Sequence[int], max_cells: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group adjacent features into crosstabs, yielding each one's shape and per-row cell indices.

    One pass over the rows fills a crosstab, whose marginals are the histograms of its features.
    """
    shape, cells = [bin_counts[0]], bins[0]
    for feature_bins, bin_count in zip(bins[1:], bin_counts[1:]):
        if math.prod(shape) * bin_count <= max_cells:
            shape = [*shape, bin_count]
            cells = cells.astype(np.uint16) * bin_count + feature_bins
        else:
            yield shape, cells
            shape, cells = [bin_count], feature_bins
    yield shape, cells


def _update_residuals(
    forks: Sequence[NodeSplit], leaves: Mapping[int, float], block: Block
) -> Block:
    masks = _compute_leaf_masks(block, forks, np.ones(len(block.residuals), bool))
    indices = np.arange(len(masks), dtype=np.min_scalar_type(len(masks)))
    leaf_by_row = sum(
        mask.view(np.uint8) * index for mask, index in zip(masks.values(), indices)
    )
    leaf_values = np.array([leaves[leaf] for leaf in masks])
    return Block(
        **vars(block) | {"residuals": block.residuals - leaf_values.take(leaf_by_row)}
    )
