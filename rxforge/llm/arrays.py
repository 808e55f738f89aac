"""NumPy utilities for ragged arrays and 64-bit hashes.

A ragged array is a flat array of values plus row offsets in `bounds`: row `i` is
`values[bounds[i] : bounds[i + 1]]`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(values, bounds[non_empty_rows])
    return sums


def row_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive rows into slices totaling about `target_size`, without splitting a row."""
    starts = run_starts(sizes_to_bounds(sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_bounds(lists.value_lengths().to_numpy())


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of `num_buckets` buckets using its upper 32 bits."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_buckets) >> shift).view(np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    bounds = sizes_to_bounds((lengths + 7) >> 3)
    span_idx = bounds_to_row_indices(bounds)
    lane_idx = np.arange(bounds[-1]) - bounds[span_idx]
    offsets = starts[span_idx] + 8 * lane_idx
    lanes = (
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    prefix_sums = np.zeros(len(lanes) + 1, np.uint64)
    np.cumsum(
        mix64(lanes + (lane_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return mix64(np.diff(prefix_sums[bounds]) + lengths.astype(np.uint64))


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of `hashes`, at a cost independent of overlap."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    # Multiplying by the modular inverse makes each hash independent of its start position.
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the given ascending `offsets` within each full sliding window."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.full(num_windows, len(offsets), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
