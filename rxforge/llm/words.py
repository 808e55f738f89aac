"""Vectorized tokenization of Arrow text columns, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxforge.llm.arrays import row_slices, span_hashes

# Bytes of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

# Lookup tables marking which bytes are part of a word: everything except ASCII whitespace; ASCII
# letters and digits plus all non-ASCII bytes; or everything except line breaks (to split lines).
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
NOT_LINE_BREAK = bytes(byte not in b"\r\n" for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Words stored as spans of a shared byte buffer; `bounds` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        if not len(self.starts):
            return pa.array([], pa.large_binary()), np.zeros(0, np.int32)
        offsets = np.column_stack([self.starts, self.ends]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(offsets), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text bytes as a ragged array (data, offsets). Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of the bytes marked in `word_bytes`."""
    data, offsets = utf8_bytes(texts)
    word_mask = np.frombuffer(
        b"\0" + data.tobytes().translate(word_bytes) + b"\0", bool
    )
    prev_in_word = word_mask[:-1]
    next_in_word = word_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts using Unicode case mappings. Invalid UTF-8 bytes are replaced."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return pc.utf8_lower(texts)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split into lowercase words without ASCII punctuation, for format-insensitive matching."""
    return split_words(lower_case(texts), ALPHANUMERIC)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` bytes each, without splitting any text."""
    return row_slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, limit)


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply `func` to `texts` slice by slice, so working memory does not grow with batch size."""
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in text_slices(texts, limit)]
    )
