"""Deduplicate passages across a corpus using line-level content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a passage is split the same way wherever it appears, and
its interior chunks have the same hashes as their duplicates.

Chunking misses the edges of a passage, and misses passages of only a few lines entirely. To catch
these, the shortest passage starting at each line and the shortest ending at each line are also
hashed. Those within a duplicated passage cover all of it, regardless of the surrounding text.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforge.llm.arrays import (
    to_list_array,
    range_hashes,
    bounds_to_row_indices,
    span_hashes,
    window_hashes,
)
from rxforge.llm.frames import (
    Stored,
    alias_passthrough_columns,
    document_key,
    expand_struct,
    salted_join,
    restore_passthrough_columns,
    add_salt,
    collect_salts,
)
from rxforge.llm.words import NOT_LINE_BREAK, Words, map_slices, split_words, utf8_bytes


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks. Empty lines are not counted.

    - `window`: number of lines covered by the rolling hash.
    - `radius`: number of lines on each side over which a boundary's hash must be the minimum.
      Chunks have more than `radius` lines, and `2 * radius + 1` on average.
    - `passage_words`: one or more consecutive whole lines with more than this many words form a
      passage, which is detected regardless of chunk boundaries. None disables passage detection.
    - `hash_bits`: bit width of the hash used to match chunks.
    """

    window: int = 2
    radius: int = 1
    passage_words: int | None = 50
    hash_bits: int = 64

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's chunks, with their `start` and `size` in bytes and their `hash`."""
        lines = split_words(texts, NOT_LINE_BREAK)
        line_hashes = lines.hashes()
        return self._listed(
            texts, lines, line_hashes, *self._tiles(line_hashes, lines.bounds)
        )

    def chunks_and_passages(self, texts: pa.Array) -> pa.ListArray:
        """Like `chunks`, but also include the shortest passages starting or ending at each line."""
        if self.passage_words is None:
            return self.chunks(texts)
        lines = split_words(texts, NOT_LINE_BREAK)
        line_hashes = lines.hashes()
        ranges = np.hstack(
            [self._tiles(line_hashes, lines.bounds), self._passages(texts, lines)]
        )
        first_lines, last_lines = np.divmod(
            np.unique(ranges[0] << 32 | ranges[1]), 1 << 32
        )
        return self._listed(texts, lines, line_hashes, first_lines, last_lines)

    def _tiles(self, line_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first and last line index of each chunk."""
        last_lines = np.flatnonzero(self._ends_chunk(line_hashes, bounds))
        first_lines = np.concatenate([[0], last_lines + 1])[:-1]
        return np.stack([first_lines, last_lines])[:, first_lines < last_lines]

    def _passages(self, texts: pa.Array, lines: Words) -> np.ndarray:
        """Return inclusive line ranges of the shortest passages starting or ending at each line."""
        word_starts, word_ends = np.searchsorted(
            split_words(texts).starts, [lines.starts, lines.ends]
        )
        line_ids = np.arange(len(word_starts))
        text_ids = bounds_to_row_indices(lines.bounds)
        last_lines = np.searchsorted(
            word_ends, word_starts + self.passage_words, "right"
        )
        first_lines = np.searchsorted(word_starts, word_ends - self.passage_words) - 1
        forward = np.stack([line_ids, last_lines])[
            :, last_lines < lines.bounds[text_ids + 1]
        ]
        backward = np.stack([first_lines, line_ids])[
            :, first_lines >= lines.bounds[text_ids]
        ]
        return np.hstack([forward, backward])

    def _listed(
        self,
        texts: pa.Array,
        lines: Words,
        line_hashes: np.ndarray,
        first_lines: np.ndarray,
        last_lines: np.ndarray,
    ) -> pa.ListArray:
        # Hash the line breaks too, so a copy with different breaks does not match the original.
        segment_hashes = np.repeat(line_hashes, 2)
        segment_hashes[1:-1:2] = span_hashes(
            lines.data, lines.ends[:-1], lines.starts[1:]
        )
        hashes = range_hashes(
            segment_hashes, 2 * first_lines, 2 * last_lines + 1
        ) >> np.uint64(64 - self.hash_bits)

        starts = lines.starts[first_lines]
        ends = lines.ends[last_lines]
        bounds = np.searchsorted(first_lines, lines.bounds)
        fields = {
            "start": (
                starts - utf8_bytes(texts)[1][bounds_to_row_indices(bounds)]
            ).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "hash": hashes.view(np.int64),
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), bounds
        )

    def _ends_chunk(self, line_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text_ids = bounds_to_row_indices(bounds)
        lines_before = np.arange(len(text_ids)) - bounds[text_ids]
        lines_after = np.diff(bounds)[text_ids] - lines_before - 1

        # Lines near either end of a text cannot be split points, so they must not suppress others.
        is_candidate = (lines_before >= max(self.window - 1, self.radius)) & (
            lines_after > self.radius
        )
        rolling = np.full(len(text_ids), np.iinfo(np.uint64).max, np.uint64)
        window_start = np.flatnonzero(is_candidate) - self.window + 1
        rolling[is_candidate] = window_hashes(line_hashes, range(self.window))[
            window_start
        ]
        for shift in range(1, self.radius + 1):
            is_candidate &= (rolling < np.roll(rolling, shift)) & (
                rolling <= np.roll(rolling, -shift)
            )
        return is_candidate | (lines_after == 0)


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text` and add their count as `removed_chunks`.

    The first occurrence is kept, ordered by `doc_id` (nulls last) and then by position in the text.
    A chunk is removed only if it is byte-identical to the first chunk with its hash, so no line is
    lost from the corpus. Its trailing line breaks are also removed, or the preceding ones at the
    end of a text. Duplicate passages are removed in full the same way, and overlapping spans count
    as one chunk.

    All rows are returned, even if their text becomes empty. Null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result.
    """
    candidates = Stored.outcome_of(
        lambda: _join_original_bytes(
            _merge_original_spans(_find_duplicate_chunks(docs, config)), docs
        )
    )
    deduplicated = F.arrow_udf(
        _remove_verified_duplicates, "text string, removed_chunks int"
    )("uncut", "suspects")
    return (
        docs.select(
            document_key().alias("key"),
            F.col("text").alias("uncut"),
            *alias_passthrough_columns(docs)
        )
        .join(candidates.rows, "key", "left")
        .select("*", expand_struct(deduplicated))
        .select(*restore_passthrough_columns(docs, "text", "removed_chunks"))
    )


def _find_duplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each duplicate candidate's location (`place`) and its hash's `first` occurrence."""

    @F.arrow_udf("array<struct<start: int, size: int, hash: long>>")
    def extract_chunks(texts: pa.Array) -> pa.Array:
        return map_slices(config.chunks_and_passages, texts)

    extracted_df = docs.select(
        document_key().alias("key"), extract_chunks("text").alias("chunks")
    )
    extracted_df = extracted_df.select("key", F.inline_outer("chunks")).where(
        F.isnotnull("hash")
    )
    chunks_df = Stored(
        extracted_df.select("hash", F.struct("key", "start", "size").alias("place"))
    ).rows
    chunks_df = add_salt(chunks_df, "place")
    duplicate_hashes_df = (
        chunks_df.groupBy("hash")
        .agg(
            F.min("place").alias("first"), F.count("*").alias("copies"), collect_salts()
        )
        .where(F.col("copies") > 1)
    )
    matched_df = salted_join(chunks_df, duplicate_hashes_df, ["hash"])
    is_duplicate = (F.col("place") != F.col("first")) & (
        F.col("place.size") == F.col("first.size")
    )
    return matched_df.where(is_duplicate).select("place", "first").distinct()


def _merge_original_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge overlapping original spans so each byte is shuffled to a document only once.

    Each output row has a document `key`, the merged span's location as `first`, and `parts`, which
    lists each duplicate's start in the document and its `offset` within the merged span.
    """
    spans_df = duplicates_df.selectExpr(
        "place.*",
        "first.key AS source",
        "first.start AS low",
        "first.start + first.size AS high",
    )
    span_window = Window.partitionBy("key", "source").orderBy("low", "high", "start")
    prev_max_end = F.max("high").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("low") > F.coalesce(prev_max_end, F.lit(-1)), F.col("low")
    )
    part = F.struct("start", "size", (F.col("low") - F.col("opening")).alias("offset"))
    merged_df = (
        spans_df.withColumn("opening", span_start)
        .withColumn("opening", F.max("opening").over(span_window))
        .groupBy("key", "source", "opening")
        .agg(
            (F.max("high") - F.col("opening")).alias("size"),
            F.collect_list(part).alias("parts"),
        )
        .selectExpr(
            "key", "struct(source AS key, opening AS start, size) AS first", "parts"
        )
    )
    return Stored(merged_df).rows


def _join_original_bytes(spans_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Collect each span's `parts` and `original` bytes into a `suspects` array per document."""
    spans_df = add_salt(spans_df, "key")
    requested_spans_df = (
        spans_df.groupBy("first")
        .agg(collect_salts())
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list(F.struct("first", "salts")).alias("wanted"))
    )
    span_bytes = (
        F.col("text")
        .cast("binary")
        .substr(F.col("first.start") + 1, F.col("first.size"))
    )
    originals_df = (
        docs.select(document_key().alias("key"), "text")
        .join(requested_spans_df, "key")
        .select("text", F.inline("wanted"))
        .select("first", "salts", span_bytes.alias("original"))
        .dropDuplicates(["first"])
    )
    return (
        salted_join(spans_df, originals_df, ["first"])
        .groupBy("key")
        .agg(F.collect_list(F.struct("parts", "original")).alias("suspects"))
    )


def _remove_verified_duplicates(texts: pa.Array, suspects: pa.Array) -> pa.Array:
    """Remove the duplicate candidates that are byte-identical to their originals."""
    has_candidates = suspects.is_valid()
    deduplicated = []
    removed_counts = np.zeros(len(texts), np.int32)
    for row in np.flatnonzero(has_candidates):
        content = texts[row].as_buffer().to_pybytes()
        spans = _merge_spans(
            (start, start + size)
            for parts, original in map(dict.values, suspects[row].as_py())
            for start, size, offset in map(dict.values, parts)
            if content[start : start + size] == original[offset : offset + size]
        )
        deduplicated.append(_remove_spans(content, spans))
        removed_counts[row] = len(spans)
    replacements = (
        pa.array(deduplicated, pa.binary()).view(pa.string()).cast(texts.type)
    )
    result = pc.replace_with_mask(texts, has_candidates, replacements)
    return pa.StructArray.from_arrays(
        [result, removed_counts], ["text", "removed_chunks"]
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap."""
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return content
    segments = [content[: spans[0][0]]]
    position = spans[0][0]
    for start, end in spans:
        segments.append(content[position:start].lstrip(b"\r\n"))
        position = end
    tail = content[position:].lstrip(b"\r\n")
    return b"".join(segments) + tail if tail else b"".join(segments).rstrip(b"\r\n")
