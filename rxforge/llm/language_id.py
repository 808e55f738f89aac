"""Identify languages with unigram models over a public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the sum over all
its segmentations, computed with the forward algorithm. Training uses expectation maximisation (EM)
with forward-backward counts. The vocabulary is fixed.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.llm.arrays import sizes_to_bounds, row_sums, bounds_to_row_indices, softmax
from rxforge.llm.frames import (
    Stored,
    bounded_sample,
    alias_passthrough_columns,
    expand_struct,
    restore_passthrough_columns,
    get_shuffle_partitions,
)
from rxforge.llm.words import (
    SLICE_BYTES,
    Words,
    lower_case,
    map_slices,
    split_words,
    text_slices,
    utf8_bytes,
)

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Bounds memory use: every task holds the full model, with one weight per piece and language.
MAX_LANGUAGES = 512

# Longer runs without whitespace are split into multiple words. Together with a probability floor
# for single bytes and a per-byte scale factor, this keeps every path score within float64 range.
MAX_WORD_BYTES = 64
_BYTE_FLOOR = 1e-7
_BYTE_GAIN = 1e3

_PSEUDOCOUNT = 0.01
_WORD_START, _WORD_END = b" ", b"\n"

# Lattice edges as parallel arrays of start offsets, end offsets and piece IDs.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vocabulary:
    """Byte-level subword vocabulary. All single bytes are added so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = {bytes([byte]) for byte in range(256)}
        pieces = sorted(
            piece
            for piece in {*pieces, *single_bytes}
            if piece and _WORD_END not in piece
        )
        self.pieces = pa.array(pieces)
        self.lengths = np.array([len(piece) for piece in pieces])

        # Trie transitions: byte `b` leads from node `p` to node `i` if `_steps[i] == 256 * p + b`.
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        node_ids = {prefix: node for node, prefix in enumerate([*prefixes, b""])}
        self._steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in pieces]] = range(len(pieces))

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a tiktoken rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
        )
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in file.read_bytes().splitlines()
            ]
        )

    def edges(self, data: np.ndarray, starts: np.ndarray) -> Iterator[Edges]:
        """Yield edges for all pieces at `starts`, shortest first. None crosses a word boundary."""
        nodes = np.full(len(starts), len(self._steps))
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[length:][starts])
            active_idx = np.flatnonzero(nodes >= 0)
            starts = starts[active_idx]
            nodes = nodes[active_idx]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_idx = np.flatnonzero(piece_ids >= 0)
            yield starts[match_idx], starts[match_idx] + length, piece_ids[match_idx]


class Lattice:
    """Lattice of all subword segmentations for a batch of words, each prefixed with a space.

    `weights` has shape (pieces, languages), as returned by `compute_piece_weights`.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        delimited = pc.binary_join_element_wise(
            _WORD_START, words.cast("binary"), _WORD_END, b""
        )
        data, bounds = utf8_bytes(delimited)
        self._size = len(data)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._lengths = self._lasts - self._firsts
        self._edges = [
            edges
            for offset in range(self._lengths.max(initial=0))
            for edges in vocabulary.edges(
                data, self._firsts[self._lengths > offset] + offset
            )
        ]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, marginalised over its segmentations."""
        log_scales = self._lengths * np.log(_BYTE_GAIN)
        return np.column_stack(
            [
                np.log(self._forward(lang_weights.copy())[self._lasts]) - log_scales
                for lang_weights in weights.T
            ]
        )

    def expected_counts(
        self, lang_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected piece counts for one language, weighted by `word_counts`."""
        forward = self._forward(lang_weights)
        backward = np.zeros(self._size)
        backward[self._lasts] = word_counts / forward[self._lasts]
        counts = np.zeros(len(lang_weights))
        for starts, ends, piece_ids in reversed(self._edges):
            suffix_scores = lang_weights[piece_ids] * backward[ends]
            backward[starts] += suffix_scores
            np.add.at(counts, piece_ids, forward[starts] * suffix_scores)
        return counts

    def _forward(self, lang_weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._size)
        forward[self._firsts] = 1
        for starts, ends, piece_ids in self._edges:
            forward[ends] += forward[starts] * lang_weights[piece_ids]
        return forward


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        if self.languages and has_letter.true_count:
            words = _tokenize(texts.filter(has_letter))
            unique_words, inverse_idx = words.distinct()
            background_weights = compute_piece_weights(
                np.zeros((len(self.weights), 1)), self.vocabulary
            )
            all_weights = np.hstack([self.weights, background_weights])
            word_log_probs = Lattice(unique_words, self.vocabulary).log_likelihoods(
                all_weights
            )
            text_log_probs = row_sums(word_log_probs.take(inverse_idx, 0), words.bounds)
            posteriors = softmax(
                text_log_probs / np.sqrt(np.diff(words.bounds))[:, None]
            )[:, :-1]
            row_idx = np.flatnonzero(has_letter)
            labels[row_idx] = np.array(self.languages, object)[posteriors.argmax(1)]
            scores[row_idx] = posteriors.max(1)
        columns = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2000,
    rounds: int = 3,
) -> LanguageModel:
    """Fit a model on the full `text` of up to `texts_per_language` distinct texts per `lang`.

    Rows with a null in either column are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select("lang", "text").dropna()
    sample = bounded_sample(labelled, texts_per_language, "lang")
    word_counts = (
        sample.repartition(get_shuffle_partitions(docs), "text")
        .mapInArrow(_count_words, "lang string, word binary, occurrences long")
        .groupBy("lang", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    stored_counts = Stored(word_counts)
    language_rows = (
        stored_counts.rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")

    languages = sorted(row.lang for row in language_rows)
    counts = np.zeros((len(vocabulary.pieces), len(languages)))
    model = LanguageModel(
        vocabulary, languages, compute_piece_weights(counts, vocabulary)
    )
    for _ in range(rounds):
        counts = _compute_expected_counts(stored_counts.rows, model)
        model = LanguageModel(
            vocabulary, languages, compute_piece_weights(counts, vocabulary)
        )
    stored_counts.discard()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` from 0 to 1.

    The score is a posterior under equal priors, with a uniform background model representing
    unseen languages. Because words are not independent, a text's log-likelihoods are divided by
    the square root of its word count.

    Ties go to the language that sorts first. Texts that are null or contain no letters get `und`
    with score 0, as do all texts if the model has no languages. All rows are preserved, including
    duplicates.
    """
    # Each slice holds one value per word and language, so use smaller slices for many languages.
    slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 8)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(model.predict, texts, slice_bytes)

    return docs.drop("lang_pred", "score").select("*", expand_struct(predict("text")))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in the model. Rows are returned unchanged.
    """
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(
        docs.select("text", *alias_passthrough_columns(docs)), model
    )
    return predictions.where(is_target_language & (F.col("score") >= min_score)).select(
        *restore_passthrough_columns(docs)
    )


def compute_piece_weights(counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return smoothed piece probabilities per language, scaled per byte to avoid underflow."""
    probs = (counts + _PSEUDOCOUNT) / (counts + _PSEUDOCOUNT).sum(0)
    floors = np.where(vocabulary.lengths == 1, _BYTE_FLOOR, 0)[:, None]
    scales = _BYTE_GAIN ** np.minimum(vocabulary.lengths, MAX_WORD_BYTES + 1)[:, None]
    return (floors + (1 - floors.sum()) * probs) * scales


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(lower_case(texts))
    chunk_bounds = sizes_to_bounds(-((words.starts - words.ends) // MAX_WORD_BYTES))
    word_idx = bounds_to_row_indices(chunk_bounds)
    starts = words.starts[word_idx] + MAX_WORD_BYTES * (
        np.arange(len(word_idx)) - chunk_bounds[word_idx]
    )
    ends = np.minimum(starts + MAX_WORD_BYTES, words.ends[word_idx])
    return Words(words.data, starts, ends, chunk_bounds[words.bounds])


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for text_slice in text_slices(batch["text"]):
            unique_words, inverse_idx = _tokenize(batch["text"][text_slice]).distinct()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_words)),
                    "word": unique_words.cast("binary"),
                    "occurrences": np.bincount(inverse_idx),
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.weights.shape)
        for language, batch in _split_by_language(batches):
            lang_idx = model.languages.index(language)
            counts[:, lang_idx] += Lattice(
                batch["word"], model.vocabulary
            ).expected_counts(
                model.weights[:, lang_idx].copy(), batch["occurrences"].to_numpy()
            )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": counts.ravel()[nonzero_idx]}
        )

    # Decimal addition is associative, so the model is deterministic regardless of task order.
    total = F.sum(F.col("count").cast("decimal(28,9)")).cast("double").alias("count")
    sparse_counts = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .agg(total)
        .toArrow()
    )
    counts = np.zeros(model.weights.shape)
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    return counts
