"""Score text quality with supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is
represented by the mean of its feature embeddings, which a softmax layer maps to label
probabilities. Both layers are trained with stochastic gradient descent (Joulin et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    assign_buckets,
    row_sums,
    bounds_to_row_indices,
    softmax,
    span_hashes,
    window_hashes,
)
from rxforge.llm.frames import Stored, bounded_sample, get_shuffle_partitions
from rxforge.llm.words import SLICE_BYTES, map_slices, split_words, utf8_bytes

LABELS = (0, 1)

# Feature added once per text. Its weight encodes text length, and an empty text has no others.
_END_OF_TEXT = 0

# Feature shared by all repeated-word bigrams, since repetition is the same signal for any word.
_STUTTER = 1

_EMBEDDING_LEARNING_RATE = 1.0
_OUTPUT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the number of hash `buckets` and the character n-gram sizes."""

    buckets: int = 1 << 19
    char_ngrams: Sequence[int] = (3, 4, 5)

    def sums(
        self, texts: pa.Array, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of feature `values` and the feature count for each text."""
        words = split_words(texts)
        vocabulary, inverse = words.distinct()
        hashes, word_indices, features = self._of_words(vocabulary)
        word_sums = np.bincount(word_indices, values[features], len(vocabulary))
        text_indices, bigrams = self._of_pairs(hashes[inverse], words.bounds)
        sums = (
            row_sums(word_sums[inverse], words.bounds)
            + np.bincount(text_indices, values[bigrams], len(texts))
            + values[_END_OF_TEXT]
        )
        counts = row_sums(np.bincount(word_indices)[inverse], words.bounds)
        return sums, counts + np.bincount(text_indices, minlength=len(texts)) + 1

    def shares(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of a single text and their relative frequencies."""
        words = split_words(text)
        vocabulary, inverse = words.distinct()
        hashes, word_indices, features = self._of_words(vocabulary)
        extra_features = np.append(
            self._of_pairs(hashes[inverse], words.bounds)[1], _END_OF_TEXT
        )
        counts = np.concatenate(
            [np.bincount(inverse)[word_indices], np.ones(len(extra_features))]
        )
        features, feature_indices = np.unique(
            np.concatenate([features, extra_features]), return_inverse=True
        )
        return features, np.bincount(feature_indices, counts) / counts.sum()

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes, plus the word index and hash bucket of each feature."""
        delimited_words = pc.binary_join_element_wise(
            b"<", words.cast("binary"), b">", b""
        )
        data, bounds = utf8_bytes(delimited_words)
        hashes = span_hashes(data, bounds[:-1], bounds[1:])
        char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_hashes = span_hashes(data, char_bounds[:-1], char_bounds[1:])
        char_to_word = bounds_to_row_indices(np.searchsorted(char_bounds, bounds))
        feature_groups = [(np.arange(len(words)), hashes)]
        for size in self.char_ngrams:
            ngrams = window_hashes(char_hashes, range(size))
            valid_starts = np.flatnonzero(
                char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
            )
            feature_groups.append((char_to_word[valid_starts], ngrams[valid_starts]))
        word_indices, features = map(np.concatenate, zip(*feature_groups))
        return hashes, word_indices, self._bucket(features)

    def _of_pairs(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of each word bigram."""
        text_indices = bounds_to_row_indices(bounds)
        valid_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        bigrams = self._bucket(window_hashes(hashes, (0, 1)))
        return (
            text_indices[valid_starts],
            np.where(hashes[:-1] == hashes[1:], _STUTTER, bigrams)[valid_starts],
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return 2 + assign_buckets(hashes, self.buckets - 2)


@dataclass(frozen=True)
class QualityModel:
    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    subwords: SubwordConfig = SubwordConfig(),
    dimensions: int = 8,
    epochs: int = 10,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on the full text of at most `texts_per_label` documents per label.

    `labels` has columns `doc_id` and `quality` (0 or 1). It is deduplicated, and rows with nulls
    or other quality values are dropped. The sample is class-balanced, so the bias is corrected to
    match the overall label distribution. With no labelled documents, every text scores 0.5.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int")).dropna().distinct()
    labels = Stored(
        labels.where(F.col("quality").isin(*LABELS)).join(docs, "doc_id", "semi")
    ).rows
    sampled_labels = Stored(bounded_sample(labels, texts_per_label, "quality"))
    texts = Stored(
        docs.select("doc_id", "text").join(sampled_labels.for_join(), "doc_id")
    )
    # A doc_id can match multiple texts, so apply the limit again after the join.
    sample_df = bounded_sample(texts.rows, texts_per_label, "quality")
    examples = _collect_examples(
        sample_df.repartition(get_shuffle_partitions(docs), "doc_id", "text"), subwords
    )
    texts.discard()

    model = _train_sgd(
        examples, subwords, dimensions, epochs, np.random.default_rng(seed)
    )
    label_counts = dict(labels.groupBy("quality").count().collect())
    for label in LABELS:
        sample_count = sum(example.label == label for example in examples)
        model.bias[label] += np.log(
            max(label_counts.get(label, 0), sample_count, 1) / max(sample_count, 1)
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` has label 1.

    A null text is scored as empty. All rows are returned, including duplicates.
    """
    # Mean pooling and the output layer are linear, so tasks need only one scalar per embedding.
    margins = (model.embeddings @ (model.output[1] - model.output[0])).astype(float)
    subwords = model.subwords
    bias = float(model.bias[1] - model.bias[0])

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        sums, counts = subwords.sums(texts, margins)
        return pa.array(np.exp(-np.logaddexp(0, -(sums / counts + bias))))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(predict_probabilities, texts, 2 * SLICE_BYTES)

    return docs.withColumn("score", score("text"))


@dataclass(frozen=True)
class _Example:
    features: np.ndarray
    shares: np.ndarray
    label: int


def _collect_examples(sample_df: DataFrame, subwords: SubwordConfig) -> list[_Example]:
    """Extract features on the executors and collect them in deterministic content-hash order."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            features, weights = zip(
                *(subwords.shares(texts[i : i + 1]) for i in range(len(texts)))
            )
            bounds = sizes_to_bounds(list(map(len, features)))
            yield pa.record_batch(
                {
                    "place": batch["place"],
                    "features": to_list_array(
                        np.concatenate(features, dtype=np.int32), bounds
                    ),
                    "shares": to_list_array(
                        np.concatenate(weights, dtype=np.float32), bounds
                    ),
                    "quality": batch["quality"],
                }
            )

    keyed_df = sample_df.withColumn("place", F.xxhash64("text", "quality"))
    schema = "place long, features array<int>, shares array<float>, quality int"
    rows = zip(*keyed_df.mapInArrow(extract_features, schema).toArrow().columns)
    return [
        _Example(features.values.to_numpy(), weights.values.to_numpy(), label.as_py())
        for _, features, weights, label in sorted(rows, key=lambda row: row[0].as_py())
    ]


def _train_sgd(
    examples: list[_Example],
    subwords: SubwordConfig,
    dimensions: int,
    epochs: int,
    rng: np.random.Generator,
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to 0."""
    embeddings = np.zeros((subwords.buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (len(LABELS), dimensions)).astype(
        np.float32
    )
    bias = np.zeros(len(LABELS), np.float32)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_index in enumerate(shuffled_indices):
        example = examples[example_index]
        decay = 1 - step / len(shuffled_indices)
        vectors = embeddings.take(example.features, 0)
        hidden = example.shares @ vectors
        error = softmax(output @ hidden + bias)
        error[example.label] -= 1
        # Scale the step for text length, or a mean over thousands of features would barely change.
        step_size = _EMBEDDING_LEARNING_RATE * decay / (example.shares @ example.shares)
        embeddings[example.features] = vectors - np.outer(
            step_size * example.shares, error @ output
        )
        output -= np.outer(_OUTPUT_LEARNING_RATE * decay * error, hidden)
        bias -= _OUTPUT_LEARNING_RATE * decay * error
    return QualityModel(subwords, embeddings, output, bias)
