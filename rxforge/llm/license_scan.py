"""Detect license declarations in documents at the paragraph level.

A logistic regression over sparse word n-grams classifies each paragraph as a license family or
`unknown`, whose probability is calibrated on held-out examples. A prediction is confirmed only if
the paragraph contains most of one of the predicted family's templates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rxforge.llm.arrays import (
    to_list_array,
    row_sums,
    bounds_to_row_indices,
    run_starts,
    softmax,
    window_hashes,
)
from rxforge.llm.frames import bounded_sample
from rxforge.llm.license_templates import (
    HARD_NEGATIVES,
    AUGMENTATION_AFFIXES,
    build_standard_templates,
)
from rxforge.llm.words import (
    ALPHANUMERIC,
    NOT_LINE_BREAK,
    lower_case,
    map_slices,
    split_normalized_words,
    split_words,
)

UNKNOWN = "unknown"
NGRAM_SIZES = (1, 2, 3)

_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template": pa.string(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class Paragraphs:
    """Word hashes for a batch of paragraphs, stored as a ragged array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, paragraphs: Sequence[str]) -> "Paragraphs":
        words = split_normalized_words(pa.array(paragraphs, pa.string()))
        return cls(words.hashes(), words.bounds)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of each n-gram."""
        hashes = window_hashes(self.hashes, range(size))
        paragraph_ids = bounds_to_row_indices(self.bounds)
        valid_starts = np.flatnonzero(
            paragraph_ids[: len(hashes)] == paragraph_ids[size - 1 :]
        )
        return paragraph_ids[valid_starts], hashes[valid_starts]

    def features(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each paragraph's distinct n-grams as a ragged array."""
        packed_coords = []
        for paragraph_ids, hashes in map(self.ngrams, NGRAM_SIZES):
            feature_ids = vocabulary.get_indexer(hashes)
            in_vocab = np.flatnonzero(feature_ids >= 0)
            packed_coords.append(paragraph_ids[in_vocab] << 32 | feature_ids[in_vocab])
        packed_coords = np.sort(np.concatenate(packed_coords))
        packed_coords = packed_coords[run_starts(packed_coords)]
        return packed_coords & 0xFFFFFFFF, np.searchsorted(
            packed_coords >> 32, np.arange(len(self.bounds))
        )

    def only(self, index: int) -> "Paragraphs":
        bounds = self.bounds[index : index + 2]
        return Paragraphs(self.hashes[slice(*bounds)], bounds - bounds[0])

    def word_pairs(self, index: int) -> set[tuple[int, int]]:
        return set(pairwise(self.only(index).hashes.tolist()))


@dataclass(frozen=True)
class LicenseModel:
    """License classifier. `classes[0]` is `unknown`; `templates` holds each template's bigrams."""

    classes: list[str]
    ngrams: pd.Index
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, dict[str, set]]

    def probabilities(self, paragraphs: Paragraphs) -> np.ndarray:
        features, bounds = paragraphs.features(self.ngrams)
        return softmax(row_sums(self.weights.take(features, 0), bounds) + self.bias)

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's license predictions for paragraphs where P(`unknown`) < 0.5."""
        paragraphs, text_bounds = split_paragraphs(texts)
        probabilities = self.probabilities(paragraphs)
        text_ids = bounds_to_row_indices(text_bounds)
        paragraph_ids, findings = [], []
        for index in np.flatnonzero(probabilities[:, 0] < 0.5):
            for notice in self._notices(paragraphs.only(index), probabilities[index]):
                paragraph_ids.append(index)
                findings.append((index - text_bounds[text_ids[index]], *notice))
        return to_list_array(
            pa.array(findings, _FINDING_TYPE),
            np.searchsorted(paragraph_ids, text_bounds),
        )

    def _notices(
        self, paragraph: Paragraphs, probabilities: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a paragraph's most likely family, then mask its notices, reclassify and repeat."""
        seen = set()
        while (
            probabilities[0] < 0.5
            and (label := 1 + probabilities[1:].argmax()) not in seen
        ):
            seen.add(label)
            family = self.classes[label]
            similarity, template = _find_closest_template(
                paragraph.word_pairs(0), self.templates[family]
            )
            yield family, probabilities[label], template, similarity
            paragraph = self._without_notices(paragraph, label)
            (probabilities,) = self.probabilities(paragraph)

    def _without_notices(self, paragraph: Paragraphs, label: int) -> Paragraphs:
        """Mask spans that match the label's template bigrams and get that label in isolation."""
        template_bigrams = set().union(*self.templates[self.classes[label]].values())
        is_boundary = [
            bigram not in template_bigrams
            for bigram in pairwise(paragraph.hashes.tolist())
        ]
        spans = Paragraphs(paragraph.hashes, np.flatnonzero([True, *is_boundary, True]))
        keep_mask = self.probabilities(spans).argmax(1) != label
        return Paragraphs(
            paragraph.hashes * keep_mask[bounds_to_row_indices(spans.bounds)],
            paragraph.bounds,
        )


def fit_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_background_texts: int = 200,
    examples_per_family: int = 400,
    seed: int = 0,
) -> LicenseModel:
    """Train a license classifier on augmented `templates` (the standard templates by default).

    Up to `max_background_texts` distinct texts are sampled from `docs` to represent the corpus.
    Their lines serve as `unknown` examples and as context around notices, unless they resemble a
    template.
    """
    templates = templates or build_standard_templates()
    template_bigrams = {
        family: {text: Paragraphs.of([text]).word_pairs(0) for text in texts}
        for family, texts in templates.items()
    }
    sample = bounded_sample(
        docs.select("text").dropna(), max_background_texts
    ).collect()
    background = _extract_background_lines(
        sorted(row.text for row in sample), template_bigrams
    )

    classes, rng = [UNKNOWN, *templates], Random(seed)
    labels = [*range(1, len(classes)), *[0] * len(templates)] * examples_per_family
    rng.shuffle(labels)
    texts_by_label = [
        [*HARD_NEGATIVES, *[""] * len(HARD_NEGATIVES)],
        *templates.values(),
    ]
    examples = [
        _augment_template(rng.choice(texts_by_label[label]), background, rng)
        for label in labels
    ]

    vocab_paragraphs = Paragraphs.of(
        [*(text for texts in texts_by_label for text in texts), *AUGMENTATION_AFFIXES]
    )
    vocabulary = pd.Index(
        np.unique(np.concatenate([vocab_paragraphs.ngrams(n)[1] for n in NGRAM_SIZES]))
    )
    train_size, labels = len(examples) * 3 // 4, np.array(labels)
    train_features = Paragraphs.of(examples[:train_size]).features(vocabulary)
    weights, bias = _fit_logistic_regression(
        *train_features, labels[:train_size], (len(vocabulary), len(classes))
    )

    features, bounds = Paragraphs.of(examples[train_size:]).features(vocabulary)
    scale, shift = _fit_calibration(
        row_sums(weights[features], bounds) + bias, labels[train_size:]
    )
    return LicenseModel(
        classes, vocabulary, scale * weights, scale * bias + shift, template_bigrams
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Add a `licenses` column of confirmed families and a `findings` column of all predictions.

    Each finding has a zero-based `paragraph` index, the `family` and its `probability`, the closest
    `template`, and `similarity`, the fraction of that template's bigrams found in the paragraph.
    A finding is confirmed if its similarity is at least `min_similarity`. A paragraph has at most
    one finding per family, most likely first, with ties broken by class order. All rows are
    returned, including duplicates; null and empty texts get empty lists.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def detect_licenses(texts: pa.Array) -> pa.Array:
        return map_slices(model.findings, texts)

    confirmed = F.filter(
        "findings", lambda finding: finding["similarity"] >= min_similarity
    )
    scanned_df = docs.drop("licenses", "findings").withColumn(
        "findings", detect_licenses("text")
    )
    return scanned_df.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["family"]))
    )


def split_paragraphs(texts: pa.Array) -> tuple[Paragraphs, np.ndarray]:
    """Split texts into paragraphs and return them with each text's paragraph offsets.

    A paragraph ends at an empty line or with a line that ends a sentence, so line-wrapped notices
    are not split.
    """
    texts = lower_case(texts)
    lines = split_words(texts, NOT_LINE_BREAK)
    words = split_words(texts, ALPHANUMERIC)
    line_numbers = np.searchsorted(
        np.flatnonzero(lines.data == ord("\n")), lines.starts
    )
    starts_paragraph = np.isin(np.arange(len(lines.starts)), lines.bounds)
    starts_paragraph[1:] |= np.isin(lines.data[lines.ends[:-1] - 1], list(b".!?"))
    starts_paragraph[1:] |= np.diff(line_numbers) > 1
    first_lines = np.flatnonzero(starts_paragraph)
    bounds = np.append(
        np.searchsorted(words.starts, lines.starts[first_lines]), len(words.starts)
    )
    return Paragraphs(words.hashes(), bounds), np.searchsorted(
        first_lines, lines.bounds
    )


def _find_closest_template(
    bigrams: set, templates: Mapping[str, set]
) -> tuple[float, str]:
    """Return the highest containment in `bigrams` and its template, preferring the longest on ties."""
    similarity, _, text = max(
        (len(bigrams & expected) / max(len(expected), 1), len(expected), text)
        for text, expected in templates.items()
    )
    return similarity, text


def _extract_background_lines(
    texts: Sequence[str], templates: Mapping[str, Mapping[str, set]]
) -> list[str]:
    lines = [line for text in texts for line in text.splitlines()]
    paragraphs = Paragraphs.of(lines)
    all_templates = {
        text: bigrams
        for family in templates.values()
        for text, bigrams in family.items()
    }
    template_bigrams = set().union(*all_templates.values())
    overlaps = (
        paragraphs.word_pairs(index) & template_bigrams for index in range(len(lines))
    )
    background = [
        line
        for line, overlap in zip(lines, overlaps)
        if not overlap or _find_closest_template(overlap, all_templates)[0] < 0.5
    ]
    return background or [""]


def _augment_template(template: str, background: Sequence[str], rng: Random) -> str:
    """Randomly drop a word, add an affix such as a version, and add surrounding background text."""
    words = template.split()
    if len(words) > 8 and rng.random() < 0.5:
        del words[rng.randrange(len(words))]
    left_context, right_context, affix = (
        rng.choice(options) if rng.random() < 0.5 else ""
        for options in (background, background, AUGMENTATION_AFFIXES)
    )
    parts = [affix, *words] if rng.random() < 0.5 else [*words, affix]
    return " ".join([left_context, *parts, right_context])


def _fit_logistic_regression(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit multinomial weights and biases with mini-batch gradient descent on sparse rows."""
    epochs = 12
    batch_size = 32
    learning_rate = 0.05
    weight_decay = 1e-4
    weights = np.zeros(shape)
    bias = np.zeros(shape[1])
    for _, start in product(range(epochs), range(0, len(labels), batch_size)):
        batch_bounds = bounds[start : start + batch_size + 1]
        batch_features = features[batch_bounds[0] : batch_bounds[-1]]
        batch_bounds = batch_bounds - batch_bounds[0]
        errors = softmax(row_sums(weights[batch_features], batch_bounds) + bias)
        errors[np.arange(len(errors)), labels[start : start + batch_size]] -= 1
        weights *= 1 - weight_decay
        np.subtract.at(
            weights,
            batch_features,
            learning_rate * errors[bounds_to_row_indices(batch_bounds)],
        )
        bias -= learning_rate * errors.sum(0)
    return weights, bias


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search for the logit scale and `unknown` shift that minimize log-loss.

    Labels are smoothed as in Platt scaling, so a perfectly classified calibration set does not
    make the model overconfident.
    """
    one_hot = np.eye(logits.shape[1])
    targets = one_hot[labels] + 1 / len(labels)

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -(targets * np.log(softmax(params[0] * logits + params[1]))).sum()

    shifts = [shift * one_hot[0] for shift in np.linspace(-3, 3, 13)]
    return min(product(np.geomspace(0.5, 3, 12), shifts), key=log_loss)
