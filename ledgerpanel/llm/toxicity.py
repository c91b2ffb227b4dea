"""Score toxicity by logistic regression over hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Per-coordinate learning rates let rare terms be learned from a few examples, and the L1 penalty leaves most weights at
exactly zero. Only non-zero weights are stored, so the model is small enough to broadcast. See McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerpanel.llm.blocks import map_blocks, split_by_bytes
from ledgerpanel.llm.corpus import select_text_columns
from ledgerpanel.llm.ragged import offsets_to_segment_ids, run_offsets
from ledgerpanel.llm.training import labelled_sample, sigmoid
from ledgerpanel.llm.words import GOLDEN_RATIO_64, mix64, split_words
from ledgerpanel.settings import MIB

# Distance between the two words of a feature: unigrams, bigrams and 1-skip bigrams.
_DISTANCES = (0, 1, 2)
_SEPARATORS = string.whitespace + string.punctuation
# Non-ASCII characters other than letters, digits and combining marks are separators too, e.g. curly quotes and emoji.
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_FILTER_BITS = 20
# The 99.9th percentile of the likelihood-ratio statistic for a feature that is independent of the label.
_CHI_SQUARE_THRESHOLD = 10.83
# Features are counted in this many slices of the hash space, one at a time, to keep memory low.
_SLICES = 16


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01

    def fit(
        self, examples: Iterable[tuple[np.ndarray, float, float]], n_coordinates: int
    ) -> np.ndarray:
        """Train on a stream of (unique indices of active binary features, label, sample weight) and return weights."""
        z = np.zeros(n_coordinates)
        grad_sq_sum = np.zeros(n_coordinates)
        for active, label, sample_weight in examples:
            old_sq_sum = grad_sq_sum[active]
            weights = self._weights(z[active], old_sq_sum)
            gradient = sample_weight * (sigmoid(weights.sum()) - label)
            grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient * gradient
            z[active] += (
                gradient
                - weights * (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = 20_000,
    max_bytes: int = 32 * MIB,
    epochs: int = 8,
    dropout: float = 0.25,
    optimiser: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text. Label 1 is toxic.

    Features are binary, so abusive terms are not diluted in long documents. A feature is selected only if its
    frequency differs significantly between the classes. Each epoch drops a ``dropout`` fraction of every text's
    features, so that terms which usually co-occur become predictive on their own. Without labels, every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows, max_bytes)
    is_toxic = sample.labels == 1
    doc_features = []
    for block in split_by_bytes(pa.record_batch({"text": sample.texts}), MIB):
        features, offsets = hashed_features(block["text"])
        doc_features += [
            _distinct(features[start:end]) for start, end in pairwise(offsets)
        ]

    vocabulary = _select_significant_features(doc_features, is_toxic)
    lookup = _make_feature_lookup(vocabulary)
    intercept_idx = len(vocabulary)
    examples = list(
        zip(
            (lookup(features)[1] for features in doc_features),
            is_toxic.astype(float),
            sample.weights(),
        )
    )
    rng = np.random.default_rng(0)
    dropout_examples = (
        (
            np.append(active[rng.random(len(active)) >= dropout], intercept_idx),
            target,
            sample_weight,
        )
        for active, target, sample_weight in examples * epochs
    )
    weights = optimiser.fit(dropout_examples, intercept_idx + 1)
    nonzero = np.flatnonzero(weights[:intercept_idx])
    return ToxicityModel(
        vocabulary[nonzero],
        weights[nonzero].astype(np.float32),
        float(weights[intercept_idx]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being toxic, for every row.

    A null or empty text has no features, so its score depends only on the intercept.
    Null ids and duplicate rows are each scored, other columns are ignored, and empty input gives empty output.
    """
    # Safe to broadcast: the model has at most one weight per feature of the bounded sample.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    def score_block(block: pa.RecordBatch) -> list:
        vocabulary, weights, intercept = broadcast_model.value
        features, offsets = hashed_features(block["text"])
        positions, feature_ids = _make_feature_lookup(vocabulary)(features)
        doc_feature_pairs = _distinct(
            (np.searchsorted(offsets, positions, "right") - 1) << 32 | feature_ids
        )
        logits = intercept + np.bincount(
            doc_feature_pairs >> 32, weights[doc_feature_pairs & 0xFFFFFFFF], len(block)
        )
        return [block["doc_id"], sigmoid(logits)]

    return map_blocks(
        select_text_columns(docs), score_block, "doc_id long, score double"
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit feature hashes of each text, including duplicates, and the offsets that delimit the texts.

    Case and punctuation are ignored in all scripts.
    """
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _SEPARATORS,
    )
    text_ids = offsets_to_segment_ids(words.offsets)
    # A pair that would cross a text boundary falls back to the hash of its first word.
    features = np.repeat(words.hashes[:, None], len(_DISTANCES), axis=1)
    for column, distance in enumerate(_DISTANCES[1:], 1):
        pairs = mix64(
            (words.hashes[:-distance] + np.uint64(distance)) * GOLDEN_RATIO_64
            + words.hashes[distance:]
        )
        np.copyto(
            features[:-distance, column],
            pairs,
            where=text_ids[:-distance] == text_ids[distance:],
        )
    return features.ravel().astype(np.uint32), words.offsets * len(_DISTANCES)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _make_feature_lookup(
    vocabulary: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a lookup that returns the input position and ``vocabulary`` index of matches, using a bitmap prefilter."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> (32 - _FILTER_BITS)] = True

    def lookup(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(prefilter[features >> (32 - _FILTER_BITS)])
        feature_ids = np.searchsorted(vocabulary[:-1], features[positions])
        is_match = vocabulary[feature_ids] == features[positions]
        return positions[is_match], feature_ids[is_match]

    return lookup


def _select_significant_features(
    doc_features: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Return the sorted features whose toxic share differs significantly from that of all features (G-test)."""
    features = np.concatenate([np.zeros(0, np.uint32), *doc_features])
    toxic_mask = np.repeat(is_toxic, list(map(len, doc_features)))
    if toxic_mask.all() or not toxic_mask.any():
        return features[:0]

    toxic_share = toxic_mask.mean()
    slice_ids = features.astype(np.uint8) % _SLICES
    selected = []
    for slice_id in range(_SLICES):
        in_slice = slice_ids == slice_id
        hashes, inverse, counts = np.unique(
            features[in_slice], return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(inverse, toxic_mask[in_slice])
        cells = (toxic_counts, counts * toxic_share), (
            counts - toxic_counts,
            counts * (1 - toxic_share),
        )
        g_statistic = 2 * sum(
            observed * np.log(np.maximum(observed, 1) / expected)
            for observed, expected in cells
        )
        selected.append(hashes[g_statistic > _CHI_SQUARE_THRESHOLD])
    return np.sort(np.concatenate(selected))
