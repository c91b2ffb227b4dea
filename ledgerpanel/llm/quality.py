"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

Two zstandard dictionaries are trained on a bounded sample of labelled documents. A text is compressed with each, and
the normalised difference of the two sizes is calibrated into a probability by logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import limit_batch_bytes, map_blocks
from ledgerpanel.llm.corpus import select_text_columns, whole_text
from ledgerpanel.llm.ragged import byte_strings, fixed_chunks, utf8_bytes
from ledgerpanel.llm.training import labelled_sample, sigmoid
from ledgerpanel.settings import MIB

# Compress in short chunks, because a dictionary stops helping once the compressor has enough history from the text.
_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 110 * 1024
_COMPRESSION_LEVEL = 3
# Frame and block header overhead per compressed chunk. It is independent of the content, so it is subtracted.
_HEADER_BYTES = 9
# Additive smoothing applied to all sizes before computing ratios. The first value only keeps the ratios defined for
# empty texts. The second damps the ratios of short texts, so that the calibration can account for text length.
_SMOOTHING_BYTES = (8, 256)
_CALIBRATION_FOLDS = 4
_RIDGE = 0.01
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    @staticmethod
    def build(texts: pa.Array, is_good: np.ndarray) -> CompressionDictionaries:
        return CompressionDictionaries(
            _train_dictionary(texts.filter(is_good)),
            _train_dictionary(texts.filter(~is_good)),
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute the compression features of each text.

        Each smoothing value yields the normalised size difference and the log compression ratios with the good
        dictionary and with no dictionary. Repetitive text compresses well with either dictionary, so its difference
        is near zero. The two ratios let the calibration distinguish it from text of ambiguous quality.
        """
        text_indices, chunks = _split_into_chunks(texts)
        compressed = (
            [len(codec.compress(chunk)) - _HEADER_BYTES for chunk in chunks]
            for codec in self._compressors
        )
        sizes = (list(map(len, chunks)), *compressed)
        totals = np.array(
            [np.bincount(text_indices, size, len(texts)) for size in sizes]
        )
        ratios = []
        for smoothing in _SMOOTHING_BYTES:
            raw, good, bad, no_dict = totals + smoothing
            ratios += [
                (bad - good) / (bad + good),
                np.log(good / raw),
                np.log(no_dict / raw),
            ]
        return np.stack(ratios, axis=1)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {
            "level": _COMPRESSION_LEVEL,
            "write_content_size": False,
            "write_dict_id": False,
        }
        dictionaries = (
            zstandard.ZstdCompressionDict(data) if data else None
            for data in (self.good, self.bad, b"")
        )
        return [
            zstandard.ZstdCompressor(dict_data=dictionary, **options)
            for dictionary in dictionaries
        ]

    def __getstate__(self) -> dict:
        """Exclude the cached compressors, which cannot be pickled. Each task recreates them."""
        return {"good": self.good, "bad": self.bad}


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries of at most 110 KiB each, and a logistic regression on their features."""

    dictionaries: CompressionDictionaries
    slopes: np.ndarray
    intercept: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.slopes + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = 8_000,
    max_bytes: int = 16 * MIB,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text. Label 1 is good.

    The calibration is cross-fitted: each text's features come from dictionaries trained on the other folds. Without
    any labels, the model scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows, max_bytes)
    texts, is_good = sample.texts, sample.labels == 1
    features = np.zeros((len(texts), 3 * len(_SMOOTHING_BYTES)))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.arange(len(texts)) % _CALIBRATION_FOLDS == fold
        features[held_out] = CompressionDictionaries.build(
            texts.filter(~held_out), is_good[~held_out]
        ).evidence(texts.filter(held_out))
    return QualityModel(
        CompressionDictionaries.build(texts, is_good),
        *_calibrate(features, is_good, sample.weights()),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the normalised ``size_difference`` and ``score`` (probability of good quality) for each row.

    Null and empty texts have a difference of 0, so their score depends only on the intercept.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        features = model.dictionaries.evidence(batch["text"])
        return [batch["doc_id"], features[:, 0], model.scores(features)]

    return map_blocks(
        select_text_columns(docs),
        score_batch,
        "doc_id long, size_difference double, score double",
        MIB,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``. Preserves all columns and requires no shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(model.dictionaries.evidence(texts)))

    limit_batch_bytes(docs.sparkSession)
    return docs.where(score(whole_text()) >= min_score)


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    data, offsets = utf8_bytes(texts)
    text_indices, starts, _ = fixed_chunks(offsets, _CHUNK_BYTES)
    return text_indices, byte_strings(data, np.append(starts, len(data))).to_pylist()


def _train_dictionary(texts: pa.Array) -> bytes:
    _, chunks = _split_into_chunks(texts)
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:_DICTIONARY_BYTES]


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slopes finite for separable classes."""
    scale = np.sqrt(np.square(features).sum(axis=0) / max(len(features), 1)) + 1e-9
    design = np.column_stack([features / scale, np.ones(len(features))])
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (scores - targets)) + _RIDGE * coefs
        hessian = (
            design.T * weights * scores * (1 - scores)
        ) @ design + _RIDGE * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max() / 2)
    return coefs[:-1] / scale, float(coefs[-1])
