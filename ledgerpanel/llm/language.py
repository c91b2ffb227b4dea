"""Language identification: a bidirectional GRU classifies each byte, and probabilities are averaged per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerpanel.llm import gru
from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import select_text_columns
from ledgerpanel.llm.ragged import (
    byte_strings,
    fixed_chunks,
    lengths_to_offsets,
    run_offsets,
    utf8_bytes,
)
from ledgerpanel.llm.training import labelled_sample
from ledgerpanel.settings import MIB

UNDETERMINED = "und"

_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# Windows per inference batch: enough to amortise NumPy call overhead, and few enough for a step to fit in CPU cache.
_INFERENCE_BATCH_SIZE = 400


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier over windows of ``window`` bytes, with a few thousand parameters for any corpus size."""

    languages: list[str]
    network: gru.ByteGru
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language."""
        data, offsets = utf8_bytes(texts)
        text_indices, starts, lengths = fixed_chunks(offsets, self.window)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            tokens = gru.to_padded_batch(
                data, starts[batch_slice], lengths[batch_slice], self.window
            )
            byte_probs = self.network.probabilities(tokens)
            byte_probs *= (tokens != gru.PAD).astype(byte_probs.dtype)[:, None]
            np.add.at(totals, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, or ``und`` and 0 if it has no letters."""
        probs = self.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return labels, np.where(
            labels == UNDETERMINED, 0.0, probs.max(axis=1).clip(0, 1)
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    *,
    max_rows: int = 4_000,
    max_bytes: int = 16 * MIB,
    hidden_dim: int = 12,
    embed_dim: int = 8,
    window: int = 64,
    steps: int = 400,
) -> LanguageModel:
    """Train a language classifier on a labelled sample of at most ``max_rows`` rows and ``max_bytes`` of text.

    The result is independent of row order. If no row has a label in ``label_col``, the model always predicts ``und``.
    """
    sample = labelled_sample(docs, docs, label_col, max_rows, max_bytes)
    languages, labels = np.unique(sample.labels.astype(str), return_inverse=True)
    rng = np.random.default_rng(0)
    network = gru.ByteGru.random(max(len(languages), 1), hidden_dim, embed_dim, rng)
    if len(languages) > 1:
        gru.train(
            network,
            _sample_training_windows(sample.texts, labels, window, rng),
            steps,
            _LEARNING_RATE,
        )
    return LanguageModel(languages.tolist() or [UNDETERMINED], network, window)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and its mean probability as ``score``.

    Null texts and texts without letters get ``und`` with a score of 0. Ties go to the first language by name.
    Duplicate rows and rows with a null id each get a result. Other columns are ignored. Empty input gives empty output.
    """

    def predict_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], *model.predict(batch["text"])]

    return map_blocks(
        select_text_columns(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
        2 * MIB,
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split multilingual texts into single-language spans by averaging byte probabilities per line.

    Returns ``doc_id``, ``start`` and ``end`` in code points, ``lang_pred`` and ``score`` for each run of lines in the
    same language. Spans cover the text without gaps, and lines without letters are ``und``. Null or empty texts have
    no spans. Null ids, duplicate rows, ties and other columns are handled as in :func:`identify_language`.
    """

    def predict_spans(batch: pa.RecordBatch) -> list:
        data, offsets = utf8_bytes(batch["text"])
        line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
        lines = byte_strings(data, line_offsets).cast(pa.large_string())
        labels, scores = model.predict(lines)

        first_lines = np.searchsorted(line_offsets, offsets)
        bounds = np.union1d(run_offsets(labels), first_lines)
        rows = np.searchsorted(first_lines, bounds[:-1], "right") - 1
        char_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy())
        start, end = (
            char_offsets[line] - char_offsets[first_lines[rows]]
            for line in (bounds[:-1], bounds[1:])
        )
        span_scores = np.add.reduceat(
            scores * np.diff(line_offsets), bounds[:-1]
        ) / np.diff(line_offsets[bounds])
        return [
            batch["doc_id"].take(rows),
            start,
            end,
            labels[bounds[:-1]],
            span_scores,
        ]

    schema = "doc_id long, start long, end long, lang_pred string, score double"
    return map_blocks(select_text_columns(docs), predict_spans, schema, 2 * MIB)


def _sample_training_windows(
    texts: pa.Array, labels: np.ndarray, window: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows. Some are truncated to mimic the last window of a text."""
    data, offsets = utf8_bytes(texts)
    text_lengths = np.diff(offsets)
    class_counts = np.bincount(labels)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    while True:
        indices = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sample_probs)
        lengths = np.minimum(
            text_lengths[indices],
            rng.integers(1, 8 * window, len(indices)).clip(max=window),
        )
        starts = offsets[indices] + rng.integers(text_lengths[indices] - lengths + 1)
        yield gru.to_padded_batch(data, starts, lengths, window), labels[indices]
