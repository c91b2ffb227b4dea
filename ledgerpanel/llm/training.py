"""Bounded training samples and held-out folds for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.corpus import select_text_columns
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import stage


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels, in a shuffled order that depends only on the ids.

    ``class_sizes`` holds, for each text, the number of labelled documents of its class in the full table.
    """

    texts: pa.Array
    labels: np.ndarray
    class_sizes: np.ndarray

    def weights(self) -> np.ndarray:
        """Return sample weights, normalised to a mean of one, that restore the class distribution of the full table."""
        _, class_ids, sample_counts = np.unique(
            self.labels, return_inverse=True, return_counts=True
        )
        raw_weights = self.class_sizes / sample_counts[class_ids]
        return raw_weights * len(raw_weights) / max(raw_weights.sum(), 1)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a class-balanced sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Null ids, null labels and empty texts are excluded, as are texts larger than a tenth of ``max_bytes``. Rows are
    deduplicated by id, keeping the largest label and the lexicographically last text, and then by text.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label).alias("label")
    ).dropna()
    ids = docs.select("doc_id").distinct()
    labelled = stage(
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(ids, "doc_id", "left_semi")
    )
    class_sizes = labelled.groupBy("label").agg(F.count("*").alias("class_size"))

    # A uniform hash times the class size approximates a row's rank in its class, so sorting by it interleaves classes.
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("class_size")
    ranked = join_lookup(
        labelled, class_sizes, ["label"], counts="class_size"
    ).withColumn("turn", approx_rank)
    sampled = (
        ranked.where(F.col("turn") <= max_rows)
        .orderBy("turn", "doc_id")
        .limit(max_rows)
    )

    by_id = (
        select_text_columns(docs)
        .join(F.broadcast(sampled), "doc_id")
        .groupBy(*sampled.columns)
    )
    deduped = by_id.agg(F.max("text").alias("text"))
    eligible = deduped.withColumn("bytes", F.octet_length("text")).where(
        F.col("bytes").between(1, max_bytes // 10)
    )
    staged = stage(eligible)
    text_sizes = staged.select("turn", "bytes").toArrow().sort_by("turn")
    over_budget_ranks = text_sizes["turn"].to_numpy()[
        np.cumsum(text_sizes["bytes"].to_numpy()) > max_bytes
    ]
    rows = staged.where(
        F.col("turn") < float(over_budget_ranks.min(initial=np.inf))
    ).toArrow()
    rows = rows.sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    _, unique_indices = np.unique(
        rows["text"].combine_chunks().dictionary_encode().indices, return_index=True
    )
    rows = rows.take(np.random.default_rng(0).permutation(unique_indices))
    return Sample(
        rows["text"].combine_chunks(),
        rows["label"].to_numpy(),
        rows["class_size"].to_numpy(),
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
