"""Deduplicate long passages across documents using MinHash LSH on paragraphs.

Paragraphs whose signatures share a band are joined, verified by exact Jaccard similarity, and clustered into connected
components. Each cluster is kept in the document with the smallest id and removed from the others.

Paragraph similarity misses passages that are embedded in a longer paragraph or span several short ones.
``pasted_runs`` detects those, provided they are exact duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import (
    join_findings,
    row_key,
    bloom_filtered_join,
    select_text_columns,
)
from ledgerpanel.llm.pasted_runs import (
    SEGMENT_COLUMNS,
    find_duplicate_spans,
    in_multiple_documents,
    extract_segments,
)
from ledgerpanel.llm.posting_lists import SimilarityScheme
from ledgerpanel.llm.ragged import lengths_to_offsets, concat_ranges, utf8_bytes
from ledgerpanel.llm.shingle_sets import ShingleSets
from ledgerpanel.llm.similarity_join import SKETCH_COLUMNS, cluster, compute_sketches
from ledgerpanel.llm.words import Words, mix64, split_words
from ledgerpanel.operators.joins import salted_join
from ledgerpanel.workspace import materialize, stage


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows per band) that minimise false positives while reaching ``recall`` at the threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


@dataclass(frozen=True)
class Banding(SimilarityScheme):
    """MinHash LSH banding, tuned so that a pair at the threshold shares a band with probability at least ``recall``."""

    recall: float = 0.999
    max_hashes: int = 96

    @cached_property
    def shape(self) -> tuple[int, int]:
        return tune_bands(self.threshold, self.recall, self.max_hashes)

    @property
    def n_keys(self) -> int:
        return self.shape[0]

    @property
    def min_matches(self) -> int:
        return 1

    def keys(self, sets: ShingleSets) -> np.ndarray:
        bands, rows = self.shape
        return (
            mix64(sets.signatures(bands * rows))
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, scheme: Banding = Banding()
) -> DataFrame:
    """Find near-duplicate paragraphs and exact duplicate spans across documents, with one row per occurrence.

    Returns ``row_key``, ``doc_id``, zero-based word offsets ``start`` and ``end``, and ``first_doc``, the smallest id
    of any document containing the passage. Spans may overlap. A paragraph is a line of at least ``min_words`` words.
    Exact duplicates of at least that length are fully covered regardless of position; shorter ones are not reported.
    Matching ignores ASCII case and whitespace differences. Rows with the same id count as one document, and rows with
    a null id are excluded.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    texts = (
        select_text_columns(docs).where(F.isnotnull("doc_id")).select(row_key(), "*")
    )

    def segment_batch(batch: pa.RecordBatch) -> list:
        words, (data, offsets) = split_words(batch["text"]), utf8_bytes(batch["text"])
        paragraphs = _extract_paragraphs(
            words, np.flatnonzero(data == ord("\n")), offsets, min_words, scheme
        )
        return [
            batch["row_key"],
            batch["doc_id"],
            paragraphs,
            extract_segments(words, min_words),
        ]

    paragraph_schema = (
        f"start int, end int, first_byte int, n_bytes int, {SKETCH_COLUMNS}"
    )
    spans_schema = f"paragraphs array<struct<{paragraph_schema}>>, stretches array<struct<{SEGMENT_COLUMNS}>>"
    segmented = stage(
        map_blocks(texts, segment_batch, f"row_key long, doc_id long, {spans_schema}")
    )

    def with_text(candidates: DataFrame) -> DataFrame:
        joined = join_findings(texts, materialize(candidates.select("node", "place.*")))
        line = (
            F.col("text")
            .cast("binary")
            .substr(F.col("first_byte") + 1, F.col("n_bytes"))
        )
        return joined.withColumn("text", line.cast("string"))

    paragraphs = segmented.select("row_key", "doc_id", F.inline("paragraphs"))
    clusters = cluster(
        paragraphs.withColumn("place", F.struct("row_key", "first_byte", "n_bytes")),
        with_text,
        scheme,
    )
    near_matches = salted_join(
        paragraphs, stage(clusters), ["digest"], counts="n_rows"
    ).where(in_multiple_documents())

    exact_matches = find_duplicate_spans(
        segmented.select("row_key", "doc_id", F.inline("stretches")), texts, min_words
    )
    return near_matches.select(exact_matches.columns).union(exact_matches)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, scheme: Banding = Banding()
) -> DataFrame:
    """Remove each passage found by :func:`find_repeated_passages` from every document except its ``first_doc``.

    For each row, returns ``doc_id``, ``has_repeat`` (also true where the passage is kept), ``n_removed`` (the number of
    disjoint spans removed), ``removed_chars`` and the remaining ``text``. Null text becomes an empty string. Passages
    repeated only within one document are kept, duplicate rows get identical results, and rows with a null id are
    unchanged. Other columns are ignored. Empty input gives empty output.
    """
    is_later_doc = F.col("doc_id") > F.col("first_doc")
    spans_to_remove = F.sort_array(
        F.collect_set(F.when(is_later_doc, F.struct("start", "end")))
    ).alias("spans")
    spans_by_doc = (
        find_repeated_passages(docs, min_words, scheme)
        .groupBy("row_key")
        .agg(spans_to_remove)
    )
    docs_with_spans = bloom_filtered_join(
        select_text_columns(docs).select(row_key(), "*"), stage(spans_by_doc), "left"
    )

    def remove_spans(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        spans = batch["spans"]
        kept_parts = [
            _cut(text, ranges) if ranges else [text]
            for text, ranges in zip(texts, spans.to_pylist())
        ]
        cleaned = ["".join(parts) for parts in kept_parts]
        removed_chars = [
            len(before) - len(after) for before, after in zip(texts, cleaned)
        ]
        return [
            batch["doc_id"],
            spans.is_valid(),
            [len(parts) - 1 for parts in kept_parts],
            removed_chars,
            cleaned,
        ]

    schema = "doc_id long, has_repeat boolean, n_removed long, removed_chars long, text string"
    return map_blocks(docs_with_spans.drop("row_key"), remove_spans, schema)


def _extract_paragraphs(
    words: Words,
    line_breaks: np.ndarray,
    offsets: np.ndarray,
    min_words: int,
    scheme: Banding,
) -> pa.Array:
    """Extract lines of at least ``min_words`` words, along with their LSH band keys."""
    bounds = np.union1d(np.searchsorted(words.starts, line_breaks), words.offsets)
    is_paragraph = np.diff(bounds) >= min_words
    first_word = bounds[:-1][is_paragraph]
    n_words = np.diff(bounds)[is_paragraph]
    sets = ShingleSets.of_words(
        words.hashes[concat_ranges(first_word, n_words)],
        lengths_to_offsets(n_words),
        scheme.shingle_words,
    )
    starts = words.starts[first_word]
    text_starts = offsets[np.searchsorted(words.offsets, first_word, "right") - 1]
    byte_ranges = {
        "first_byte": starts - text_starts,
        "n_bytes": words.ends[first_word + n_words - 1] - starts,
    }
    sketches = dict(
        zip(("n_shingles", "digest", "keys"), compute_sketches(sets, scheme))
    )
    return words.spans_per_text(first_word, n_words, byte_ranges | sketches)


def _cut(text: str, spans: list[dict]) -> list[str]:
    """Return the text before, between and after the sorted word spans, merging overlapping or adjacent spans."""
    data = text.encode()
    words = split_words(pa.array([text]))
    parts, merged_end = [data[: words.starts[spans[0]["start"]]]], spans[0]["end"]
    for span in spans:
        if span["start"] > merged_end:
            parts.append(data[words.ends[merged_end - 1] : words.starts[span["start"]]])
        merged_end = max(merged_end, span["end"])
    return [part.decode() for part in (*parts, data[words.ends[merged_end - 1] :])]
