"""Find exact duplicate word n-grams within or across paragraphs, which paragraph-level LSH misses.

Shuffling a hash of every n-gram would cost one row per word. Instead, winnowing selects a shorter window of each n-gram
by content as its anchor, and consecutive n-grams with the same anchor form a segment. The ``wording`` column holds the
segment's content hash. Identical n-grams select identical anchors, so:

- a segment with a unique anchor has no duplicates, which rules out nearly all segments;
- segments with the same content hash are duplicates in full;
- n-grams are compared individually only when an anchor has several content hashes, such as at passage boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import bloom_filtered_join
from ledgerpanel.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets
from ledgerpanel.llm.words import Words, mix64, shingles, split_words
from ledgerpanel.operators.joins import salted_join
from ledgerpanel.workspace import stage

SEGMENT_COLUMNS = "start int, end int, anchor long, wording long"


def extract_segments(words: Words, min_words: int) -> pa.Array:
    """Return a list of ``SEGMENT_COLUMNS`` per text. Each n-gram of ``min_words`` words is in exactly one segment."""
    width = -(-3 * min_words // 5)
    windows_per_ngram = min_words - width + 1
    window_hashes, offsets = shingles(words.hashes, words.offsets, width)

    ngram_counts = np.maximum(np.diff(words.offsets) - min_words + 1, 0)
    first_windows = concat_ranges(offsets[:-1], ngram_counts)
    ngram_anchors = _sliding_argmin(window_hashes, windows_per_ngram)[first_windows]
    bounds = run_offsets(ngram_anchors)
    first_ngram = bounds[:-1]
    length = np.diff(bounds) + min_words - 1

    # The first, anchor and last windows cover the segment, so their hashes and relative positions identify its content.
    start = first_windows[first_ngram]
    anchor = ngram_anchors[first_ngram]
    content_hash = np.zeros(len(start), np.uint64)
    for position in (start, anchor, start + length - width):
        content_hash = mix64(content_hash + window_hashes[position]) + (
            position - start
        ).astype(np.uint64)
    hashes = {
        "anchor": window_hashes[anchor].view(np.int64),
        "wording": content_hash.view(np.int64),
    }
    return words.spans_per_text(
        concat_ranges(words.offsets[:-1], ngram_counts)[first_ngram], length, hashes
    )


def find_duplicate_spans(
    segments: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Find word spans that together cover exactly the n-grams of ``min_words`` words shared by multiple documents.

    ``segments`` is a staged table of ``row_key``, ``doc_id`` and ``SEGMENT_COLUMNS``, derived from ``texts``. Returns
    ``row_key``, ``doc_id``, ``start``, ``end``, and ``first_doc``, the smallest document id known to contain the span.
    """
    candidates = stage(_filter_shared_anchors(segments))
    representative = F.min(F.struct("doc_id", "row_key", "start", "end")).alias(
        "example"
    )
    by_content = candidates.groupBy("anchor", "wording").agg(
        representative, F.max("doc_id").alias("last_doc")
    )
    variants = stage(
        by_content.select(
            "anchor", "wording", "last_doc", "example.*"
        ).withColumnRenamed("doc_id", "first_doc")
    )

    full_spans = variants.where(in_multiple_documents()).select(
        "wording", "first_doc", F.lit(0), F.col("end") - F.col("start")
    )
    shared_spans = _find_shared_spans(
        _filter_shared_anchors(variants), texts, min_words
    ).union(full_spans)
    start, end = (F.col("start") + F.col(name) for name in ("part_start", "part_end"))
    occurrences = salted_join(candidates, stage(shared_spans), ["wording"])
    return occurrences.select(
        "row_key", "doc_id", start.alias("start"), end.alias("end"), "first_doc"
    )


def in_multiple_documents() -> Column:
    return F.col("first_doc") < F.col("last_doc")


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, tracked by packing indices into the low 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    counts = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    return salted_join(
        segments, stage(counts), ["anchor"], "left_semi", counts="n_rows"
    )


def _find_shared_spans(
    variants: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the segment-relative span of n-grams shared with other variants, per ``wording`` and ``first_doc``."""

    def hash_ngrams(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        start, end = (
            segments[name].to_numpy().astype(np.int64) for name in ("start", "end")
        )
        first_word = start + np.repeat(
            words.offsets[:-1], batch["wanted"].value_lengths()
        )
        ngrams, offsets = shingles(
            words.hashes[concat_ranges(first_word, end - start)],
            lengths_to_offsets(end - start),
            min_words,
        )
        ngrams_per_segment = pa.ListArray.from_arrays(offsets, ngrams.view(np.int64))
        return [
            segments["wording"],
            segments["first_doc"],
            segments["last_doc"],
            ngrams_per_segment,
        ]

    # A text has fewer segments than words, so the collected list is bounded by the text length.
    segment_list = F.collect_list(
        F.struct("wording", "first_doc", "last_doc", "start", "end")
    ).alias("wanted")
    source_texts = bloom_filtered_join(
        texts, stage(variants.groupBy("row_key").agg(segment_list)), "inner"
    ).select("text", "wanted")
    hashed = stage(
        map_blocks(
            source_texts,
            hash_ngrams,
            "wording long, first_doc long, last_doc long, runs array<long>",
        )
    )
    ngrams = hashed.select("*", F.posexplode("runs").alias("offset", "run"))

    ngram_stats = ngrams.groupBy("run").agg(
        F.count("*").alias("n_rows"),
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
    )
    shared_ngrams = stage(
        ngram_stats.where((F.col("n_rows") > 1) & in_multiple_documents())
    )
    matches = salted_join(
        ngrams.select("wording", "offset", "run"),
        shared_ngrams,
        ["run"],
        counts="n_rows",
    )
    # All n-grams in a segment overlap, so the first and last matches form a contiguous span.
    return matches.groupBy("wording", "first_doc").agg(
        F.min("offset").alias("part_start"),
        (F.max("offset") + min_words).alias("part_end"),
    )
