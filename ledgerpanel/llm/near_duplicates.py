"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

Each document is indexed by every (coordinate, value) pair of its signature. Two documents match on a coordinate with
probability equal to their Jaccard similarity, so pairs that share enough posting lists become candidates. These are
verified against their full shingle sets. ``similarity_join`` distributes the lists; ``posting_lists`` merges them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import (
    join_findings,
    with_row_key,
    row_key,
    select_text_columns,
    drop_rows_by_key,
)
from ledgerpanel.llm.posting_lists import SimilarityScheme
from ledgerpanel.llm.shingle_sets import ShingleSets
from ledgerpanel.llm.similarity_join import SKETCH_COLUMNS, cluster, compute_sketches
from ledgerpanel.llm.words import GOLDEN_RATIO_64
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import materialize, stage


@dataclass(frozen=True)
class CoordinateMatching(SimilarityScheme):
    """MinHash matching on ``n_hashes`` coordinates. ``miss_rate`` bounds the false negative rate at the threshold."""

    n_hashes: int = 64
    miss_rate: float = 1e-6

    @property
    def n_keys(self) -> int:
        return self.n_hashes

    @cached_property
    def min_matches(self) -> int:
        """The highest required match count that satisfies ``miss_rate``, based on the binomial CDF. At least 1."""
        n, p = self.n_hashes, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(prob <= self.miss_rate for prob in cdf))

    def keys(self, sets: ShingleSets) -> np.ndarray:
        coordinates = np.arange(self.n_hashes, dtype=np.uint64)
        return (sets.signatures(self.n_hashes) + coordinates * GOLDEN_RATIO_64).view(
            np.int64
        )


def find_near_duplicates(
    docs: DataFrame, scheme: CoordinateMatching = CoordinateMatching()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are connected if their shingle sets meet the
    scheme's Jaccard threshold. ``component_id`` is the smallest id in the connected component, and the row with that
    id is kept. A text shorter than a shingle counts as one shingle; a text that is null or has no words matches
    nothing. Duplicate rows get identical results. Null ids sort last, so such a row is kept only if every id in its
    component is null. Other columns are ignored. Empty input gives empty output.
    """
    return _resolve_duplicates(docs, scheme).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, scheme: CoordinateMatching = CoordinateMatching()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all their columns, deduplicated on id and text."""
    decisions = (
        _resolve_duplicates(docs, scheme)
        .groupBy("row_key", "kept")
        .agg(F.count("*").alias("n_rows"))
    )
    affected = materialize(
        decisions.where(~F.col("kept") | (F.col("n_rows") > 1)),
        repeated=F.count_if("kept"),
    )
    unique = drop_rows_by_key(docs, affected)
    if not affected.metrics["repeated"]:
        return unique
    duplicates = join_lookup(
        with_row_key(docs),
        affected.where(F.col("kept")),
        ["row_key"],
        "left_semi",
        counts="n_rows",
    )
    return unique.union(duplicates.dropDuplicates(["row_key"]).select("row.*"))


def _resolve_duplicates(docs: DataFrame, scheme: CoordinateMatching) -> DataFrame:
    texts = select_text_columns(docs).select(row_key(), "*")

    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
        return [batch["doc_id"], batch["row_key"], *compute_sketches(sets, scheme)]

    def with_text(candidates: DataFrame) -> DataFrame:
        return join_findings(
            texts, materialize(candidates.withColumnRenamed("place", "row_key"))
        )

    sketches = stage(
        map_blocks(texts, sketch_batch, f"doc_id long, place long, {SKETCH_COLUMNS}")
    )
    clusters = cluster(sketches.where(F.col("n_shingles") > 0), with_text, scheme)
    component_id = F.coalesce("first_doc", "doc_id")
    return join_lookup(sketches, clusters, ["digest"], "left", counts="n_rows").select(
        F.col("place").alias("row_key"),
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
