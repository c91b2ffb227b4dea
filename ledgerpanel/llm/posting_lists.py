"""Task-local similarity search: count key collisions using posting lists, then verify pairs with enough matches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ledgerpanel.llm.ragged import concat_ranges
from ledgerpanel.llm.shingle_sets import ShingleSets

# Number of long posting lists to probe between rounds of candidate pruning.
_LISTS_PER_SKIP = 16


@dataclass(frozen=True)
class SimilarityScheme(ABC):
    """Similarity criteria and candidate generation: candidates share at least ``min_matches`` of ``n_keys`` keys."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    @abstractmethod
    def n_keys(self) -> int: ...

    @property
    @abstractmethod
    def min_matches(self) -> int: ...

    @abstractmethod
    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of ``n_keys`` signed 64-bit keys per set. Keys in different columns are independent."""


class PostingLists:
    """An inverted index that maps each key in a matrix to the rows containing it."""

    def __init__(self, keys: np.ndarray) -> None:
        order = keys.argsort(axis=None)
        self.matrix = keys
        self.keys = keys.ravel()[order]
        self.rows = order // keys.shape[1]

    def search(
        self, query: np.ndarray, min_matches: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible rows that appear in at least ``min_matches`` of the query's posting lists.

        Uses prefix filtering: a match cannot appear only in the ``min_matches - 1`` longest lists, so only the shorter
        lists are merged. Long lists are checked just for those candidates, pruning any that cannot reach the minimum.
        """
        starts = self.keys.searchsorted(query)
        lengths = self.keys.searchsorted(query, "right") - starts
        by_length = lengths.argsort()
        n_prefix = len(query) - min_matches + 1
        prefix = by_length[:n_prefix]
        remaining = by_length[n_prefix:]
        counts = np.bincount(
            self.rows[concat_ranges(starts[prefix], lengths[prefix])],
            minlength=len(eligible),
        )
        candidates = np.flatnonzero(eligible & (counts > 0))
        counts = counts[candidates]
        while len(candidates) and len(remaining):
            columns = remaining[:_LISTS_PER_SKIP]
            remaining = remaining[_LISTS_PER_SKIP:]
            counts += (self.matrix[candidates[:, None], columns] == query[columns]).sum(
                axis=1
            )
            can_match = counts + len(remaining) >= min_matches
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates


def find_spanning_edges(
    sets: ShingleSets,
    keys: np.ndarray,
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    scheme: SimilarityScheme,
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges between query and indexed rows to preserve the similarity graph's components.

    Already connected pairs are skipped, so a large near-duplicate cluster costs one search instead of all-pairs checks.
    """
    threshold = Fraction(scheme.threshold).limit_denominator(1_000_000)
    index = PostingLists(keys[indexed_rows])
    components = indexed_rows.copy()
    positions = {row: position for position, row in enumerate(indexed_rows.tolist())}
    visited = np.zeros(len(indexed_rows), bool)
    for query_row in query_rows.tolist():
        query_component = query_row
        if query_row in positions:
            query_component, visited[positions[query_row]] = (
                components[positions[query_row]],
                True,
            )
        eligible = (components != query_component) & ~visited
        if not eligible.any():
            continue
        candidates = indexed_rows[
            index.search(keys[query_row], scheme.min_matches, eligible)
        ]
        for match_row in sets.similar(query_row, candidates, threshold).tolist():
            if (match_component := components[positions[match_row]]) != query_component:
                components[components == match_component] = query_component
                yield query_row, match_row
