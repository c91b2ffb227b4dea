"""Sets of word shingles, with their digests, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerpanel.llm.ragged import byte_strings, concat_ranges
from ledgerpanel.llm.words import GOLDEN_RATIO_64, mix64, shingles, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Ragged array holding each text's distinct 64-bit shingle hashes in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_texts(texts: pa.Array, width: int) -> ShingleSets:
        words = split_words(texts)
        return ShingleSets.of_words(words.hashes, words.offsets, width)

    @staticmethod
    def of_words(
        word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
    ) -> ShingleSets:
        hashes, offsets = shingles(word_hashes, word_offsets, width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return ShingleSets(
            hashes[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest of each set. Equal sets have equal digests."""
        halves = np.stack(
            [
                self._reduce(np.add, self.hashes),
                self._reduce(np.add, mix64(self.hashes)),
            ],
            axis=1,
        )
        return byte_strings(
            halves.view(np.uint8).ravel(), 16 * np.arange(len(halves) + 1)
        )

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return one MinHash signature row per set, using ``n_hashes`` permutations of the 64-bit integers."""
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
        )
        permuted = np.empty_like(self.hashes)
        min_hashes = [
            self._reduce(np.minimum, np.multiply(self.hashes, m, out=permuted))
            for m in multipliers
        ]
        return np.stack(min_hashes, axis=1)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the ``candidates`` with Jaccard similarity >= ``threshold`` to set ``probe``. No set may be empty."""
        probe_hashes = self.hashes[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        candidate_hashes = self.hashes[concat_ranges(self.offsets[candidates], sizes)]
        overlap = np.add.reduceat(
            probe_hashes[probe_hashes[:-1].searchsorted(candidate_hashes)]
            == candidate_hashes,
            sizes.cumsum() - sizes,
            dtype=np.int64,
        )
        return candidates[
            overlap * threshold.denominator
            >= (len(probe_hashes) + sizes - overlap) * threshold.numerator
        ]

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` within each set using ``operation``, returning zero for empty sets."""
        reduced = np.zeros(len(self.sizes), np.uint64)
        non_empty = self.sizes > 0
        reduced[non_empty] = operation.reduceat(values, self.offsets[:-1][non_empty])
        return reduced
