"""Vectorised 64-bit hashing of the words and word shingles in a block of texts, with no Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerpanel.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    utf8_bytes,
)

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Tokenised texts, delimited by ``offsets``. ``starts`` and ``ends`` are byte offsets in the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spans_per_text(
        self, span_starts: np.ndarray, n_words: np.ndarray, extra_fields: dict
    ) -> pa.Array:
        """Group sorted spans into one list per text, with ``start`` and ``end`` word indices and ``extra_fields``."""
        list_offsets = np.searchsorted(span_starts, self.offsets)
        local_starts = span_starts - np.repeat(self.offsets[:-1], np.diff(list_offsets))
        spans = pa.record_batch(
            {"start": local_starts, "end": local_starts + n_words} | extra_fields
        )
        return pa.ListArray.from_arrays(list_offsets, spans.to_struct_array())


def split_words(texts: pa.Array, separators: str = string.whitespace) -> Words:
    """Split texts on ASCII ``separators`` and hash each word, lowercasing only A-Z."""
    data, text_offsets = utf8_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    normalised = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalised, np.uint8)[: len(data) + 1] != _SPACE
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return Words(
        _hash_spans(normalised, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``width``-word shingle of each text, in order. A shorter non-empty text yields one shingle."""
    n_words = np.diff(offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(hashes) + width * len(offsets), np.uint64)
    padded[np.arange(len(hashes)) + width * offsets_to_segment_ids(offsets)] = hashes
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_starts = offsets[:-1] + width * np.arange(len(n_words))
    return mix64(combined[concat_ranges(text_starts, n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with its distance from the span's end."""
    chunk_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_at(positions: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = (span_ends - positions).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(remaining, 8)
        return mix64(
            (chunk_view[positions] << excess_bits) + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_at(starts, ends)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) // 8
    positions = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(
        np.ones_like(n_extra), n_extra
    )
    hashes[long_idx] += np.add.reduceat(
        hash_at(positions, np.repeat(ends[long_idx], n_extra)),
        lengths_to_offsets(n_extra)[:-1],
    )
    return hashes
