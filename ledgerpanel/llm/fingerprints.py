"""Document fingerprints based on polynomial prefix hashes.

Given the prefix hashes of a text, any substring can be hashed in constant time. This supports substring equality
checks, and a binary search over them finds the longest common extension of two texts from any pair of offsets.

A fingerprint stores a text's length and the hashes of a few evenly spaced prefixes and suffixes. The same binary search
then estimates the common prefix and suffix lengths of two texts from their fingerprints alone.

Hashes are computed modulo two 31-bit primes. The bases are fixed so that fingerprints can be stored and compared later;
the hashes are not collision-resistant against adversarial input.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.llm.corpus import select_text_columns, whole_text

# The two largest primes below 2^31, each with an arbitrary base larger than any code point.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_011)
# Maximum number of prefix hashes per fingerprint. The same limit applies to suffix hashes.
SAMPLES = 16

_HEX_DIGITS = 16


class Hasher:
    """Builds prefix hash arrays, caching the powers of the bases across calls."""

    def __init__(self) -> None:
        self._powers = np.ones((len(PRIMES), 1), np.uint64)

    def __call__(self, text: str) -> PrefixHashes:
        while (n_cached := self._powers.shape[1]) < len(text):
            next_powers = [
                row * pow(base, n_cached, prime) % prime
                for row, base, prime in zip(self._powers, BASES, PRIMES)
            ]
            self._powers = np.concatenate([self._powers, next_powers], axis=1)
        terms = self._powers[:, : len(text)] * (
            np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        )
        for row, prime in zip(terms, PRIMES):
            row -= row // prime * prime
        sums = np.zeros((len(PRIMES), len(text) + 1), np.uint64)
        terms.cumsum(axis=1, out=sums[:, 1:])
        return PrefixHashes(sums)


@dataclass(frozen=True)
class PrefixHashes:
    """Prefix sums of (code point + 1) * base^position for each prime, with each term reduced modulo that prime."""

    sums: np.ndarray

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def span(self, start: int, length: int) -> int:
        """Return the position-independent hash of the ``length`` characters beginning at ``start``."""
        value = 0
        for row, (base, prime) in enumerate(zip(BASES, PRIMES)):
            shifted = self.sums.item(row, start + length) - self.sums.item(row, start)
            value = value << 32 | shifted * pow(base, -start, prime) % prime
        return value

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the number of consecutive matching characters from ``start`` and ``other_start``."""
        max_len = min(len(self) - start, len(other) - other_start)
        return _bisect_match_length(
            max_len,
            lambda length: self.span(start, length) == other.span(other_start, length),
        )

    def fingerprint(self) -> str:
        """Return ``length:prefixes:suffixes`` with hex-encoded hashes. The last prefix covers the full text."""
        size, stride = len(self), _stride(len(self))
        lengths = range(stride, size + 1, stride)
        prefixes = [self.span(0, length) for length in sorted({*lengths, size})]
        suffixes = [self.span(size - length, length) for length in lengths]
        return ":".join(
            [
                str(size),
                *(
                    np.array(hashes, ">u8").tobytes().hex()
                    for hashes in (prefixes, suffixes)
                ),
            ]
        )


def fingerprint_similarity(left: str, right: str) -> float:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The score is 1 only for identical texts. The prefix and suffix lengths are each underestimated by less than an
    eighth of the longer text.
    """
    if left == right:
        return 1.0
    (left_size, *left_parts), (right_size, *right_parts) = left.split(":"), right.split(
        ":"
    )
    sizes = int(left_size), int(right_size)
    stride = _stride(max(sizes))

    def get_hash(hashes: str, size: int, n_strides: int) -> str:
        end = n_strides * stride // _stride(size) * _HEX_DIGITS
        return hashes[end - _HEX_DIGITS : end]

    def get_match_length(left_hashes: str, right_hashes: str) -> int:
        max_strides = min(sizes) // stride
        return stride * _bisect_match_length(
            max_strides,
            lambda n: get_hash(left_hashes, sizes[0], n)
            == get_hash(right_hashes, sizes[1], n),
        )

    return min(sum(map(get_match_length, left_parts, right_parts)), *sizes) / max(sizes)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` (in code points) and ``fingerprint`` per row, treating null text as empty.

    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored, and empty input
    produces empty output.
    """
    return compare_texts(select_text_columns(docs), {})


def compare_texts(
    df: DataFrame,
    columns_by_label: Mapping[str, str],
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the text columns in ``columns_by_label``.

    Returns ``keep_cols``, ``n_chars``, ``fingerprint`` and three columns per label: ``<label>_fingerprint``,
    ``near_<label>`` (the :func:`fingerprint_similarity` score) and ``common_prefix_<label>`` (the exact common prefix
    length). Null texts are treated as empty strings, so they compare equal.
    """
    hasher = Hasher()
    other_columns = list(columns_by_label.values())

    def compare_row(text: str, *other_texts: str) -> list:
        hashes = hasher(text)
        values = [len(hashes), fingerprint := hashes.fingerprint()]
        for other in map(hasher, other_texts):
            values += [
                other_fingerprint := other.fingerprint(),
                fingerprint_similarity(fingerprint, other_fingerprint),
                hashes.common_extension(0, other, 0),
            ]
        return values

    def kernel(block: pa.RecordBatch) -> list:
        results = map(
            compare_row, *(block[name].to_pylist() for name in ("text", *other_columns))
        )
        return [*(block[name] for name in keep_cols), *zip(*results)]

    fields = [f"`{name}` {dtype}" for name, dtype in df.select(*keep_cols).dtypes] + [
        "n_chars long, fingerprint string"
    ]
    fields += [
        f"{label}_fingerprint string, near_{label} double, common_prefix_{label} long"
        for label in columns_by_label
    ]
    return map_blocks(
        df.select(*keep_cols, *map(whole_text, ["text", *other_columns])),
        kernel,
        ", ".join(fields),
    )


def common_extensions(pairs: DataFrame) -> DataFrame:
    """Compute the longest common extension of ``text`` at ``start`` and ``other_text`` at ``other_start`` per row.

    Returns the input ``doc_id``, both offsets and ``extension``. Substrings at those offsets are equal if and only if
    their length is at most ``extension``. Offsets are 0-based code point indices; a null or out-of-range one gives 0.
    """
    hasher = Hasher()

    def compute_extension(
        text: str, other_text: str, start: int | None, other_start: int | None
    ) -> int:
        if start is None or other_start is None or min(start, other_start) < 0:
            return 0
        return hasher(text).common_extension(start, hasher(other_text), other_start)

    def kernel(block: pa.RecordBatch) -> list:
        arguments = (
            block[name].to_pylist()
            for name in ("text", "other_text", "start", "other_start")
        )
        return [
            block["doc_id"],
            block["start"],
            block["other_start"],
            list(map(compute_extension, *arguments)),
        ]

    numeric_cols = [
        F.col(name).cast("long") for name in ("doc_id", "start", "other_start")
    ]
    schema = "doc_id long, start long, other_start long, extension long"
    return map_blocks(
        pairs.select(*numeric_cols, whole_text(), whole_text("other_text")),
        kernel,
        schema,
    )


def _stride(size: int) -> int:
    """Return the smallest power of two that covers the text in ``SAMPLES`` steps, so samples align across texts."""
    return 1 << (max(size - 1, 0) // SAMPLES).bit_length()


def _bisect_match_length(max_len: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the longest match up to ``max_len``. All shorter lengths must match, and no longer ones."""
    return bisect_left(
        range(1, max_len + 1), True, key=lambda length: not is_match(length)
    )
