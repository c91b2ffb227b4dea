"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = [
    "".join(random.Random(seed).choices(string.ascii_lowercase, k=2 + seed % 11))
    for seed in range(5000)
]

# Intermediate column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key score spans words seed digest node size label new _salt _cell".split()
)


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_words(text: str, positions, tag: object = "") -> str:
    """Replace the words at the given positions with unique placeholder tokens."""
    return " ".join(
        f"x{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "Ünï 😀\x00 ▁字 y"),
    (6, generate_text(80, "repeated row")),
    (6, generate_text(80, "repeated row")),
    (7, generate_text(80, "one id")),
    (7, generate_text(80, "two texts")),
    (None, generate_text(80, "no id")),
    (None, None),
    (-8, generate_text(40_000, "very long")),
    (2**62 + 1, "z" * 100_000),
]


def documents(spark, rows, clashing: bool = False):
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with IDs assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def read_sample_table(data_dir: str, name: str = "documents"):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def cluster_by_jaccard(sets: list[set]) -> list[int]:
    """Link all pairs with Jaccard similarity >= 0.8 and label each set with the lowest index in its component."""
    labels = list(range(len(sets)))
    for j, right in enumerate(sets):
        for i, left in enumerate(sets[:j]):
            if (
                left
                and labels[i] != labels[j]
                and 9 * len(left & right) >= 4 * (len(left) + len(right))
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
