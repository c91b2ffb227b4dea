"""Find benchmark items in training documents, even with some words substituted, by spaced-seed hashing.

A mask picks some of the words that follow a position, and the hash of those words is a seed. Documents and benchmark
items are joined on their seeds, and the words around each hit are then compared one by one. The seeds of the documents
first pass a Bloom filter of fixed size, so even a benchmark too large to broadcast shuffles only likely hits.

Only DataFrame functions are used: no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.bloom import DEFAULT_CELLS, split_by_membership
from ledgerpanel.llm.corpus import row_key, whole_text, drop_rows_by_key
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import materialize

_WORD = r"[\p{L}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``min_matches`` of some ``window`` consecutive, aligned words are equal.

    Words are runs of letters and digits, in lower case. An item with fewer than ``min_matches`` words must appear
    whole, and one that is shorter than every mask is too short to be evidence. The masks must be lossless: wherever
    the substitutions fall, one of them sees only equal words. So the seeds find every overlap that there is.
    """

    window: int = 16
    min_matches: int = 13
    masks: tuple[str, ...] = ("1110111", "1110000000111")

    def __post_init__(self) -> None:
        if not 0 < self.min_matches <= self.window <= 32:
            raise ValueError(
                "min_matches must be positive, and at most a window of up to 32 words"
            )
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("masks must begin and end with 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(
            range(self.window), self.window - self.min_matches
        ):
            if not any(seen.isdisjoint(substituted) for seen in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def lead(self) -> int:
        """How many words before a seed a window that holds the seed can begin."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """One row per distinct document and ``item_id`` of ``benchmark`` (``item_id``, ``text``) that it overlaps.

    Returns ``row_key``, ``doc_id``, ``item_id``, ``matches``, the most equal words in one window, and ``first_word``
    and ``last_word``, the document's outermost words in verified seeds, from 0. Null and empty texts overlap nothing.
    Null ids are reported as they are. ``filter_cells`` bounds the 64-bit words of the Bloom filter, and changes no
    result.
    """
    items = _with_seeds(benchmark.select("item_id", _padded_words(rule)), rule)
    needed = F.least(F.size("words") - rule.lead, F.lit(rule.min_matches)).alias(
        "needed"
    )
    item_seeds = materialize(
        items.select(
            "seed", "item_id", _seed_context(rule).alias("item_context"), needed
        ).distinct()
    )

    doc_seeds = _with_seeds(
        docs.select(row_key(), F.col("doc_id").cast("long"), _padded_words(rule)), rule
    )
    likely, _ = split_by_membership(doc_seeds, item_seeds.rows, "seed", filter_cells)
    in_context = likely.select(
        "seed",
        "row_key",
        "doc_id",
        "position",
        "mask",
        _seed_context(rule).alias("context"),
    )

    hits = join_lookup(in_context, item_seeds, ["seed"]).withColumn(
        "matches", _max_window_matches(rule)
    )
    mask_length = F.get(F.lit([len(mask) for mask in rule.masks]), F.col("mask"))
    return (
        hits.where(F.col("matches") >= F.col("needed"))
        .groupBy("row_key", "doc_id", "item_id")
        .agg(
            F.max("matches").alias("matches"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + mask_length - 1).alias("last_word"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, the ``n_items`` that it overlaps, and its best ``matches``.

    Both counts are 0 for a clean, null or empty text. Items that share an id count once.
    Rows with a null id and repeated rows each get their own result, other columns are ignored, and no rows give none.
    """
    overlaps = find_overlaps(docs, benchmark, rule).groupBy("row_key")
    per_document = overlaps.agg(
        F.count("*").alias("n_items"), F.max("matches").alias("matches")
    )
    flagged = join_lookup(
        docs.select(row_key(), F.col("doc_id").cast("long")),
        per_document,
        ["row_key"],
        "left",
    )
    counts = [F.zeroifnull(name).alias(name) for name in ("n_items", "matches")]
    return flagged.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), *counts
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows, with all their columns, that overlap no item. An empty benchmark keeps them all."""
    return drop_rows_by_key(
        docs,
        materialize(find_overlaps(docs, benchmark, rule).select("row_key").distinct()),
    )


def _padded_words(rule: OverlapRule) -> Column:
    """The words of the text, after enough nulls to give the first one a full context."""
    padding = F.array_repeat(F.lit(None).cast("string"), rule.lead)
    return F.concat(
        padding, F.regexp_extract_all(F.lower(whole_text()), F.lit(_WORD), 0)
    ).alias("words")


def _with_seeds(tokenised: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add ``position``, ``mask`` and ``seed``. Generated code refers to the array of words without copying it."""
    words, place = F.col("words"), F.col("place")

    def seed(mask: str) -> Column:
        picked = [F.get(words, place + offset) for offset in _mask_offsets(mask)]
        return F.when(
            place + len(mask) <= F.size(words), F.xxhash64(F.lit(int(mask, 2)), *picked)
        )

    # For a plain explode, the optimiser would split every text a second time, to filter out the empty ones.
    places = tokenised.select(
        "*", F.posexplode_outer(words).alias("place", "word")
    ).where(place >= rule.lead)
    seeds = places.select(
        "*", F.posexplode(F.array(*map(seed, rule.masks))).alias("mask", "seed")
    )
    return seeds.where(F.isnotnull("seed")).withColumn("position", place - rule.lead)


def _seed_context(rule: OverlapRule) -> Column:
    """All words that can share a window with the seed."""
    return F.slice("words", F.col("position") + 1, rule.lead + rule.window)


def _max_window_matches(rule: OverlapRule) -> Column:
    """The most equal words in any window of the two contexts."""
    equal = F.zip_with(
        "context",
        "item_context",
        lambda left, right: F.when(left == right, 1).otherwise(0),
    )

    def best_of(bits: Column) -> Column:
        windows = [
            F.shiftright(bits, shift).bitwiseAND((1 << rule.window) - 1)
            for shift in range(rule.lead + 1)
        ]
        return F.array_max(F.array(*map(F.bit_count, windows)))

    return F.aggregate(
        equal, F.lit(0).cast("long"), lambda bits, bit: 2 * bits + bit, best_of
    )
