"""Find and redact credentials using regex patterns and sliding-window Shannon entropy.

All logic uses row-level column expressions, so there is no Python on executors, no shuffle and no shuffle skew.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.corpus import select_text_columns, whole_text


@dataclass(frozen=True)
class Pattern:
    """Rule that flags leftmost, non-overlapping ``regex`` matches whose ``group`` is at least ``min_chars`` long."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags runs of ``alphabet`` where any sliding ``window`` reaches ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a window of random characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=2.95),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=3.95,
    ),
)

# Common high-entropy false positives. Each regex must match the entire candidate.
ALLOW_LIST = (
    "[0-9]+",  # numbers
    "(?:[A-Z]?[a-z]{2,}+|[a-z]?[0-9]{1,4}+(?![0-9a-z])|[+/_-])++",  # words, paths and identifiers
    "(?:[A-Z]{2,}+|[0-9]{1,4}+(?![0-9A-Z])|[+/_-])++",  # uppercase words, paths and identifiers
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    "sha(?:1|256|384|512)-.*",  # Subresource Integrity hashes
    "(?i).*(?:example|placeholder|abcdefgh|0123456789).*",  # placeholders and alphabets
)

_SPAN_FIELDS = ("kind", "start", "end")
# Intermediate span schema. The field order determines the sort order.
_SPANS_SCHEMA = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rules:
    """Secret detection rules. The allow-list suppresses entropy findings only, never pattern matches."""

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def find_secrets(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each row. A null or empty text has no spans.

    A span is ``(kind, start, end)`` with zero-based code point offsets and an exclusive end. Spans of different kinds
    may overlap. They are sorted by start, with ties broken by rule order.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    return select_text_columns(docs).select(
        "doc_id", secret_spans(F.col("text"), rules).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Rules = Rules(),
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Rows without secrets are unchanged, and null text stays null. If
    ``length_column`` exists, it is updated to the new text length in redacted rows.
    """

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _replace_spans(whole_text(), spans, placeholder)
        )

    scanned = docs.select(
        F.struct("*").alias("row"),
        _let(secret_spans(whole_text(), rules), redact).alias("new"),
    )
    updates = {"text": F.col("new"), length_column: F.length("new")}

    def build_output_column(name: str) -> Column:
        original = F.col("row")[name]
        return (
            F.coalesce(updates[name], original) if name in updates else original
        ).alias(name)

    return scanned.select(*map(build_output_column, docs.columns))


def secret_spans(text: Column, rules: Rules = Rules()) -> Column:
    """Return the secret spans in a non-null text column, in the format described in :func:`find_secrets`."""

    def scan(bound_text: Column) -> Column:
        spans_by_rule = [
            _pattern_spans(bound_text, rule, rank)
            for rank, rule in enumerate(rules.patterns)
        ]
        for rule in rules.classes:
            spans_by_rule.append(
                _entropy_spans(bound_text, rule, len(spans_by_rule), rules.allow_list)
            )
        sorted_spans = F.sort_array(
            F.concat(F.array().cast(_SPANS_SCHEMA), *spans_by_rule)
        )
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*[span[name].alias(name) for name in _SPAN_FIELDS]),
        )

    return _let(text, scan)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all substrings of length ``window``.

    With character counts c, the entropy is log2(window) - sum(c log2 c) / window. Each step adds one character to the
    window and removes one, so only two counts and two terms of the sum need updating.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    deltas = F.lit([terms[count + 1] - terms[count] for count in range(window + 1)])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(symbols: Column) -> Column:
        def update_state(acc: Column, step: Column) -> Column:
            added = step["enters"]
            removed = step["leaves"]
            counts = acc["counts"]
            decrease = F.when(
                removed >= 0, F.get(deltas, F.get(counts, removed) - 1)
            ).otherwise(0.0)
            change = F.when(
                added != removed, F.get(deltas, F.get(counts, added)) - decrease
            ).otherwise(0.0)
            total = acc["total"] + change
            new_counts = F.transform(
                counts,
                lambda n, i: n + (i == added).cast("int") - (i == removed).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                F.least(acc["lowest"], F.when(step["is_full"], total)),
            )

        def make_step(symbol: Column, i: Column) -> Column:
            removed = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            return F.struct(
                symbol.alias("enters"),
                removed.alias("leaves"),
                (i >= window - 1).alias("is_full"),
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(terms[window])
        )
        return F.aggregate(
            F.transform(symbols, make_step), initial_state, update_state
        )["lowest"]

    symbol_ids = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return math.log2(window) - _let(symbol_ids, find_min_total) / window


def _pattern_spans(text: Column, rule: Pattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, rule.regex, rule.group) if rule.group else match
            )
            >= rule.min_chars
        )

    return _find_match_spans(text, rule.regex, is_long_enough, rule.kind, rank)


def _entropy_spans(
    text: Column, rule: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"^(?:{entry})$" for entry in allow_list) or "^$"

    def is_secret(candidate: Column) -> Column:
        return ~candidate.rlike(allow_regex) & (
            peak_entropy(candidate, rule.alphabet, rule.window) >= rule.min_bits
        )

    return _find_match_spans(
        text,
        f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
        is_secret,
        rule.kind,
        rank,
    )


def _find_match_spans(
    text: Column,
    regex: str,
    predicate: Callable[[Column], Column],
    kind: str,
    rank: int,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are cumulative sums of match and gap lengths."""

    def compute_spans(matches: Column) -> Column:
        def make_span(match: Column, end: Column) -> Column:
            return F.when(
                match["accepted"],
                F.struct(end - match["length"], F.lit(rank), F.lit(kind), end),
            )

        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.filter(
            F.zip_with(matches, _prefix_scan(strides, lambda a, b: a + b), make_span),
            lambda s: s.isNotNull(),
        )
        any_accepted = F.exists(matches, lambda match: match["accepted"])
        return F.when(any_accepted, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), predicate(match).alias("accepted")
        )

    return _let(
        F.transform(F.regexp_extract_all(text, F.lit(regex), 0), evaluate_match),
        compute_spans,
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the spans with ``placeholder``, merging any that overlap.

    Slices a character array, because each substring call on a UTF-8 string would rescan it from the start.
    """

    def build_redacted_text(context: Column) -> Column:
        chars = context["characters"]
        max_ends = context["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    running_max_ends = _prefix_scan(
        F.transform(spans, lambda span: span["end"]), lambda a, b: F.greatest(a, b)
    )
    return _let(
        F.struct(
            F.split(text, "").alias("characters"), running_max_ends.alias("reach")
        ),
        build_redacted_text,
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Works in blocks of sqrt(n) elements to avoid the O(n^2) cost of appending to an immutable array.
    """

    def scan(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")

        def scan_block(start: Column) -> Column:
            def accumulate(acc: Column, value: Column) -> Column:
                return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

            initial = F.array(F.aggregate(F.slice(values, 1, start), F.lit(0), combine))
            return F.slice(
                F.aggregate(
                    F.slice(values, start + 1, block_size), initial, accumulate
                ),
                2,
                block_size,
            )

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size(values) - 1, block_size), scan_block
            )
        )

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
