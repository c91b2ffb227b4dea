import os
import random

import pytest

from ledgerpanel.llm.fingerprints import (
    Hasher,
    common_extensions,
    compare_texts,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def common_prefix_length(*texts):
    return len(os.path.commonprefix(texts))


def test_span_hashes_match_iff_spans_are_equal():
    text = "".join(random.Random(0).choices("a\x00😀", k=120))
    hashes = Hasher()(text)
    spans = {
        (text[i : i + n], hashes.span(i, n))
        for i in range(len(text))
        for n in range(len(text) - i + 1)
    }
    assert (
        len(spans)
        == len({span for span, _ in spans})
        == len({span_hash for _, span_hash in spans})
    )


def test_similarity_approximates_common_prefix_and_suffix_within_sampling_step():
    rng, hasher = random.Random(0), Hasher()
    for seed in range(300):
        text = generate_text(rng.randint(1, 400), seed)
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        edited = text[:start] + "#" * rng.randint(1, 900) + text[end:]
        exact = (start + len(text) - end) / max(len(text), len(edited))
        pair = hasher(text).fingerprint(), hasher(edited).fingerprint()
        assert (
            exact - 0.25
            < fingerprint_similarity(*pair)
            == fingerprint_similarity(*pair[::-1])
            <= exact
            < 1
        )


def test_common_extensions_match_character_by_character_comparison(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(rng.choices("a😀", [30, 1], k=200)),
            rng.randint(0, 210),
            "a" * 150,
            rng.randint(0, 160),
        )
        for n in range(200)
    ]
    expected = [
        (n, i, j, common_prefix_length(text[i:], other_text[j:]))
        for n, text, i, other_text, j in rows
    ]
    edge_cases = [
        (None, None, 0, "a", 0),
        (-1, "a", None, "a", 0),
        (-2, "a", -1, "a", -1),
    ]
    pairs = spark.createDataFrame(
        rows + edge_cases,
        "doc_id long, text string, start int, other_text string, other_start int",
    )
    assert_same_rows(
        common_extensions(pairs),
        expected + [(n, i, j, 0) for n, _, i, _, j in edge_cases],
    )


def test_compares_text_columns_and_treats_null_as_empty(spark):
    rows = [
        (0, "a" * 64, "a" * 48 + "b" * 16),
        (1, None, ""),
        (2, "abc", None),
        (3, "é", "é"),
    ]
    result = compare_texts(
        spark.createDataFrame(rows, "doc_id long, text string, draft string"),
        {"old": "draft"},
    )
    expected = [(0, 0.75, 48), (1, 1.0, 0), (2, 0.0, 0), (3, 1.0, 1)]
    assert_same_rows(result.select("doc_id", "near_old", "common_prefix_old"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprint_depends_only_on_text(spark, rows):
    expected = [
        (doc_id, len(text or ""), Hasher()(text or "").fingerprint())
        for doc_id, text in rows
    ]
    assert_same_rows(
        fingerprint_documents(documents(spark, rows, clashing=True)), expected
    )
    assert all(len(fingerprint) < 560 for *_, fingerprint in expected)
