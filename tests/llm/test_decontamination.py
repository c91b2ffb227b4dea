import random
import re
from itertools import combinations

import pytest

from ledgerpanel.llm import queries
from ledgerpanel.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    replace_words,
)


def make_benchmark(spark, rows):
    return documents(spark, rows, clashing=True).withColumnRenamed("doc_id", "item_id")


def max_window_matches(text, item):
    """Return the maximum number of matching words in any 16-word window, across all alignments."""
    doc_words, item_words = text.split(), item.split()
    max_matches = 0
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            max_matches, *(sum(matches[i : i + 16]) for i in range(len(matches)))
        )
    return max_matches


def test_flags_any_three_substitutions_but_not_four(spark):
    item = generate_text(16, "item")
    contaminated = [
        replace_words(item, positions) for positions in combinations(range(16), 3)
    ]
    clean = [replace_words(item, range(i, i + 4)) for i in range(13)]
    flags = (
        flag_contamination(
            documents(spark, contaminated + clean), make_benchmark(spark, [item])
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.contaminated for row in flags] == [True] * len(contaminated) + [
        False
    ] * len(clean)


def test_overlaps_match_brute_force_with_saturated_filter(spark, at_any_size):
    rng = random.Random(0)
    items = [generate_text(n_words, n_words) for n_words in (7, 10, 13, 14, 20, 45)]
    texts = []
    for n in range(120):
        words = replace_words(
            rng.choice(items), rng.sample(range(45), rng.randint(0, 14))
        ).split()
        excerpt = words[rng.choice([0, 0, 5]) :][: rng.choice([15, 99])]
        texts.append(
            " ".join(
                [
                    generate_text(rng.choice([0, 9]), f"a{n}"),
                    *excerpt,
                    generate_text(rng.choice([0, 9]), f"b{n}"),
                ]
            )
        )
    scored_pairs = [
        (n, m, max_window_matches(text, item))
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    ]
    expected = [
        (n, m, matches)
        for n, m, matches in scored_pairs
        if matches >= min(13, len(items[m].split()))
    ]
    assert 20 < len(expected) < 100
    overlaps = find_overlaps(
        documents(spark, texts), make_benchmark(spark, items), filter_cells=1
    )
    assert_same_rows(overlaps.select("doc_id", "item_id", "matches"), expected)


def test_overlaps_ignore_case_and_punctuation_and_report_word_offsets(spark):
    item = f"école {generate_text(19, 'item')}"
    text = f"{generate_text(5, 0)} «{item.upper().replace(' ', '!! | ')}» {generate_text(5, 1)}"
    overlaps = find_overlaps(documents(spark, [text]), make_benchmark(spark, [item]))
    assert_same_rows(
        overlaps.select("matches", "first_word", "last_word"), [(16, 5, 24)]
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    leaked = {
        generate_text(80, "two texts"),
        generate_text(80, "no id"),
        generate_text(80, "repeated row"),
        generate_text(40_000, "very long"),
    }
    items = [
        *[(None, text[-200:]) for text in leaked] * 2,
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    benchmark = make_benchmark(spark, items)
    expected = [
        (doc_id, *((True, 1, 16) if text in leaked else (False, 0, 0)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(flag_contamination(docs, benchmark), expected)
    clean_rows = [row for row in EDGE_CASE_ROWS if row[1] not in leaked]
    assert_same_rows(
        drop_contaminated(docs, benchmark), documents(spark, clean_rows, clashing=True)
    )


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark(spark, [generate_text(20, 0)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [generate_text(20, 0)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))


def test_flags_sample_corpus_without_python_udfs(spark, sample_dir, capsys):
    corpus = read_sample_table(sample_dir)
    items = read_sample_table(sample_dir, "benchmark").text
    exact_match_ids = {
        doc_id
        for doc_id, text in zip(corpus.doc_id, corpus.text)
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert set() < exact_match_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(
        exact_match_ids
    )
    find_overlaps(
        queries.read_table(spark, sample_dir),
        queries.read_table(spark, sample_dir, "benchmark"),
    ).explain()
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin", capsys.readouterr().out)


def test_document_containing_entire_benchmark_overlaps_every_item(spark):
    items = [generate_text(40, seed) for seed in range(3000)]
    flags = flag_contamination(
        documents(spark, ["\n".join(items)]), make_benchmark(spark, items)
    )
    assert_same_rows(flags, [(0, True, 3000, 16)])
