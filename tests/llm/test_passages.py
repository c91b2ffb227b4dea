import random
from collections import defaultdict

import pytest

from ledgerpanel.llm import queries
from ledgerpanel.llm.passages import (
    find_repeated_passages,
    remove_repeated_passages,
    tune_bands,
)
from tests.compare import assert_same_rows
from tests.conftest import LARGE_SCALE_CONF
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    shingle_set,
    cluster_by_jaccard,
    replace_words,
)


def test_tune_bands_maximizes_selectivity_within_recall_target_and_hash_budget():
    assert tune_bands(0.8, 0.999, 96) == (18, 5)
    assert tune_bands(0.8, 0.999, 64) == (14, 4)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 8)


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = generate_text(70, "passage")
    short_passage = generate_text(25, "short")
    texts = [
        f"é😀 {generate_text(20, 0)}\n{passage}\n{short_passage}",
        f"é😀 {generate_text(20, 1)}\n{replace_words(passage.upper(), [60])}\nthe end",
        f"{generate_text(90, 2)} {passage} {generate_text(90, 3)}",
        passage.replace(" ", "\n"),
        f"{generate_text(60, 4)}\n{short_passage}",
        f"{generate_text(60, 5)}\n{generate_text(60, 5)}",
    ]
    first, edited, embedded, reflowed, *clean = (
        remove_repeated_passages(documents(spark, texts)).sort("doc_id").collect()
    )
    assert (first.has_repeat, first.n_removed, first.text) == (True, 0, texts[0])
    assert (edited.n_removed, edited.text) == (
        1,
        f"é😀 {generate_text(20, 1)}\n\nthe end",
    )
    assert edited.removed_chars == len(texts[1]) - len(edited.text)
    assert (embedded.n_removed, embedded.text) == (
        1,
        f"{generate_text(90, 2)}  {generate_text(90, 3)}",
    )
    assert (reflowed.n_removed, reflowed.text) == (1, "")
    assert [(row.has_repeat, row.text) for row in clean] == [
        (False, text) for text in texts[4:]
    ]


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        replace_words(
            generate_text(120, n % 25), rng.sample(range(120), rng.randint(0, 4)), n
        )
        for n in range(200)
    ]
    labels = cluster_by_jaccard([shingle_set(text, 5) for text in texts])
    passages = find_repeated_passages(documents(spark, texts)).collect()
    paragraph_matches = [
        (row.doc_id, row.first_doc)
        for row in passages
        if (row.start, row.end) == (0, 120)
    ]
    assert sorted(paragraph_matches) == [
        (n, label) for n, label in enumerate(labels) if labels.count(label) > 1
    ]


def test_removes_embedded_passage_of_50_words_but_not_49(spark):
    lengths = [49, 50] * 10
    originals = [
        f"{generate_text(30, (n, 'a'))} {generate_text(length, n)} {generate_text(30, (n, 'b'))}"
        for n, length in enumerate(lengths)
    ]
    duplicates = [
        f"before{n} {generate_text(length, n)} after{n}".replace(" ", "\n")
        for n, length in enumerate(lengths)
    ]
    rows = (
        remove_repeated_passages(documents(spark, originals + duplicates))
        .sort("doc_id")
        .collect()
    )
    deduplicated = [
        duplicates[n] if length == 49 else f"before{n}\n\nafter{n}"
        for n, length in enumerate(lengths)
    ]
    assert [row.text for row in rows] == originals + deduplicated
    assert [row.has_repeat for row in rows] == [length == 50 for length in lengths] * 2


@pytest.mark.parametrize(
    "min_words, settings",
    [(12, {}), (50, LARGE_SCALE_CONF)],
    ids=["short", "as_if_huge"],
)
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, configure, min_words, settings
):
    configure(settings)
    rng = random.Random(min_words)
    sources = [
        generate_text(6 * min_words, "source").split(),
        ["tick", "tock"] * min_words,
        rng.choices("ab", k=4 * min_words),
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return (
            source[start : start + rng.randrange(2 * min_words)]
            + generate_text(rng.randrange(3), rng.random()).split()
        )

    corpus = [[word for _ in range(4) for word in sample_excerpt()] for _ in range(60)]
    seen, expected = set(), []
    for words in corpus:
        ngrams = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_words)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    # Use one word per line so that near-duplicate paragraph matching cannot remove anything.
    result = remove_repeated_passages(
        documents(spark, ["\n".join(words) for words in corpus]), min_words
    )
    assert (
        [row.text.split() for row in result.sort("doc_id").collect()]
        == expected
        != corpus
    )


def test_removes_all_long_repeats_and_no_short_ones_from_sample_corpus(
    spark, sample_dir
):
    corpus = read_sample_table(sample_dir)

    def find_docs_repeating_ngrams(n_words):
        doc_ids_by_hash = defaultdict(set)
        for doc_id, text in zip(corpus.doc_id, corpus.text):
            for ngram in shingle_set(text, n_words):
                doc_ids_by_hash[hash(ngram)].update(
                    [doc_id] if len(ngram) == n_words else []
                )
        return {
            doc_id
            for ids in doc_ids_by_hash.values()
            for doc_id in ids
            if doc_id > min(ids)
        }

    modified_ids = {
        row.doc_id
        for row in queries.deduplicated_passages(spark, sample_dir)
        .where("n_removed > 0")
        .collect()
    }
    assert (
        set()
        < find_docs_repeating_ngrams(50)
        <= modified_ids
        <= find_docs_repeating_ngrams(20)
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (None, generate_text(80, "one id"))], []],
    ids=["odd", "empty"],
)
def test_preserves_edge_case_rows_and_empty_tables(spark, rows):
    expected = [(doc_id, False, 0, 0, text or "") for doc_id, text in rows]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows, clashing=True)), expected
    )
