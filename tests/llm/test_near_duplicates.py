import random

import numpy as np
import pytest

from ledgerpanel.llm import queries, similarity_join
from ledgerpanel.llm.components import label_components
from ledgerpanel.llm.near_duplicates import (
    CoordinateMatching,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerpanel.llm.posting_lists import PostingLists
from ledgerpanel.llm.similarity_join import DENSE_GROUP_NODES
from ledgerpanel.settings import BROADCAST_BYTES, GROUP_ROWS
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    shingle_set,
    cluster_by_jaccard,
    replace_words,
)
from tests.test_recovery import read_with_executor_loss


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(cluster_by_jaccard(shingle_sets))
    ]


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    texts = read_sample_table(sample_dir).sort_values("doc_id").text
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_dir),
        brute_force_near_duplicates(texts, 4),
    )


def test_batching_and_salted_joins_preserve_dense_groups_chains_and_borderline_matches(
    spark, configure
):
    configure(
        {DENSE_GROUP_NODES.key: "12", BROADCAST_BYTES.key: "-1", GROUP_ROWS.key: "150"}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(0)
    base_text = generate_text(150, "base")
    chain_words = generate_text(400, "chain").split()
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 7)), n)
        for n in range(300)
    ]
    texts += [
        replace_words(rng.choice(texts), rng.sample(range(150), 3), f"{n}b")
        for n in range(100)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 7)]
    texts += [
        f"{generate_text(60, 'boilerplate')} {generate_text(rng.randint(3, 30), n)}"
        for n in range(80)
    ]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(texts, 5)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 400
    assert_same_rows(find_near_duplicates(documents(spark, texts)), expected)


def test_dense_group_is_compared_with_one_hub_instead_of_pairwise(
    spark, configure, monkeypatch
):
    configure({DENSE_GROUP_NODES.key: "20"})
    route_counts = []
    original_compare = similarity_join._compare_in_tiles

    def compare_spy(routes, *args):
        route_counts.append(routes.count())
        return original_compare(routes, *args)

    monkeypatch.setattr(similarity_join, "_compare_in_tiles", compare_spy)
    texts = [
        replace_words(generate_text(200, "base"), [n % 200], n) for n in range(600)
    ]
    assert (
        find_near_duplicates(documents(spark, texts + texts[:1] * 300))
        .where("kept")
        .count()
        == 1
    )
    assert sum(route_counts) < 1.2 * len(texts)


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    words = generate_text(104, "tie").split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "Éa  B\n",
        "Éa\x0bb",
        "éa b",
        "éa b",
    ]
    rows = find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5, 6]


def test_edge_case_rows_form_singleton_components_and_null_ids_rank_last(spark):
    expected = [
        (doc_id, len(shingle_set(text, 5)), doc_id, True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "ONE")], clashing=True)
    assert_same_rows(find_near_duplicates(docs), [*expected, (None, 1, 4, False)])


def test_deduplication_removes_near_and_exact_duplicates_and_preserves_schema(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (99, replace_words(generate_text(80, "one id"), [79]))],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, documents(spark, set(EDGE_CASE_ROWS), clashing=True)
    )


def test_deduplication_recovers_from_lost_shuffle_output(spark, configure):
    configure(
        {
            BROADCAST_BYTES.key: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = [
        replace_words(generate_text(100, n % 60), [n // 60], n) for n in range(180)
    ]
    assert_same_rows(
        read_with_executor_loss(drop_near_duplicates(documents(spark, texts))),
        enumerate(texts[:60]),
    )


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_matches", [1, 14, 25, 40])
def test_posting_list_search_matches_brute_force(min_matches):
    keys = np.random.default_rng(0).integers(2, size=(200, 40)) + 2 * np.arange(40)
    posting_lists = PostingLists(keys)
    eligible = np.arange(200) % 7 > 0
    for probe in keys[:20]:
        expected = np.flatnonzero(
            eligible & ((keys == probe).sum(axis=1) >= min_matches)
        )
        assert (
            posting_lists.search(probe, min_matches, eligible).tolist()
            == expected.tolist()
        )


def test_match_threshold_follows_binomial_tail():
    # For X ~ Binomial(10, 0.5), P(X < 2) = 11/1024 and P(X < 3) = 56/1024.
    assert (
        CoordinateMatching(threshold=0.5, n_hashes=10, miss_rate=0.02).min_matches == 2
    )
    assert CoordinateMatching(threshold=1.0).min_matches == 64


def test_single_pass_and_graph_contraction_find_same_components(spark, at_any_size):
    path = random.Random(0).sample(range(12), 12)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (20, 21), (21, 20), (22, 20)], "a long, b long"
    )
    components = (
        label_components(edges).toPandas().groupby("component").node.apply(sorted)
    )
    assert sorted(components) == [list(range(12)), [20, 21, 22]]
