import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerpanel.llm import gru, language, quality, queries, toxicity
from ledgerpanel.llm.training import labelled_sample, sigmoid
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
)

SCORERS = {
    "quality": (quality.fit_quality_model, quality.score_quality),
    "toxic": (toxicity.fit_toxicity_model, toxicity.score_toxicity),
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")


def get_held_out_rows(result, data_dir, table, fold, n_folds):
    rows = result.toPandas()
    assert rows.score.between(0, 1).all() and len(rows) == len(
        read_sample_table(data_dir)
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in rows.doc_id
    ]
    return rows[rows.held_out].merge(read_sample_table(data_dir, table), on="doc_id")


def test_quality_is_accurate_and_calibrated_on_held_out_labels(spark, corpus_dir):
    rows = get_held_out_rows(
        queries.quality_scores(spark, corpus_dir), corpus_dir, "labels", 0, 5
    )
    positive_rate = rows.groupby("quality").predicted.mean()
    assert positive_rate[1] > 0.99 and positive_rate[0] < 0.1
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.02


def test_toxicity_is_accurate_on_held_out_labels(spark, corpus_dir):
    rows = get_held_out_rows(
        queries.toxicity_scores(spark, corpus_dir), corpus_dir, "labels", 1, 3
    )
    positive_rate = rows.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.01


def test_language_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = get_held_out_rows(
        queries.predicted_languages(spark, corpus_dir), corpus_dir, "documents", 2, 4
    )
    assert ((rows.lang_pred == rows.lang).groupby(rows.lang).mean() > 0.95).all()


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [(queries.quality_scores, 0, 5), (queries.toxicity_scores, 1, 3)],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, tmp_path, query, fold, n_folds
):
    labels = read_sample_table(sample_dir, "labels")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in labels.doc_id
    ]
    labels.loc[held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read_sample_table(sample_dir)[::-1][["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


@pytest.mark.parametrize("label", SCORERS)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, label):
    fit, score = SCORERS[label]
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    rows = [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (5, 0),
        (6, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (-8, 0),
        (404, 1),
    ]
    scored = score(
        docs, fit(docs, spark.createDataFrame(rows, f"doc_id long, {label} int"))
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in scored], [(doc_id,) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) == 1


@pytest.mark.parametrize("label", SCORERS)
def test_scores_default_to_one_half_without_training_data(spark, label):
    fit, score = SCORERS[label]
    model = fit(
        documents(spark, []), spark.createDataFrame([], f"doc_id long, {label} int")
    )
    assert {
        row.score for row in score(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
    assert score(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_letters_or_training_data(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "12 + 3 = 😀"),
        (11, "ééé èèè"),
        (12, "ab " * 100 + "éè" * 5000),
    ]
    docs = documents(spark, rows, clashing=True)
    labelled = docs.withColumn(
        "lang",
        F.when(F.col("doc_id") == 11, "accents").when(F.col("doc_id") == 6, "plain"),
    )
    predicted = language.identify_language(
        docs, language.fit_language_model(labelled, steps=60)
    ).collect()
    by_id = {row.doc_id: row for row in predicted}
    assert len(predicted) == len(rows)
    assert {by_id[doc_id][1:] for doc_id in (1, 2, 3, 10)} == {("und", 0.0)}
    assert [by_id[doc_id].lang_pred for doc_id in (-8, 12)] == ["plain", "accents"]

    untrained_model = language.fit_language_model(labelled.limit(0))
    assert {
        row[1:] for row in language.identify_language(docs, untrained_model).collect()
    } == {("und", 0.0)}
    assert (
        language.identify_language(documents(spark, []), untrained_model).collect()
        == []
    )


def test_spans_split_at_language_boundaries_and_fully_cover_edge_case_texts(spark):
    examples = [(1, generate_text(80, 0), "plain"), (2, "ééé èèè\n" * 9, "accents")]
    model = language.fit_language_model(
        spark.createDataFrame(examples, ["doc_id", "text", "lang"]), steps=60
    )
    parts = [
        (f"{generate_text(9, 1)}\n{generate_text(9, 2)}\n", "plain"),
        ("éè èé éé\n", "accents"),
        ("1 😀\n\n", "und"),
    ]
    end_offsets = np.cumsum([len(text) for text, _ in parts]).tolist()
    expected = [
        (end - len(text), end, lang) for (text, lang), end in zip(parts, end_offsets)
    ]
    mixed_spans = language.language_spans(
        documents(spark, ["".join(text for text, _ in parts)] * 4), model
    )
    assert_same_rows(
        mixed_spans.drop("score"),
        [(doc_id, *span) for doc_id in range(4) for span in expected],
    )

    edge_case_spans = language.language_spans(
        documents(spark, EDGE_CASE_ROWS, clashing=True), model
    ).where("score between 0 and 1")
    assert_same_rows(
        edge_case_spans.select("doc_id", "start", "end"),
        [(doc_id, 0, len(text)) for doc_id, text in EDGE_CASE_ROWS if text],
    )
    assert language.language_spans(documents(spark, [None, ""]), model).collect() == []


def test_sample_respects_size_limits_and_weights_restore_class_proportions(spark):
    docs = documents(spark, [f"{n:0100}" for n in range(2000)])
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("rare")
    )
    assert (
        len(labelled_sample(docs, labels, "rare", max_rows=200, max_bytes=5_000).texts)
        == 50
    )
    sample = labelled_sample(docs, labels, "rare", max_rows=200, max_bytes=10**6)
    assert len(sample.texts) == 200 and 0.4 < sample.labels.mean() < 0.6
    assert np.average(sample.labels, weights=sample.weights()) == pytest.approx(0.1)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *[array.astype(float) for array in gru.ByteGru.random(3, 4, 2, rng).arrays]
    )
    symbols = rng.integers(5, size=(7, 6))
    classes = rng.integers(3, size=6)
    symbols[4:, 0] = gru.PAD

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, classes, np.arange(6)])[
            symbols != gru.PAD
        ].mean()

    for array, gradient in zip(
        network.arrays, network.gradient(symbols, classes).arrays
    ):
        assert gradient.any()
        for index in map(tuple, np.argwhere(gradient)):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            array[index] -= 1e-7


def test_ftrl_step_matches_closed_form_and_l1_zeroes_small_weights():
    example = [(np.array([0]), 1.0, 1.0)]
    # The gradient is -0.5, so the weight is (0.5 - l1) / ((beta + 0.5) / alpha + l2).
    assert toxicity.Ftrl(alpha=3, beta=1, l1=0.1, l2=0.5).fit(
        example, 2
    ).tolist() == pytest.approx([0.4, 0])
    assert not toxicity.Ftrl(l1=0.5).fit(example, 2).any()


def test_skip_grams_detect_toxic_phrase_of_benign_words(spark):
    texts = [
        f"{generate_text(9, n)} "
        + ("go {} away" if n % 2 else "away {} go").format(generate_text(1, -n))
        for n in range(200)
    ]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity_model(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    )
    assert len(model.features) == 2 and sigmoid(model.intercept) < 0.7
    unseen_docs = documents(
        spark, [f"{generate_text(5000, 'long')} Go, far AWAY!", "away we go"]
    )
    toxic_row, benign_row = (
        toxicity.score_toxicity(unseen_docs, model).sort("doc_id").collect()
    )
    assert toxic_row.score > 0.9 and benign_row.score < 0.1


@pytest.mark.parametrize(
    "dressed_up", ["“ÉPAIS”…ДУРАК—fool😀", "«Épais»\u00a0Дурак, FOOL!"]
)
def test_hashed_features_ignore_unicode_case_and_punctuation(dressed_up):
    features, offsets = toxicity.hashed_features(
        pa.array([dressed_up, "épais дурак fool"])
    )
    assert features[: offsets[1]].tolist() == features[offsets[1] :].tolist()


def test_compressed_size_difference_favors_closer_dictionary_and_uses_full_text():
    good = [generate_text(200, n) for n in range(40)]
    bad = [generate_text(200, -n).upper().replace(" ", "!! ") for n in range(40)]
    dictionaries = quality.CompressionDictionaries.build(
        pa.array(good[1:] + bad[1:]), np.arange(78) < 39
    )
    size_difference = dictionaries.evidence(
        pa.array([good[0], bad[0], "", good[0] + bad[0] * 50])
    )[:, 0]
    assert np.sign(size_difference).tolist() == [1, -1, 0, -1]
