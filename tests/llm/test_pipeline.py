from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerpanel.llm import pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, replace_words

CLEAN_DOCS = [(n, generate_text(150, n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [
    (n, generate_text(150, n).upper().replace(" ", "!! ")) for n in range(200, 240)
]
BENCHMARK_ITEM = generate_text(30, "item")
NEAR_DUPLICATE_DOC = (300, replace_words(CLEAN_DOCS[0][1], [70]))
CONTAMINATED_DOC = (
    301,
    f"{generate_text(100, 301)} {replace_words(BENCHMARK_ITEM, [9, 19])}",
)
# The password is a dummy test value.
DOC_WITH_SECRET = (302, f"{generate_text(150, 302)} password=hunter2222 end")


def write_inputs(spark, data_dir, rows):
    docs = documents(spark, rows, clashing=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labelled = docs.where("doc_id between 100 and 299 and doc_id % 4 > 0")
    labelled.selectExpr("doc_id", "int(doc_id < 200) as quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = write_inputs(
        spark,
        data_dir,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
            *EDGE_CASE_ROWS,
        ],
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {"input": docs} | {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def collect_regular_doc_ids(docs):
    return {
        row.doc_id
        for row in docs.where("doc_id between 100 and 999").select("doc_id").collect()
    }


def test_each_filter_drops_targeted_documents_and_keeps_clean_ones(stages):
    clean_ids = {doc_id for doc_id, _ in CLEAN_DOCS}
    assert collect_regular_doc_ids(stages["quality"]) == clean_ids | {300, 301, 302}
    assert collect_regular_doc_ids(stages["near_dedup"]) == clean_ids | {301, 302}
    assert (
        collect_regular_doc_ids(stages["decontamination"])
        == collect_regular_doc_ids(stages["sentencepiece"])
        == clean_ids | {302}
    )


def test_token_ids_decode_to_redacted_text(stages):
    redacted = f"{generate_text(150, 302)} [REDACTED] end"
    assert stages["secret_scan"].where("doc_id = 302").first().n_chars == len(redacted)
    assert (
        pieces.decode(stages["sentencepiece"].where("doc_id = 302")).first().text
        == redacted
    )


def test_preserves_extra_columns_null_ids_and_long_texts_and_deduplicates_rows(stages):
    assert all(
        stages[name].dtypes == stages["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    output_rows = [(row.doc_id, row.text) for row in stages["secret_scan"].collect()]
    for row in [
        (6, generate_text(80, "repeated row")),
        (None, generate_text(80, "no id")),
        (-8, generate_text(40_000, "very long")),
    ]:
        assert output_rows.count(row) == 1


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (["doc_id", "ids", "n_tokens"], 0)


def test_resumes_from_first_stage_with_failure_or_changed_input(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []

    def pass_through(name, spark, docs, sf_dir):
        started_stages.append(name)
        assert started_stages != stage_names[:2], "stopped"
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(pass_through, name)) for name in stage_names],
    )
    write_inputs(spark, tmp_path, CLEAN_DOCS)
    resume = partial(corpus_pipeline.resume, spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(AssertionError, match="stopped"):
        resume()
    assert (
        resume().count() == len(CLEAN_DOCS)
        and started_stages == stage_names[:2] + stage_names[1:]
    )

    new_item = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    new_item.write.mode("append").parquet(f"{tmp_path}/benchmark.parquet")
    assert (
        resume().count() == len(CLEAN_DOCS)
        and started_stages == stage_names[:2] + stage_names[1:] + stage_names[2:]
    )
