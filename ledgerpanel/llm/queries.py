"""One ``(spark, data_dir)`` query per operator, reading the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm import (
    decontamination,
    language,
    near_duplicates,
    passages,
    pieces,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from ledgerpanel.llm.corpus import repartition_small_table
from ledgerpanel.llm.training import in_fold

N_SHARDS = 24
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-bound processing, repartitioning the table if it is small."""
    return repartition_small_table(read_table(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in an earlier document. Return each remaining text and the amount removed."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those spans, and all pattern and entropy spans."""
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    return pieces.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding a fifth of the documents out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(quality.score_quality(docs, model), held_out, MIN_QUALITY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that overlap benchmark items and count the overlapping items per document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with 4-word shingle Jaccard similarity >= 0.8."""
    scheme = near_duplicates.CoordinateMatching(shingle_words=4, threshold=0.8)
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir), scheme)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding a third of the documents out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(
        toxicity.score_toxicity(docs, model), held_out, MIN_TOXICITY
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size. Identical texts share a shard.

    Size-balanced assignments are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    assignments = sharding.assign_shards(read_table(spark, data_dir), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, holding a quarter of the documents out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _with_prediction(
    scored_docs: DataFrame, held_out: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
