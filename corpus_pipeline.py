"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last preserve the input columns, including extra ones. Null text is evaluated as an empty
string but stays null in the output, null ids are passed through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpanel.llm import (
    decontamination,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
)
from ledgerpanel.llm.corpus import repartition_small_table
from ledgerpanel.llm.queries import MIN_QUALITY, read_documents, read_table
from ledgerpanel.plans.resume import Stage, run_stages
from ledgerpanel.session import build_session
from ledgerpanel.sources.folders import fingerprint
from ledgerpanel.sources.parquet import replace_parquet
from ledgerpanel.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression classifier trained on the labelled rows. Without labels, keep all rows."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each near-duplicate cluster. Blank texts are not clustered."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the modified texts. No rows are dropped."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning ``doc_id``, the token ``ids`` and their count ``n_tokens``."""
    return pieces.encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]

# Tables that a stage reads in addition to the previous stage's output.
_AUXILIARY_TABLES = {"quality": ["labels"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a new Parquet directory under ``out_dir``."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def resume(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but skip completed stages in ``out_dir`` whose input files are unchanged.

    An interrupted job resumes at the unfinished stage, and changing the benchmark does not rerun deduplication.
    """

    def write_stage(stage: Callable[..., DataFrame], source: str, target: str) -> None:
        replace_parquet(
            stage(spark, repartition_small_table(spark.read.parquet(source)), sf_dir),
            target,
        )

    steps, source = [], f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        target = f"{out_dir}/{name}"
        aux_fingerprints = {
            table: fingerprint(spark, [f"{sf_dir}/{table}.parquet"])
            for table in _AUXILIARY_TABLES.get(name, [])
        }
        steps.append(
            Stage(
                name,
                source,
                [target],
                partial(write_stage, stage, source, target),
                aux_fingerprints,
            )
        )
        source = target
    run_stages(spark, steps, out_dir)
    return spark.read.parquet(source)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out_dir",
        help="folder for the output of each stage; name it again to resume or update",
    )
    arguments = parser.parse_args()
    resume(build_session(), arguments.data_dir, arguments.out_dir)
