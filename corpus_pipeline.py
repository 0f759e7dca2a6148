"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``documents``.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm.corpus import read_corpus_table, written
from pricevault.llm.decontamination import Benchmark, drop_contaminated
from pricevault.llm.jaccard import drop_near_duplicates
from pricevault.llm.packing import pack_documents, explode_pieces
from pricevault.llm.quality import fit_weights, filter_by_quality, trusted_ids
from pricevault.llm.queries import WORD_TOKENIZER
from pricevault.llm.secret_scan import redact_secrets
from pricevault.llm.tokens import Vocabulary
from pricevault.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, empty, too short, repetitive, or dissimilar to documents labelled high quality."""
    return filter_by_quality(
        docs, fit_weights(docs, trusted_ids(read_corpus_table(spark, sf_dir, "labels")))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the minimum document in each near-duplicate cluster. Drop rows with null IDs and deduplicate by ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Rows are checked independently; rows with null text are kept."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. Return one row per ID, preserving null text."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Return one row per segment, with its position and IDs."""
    return explode_pieces(
        pack_documents(docs, Vocabulary.named(WORD_TOKENIZER, end_id=1))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet. Empty input produces no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
