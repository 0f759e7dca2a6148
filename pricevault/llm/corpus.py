"""Corpus table loading and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators.rows import last_per_key
from pricevault.sources.scratch import materialize

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a key.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept, with ties
    broken by the greatest JSON representation. All columns are preserved. In the expected case where
    IDs are already unique, only the ID column is scanned to verify that.
    """
    valid_df = docs.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    struct_df = valid_df.selectExpr("doc_id", "struct(*) AS whole")
    return last_per_key(struct_df, ["doc_id"], ["whole.text", "to_json(whole)"]).select(
        "whole.*"
    )


def total_text_bytes(texts_df: DataFrame) -> int:
    """Return the total text size in bytes plus per-row overhead. Operators use it to choose a partition count."""
    return (
        texts_df.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )


@contextmanager
def freeing_shuffles(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure the DataFrame's session to delete shuffle files as soon as each job finishes."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately clean up its shuffle files."""
    with freeing_shuffles(rows):
        return materialize(rows)


def join_findings(docs: DataFrame, findings_df: DataFrame, how: str) -> DataFrame:
    """Sort-merge join documents to their findings. Findings grow with the corpus, so they are never broadcast."""
    return docs.join(findings_df.hint("merge"), "doc_id", how)
