"""Named queries that run each operator with its standard settings on the full tables in a data directory.

They return digests instead of texts and ids, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm.chat import format_conversations, compute_round_trip_digests
from pricevault.llm.corpus import read_corpus_table
from pricevault.llm.decontamination import Benchmark, find_contamination
from pricevault.llm.jaccard import find_near_duplicate_components
from pricevault.llm.lengths import length_histogram
from pricevault.llm.packing import pack_documents, explode_pieces
from pricevault.llm.paragraphs import remove_similar_paragraphs
from pricevault.llm.quality import assess_quality, fit_weights, trusted_ids
from pricevault.llm.repeats import remove_repeats
from pricevault.llm.reply_trees import ReplyTrees
from pricevault.llm.secret_scan import BASE_RULES, find_secrets
from pricevault.llm.spans import total_length
from pricevault.llm.token_files import write_tokens
from pricevault.llm.tokens import Vocabulary
from pricevault.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _removal_sizes() -> list[Column]:
    return [
        total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversation turns and return digests of the turns and training text recovered from the output."""
    formatted = format_conversations(ReplyTrees.of_turns(conversations))
    return (
        compute_round_trip_digests(formatted)
        .withColumnRenamed("tree_id", "conv_id")
        .drop("leaf_id")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, the quantile and the tokens remaining at that context limit."""
    return length_histogram(
        _documents(spark, data_dir), Vocabulary.named(BYTE_TOKENIZER)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its component (Jaccard >= 0.75)."""
    return find_near_duplicate_components(_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    contamination = find_contamination(
        _documents(spark, data_dir),
        Benchmark(read_corpus_table(spark, data_dir, "benchmark")),
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, trusting high-quality, non-toxic documents."""
    docs = _documents(spark, data_dir)
    return assess_quality(
        docs,
        fit_weights(docs, trusted_ids(read_corpus_table(spark, data_dir, "labels"))),
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files with EOS id 0, then read back each document's location and checksum."""
    vocabulary = Vocabulary.named(BYTE_TOKENIZER, end_id=0)
    return write_tokens(
        _documents(spark, data_dir), vocabulary, new_scratch_path(spark, "tokens")
    ).checksums()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    cleaned = remove_repeats(_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_bytes", *_removal_sizes(), F.sha2("kept", 256).alias("kept_sha256")
    )


def sequence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with EOS id 1 and return the location of each document piece."""
    pieces = explode_pieces(
        pack_documents(
            _documents(spark, data_dir), Vocabulary.named(WORD_TOKENIZER, end_id=1)
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate similar paragraphs and pasted passages; return per-document removal counts and an output digest."""
    cleaned = remove_similar_paragraphs(_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_bytes", *_removal_sizes(), "n_paragraphs_removed", digest
    )
