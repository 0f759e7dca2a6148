"""Token counts: an exact histogram of document lengths and statistics derived from its suffix sums.

The corpus is encoded once. Totals, quantiles and the truncation cost of any context limit are then
computed from the histogram alone, which has at most sqrt(2 x tokens) + 1 rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.corpus import select_texts, written
from pricevault.llm.tasks import Columns, map_blocks
from pricevault.llm.tokens import ENCODED_BYTES, Encoder, Vocabulary
from pricevault.operators.running import OrderedGroups, agg_following, agg_preceding


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including duplicates and null ids. Null text counts as empty."""
    encoder = Encoder(docs.sparkSession, vocabulary)

    def count_tokens(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(encoder.encode(block["text"])[1]),
        }

    return map_blocks(
        select_texts(docs), count_tokens, "doc_id long, n_tokens long", ENCODED_BYTES
    )


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per encoded document length ``n_tokens``.

    - ``n_docs``: the number of documents of this length; ``shorter_length``: the next shorter length, or -1.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length.
    - ``total_docs``, ``total_tokens``: document and token counts for the whole corpus.
    - ``quantile``: the fraction of documents of at most this length.
    - ``truncated_tokens``: the number of tokens remaining if every document is truncated to this length.

    Input rows are counted as in ``token_counts``. An empty input returns no rows.
    """
    counts = (
        token_counts(docs, vocabulary)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    histogram = written(counts.withColumn("corpus", F.lit(0)))
    cumulative = OrderedGroups(histogram, "corpus").running(
        histogram,
        ["n_tokens"],
        docs_above=agg_following("sum", "n_docs"),
        tokens_above=agg_following("sum", "n_docs * n_tokens"),
        docs_below=agg_preceding("sum", "n_docs"),
        tokens_below=agg_preceding("sum", "n_docs * n_tokens"),
        shorter_length=agg_preceding("max", "n_tokens"),
    )
    return cumulative.fillna(
        0, ["docs_above", "tokens_above", "docs_below", "tokens_below"]
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "coalesce(shorter_length, -1) AS shorter_length",
        "docs_above + n_docs AS docs_at_least",
        "tokens_above + n_docs * n_tokens AS tokens_at_least",
        "docs_below + docs_at_least AS total_docs",
        "tokens_below + tokens_at_least AS total_tokens",
        "(total_docs - docs_above) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that covers that fraction of documents."""
    decimal_probs = F.array(
        *[F.lit(Decimal(str(probability))) for probability in probabilities]
    )
    rank_sql = "greatest(ceil(share * total_docs), 1) - (total_docs - docs_at_least)"
    quantiles = histogram.withColumn("share", F.explode(decimal_probs)).filter(
        f"{rank_sql} BETWEEN 1 AND n_docs"
    )
    return quantiles.selectExpr("double(share) AS share", "n_tokens")


def truncation_costs(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the cost of truncating documents to each ``context_limit``.

    ``docs_cut`` counts the documents over the limit, ``tokens_lost`` the tokens removed from them, and
    ``tokens_kept`` the tokens remaining in the corpus. Each limit uses a single histogram row: the
    smallest length above the limit, or the last row if there is none.
    """
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    limit_filter = "shorter_length <= context_limit AND (context_limit < n_tokens OR docs_at_least = n_docs)"
    return with_limits.filter(limit_filter).selectExpr(
        "context_limit",
        "IF(context_limit < n_tokens, docs_at_least, 0) AS docs_cut",
        "greatest(tokens_at_least - context_limit * docs_at_least, 0) AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
    )
