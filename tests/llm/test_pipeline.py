from __future__ import annotations

import numpy as np

import corpus_pipeline
from pricevault.llm.corpus import read_corpus_table, written
from pricevault.llm.queries import WORD_TOKENIZER
from pricevault.llm.tokens import Vocabulary
from tests.llm.corpora import (
    apply_random_edits,
    encode_texts,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import collect_rows

# Fake password for testing.
SECRET = "password=made-up-123"


def write_corpus(spark, corpus_dir, docs, trusted_ids, benchmark_items) -> str:
    create_docs_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [(seed, generate_text(200, seed)) for seed in range(100, 130)]
    dirty_docs = [
        (200, generate_text(200, 60).upper().replace(" ", "!!! ")),
        (201, apply_random_edits(clean_docs[0][1], 2, 1)),
        (202, f"{generate_text(100, 61)} {generate_text(12, 62)}"),
        (203, f"{generate_text(100, 63)} {SECRET}"),
    ]
    trusted_ids = [6, *dict(clean_docs)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        make_edge_case_docs() + clean_docs + dirty_docs,
        trusted_ids,
        [(1, generate_text(20, 62))],
    )

    docs_df, dropped_ids_by_stage = (
        read_corpus_table(spark, corpus_dir, "documents"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = written(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .subtract(output_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [
        {1, 2, 3, 4, 5, 8, 200},
        {None, 9, 201, 2**63 - 1},
        {202},
        set(),
    ]
    redacted_text = f"{generate_text(100, 63)} [REDACTED]"
    assert collect_rows(docs_df.filter("doc_id = 203"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    texts = dict(collect_rows(docs_df, "doc_id", "text"))
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert tokens_by_doc == dict(
        zip(
            texts,
            encode_texts(Vocabulary.named(WORD_TOKENIZER, end_id=1), texts.values()),
        )
    )


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
