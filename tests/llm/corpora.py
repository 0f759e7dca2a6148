"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricevault.llm.tokens import Vocabulary

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row whole count start end size digest found rules secrets cuts measures kept shard n_tokens spans a".split()

_SYLLABLES = "ka lo mi ren tu vas pe dor in ça ße ñu Qu The".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["x", "y", f"z{seed}"])
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return null, empty, blank, short, very long and non-ASCII texts; null, extreme and duplicate ids; duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ONE"),
        (6, generate_text(30_000, 1)),
        (7, "漢字 😀 é İ ẞ x　 y  z\n\nIt's \x00 <|endoftext|> a.b, 1,5."),
        (8, "la " * 400),
        (9, generate_text(60, 2)),
        (9, generate_text(60, 2)),
        (10, generate_text(60, 3)),
        (10, generate_text(60, 4)),
        (10, None),
        (None, generate_text(60, 5)),
        (None, None),
        (-(2**63), generate_text(60, 2)),
        (2**63 - 1, generate_text(60, 2)),
    ]


def index_by_id(docs: Iterable[Doc]) -> dict[int, str]:
    """Map each non-null id to one text, in id order, matching what operators keyed by id process."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in docs if doc_id is not None)
    )


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    docs = list(docs)
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def read_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def build_shingles(text: str | None, size: int = 5) -> frozenset:
    words = split_words(lowered(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def encode_texts(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids of each full text by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.special_as_text
    eos_ids = [] if vocabulary.end_id is None else [vocabulary.end_id]
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + eos_ids
        for text in texts
    ]
