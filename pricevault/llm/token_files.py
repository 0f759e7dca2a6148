"""Store a corpus as binary shards of token ids in document order, with random access to every token.

See ``token_codes`` for the file format. Tasks read and write shards through PyArrow, so the path must
be on a file system that PyArrow also supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm.arrays import run_offsets
from pricevault.llm.corpus import total_text_bytes, select_texts, written
from pricevault.llm.tasks import make_batch_builder, iter_blocks
from pricevault.llm.token_codes import (
    CHUNK_BITS,
    TokenShard,
    check_chunk_bits,
    encode_shard,
)
from pricevault.llm.tokens import ENCODED_BYTES, Encoder, Vocabulary
from pricevault.operators.running import OrderedGroups, agg_preceding
from pricevault.sources.files import Folder

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
_SHARDS_PER_TASK = 4
_TOKENS_PER_PAGE = 2**20


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    shard_bytes: int = ENCODED_BYTES,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> TokenFiles:
    """Tokenize all documents and write them under ``path``, with about ``shard_bytes`` of text per shard.

    Documents are sorted by id (nulls first), then by text. Every row is written, including duplicates,
    and null text is treated as empty. Empty input produces no shards.

    Each task attempt writes unique file names. The manifest is written last and lists only files from
    the attempts Spark accepted. Raises ``FileExistsError`` if ``path`` already has a manifest.
    """
    check_chunk_bits(chunk_bits)
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = Folder(spark, path)
    if folder.exists(_MANIFEST):
        raise FileExistsError(folder / _MANIFEST)
    folder.make()
    encoder = Encoder(spark, vocabulary)
    uri = folder.uri
    schema = f"task int, number int, {_MANIFEST_SCHEMA}"
    build_batch = make_batch_builder(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        fs, base_path = _resolve_file_system(uri)
        for index, block in enumerate(iter_blocks(batches, shard_bytes)):
            doc_ids, (token_ids, bounds) = block["doc_id"], encoder.encode(
                block["text"]
            )
            file_name = f"tokens-{partition_id:07d}-{index:04d}-{uuid4().hex}.dac"
            with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
                size = sum(
                    map(
                        stream.write,
                        encode_shard(doc_ids, token_ids, bounds, chunk_bits),
                    )
                )
            entry = {
                "task": [partition_id],
                "number": [index],
                "file": [file_name],
                "n_docs": [len(block)],
                "n_bytes": [size],
            }
            yield build_batch(
                {
                    **entry,
                    "n_tokens": [len(token_ids)],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                }
            )

    num_shards = total_text_bytes(texts) // shard_bytes + 1
    num_partitions = max(
        num_shards // _SHARDS_PER_TASK,
        min(num_shards, spark.sparkContext.defaultParallelism),
    )
    # Range partitioning collects sampled keys on the driver, so keep text out of the partition key.
    sorted_docs = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    entries = written(
        sorted_docs.mapInArrow(write_partition, schema).withColumn("corpus", F.lit(0))
    )
    manifest = OrderedGroups(entries, "corpus").running(
        entries, ["task", "number"], start=agg_preceding("sum", "n_tokens")
    )
    manifest.fillna(0, ["start"]).drop("corpus", "task", "number").write.parquet(
        folder / _MANIFEST
    )
    return TokenFiles(spark, path)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_shard(uri: str) -> TokenShard:
    """Open a shard without Spark. Local or mounted files are memory-mapped; remote files are read into memory."""
    fs, path = _resolve_file_system(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as stream:
        return TokenShard(stream.read_buffer())


class TokenFiles:
    """A reader for ``write_tokens`` output. ``manifest`` has one row per shard, with its token offset in ``start``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.uri = folder.uri
        self.manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            folder / _MANIFEST
        )

    def _per_document(self, column_ddl: str, func) -> DataFrame:
        uri = self.uri
        column = column_ddl.split()[0]
        schema = f"doc_id long, start long, n_tokens long, {column_ddl}"
        build_batch = make_batch_builder(schema)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = open_shard(f"{uri}/{entry['file']}")
                token_ids, bounds = shard.read(0, len(shard)), shard.bounds
                metadata = {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield build_batch(
                    {
                        **metadata,
                        column: [
                            func(token_ids[start:end])
                            for start, end in pairwise(bounds.tolist())
                        ],
                    }
                )

        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(self.manifest.count() // _SHARDS_PER_TASK, parallelism)
        return (
            self.manifest.select("file", "start")
            .repartition(num_partitions)
            .mapInArrow(read_shards, schema)
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``."""
        return self._per_document(
            "ids array<long>", lambda token_ids: token_ids.astype(np.int64)
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
        return self._per_document("ids_crc32 long", zlib.crc32)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct corpus ``position``, dropping null and out-of-range positions."""
        uri = self.uri
        schema = "position long, token_id long"
        build_batch = make_batch_builder(schema)

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_start, shard = None, None
            for batch in batches:
                batch_positions = batch["position"].to_numpy()
                starts = batch["start"].to_numpy()
                for first, end in pairwise(run_offsets(starts).tolist()):
                    if shard_start != starts[first]:
                        shard_start = starts[first]
                        shard = open_shard(f"{uri}/{batch['file'][first]}")
                    run_positions = batch_positions[first:end]
                    yield build_batch(
                        {
                            "position": run_positions,
                            "token_id": shard.take(run_positions - shard_start),
                        }
                    )

        page_range_sql = f"sequence(start div {_TOKENS_PER_PAGE}, (start + n_tokens) div {_TOKENS_PER_PAGE})"
        pages = self.manifest.selectExpr(
            "file", "start", "n_tokens", f"explode({page_range_sql}) AS page"
        )
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_TOKENS_PER_PAGE} AS page"
        )
        matched = (
            requested.distinct()
            .join(pages, "page")
            .filter("position >= start AND position < start + n_tokens")
        )
        return (
            matched.repartition("page")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, schema)
        )
