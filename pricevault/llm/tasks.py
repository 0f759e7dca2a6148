"""Apply vectorized functions to a DataFrame's text in size-bounded Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricevault.llm.arrays import sizes_to_offsets
from pricevault.llm.corpus import ROW_BYTES

BLOCK_BYTES = 2**21

Columns = Mapping[str, np.ndarray | pa.Array | list]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block once its ``text`` plus per-row overhead reaches ``block_bytes``."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                block = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = block_bytes
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can use to build a record batch with the given Spark schema from named columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of about ``block_bytes`` and return the resulting rows."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            build_batch(func(block)) for block in iter_blocks(batches, block_bytes)
        ),
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_blocks`` but without rebatching, for functions that need little memory beyond the input batch."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (build_batch(func(batch)) for batch in batches), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps each text to a struct, so rows can be filtered on it without a join."""
    build_batch = make_batch_builder(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            build_batch(func(block["text"]))
            for block in iter_blocks([pa.record_batch({"text": texts})])
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(apply, StructType.fromDDL(schema))
