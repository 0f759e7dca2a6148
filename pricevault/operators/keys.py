"""Generate surrogate keys and row numbers without a single-partition sort."""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.sources.scratch import materialize


def greatest(df: DataFrame, key: str) -> int:
    """Return the maximum value of a numeric key, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


def unique_key(after: int) -> Column:
    """Generate unique keys greater than ``after`` without an extra pass over the data.

    Keys have gaps between partitions. A recomputed task may assign them differently, so use this
    only as the last step before a write.
    """
    return F.expr(f"monotonically_increasing_id() + {after + 1}")


def number_stored_rows(
    parquet_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows of a Parquet directory consecutively from ``after + 1``, in file order.

    A row's number is its position in its file plus the row count of all preceding files. The rows
    are not shuffled, and the numbers are stable across task retries. The offset table that is
    collected and broadcast has one row per file.
    """
    position_sql = f"_metadata.row_index + {after + 1}"
    if len(parquet_df.inputFiles()) <= 1:
        return parquet_df.selectExpr("*", f"{position_sql} AS {output_col}")
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", f"{position_sql} AS _position"
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: [int(digits) for digits in re.findall(r"\d+", name)],
    )
    offsets = list(accumulate((row_counts[name] for name in files), initial=0))[:-1]
    offset_table = pa.table(
        {
            "_file": pa.array(files, pa.string()),
            "_offset": pa.array(offsets, pa.int64()),
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(parquet_df.sparkSession.createDataFrame(offset_table)), "_file"
    )
    return joined_df.withColumn(output_col, F.expr("_offset + _position")).drop(
        "_file", "_offset", "_position"
    )


def number_rows(
    df: DataFrame, output_col: str, *order_by: Column | str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1``, using a distributed sort if ``order_by`` is given."""
    return number_stored_rows(
        materialize(df.orderBy(*order_by) if order_by else df), output_col, after
    )
