"""Helpers for joins whose large side may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricevault.operators.sizing import fits_broadcast
from pricevault.sources.scratch import materialize_measured

# A compressed Parquet file can hold a very large number of rows and still be under the broadcast threshold.
_MAX_BROADCAST_ROWS = 1_000_000


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Prepare a filtered or aggregated table to be the lookup side of a join.

    The table is returned unchanged if its estimated size is within Spark's broadcast threshold.
    Otherwise it is materialized with ``measured``.
    """
    return lookup_df if fits_broadcast(lookup_df) else measured(lookup_df)


def measured(lookup_df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join so that its actual size determines the join strategy.

    If it is small, Spark broadcasts it without shuffling the large side. Otherwise both sides reach
    the join through a plain shuffle, which adaptive query execution (AQE) needs in order to split
    skewed partitions. AQE won't split them when one side comes directly from an aggregation on the
    join key.
    """
    materialized_df, metrics = materialize_measured(lookup_df, row_count="count(*)")
    return (
        materialized_df
        if metrics["row_count"] <= _MAX_BROADCAST_ROWS
        else materialized_df.hint("merge")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived lookup table with one row per key. See ``prepare_lookup_table``."""
    return df.join(
        prepare_lookup_table(lookup_df), on if isinstance(on, str) else list(on), how
    )


def prefilter_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the keys of a large lookup table, for checking which rows of ``df`` exist in it.

    Spark can't broadcast the left side of a semi, anti or left join. When ``df`` is small, its keys
    filter the lookup table during the scan instead, so the full table is never shuffled.
    """
    probe_keys_df = df.select(key)
    lookup_keys_df = lookup_df.select(key)
    if fits_broadcast(lookup_keys_df) or not fits_broadcast(probe_keys_df):
        return lookup_keys_df
    return lookup_keys_df.join(probe_keys_df, key, "left_semi")
