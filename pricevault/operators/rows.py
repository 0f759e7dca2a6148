"""Helpers to union DataFrames and deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order_by`` values for each key."""
    return _select_per_key("min_by", df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order_by`` values for each key."""
    return _select_per_key("max_by", df, keys, order_by)


def _select_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select one row per key using ``agg_func``.

    Unlike a window, partial aggregation shuffles only one row per key from each task, regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = F.expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner"
    )
    columns = [name if name in keys else f"winner.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(selected_row).selectExpr(*columns)
