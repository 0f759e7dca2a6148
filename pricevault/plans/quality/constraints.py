"""Unique key, foreign key and single open version checks. Each pre-aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import IS_OPEN


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``. As in SQL, keys containing nulls are ignored."""
    key_counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter("row_count > 1")


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return non-null ``foreign_key`` values that have no matching ``parent_key``, with their ``row_count``.

    The parent and child must also match on the ``within`` columns.
    """
    child_keys = (
        child_df.filter(f"{foreign_key} IS NOT NULL")
        .groupBy(foreign_key, *within)
        .count()
    )
    orphans = child_keys.join(
        parent_df.selectExpr(f"{parent_key} AS {foreign_key}", *within),
        [foreign_key, *within],
        "left_anti",
    )
    orphan_counts = orphans.groupBy(foreign_key).agg(F.sum("count").alias("row_count"))
    return orphan_counts.selectExpr(
        f"string({foreign_key}) AS missing_value", "row_count"
    )


def find_multiple_open_versions(
    history: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return the natural keys that have more than one open version."""
    return (
        history.filter(IS_OPEN)
        .groupBy(F.expr(f"string({key}) AS natural_key"))
        .agg(
            F.count("*").alias("open_count"),
            F.min(surrogate_key).alias("first_sk"),
            F.max(surrogate_key).alias("last_sk"),
        )
        .filter("open_count > 1")
    )
