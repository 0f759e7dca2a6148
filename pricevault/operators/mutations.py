"""Set-based insert-if-absent and update-by-key operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import prefilter_keys
from pricevault.operators.rows import first_per_key, last_per_key


def deduplicate_inserts(
    inserts_df: DataFrame, target_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first insert, ordered by ``order_by``, for each key that is not already in the target."""
    return first_per_key(inserts_df, [key], [order_by]).join(
        prefilter_keys(inserts_df, target_df, key), key, "left_anti"
    )


def apply_updates(
    target_df: DataFrame, updates_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Apply each key's latest update, ordered by ``order_by``, to the target. Nulls also overwrite existing values."""
    value_cols = [name for name in updates_df.columns if name not in (key, order_by)]
    latest_df = last_per_key(updates_df, [key], [order_by]).select(
        key, F.struct(*value_cols).alias("_update")
    )
    assignments = {
        name: F.expr(f"IF(_update IS NULL, {name}, _update.{name})")
        for name in value_cols
    }
    return (
        target_df.join(latest_df, key, "left")
        .withColumns(assignments)
        .select(*target_df.columns)
    )
