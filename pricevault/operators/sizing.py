"""Broadcast and partitioning decisions based on Spark's table size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 32 * 1024
_TINY_TABLE_BYTES = 256 * 1024


def estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table has no top-level join hint and its estimated size is within the broadcast threshold."""
    has_hint = table._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
    return (
        not has_hint
        and estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def avoid_broadcast_unless_tiny(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the table is tiny.

    Use this for tables that grow with the catalog and are joined on every run. Each broadcast is
    collected on the driver again. Spark's threshold applies per broadcast and to compressed bytes,
    so it would let one run collect dozens of tables with a million keys each.
    """
    return table if estimated_bytes(table) <= _TINY_TABLE_BYTES else table.hint("merge")


def repartition_for_fan_out(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key before a step that multiplies the row count.

    Spark sizes tasks by input bytes, so a small input would otherwise run with very low parallelism.
    """
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(max_partitions, estimated_bytes(df) // _MIN_BYTES_PER_TASK + 1), key
    )
