"""As-of join: match each row to the latest event for its key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricevault.operators.joins import lookup_join
from pricevault.operators.running import OrderedGroups, agg_preceding
from pricevault.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the key's latest event as of each row's ``time_col``, or nulls if there is none.

    The first of ``value_cols`` is the event time; the others break ties in descending order. Only
    each key's distinct timestamps are sorted, and the result is attached with an equi-join. This
    avoids a range join between rows and events, and a hot key is never sorted in a single task.
    """
    packed_df = events_df.selectExpr(
        key,
        f"{value_cols[0]} AS {time_col}",
        f"struct({', '.join(value_cols)}) AS event",
    )
    timeline_df = (
        packed_df.union(df.selectExpr(key, time_col, "NULL"))
        .groupBy(key, time_col)
        .agg({"event": "max"})
    )
    timeline_df = materialize(timeline_df.toDF(key, time_col, "event"))
    running_df = OrderedGroups(timeline_df, key).running(
        timeline_df, [time_col], earlier=agg_preceding("max", "event")
    )
    latest_df = running_df.selectExpr(
        key, time_col, "coalesce(event, earlier) AS event"
    ).select(key, time_col, "event.*")
    return lookup_join(df, latest_df, [key, time_col], "left")
