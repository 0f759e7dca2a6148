"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.running import OrderedGroups, agg_following, agg_preceding


def middle_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's ``lower_middle`` and ``upper_middle`` value, equal if its size is odd.

    The built-in exact median holds all values of a group in one buffer. This counts each distinct
    value and finds those with at most half of the group below them and at most half above.
    """
    counted = rows.filter(f"{value} IS NOT NULL").groupBy(*keys, value).count()
    sides = {
        "below": agg_preceding("sum", "count"),
        "above": agg_following("sum", "count"),
    }
    counted = OrderedGroups(rows, *keys).running(counted, [value], **sides)
    return (
        counted.filter("abs(coalesce(below, 0) - coalesce(above, 0)) <= count")
        .groupBy(*keys)
        .agg(F.min(value).alias("lower_middle"), F.max(value).alias("upper_middle"))
    )
