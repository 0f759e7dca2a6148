"""Running aggregates over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.skew import get_hot_key_threshold
from pricevault.sources.scratch import materialize

# SQL templates, per aggregate function, that combine the result from other slices with the result within a slice.
_COMBINE_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """The ``min``, ``max`` or ``sum`` of a SQL expression over the rows preceding or following the current row."""

    aggregate: str
    value: str
    direction: str


def agg_preceding(agg_func: str, expr: str) -> RunningAggregate:
    """Define an aggregate over all preceding rows. The result is null for a group's first row."""
    return RunningAggregate(agg_func, expr, "ASC")


def agg_following(agg_func: str, expr: str) -> RunningAggregate:
    """Define an aggregate over all following rows. The result is null for a group's last row."""
    return RunningAggregate(agg_func, expr, "DESC")


class OrderedGroups:
    """A skew-aware grouping of a table by key, for computing running aggregates.

    Regular groups use a window, which sorts each group in one task and is fastest at that size.
    Groups with more rows than ``spark.pricevault.hotGroupRows`` are range-partitioned into slices
    instead, and each slice's results are combined with the aggregates of the slices before it.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._keys = keys
        self._group = F.struct(*keys)
        hot_keys_df = (
            rows.groupBy(*keys)
            .count()
            .filter(f"count > {get_hot_key_threshold(rows)}")
            .select(self._group.alias("_group"))
        )
        self._hot = None if hot_keys_df.isEmpty() else materialize(hot_keys_df)

    def running(
        self, rows: DataFrame, order_by: Sequence[str], **aggs: RunningAggregate
    ) -> DataFrame:
        """Add a column for each named running aggregate.

        ``rows`` must derive from the DataFrame passed to the constructor, and ``order_by`` must
        uniquely identify each row within its group.
        """
        if self._hot is None:
            return _aggregate_with_window(rows, self._keys, order_by, aggs)
        rows = rows.withColumn("_group", self._group)
        regular_df = _aggregate_with_window(
            rows.join(self._hot, "_group", "left_anti"), self._keys, order_by, aggs
        )
        hot_df = _aggregate_by_slice(
            rows.join(self._hot, "_group", "left_semi"), order_by, aggs
        )
        return regular_df.unionByName(hot_df).drop("_group")


def _aggregate_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates with window functions.

    Aggregates over following rows reverse the sort order, because Spark recomputes an
    UNBOUNDED FOLLOWING frame for every row.
    """
    columns = {}
    for name, agg in aggs.items():
        order_sql = ", ".join(f"{column} {agg.direction}" for column in order_by)
        window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {order_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        columns[name] = F.expr(f"{agg.aggregate}({agg.value}) OVER ({window_sql})")
    return rows.withColumns(columns)


def _aggregate_by_slice(
    rows: DataFrame, order_by: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    # Materialize the slices because range partition boundaries vary between evaluations.
    sliced_df = materialize(
        rows.repartitionByRange("_group", *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_aggs_df = sliced_df.groupBy("_group", "_slice").agg(
        *[
            F.expr(f"{agg.aggregate}({agg.value}) AS _{name}")
            for name, agg in aggs.items()
        ]
    )
    cross_slice_aggs = {
        f"_{name}": replace(agg, value=f"_{name}") for name, agg in aggs.items()
    }
    cross_slice_df = _aggregate_with_window(
        slice_aggs_df, ["_group"], ["_slice"], cross_slice_aggs
    )
    within_slice_df = _aggregate_with_window(
        sliced_df, ["_group", "_slice"], order_by, aggs
    )
    combined_exprs = [
        f"{_COMBINE_TEMPLATES[agg.aggregate].format(f'_{name}', name)} AS {name}"
        for name, agg in aggs.items()
    ]
    return within_slice_df.join(cross_slice_df, ["_group", "_slice"]).selectExpr(
        *rows.columns, *combined_exprs
    )
