"""Joins automatically salt hot keys when neither side can be broadcast, without changing results."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from pricevault.operators.skew import skew_join
from pricevault.plans.changes.queries import (
    change_batch_products,
    delete_products_cascade,
)
from pricevault.plans.products.queries import approx_distinct_reviewers
from pricevault.plans.reports.queries import report_kpis, report_rows
from pricevault.plans.warehouse.queries import (
    history_skipped_rows,
    warehouse_full_load_reviews,
)
from tests.support import assert_same_rows, name_of, get_executed_plan, collect_rows

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
QUERIES = [
    report_rows,
    report_kpis,
    approx_distinct_reviewers,
    history_skipped_rows,
    warehouse_full_load_reviews,
    delete_products_cascade,
    change_batch_products,
]


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_salted_joins_match_broadcast_joins(
    spark, awkward_dir, configure, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    surrogate_keys = ["reviews_sk", "product_sk", "user_sk"]
    expected = collect_rows(query(spark, awkward_dir).drop(*surrogate_keys))
    configure({**NO_BROADCAST_OR_AQE_CONF, "spark.pricevault.hotGroupRows": "0"})
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = query(spark, awkward_dir).drop(*surrogate_keys)
    assert expected and "_salt" in "".join([*plans, get_executed_plan(result_df)])
    assert_same_rows(result_df, expected)


def test_outer_join_distributes_null_keys_across_partitions(spark, configure):
    configure({**NO_BROADCAST_OR_AQE_CONF, "spark.pricevault.hotGroupRows": "100"})
    left_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    right_df = spark.range(3000).selectExpr("nullif(id, 1) AS key", "id AS value")
    joined_rows = (
        skew_join(left_df, right_df, "key", "id", "left")
        .selectExpr("id", "value", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in joined_rows) == [
        (n, n if n % 3 and n != 1 else None) for n in range(3000)
    ]
    null_key_counts = Counter(
        partition_id for row_id, _, partition_id in joined_rows if row_id % 3 == 0
    )
    assert max(null_key_counts.values()) < null_key_counts.total() / 2
