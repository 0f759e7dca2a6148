"""Run-level operations on history tables: rollback and change feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.text import changed_columns, comparison_struct_sql
from pricevault.functions.times import OPEN_END
from pricevault.operators.rows import union_all
from pricevault.plans.warehouse.entities import PRODUCT


def last_run_id(histories: Iterable[DataFrame]) -> int | None:
    """Return the highest run ID that opened or closed a version in any of the tables."""
    run_ids = union_all(
        history.selectExpr("greatest(insert_id, update_id) AS run_id")
        for history in histories
    )
    return run_ids.agg(F.max("run_id")).first()[0]


def roll_back_run(history: DataFrame, run_id: int | None) -> DataFrame:
    """Roll back the last run: drop the versions that it opened and reopen those that it closed."""
    if run_id is None:
        return history
    return history.filter(f"NOT insert_id <=> {run_id}").withColumns(
        {
            "end_date": F.expr(f"IF(update_id = {run_id}, {OPEN_END}, end_date)"),
            "update_id": F.expr(f"nullif(update_id, {run_id})"),
        }
    )


def build_change_feed(products: DataFrame) -> DataFrame:
    """Return one insert, update or delete per run and product, listing the changed columns for updates."""
    tracked_columns = PRODUCT.tracking.values
    events = products.selectExpr(
        "product_id",
        f"{comparison_struct_sql(['products_sk', *tracked_columns])} AS version",
        "stack(2, insert_id, products_sk, NULL, update_id, NULL, products_sk) AS (run_id, opened_sk, closed_sk)",
    )
    return (
        events.filter("run_id IS NOT NULL")
        .groupBy("run_id", "product_id")
        .agg(
            F.max_by("version", "closed_sk").alias("old"),
            F.max_by("version", "opened_sk").alias("new"),
        )
        .withColumn(
            "change_type",
            F.expr(
                "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
            ),
        )
        .withColumn(
            "changed_columns",
            F.when(
                F.expr("change_type = 'update'"),
                changed_columns("old", "new", tracked_columns),
            ),
        )
        .selectExpr(
            "run_id",
            "product_id",
            "change_type",
            "old.products_sk AS old_sk",
            "new.products_sk AS new_sk",
            "old.actual_price AS old_price",
            "new.actual_price AS new_price",
            "changed_columns",
        )
    )
