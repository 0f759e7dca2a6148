"""Propagate product history repairs to the child versions that reference it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.asof import as_of_join
from pricevault.operators.rows import union_all
from pricevault.operators.skew import skew_join
from pricevault.plans.history.timelines import repair_intervals
from pricevault.schemas import (
    ID,
    LOCATION_HISTORY,
    PRODUCT_HISTORY,
    RATE_HISTORY,
    REVIEW_HISTORY,
    TEXT,
    TIME,
    USER_HISTORY,
    Table,
)
from pricevault.session import run_concurrently
from pricevault.sources.scratch import materialize
from pricevault.sources.store import Snapshot, TableStore

CHILD_TABLES = (REVIEW_HISTORY, LOCATION_HISTORY, RATE_HISTORY)
QUARANTINE_TABLES = {
    child: Table(f"{child.name}_quarantine", {**child.columns, "outcome": TEXT})
    for child in CHILD_TABLES
}
REPAIRS = Table(
    "repairs",
    {
        "table_name": TEXT,
        "version_sk": ID,
        "outcome": TEXT,
        "product_sk": ID,
        "end_date": TIME,
    },
)

_IS_QUARANTINED = "outcome IN ('no_product', 'no_user', 'empty')"
_REPAIR_OUTCOME = """
    CASE WHEN kept_sk IS NULL THEN 'no_product'
         WHEN NOT has_user THEN 'no_user'
         WHEN least(end_date, kept_end) <= start_date THEN 'empty'
         WHEN kept_sk <> product_sk THEN 'moved'
         WHEN kept_end < end_date THEN 'shortened' END"""


def repair_histories(histories: Mapping[Table, DataFrame], output_dir: str) -> Snapshot:
    """Write the repaired product and child histories, the quarantined rows and ``repairs`` in one commit.

    A child of a dropped product version is remapped to the retained version valid at the child's start date, and
    every child's end date is capped at its product version's. Children with a missing product, a missing user
    or an empty validity interval are quarantined. The repair is idempotent.
    """
    store = TableStore(histories[PRODUCT_HISTORY].sparkSession, output_dir)
    base_snapshot = store.snapshot()
    folders = {
        PRODUCT_HISTORY: store.write(
            PRODUCT_HISTORY, repair_intervals(histories[PRODUCT_HISTORY])
        ).folders
    }
    repaired_products = store.read(PRODUCT_HISTORY, folders[PRODUCT_HISTORY])
    folders[REPAIRS] = store.write(
        REPAIRS, _plan_child_repairs(histories, repaired_products)
    ).folders

    tables = {}
    for child in CHILD_TABLES:
        repairs = store.read(REPAIRS, folders[REPAIRS]).filter(
            F.col("table_name") == child.name
        )
        changes = repairs.selectExpr(
            f"version_sk AS {child.key}",
            "outcome",
            "product_sk AS new_sk",
            "end_date AS new_end",
        )
        with_outcomes = histories[child].join(changes, child.key, "left")
        updates = {
            "product_sk": F.coalesce("new_sk", "product_sk"),
            "end_date": F.coalesce("new_end", "end_date"),
        }
        tables[child] = with_outcomes.filter(
            f"outcome IS NULL OR NOT {_IS_QUARANTINED}"
        ).withColumns(updates)
        tables[QUARANTINE_TABLES[child]] = with_outcomes.filter(_IS_QUARANTINED)
    results = run_concurrently(
        store.spark, [partial(store.write, *entry) for entry in tables.items()]
    )
    return base_snapshot.commit(
        replace=folders
        | {table: result.folders for table, result in zip(tables, results)}
    )


def _plan_child_repairs(
    histories: Mapping[Table, DataFrame], repaired_products: DataFrame
) -> DataFrame:
    """Return the outcome for each child version that needs repair or quarantine. Only keys and dates are joined."""
    users = histories[USER_HISTORY].selectExpr("users_sk AS user_sk", "true AS known")
    reviews = skew_join(
        histories[REVIEW_HISTORY], users, "user_sk", "reviews_sk", "left"
    )
    children = {**histories, REVIEW_HISTORY: reviews}
    child_intervals = union_all(
        children[child].selectExpr(
            f"'{child.name}' AS table_name",
            f"{child.key} AS version_sk",
            "product_sk",
            "start_date",
            "end_date",
            f"{'known IS NOT NULL' if child is REVIEW_HISTORY else 'true'} AS has_user",
        )
        for child in CHILD_TABLES
    )
    retained = repaired_products.selectExpr(
        "product_id",
        "start_date AS kept_start",
        "products_sk AS kept_sk",
        "end_date AS kept_end",
    )
    original = histories[PRODUCT_HISTORY].selectExpr(
        "products_sk AS product_sk", "product_id"
    )
    version_lookup = original.join(
        retained.selectExpr("kept_sk AS product_sk", "kept_sk", "kept_end"),
        "product_sk",
        "left",
    )
    with_parents = skew_join(
        child_intervals, materialize(version_lookup), "product_sk", "version_sk", "left"
    )
    to_repair = materialize(with_parents.filter(f"{_REPAIR_OUTCOME} IS NOT NULL"))

    is_parent_dropped = "product_id IS NOT NULL AND kept_sk IS NULL"
    orphans = to_repair.filter(is_parent_dropped).drop("kept_sk", "kept_end")
    remapped = as_of_join(
        orphans, retained, "product_id", "start_date", retained.columns[1:]
    )
    remapped = remapped.withColumn(
        "kept_sk", F.expr("IF(start_date < kept_end, kept_sk, NULL)")
    )
    return union_all(
        [remapped, to_repair.filter(f"NOT ({is_parent_dropped})")]
    ).selectExpr(
        "table_name",
        "version_sk",
        f"{_REPAIR_OUTCOME} AS outcome",
        f"IF({_IS_QUARANTINED}, NULL, kept_sk) AS product_sk",
        f"IF({_IS_QUARANTINED}, NULL, least(end_date, kept_end)) AS end_date",
    )
