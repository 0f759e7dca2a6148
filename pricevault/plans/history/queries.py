"""Jobs over the ``category_history`` and ``product_history`` tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricevault.functions.times import IS_OPEN, end_date_or_null
from pricevault.operators.rows import union_all
from pricevault.plans.history import children, runs, states, timelines
from pricevault.schemas import (
    CATEGORY_HISTORY,
    PRICING_FACTS,
    PRODUCT_HISTORY,
    USER_HISTORY,
    Table,
)
from pricevault.sources.inherited import read_legacy_tables
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import TableStore
from pricevault.sources.tables import read_table

AS_OF_TIME = datetime(2025, 2, 1, 1)

_REPAIRED_HISTORY = Table(
    PRODUCT_HISTORY.name, {**PRODUCT_HISTORY.columns, "shortened": "boolean"}
)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_HISTORY)


def _read_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATEGORY_HISTORY)


def open_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open product versions with the ID, name and open flag of the category version they reference."""
    return states.with_categories(
        _products(spark, data_dir).filter(IS_OPEN),
        _read_category_history(spark, data_dir),
    ).select(
        "products_sk",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "category_open",
        "actual_price",
        "currency",
        "start_date",
    )


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the product catalog as of the February inventory count (``AS_OF_TIME``)."""
    snapshot = states.get_versions_as_of(
        _products(spark, data_dir).drop(
            "rating", "rating_count", "about_product", "product_link"
        ),
        "product_id",
        "products_sk",
        AS_OF_TIME,
    )
    return states.with_categories(
        snapshot, _read_category_history(spark, data_dir)
    ).select(
        "product_id",
        "products_sk",
        "product_name",
        "category_id",
        "category_name",
        "discounted_price",
        "actual_price",
        "discount_percentage",
        "currency",
        "start_date",
    )


def live_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active products in each category at noon of each day."""
    return states.count_active_products_per_day(
        _products(spark, data_dir), _read_category_history(spark, data_dir)
    )


def next_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available run ID and surrogate keys, based on the current maximum of each."""
    max_run_id_sql = "max(greatest(insert_id, update_id)) AS run_id"
    max_ids = union_all(
        [
            _read_category_history(spark, data_dir).selectExpr(
                max_run_id_sql, "max(categories_sk) AS categories_sk"
            ),
            _products(spark, data_dir).selectExpr(
                max_run_id_sql, "max(products_sk) AS products_sk"
            ),
            read_table(spark, data_dir, PRICING_FACTS).selectExpr(
                "max(pricing_sk) AS pricing_sk"
            ),
        ]
    )
    return max_ids.selectExpr(
        *[f"coalesce(max({name}), 0) + 1 AS next_{name}" for name in max_ids.columns]
    )


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product history as a change feed of inserts, updates and deletes per run."""
    return runs.build_change_feed(_products(spark, data_dir))


def rollback_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both history tables with the last run rolled back, and return the restored product versions."""
    histories = {
        table: read_table(spark, data_dir, table)
        for table in (CATEGORY_HISTORY, PRODUCT_HISTORY)
    }
    run_id = runs.last_run_id(histories.values())
    restored = {
        table: runs.roll_back_run(history, run_id)
        for table, history in histories.items()
    }
    products = (
        TableStore.in_scratch(spark, "history").replace(restored).read(PRODUCT_HISTORY)
    )
    return products.select(
        "products_sk",
        "product_id",
        "actual_price",
        "start_date",
        end_date_or_null(),
        "insert_id",
        "update_id",
    )


def repair_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a product history in which no versions overlap."""
    repaired = {
        _REPAIRED_HISTORY: timelines.repair_intervals(_products(spark, data_dir))
    }
    products = (
        TableStore.in_scratch(spark, "history")
        .replace(repaired)
        .read(_REPAIRED_HISTORY)
    )
    return products.select(
        "products_sk",
        "product_id",
        "actual_price",
        "start_date",
        end_date_or_null(),
        "shortened",
    )


def repair_child_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired product, review, location and rate histories; return the updated or dropped child versions."""
    histories = read_legacy_tables(
        spark, data_dir, PRODUCT_HISTORY, USER_HISTORY, *children.CHILD_TABLES
    )
    repairs = children.repair_histories(
        histories, new_scratch_path(spark, "history")
    ).read(children.REPAIRS)
    return repairs.withColumn("end_date", end_date_or_null())


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every list price or currency change, with the number of days the old price was in effect."""
    return timelines.find_price_changes(_products(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly average list price, weighted by how long each version was valid."""
    return timelines.compute_monthly_weighted_prices(_products(spark, data_dir))


def lowest_prior_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each version's selling price is below the lowest price of the preceding 30 days."""
    return timelines.compute_lowest_prior_prices(_products(spark, data_dir))
