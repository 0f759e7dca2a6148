"""Jobs that apply a data directory's ``change_requests`` to its latest extracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators.joins import lookup_join
from pricevault.operators.skew import skew_join
from pricevault.plans.catalog.normalize import NAMED_PRODUCT_COLUMNS
from pricevault.plans.changes import batch
from pricevault.plans.warehouse.load import merge_extracts
from pricevault.schemas import (
    CATEGORIES,
    CHANGE_REQUESTS,
    OPERATIONAL_TABLES,
    PRODUCTS,
    STAGED_RATES,
    Table,
)
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import TableStore
from pricevault.sources.tables import (
    build_extract,
    read_current,
    read_present_extract,
    read_table,
)

_NAMED_PRODUCTS = Table(
    "products", {name: CHANGE_REQUESTS.columns[name] for name in NAMED_PRODUCT_COLUMNS}
)


def apply_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch to all five tables and report whether each request was applied."""
    tables = read_current(spark, data_dir, *OPERATIONAL_TABLES)
    requests = read_table(spark, data_dir, CHANGE_REQUESTS)
    return batch.apply_changes(
        tables, requests, new_scratch_path(spark, "operational")
    ).read(batch.OUTCOMES)


def change_batch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch to the products, then write and return them with their category names."""
    requests = read_table(spark, data_dir, CHANGE_REQUESTS)
    categories, products = read_current(spark, data_dir, CATEGORIES, PRODUCTS).values()

    requested_names = batch.filter_requests_by_kind(
        requests, "add_category", "category_name"
    ).drop("request_id")
    known_names = categories.select("category_name").union(requested_names).distinct()
    inserts = batch.new_products(requests, products).withColumnRenamed(
        "category_name", "wanted"
    )
    inserts = lookup_join(
        inserts,
        known_names.selectExpr("category_name AS wanted", "category_name"),
        "wanted",
        "left",
    )
    existing = skew_join(products, categories, "category_id", "product_id", "left")

    after_inserts = _NAMED_PRODUCTS.conform(existing).union(
        _NAMED_PRODUCTS.conform(inserts)
    )
    after_deletes = after_inserts.join(
        batch.get_delete_requests(requests), "product_id", "left_anti"
    )
    updated = {_NAMED_PRODUCTS: batch.apply_currency_updates(after_deletes, requests)}
    return (
        TableStore.in_scratch(spark, "operational")
        .replace(updated)
        .read(_NAMED_PRODUCTS)
    )


def delete_products_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested products and their reviews and locations in one commit, and return the deleted keys."""
    tables = read_current(spark, data_dir, *batch.PRODUCT_AND_CHILDREN)
    deletes = batch.get_delete_requests(read_table(spark, data_dir, CHANGE_REQUESTS))
    TableStore.in_scratch(spark, "operational").replace(
        batch.delete_products(tables, deletes)
    )
    return batch.find_cascade_deletes(tables, deletes)


def change_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the versions the batch would open and close in each history table, including cascades.

    The original tables are loaded into a scratch warehouse, then the updated tables with a slightly later load time.
    """
    requests = read_table(spark, data_dir, CHANGE_REQUESTS)
    current = read_present_extract(spark, data_dir)
    updated = batch.apply_changes(
        current.tables, requests, new_scratch_path(spark, "operational")
    )
    extracts = [
        current,
        build_extract(
            updated,
            current.tables[STAGED_RATES],
            current.load_time + timedelta.resolution,
        ),
    ]
    summary = merge_extracts(
        spark, extracts, new_scratch_path(spark, "warehouse")
    ).run_summary()
    return summary.filter("run_id = 2").drop("run_id", "load_time")
