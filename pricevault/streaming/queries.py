"""Run each streaming job by replaying a table from a data folder, with one restart midway."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricevault.plans.reports.source import ReportSource
from pricevault.plans.warehouse.entities import PRODUCT
from pricevault.plans.warehouse.queries import select_version_columns
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    CATALOG_LINES,
    CATEGORY_EXTRACTS,
    PRICING_FACTS,
    PRODUCT_EXTRACTS,
    RATE_RESPONSES,
    STAGED_RATES,
    USERS,
    Table,
)
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import Snapshot, TableStore
from pricevault.sources.tables import read_latest, read_table
from pricevault.streaming import catalog, rates, reports
from pricevault.streaming.landing import assign_deliveries_by_range, replay

Job = Callable[[DataFrame, str], DataStreamWriter]


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Job,
    store: TableStore | None = None,
) -> Snapshot:
    """Replay a table through a job, batched by extract or else by key range, and return the final snapshot."""
    store = store or TableStore.in_scratch(spark, "stream")
    source_df = read_table(spark, data_dir, table)
    if "extracted_at" in table.columns:
        delivery_key = F.expr(catalog.EXTRACT_LABEL)
    else:
        delivery_key = assign_deliveries_by_range(source_df, table.key)
    replay(source_df, table, delivery_key, lambda stream: job(stream, store.root.path))
    return store.snapshot()


def stream_stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after staging every landed response exactly once."""
    return _replay_job(spark, data_dir, RATE_RESPONSES, rates.stage_rates).read(
        STAGED_RATES
    )


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate per currency pair, handling late and redelivered responses."""
    return _replay_job(spark, data_dir, RATE_RESPONSES, rates.keep_latest_rates).read(
        rates.LATEST_RATES
    )


def stream_hourly_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low and close (OHLC) rates per currency pair and hour."""
    return rates.read_hourly_bars(
        _replay_job(spark, data_dir, RATE_RESPONSES, rates.keep_hourly_bars)
    )


def stream_catalog_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extract's users plus the new users found in the catalog lines."""
    store = TableStore.in_scratch(spark, "stream")
    store.replace({USERS: read_latest(spark, data_dir, USERS)})
    return catalog.read_users(
        _replay_job(spark, data_dir, CATALOG_LINES, catalog.grow_users, store)
    )


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after merging the extracts incrementally as they arrive."""
    categories_df = read_table(spark, data_dir, CATEGORY_EXTRACTS)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    replay(
        catalog.with_completion_markers(read_table(spark, data_dir, PRODUCT_EXTRACTS)),
        catalog.PRODUCT_DELIVERIES,
        F.expr(catalog.EXTRACT_LABEL),
        lambda deliveries: catalog.merge_product_extracts(
            deliveries, categories_df, warehouse_dir
        ),
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    price_cols = ("discounted_price", "actual_price", "discount_percentage", "currency")
    return select_version_columns(
        warehouse, PRODUCT, "product_id", "product_name", "category_id", *price_cols
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each currency change or list price change of at least 10% between extracts."""
    return _replay_job(spark, data_dir, PRODUCT_EXTRACTS, catalog.alert_on_prices).read(
        catalog.PRICE_ALERTS
    )


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics per date, category and country after processing all facts."""
    dimensions = (
        ReportSource.from_tables(spark, data_dir)
        .narrowed(["category_name", "country"])
        .dimensions
    )

    def job(facts: DataFrame, store_dir: str) -> DataStreamWriter:
        return reports.maintain_report_totals(facts, dimensions, store_dir)

    return reports.read_report_totals(_replay_job(spark, data_dir, PRICING_FACTS, job))
