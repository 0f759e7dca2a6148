"""Load a catalog file into the operational table store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.text import clean_text_field
from pricevault.operators.rows import union_all
from pricevault.plans.catalog import normalize
from pricevault.plans.catalog.normalize import QUARANTINE
from pricevault.schemas import CATEGORIES, LOCATIONS, PRODUCTS, REVIEWS, USERS, Table
from pricevault.session import job_pool
from pricevault.sources.catalog_csv import (
    RAW_RECORD_COLUMN,
    EXTRA_FIELDS_COLUMN,
    long_records,
    drop_malformed_records,
)
from pricevault.sources.scratch import materialize
from pricevault.sources.store import Snapshot, TableStore


def load_catalog(lines: DataFrame, operational_dir: str) -> Snapshot:
    """Overwrite the five operational tables and the quarantine table from a catalog file.

    The file is parsed once. Ids restart at 1, invalid fields are quarantined instead of failing
    the load, and the previous tables stay readable until all six are written. Records flagged by
    ``read_exported_csv`` as having too many fields are skipped and quarantined in full.
    """
    store = TableStore(lines.sparkSession, operational_dir)
    base_snapshot = store.snapshot()
    parsed = materialize(normalize.parse_lines(drop_malformed_records(lines)))
    write_futures = {}

    def read_written_table(table: Table) -> DataFrame:
        return store.read(table, write_futures[table].result().folders)

    def build_quarantine() -> DataFrame:
        errors = normalize.quarantine(parsed, missing_parents_future.result())
        if EXTRA_FIELDS_COLUMN not in lines.columns:
            return errors
        return errors.union(
            long_records(lines).selectExpr(
                "line_no", "'record'", "'too_many_fields'", RAW_RECORD_COLUMN
            )
        )

    builders = {
        CATEGORIES: lambda: normalize.categories(parsed),
        USERS: lambda: normalize.users(parsed),
        PRODUCTS: lambda: normalize.products(parsed).join(
            read_written_table(CATEGORIES), "category_name", "left"
        ),
        REVIEWS: lambda: normalize.reviews(parsed, missing_parents_future.result()),
        LOCATIONS: lambda: normalize.locations(
            parsed, read_written_table(PRODUCTS).select("product_id")
        ),
        QUARANTINE: build_quarantine,
    }
    with job_pool(store.spark) as submit:
        missing_parents_future = submit(normalize.unloaded_parents, parsed)
        for table in builders:
            write_futures[table] = submit(
                lambda table: store.write(table, builders[table]()), table
            )
        return base_snapshot.commit(
            replace={
                table: job.result().folders for table, job in write_futures.items()
            },
            last_ids={},
        )


def build_load_report(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Report complete, short and long record counts per product id in an exported file, alongside the loaded data."""
    width_checks = {
        "whole_records": "= 0",
        "short_records": "< 0",
        "long_records": "> 0",
    }
    width_flags = [
        F.expr(f"int({EXTRA_FIELDS_COLUMN} {check}) AS {name}")
        for name, check in width_checks.items()
    ]
    report_inputs = [
        lines.select(clean_text_field("product_id").alias("product_id"), *width_flags),
        snapshot.read(PRODUCTS).select("product_id", "actual_price", "currency"),
        snapshot.read(REVIEWS).selectExpr("product_id", "1 AS review_count"),
        snapshot.read(LOCATIONS).selectExpr("product_id", "1 AS location_count"),
    ]

    def sum_counts(*names: str) -> list[Column]:
        return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]

    product_aggs = [F.max(name).alias(name) for name in ("actual_price", "currency")]
    per_product = union_all(report_inputs).groupBy("product_id")
    return per_product.agg(
        *sum_counts(*width_checks),
        *product_aggs,
        *sum_counts("review_count", "location_count"),
    )
