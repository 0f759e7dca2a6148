"""Catalog jobs that read the ``catalog_lines`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.plans.catalog import normalize, profile
from pricevault.plans.catalog.enrich import write_enriched
from pricevault.plans.catalog.load import load_catalog
from pricevault.plans.catalog.normalize import QUARANTINE
from pricevault.plans.products.activity import summarize_product_activity
from pricevault.schemas import (
    CATALOG_LINES,
    CATEGORIES,
    LOCATIONS,
    PRODUCTS,
    RAW_CATALOG_LINES,
    REVIEWS,
    Table,
)
from pricevault.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import TableStore
from pricevault.sources.tables import read_table


def landed_catalog(
    spark: SparkSession, data_dir: str, schema: Table = CATALOG_LINES
) -> DataFrame:
    """Write the catalog to a landing directory as CSV and read it back as input for the file-based jobs."""
    landing_dir = new_scratch_path(spark, "catalog")
    write_catalog_csv(
        read_table(spark, data_dir, CATALOG_LINES).select(*schema.names), landing_dir
    )
    return read_catalog_csv(spark, landing_dir, schema)


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parse_lines(read_table(spark, data_dir, CATALOG_LINES))


def enrich_catalog_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a currency, a country and a city to each line of the raw file and write it out as CSV."""
    raw_lines = landed_catalog(spark, data_dir, RAW_CATALOG_LINES)
    return write_enriched(raw_lines, new_scratch_path(spark, "enriched"))


def ingest_catalog_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog file into the operational tables, and summarise each stored product."""
    snapshot = load_catalog(
        landed_catalog(spark, data_dir), new_scratch_path(spark, "operational")
    )
    products = snapshot.read(PRODUCTS).join(
        snapshot.read(CATEGORIES), "category_id", "left"
    )
    return summarize_product_activity(
        products, snapshot.read(REVIEWS), snapshot.read(LOCATIONS)
    ).select(
        "product_id",
        "category_id",
        "category_name",
        "actual_price",
        "review_count",
        "reviewer_count",
        "location_count",
    )


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's top-level categories, with ids assigned in first-seen order."""
    return normalize.categories(_read_parsed_lines(spark, data_dir))


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's products with typed values, keeping the first valid line for each."""
    return normalize.products(_read_parsed_lines(spark, data_dir))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's users, keeping the first non-null name for each."""
    return normalize.users(_read_parsed_lines(spark, data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's reviews that reference a valid product and user."""
    parsed = _read_parsed_lines(spark, data_dir)
    return normalize.reviews(parsed, normalize.unloaded_parents(parsed))


def ingest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations of each valid product, with ids assigned in first-seen order."""
    parsed = _read_parsed_lines(spark, data_dir)
    return normalize.locations(parsed, normalize.loaded_product_ids(parsed))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine row for every field that prevents a product or review from loading."""
    parsed = _read_parsed_lines(spark, data_dir)
    errors = normalize.quarantine(parsed, normalize.unloaded_parents(parsed))
    return (
        TableStore.in_scratch(spark, "quarantine")
        .replace({QUARANTINE: errors})
        .read(QUARANTINE)
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and overlong values in columns that are required or length-limited in the operational tables."""
    return profile.required_value_counts(read_table(spark, data_dir, CATALOG_LINES))


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, user and review ids with conflicting values."""
    return profile.find_key_conflicts(read_table(spark, data_dir, CATALOG_LINES))


def category_path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and products at every level of the category hierarchy."""
    return profile.roll_up_category_paths(read_table(spark, data_dir, CATALOG_LINES))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by line count, with their counts."""
    return profile.top_products_by_line_count(
        read_table(spark, data_dir, CATALOG_LINES)
    )
