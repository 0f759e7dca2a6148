"""Read-only quality checks on the tables in a data directory. Each returns its results as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators.rows import union_all
from pricevault.plans.quality import audits, constraints, star_health
from pricevault.plans.quality.integrity import TABLE_CONSTRAINTS, evaluate_constraints
from pricevault.plans.reports.source import LABEL_COLUMNS
from pricevault.schemas import (
    CATEGORY_EXTRACTS,
    CATEGORY_HISTORY,
    EXTRACTS_BY_TABLE,
    FACT_PRICING,
    LOCATION_EXTRACTS,
    PRICING_FACTS,
    PRODUCT_EXTRACTS,
    PRODUCT_HISTORY,
    PRODUCTS,
    REVIEW_EXTRACTS,
    STAGED_RATES,
    STAR_FACTS,
    USER_EXTRACTS,
)
from pricevault.sources.inherited import SHARED_INPUTS, read_legacy_tables
from pricevault.sources.tables import (
    ExtractArchive,
    read_current,
    read_latest,
    read_table,
)

# Check name -> (table, key columns). Each key is a date or timestamp followed by one or two other columns.
UNIQUE_KEYS = {
    "fact_grain": (PRICING_FACTS, ("full_date", "product_id", "location_id")),
    "staged_rate": (STAGED_RATES, ("fetched_at", "base_currency", "target_currency")),
    "product_version": (PRODUCT_HISTORY, ("start_date", "product_id")),
    "category_name": (CATEGORY_EXTRACTS, ("extracted_at", "category_name")),
}

# Each entry is (child table, foreign key column, referenced parent table).
FOREIGN_KEYS = (
    (PRODUCT_EXTRACTS, "category_id", CATEGORY_EXTRACTS),
    (REVIEW_EXTRACTS, "product_id", PRODUCT_EXTRACTS),
    (REVIEW_EXTRACTS, "user_id", USER_EXTRACTS),
    (LOCATION_EXTRACTS, "product_id", PRODUCT_EXTRACTS),
    (PRICING_FACTS, "product_id", PRODUCT_EXTRACTS),
    (PRICING_FACTS, "category_id", CATEGORY_EXTRACTS),
    (PRICING_FACTS, "location_id", LOCATION_EXTRACTS),
    (PRODUCT_HISTORY, "category_sk", CATEGORY_HISTORY),
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in keys that should be unique."""
    return union_all(
        constraints.find_duplicate_keys(
            read_table(spark, data_dir, table), key_columns
        ).selectExpr(
            f"'{check_name}' AS check_name",
            f"CAST({key_columns[0]} AS timestamp_ntz) AS key_time",
            *[
                f"string({column}) AS {alias}"
                for column, alias in zip(key_columns[1:], ("key_a", "key_b"))
            ],
            "row_count",
        )
        for check_name, (table, key_columns) in UNIQUE_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys. A row in an extract must reference a parent in the same extract."""
    return union_all(
        constraints.find_orphan_keys(
            read_table(spark, data_dir, child),
            column,
            read_table(spark, data_dir, parent),
            parent.key,
            within=["extracted_at"] if "extracted_at" in child.columns else [],
        ).selectExpr(
            f"'{child.name}' AS child_table", f"'{column}' AS child_column", "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per key and not-null constraint on the 17 stored tables, using the data directory's names."""
    tables = {
        **read_current(spark, data_dir, *EXTRACTS_BY_TABLE),
        STAGED_RATES: read_table(spark, data_dir, STAGED_RATES),
    }
    tables |= read_legacy_tables(
        spark, data_dir, *(table for table in TABLE_CONSTRAINTS if table not in tables)
    )
    source_names = {
        table.name: source.name
        for table, source in {**EXTRACTS_BY_TABLE, FACT_PRICING: STAR_FACTS}.items()
    }
    when_clauses = " ".join(
        f"WHEN '{table.name}.{table.key}' THEN '{source.key}'"
        for table, source in SHARED_INPUTS.items()
    )
    source_column = F.expr(
        f"CASE table_name || '.' || column_name {when_clauses} ELSE column_name END"
    )
    return (
        evaluate_constraints(tables)
        .withColumn("column_name", source_column)
        .replace(source_names, subset="table_name")
    )


def check_single_open_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and products with more than one open version."""
    return union_all(
        constraints.find_multiple_open_versions(
            read_table(spark, data_dir, table), key, table.key
        ).selectExpr(f"'{table.name}' AS table_name", "*")
        for table, key in (
            (CATEGORY_HISTORY, "category_id"),
            (PRODUCT_HISTORY, "product_id"),
        )
    )


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with overlaps, gaps, empty intervals, or missing or inconsistent run ids."""
    return audits.find_invalid_intervals(
        read_table(spark, data_dir, PRODUCT_HISTORY), "product_id", "products_sk"
    )


def check_discount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current products whose list price, discounted price and discount percentage are inconsistent."""
    return audits.find_inconsistent_prices(read_latest(spark, data_dir, PRODUCTS))


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys inserted, deleted or updated between the first and latest extract of each table."""
    archive = ExtractArchive(spark, data_dir, EXTRACTS_BY_TABLE)
    return union_all(
        audits.diff_tables(
            archive.earliest(table), archive.latest(table), table
        ).selectExpr(f"'{extracts.name}' AS table_name", "*")
        for table, extracts in EXTRACTS_BY_TABLE.items()
    )


def audit_facts_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose prices do not match the product version in effect at the end of the fact date."""
    facts, history = (
        read_table(spark, data_dir, table) for table in (PRICING_FACTS, PRODUCT_HISTORY)
    )
    return audits.reconcile_facts_with_history(facts, history)


def check_fact_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per category and date, flagging sharp drops that suggest a partial load."""
    return star_health.check_load_volumes(read_table(spark, data_dir, PRICING_FACTS))


def audit_fact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates in the fact table with no matching quote staged on or before the fact date."""
    facts, staged_rates = (
        read_table(spark, data_dir, table) for table in (PRICING_FACTS, STAGED_RATES)
    )
    return star_health.find_unmatched_rates(facts, staged_rates)


def stale_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name and location labels that changed in the source but still appear on the dashboard."""
    facts = read_table(spark, data_dir, PRICING_FACTS)
    return union_all(
        star_health.find_stale_labels(
            read_table(spark, data_dir, table),
            table.key,
            LABEL_COLUMNS[table.key],
            facts,
        )
        for table in (CATEGORY_EXTRACTS, PRODUCT_EXTRACTS, LOCATION_EXTRACTS)
    )
