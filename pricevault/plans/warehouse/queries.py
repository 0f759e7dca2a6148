"""Warehouse load jobs over the extracts in a data directory. Each builds its own warehouse in scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.times import end_date_or_null, time_sql
from pricevault.operators.rows import union_all
from pricevault.operators.skew import HotKeys, skew_join
from pricevault.plans.history.runs import last_run_id
from pricevault.plans.rates.quotes import get_usd_quotes, join_all_quotes
from pricevault.plans.warehouse.archive import (
    archive_versions,
    build_expiry_predicate,
    with_reference_counts,
)
from pricevault.plans.warehouse.backfill import backfill
from pricevault.plans.warehouse.entities import (
    CATEGORY,
    ENTITIES,
    LOCATION,
    PRODUCT,
    RATE,
    REVIEW,
    USER,
    Entity,
)
from pricevault.plans.warehouse.load import adopt_history, full_load, merge_extracts
from pricevault.plans.warehouse.skips import SKIPPED_ROWS, skipped_rows
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import LoadOptions
from pricevault.schemas import CATEGORIES, OPERATIONAL_TABLES, PRODUCTS
from pricevault.sources.inherited import read_legacy_table
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import TableStore
from pricevault.sources.tables import (
    MIN_EXTRACT_TIME,
    Extract,
    ExtractArchive,
    read_extracts,
    read_first_extract,
    read_table,
)

ARCHIVE_CUTOFF = datetime(2025, 2, 1)

_GAP_FREE_OPTIONS = LoadOptions(gap_free_keys=True)


def build_merged_warehouse(
    spark: SparkSession,
    data_dir: str,
    *entities: Entity,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Build a new warehouse by merging every extract of the given entities, one run per extract."""
    extracts = read_extracts(spark, data_dir, *(entity.source for entity in entities))
    return merge_extracts(
        spark, extracts, new_scratch_path(spark, "warehouse"), options
    )


def select_version_columns(
    warehouse: Warehouse, entity: Entity, *columns: str
) -> DataFrame:
    """Select the given columns from all versions, followed by their validity dates and run ids."""
    return warehouse.history_with_parents(entity).select(
        *columns, "start_date", end_date_or_null(), "insert_id", "update_id"
    )


def _read_input_histories(
    spark: SparkSession, data_dir: str
) -> dict[Entity, DataFrame]:
    return {
        entity: read_table(spark, data_dir, entity.history)
        for entity in (CATEGORY, PRODUCT)
    }


def _read_first_entity_extract(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Extract:
    return read_first_extract(spark, data_dir, *(entity.source for entity in entities))


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six history tables from the first extract and return loaded and skipped row counts."""
    extract = _read_first_entity_extract(spark, data_dir, *ENTITIES)
    previous_run_id = last_run_id(_read_input_histories(spark, data_dir).values()) or 0
    warehouse = full_load(
        spark,
        extract,
        new_scratch_path(spark, "warehouse"),
        after_run_id=previous_run_id,
    )
    loaded_counts = [
        warehouse.history(entity).selectExpr(
            f"'{entity.name}' AS table_name", "count(*) AS loaded", "0 AS skipped"
        )
        for entity in ENTITIES
    ]
    start_date_sql = (
        f"nullif({time_sql(extract.load_time)}, {time_sql(MIN_EXTRACT_TIME)})"
    )
    return (
        union_all(
            [
                *loaded_counts,
                warehouse.skipped_rows().selectExpr("table_name", "1 AS skipped"),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.sum("loaded").alias("loaded_rows"), F.sum("skipped").alias("skipped_rows")
        )
        .selectExpr(
            "*",
            f"{warehouse.last_run_id}L AS run_id",
            f"{start_date_sql} AS start_date",
        )
    )


def warehouse_full_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial review versions with gap-free surrogate keys, joined to their parent versions."""
    extract = _read_first_entity_extract(
        spark, data_dir, CATEGORY, USER, PRODUCT, REVIEW
    )
    warehouse = full_load(
        spark, extract, new_scratch_path(spark, "warehouse"), _GAP_FREE_OPTIONS
    )
    products = warehouse.current(PRODUCT).selectExpr(
        "products_sk AS product_sk", "product_id", "product_name"
    )
    users = warehouse.current(USER).selectExpr(
        "users_sk AS user_sk", "user_id", "user_name"
    )
    reviews = warehouse.current(REVIEW)
    reviews_with_products = skew_join(reviews, products, "product_sk", "reviews_sk")
    return (
        HotKeys.before_join(reviews, users, "user_sk")
        .join(reviews_with_products, users, "user_sk", "reviews_sk")
        .select(
            "reviews_sk",
            "review_id",
            *products.columns,
            *users.columns,
            "review_title",
            "review_content",
            "start_date",
            "source_id",
        )
    )


def warehouse_full_load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate versions of a full load: one per product and staged USD quote for its currency."""
    extract = _read_first_entity_extract(spark, data_dir, CATEGORY, PRODUCT, RATE)
    valid_products = extract.tables[PRODUCTS].join(
        extract.tables[CATEGORIES], "category_id", "left_semi"
    )
    return join_all_quotes(
        valid_products, get_usd_quotes(extract.tables[RATE.source], extract.load_time)
    ).selectExpr(
        "product_id",
        "fetched_at",
        "rate_to_base",
        f"{time_sql(extract.load_time)} AS start_date",
        f"{RATE.source_id}L AS source_id",
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into all six history tables and count the versions each run opened and closed."""
    return build_merged_warehouse(spark, data_dir, *ENTITIES).run_summary()


def history_merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category history across all extracts."""
    return select_version_columns(
        build_merged_warehouse(spark, data_dir, CATEGORY),
        CATEGORY,
        "category_id",
        "category_name",
    )


def history_merge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user history across all extracts, with gap-free surrogate keys."""
    warehouse = build_merged_warehouse(spark, data_dir, USER, options=_GAP_FREE_OPTIONS)
    return select_version_columns(warehouse, USER, "users_sk", "user_id", "user_name")


def history_merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history. New category versions cascade to their products."""
    warehouse = build_merged_warehouse(spark, data_dir, CATEGORY, PRODUCT)
    identifying_columns = PRODUCTS.names[:3]
    detail_columns = PRODUCTS.names[3:]
    return select_version_columns(
        warehouse, PRODUCT, *identifying_columns, "category_start_date", *detail_columns
    )


def history_merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review history. New product and user versions cascade to their reviews."""
    warehouse = build_merged_warehouse(spark, data_dir, CATEGORY, USER, PRODUCT, REVIEW)
    parent_columns = ("product_id", "product_start_date", "user_id", "user_start_date")
    return select_version_columns(
        warehouse,
        REVIEW,
        "review_id",
        *parent_columns,
        "review_title",
        "review_content",
    )


def history_merge_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location history. New product versions cascade to their locations."""
    warehouse = build_merged_warehouse(spark, data_dir, CATEGORY, PRODUCT, LOCATION)
    return select_version_columns(
        warehouse,
        LOCATION,
        "location_id",
        "product_id",
        "product_start_date",
        "country",
        "city",
    )


def history_merge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the latest USD rate for each product version."""
    warehouse = build_merged_warehouse(spark, data_dir, CATEGORY, PRODUCT, RATE)
    return select_version_columns(
        warehouse,
        RATE,
        "product_id",
        "product_start_date",
        "fetched_at",
        "rate_to_base",
    )


def history_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the source rows that each run skips because a parent has no open version."""
    skipped = skipped_rows(ExtractArchive(spark, data_dir, OPERATIONAL_TABLES))
    return (
        TableStore.in_scratch(spark, "skipped")
        .replace({SKIPPED_ROWS: skipped})
        .read(SKIPPED_ROWS)
    )


def rate_history_after_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rate versions per product version after a full load followed by nightly merges."""
    extracts = read_extracts(
        spark, data_dir, CATEGORY.source, PRODUCT.source, RATE.source
    )
    warehouse_dir = new_scratch_path(spark, "warehouse")
    if extracts:
        full_load(spark, extracts[0], warehouse_dir)
    warehouse = merge_extracts(spark, extracts[1:], warehouse_dir)
    rate_stats = (
        warehouse.history(RATE)
        .groupBy(F.expr("product_sk AS products_sk"))
        .agg(
            F.expr("count(*) AS version_count"),
            F.expr("count_if(update_id IS NULL) AS open_count"),
            F.expr(
                "max(IF(update_id IS NULL, fetched_at, NULL)) AS newest_open_fetched_at"
            ),
        )
    )
    products = warehouse.history(PRODUCT).selectExpr(
        "products_sk", "product_id", "start_date AS product_start_date"
    )
    return products.join(rate_stats, "products_sk").drop("products_sk")


def merge_into_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first extract into the existing history and return the new, changed and deleted products."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    run_id = (
        adopt_history(
            spark, _read_input_histories(spark, data_dir), warehouse_dir
        ).last_run_id
        + 1
    )
    extracts = read_extracts(spark, data_dir, CATEGORIES, PRODUCTS)[:1]
    warehouse = merge_extracts(spark, extracts, warehouse_dir, _GAP_FREE_OPTIONS)
    return (
        warehouse.history(PRODUCT)
        .filter(f"insert_id = {run_id} OR update_id = {run_id}")
        .groupBy("product_id")
        .agg(
            F.expr(
                f"max(products_sk) FILTER (WHERE update_id = {run_id}) AS closed_sk"
            ),
            F.expr(
                f"max(products_sk) FILTER (WHERE insert_id = {run_id}) AS opened_sk"
            ),
            F.expr(
                f"max(actual_price) FILTER (WHERE update_id = {run_id}) AS old_price"
            ),
            F.expr(
                f"max(actual_price) FILTER (WHERE insert_id = {run_id}) AS new_price"
            ),
        )
        .selectExpr(
            "product_id",
            """CASE WHEN closed_sk IS NULL THEN 'new' WHEN opened_sk IS NULL THEN 'deleted'
                    ELSE 'changed' END AS change_type""",
            "* EXCEPT (product_id)",
            f"{run_id}L AS run_id",
        )
    )


def backfill_late_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user history after merging all other extracts, then backfilling the late-arriving second one."""
    extracts = read_extracts(spark, data_dir, USER.source)
    warehouse = merge_extracts(
        spark, extracts[:1] + extracts[2:], new_scratch_path(spark, "warehouse")
    )
    if len(extracts) > 1:
        warehouse = backfill(warehouse, USER, extracts[1])
    return warehouse.history(USER).select(
        "user_id", "user_name", "start_date", end_date_or_null()
    )


def archive_closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive existing history up to ``ARCHIVE_CUTOFF`` and return each expired version with its reference count."""
    histories = {
        entity: read_legacy_table(spark, data_dir, entity.history)
        for entity in ENTITIES
    }
    warehouse = archive_versions(
        adopt_history(spark, histories, new_scratch_path(spark, "warehouse")),
        ARCHIVE_CUTOFF,
    )
    retained = {entity: warehouse.history(entity) for entity in ENTITIES}
    results = []
    for entity in ENTITIES:
        key_columns = (
            f"'{entity.history.name}' AS table_name",
            f"{entity.history.key} AS version_sk",
        )
        referenced = with_reference_counts(
            retained[entity].filter(build_expiry_predicate(ARCHIVE_CUTOFF)),
            entity,
            retained,
        )
        results.append(
            referenced.selectExpr(*key_columns, "holder_count", "false AS archived")
        )
        archived = warehouse.snapshot.read(entity.archive)
        results.append(
            archived.selectExpr(*key_columns, "0L AS holder_count", "true AS archived")
        )
    return union_all(results)
