"""Streaming jobs over catalog lines and product extracts."""

from __future__ import annotations

import logging
from datetime import datetime
from decimal import Decimal
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricevault.operators.mutations import deduplicate_inserts
from pricevault.operators.rows import first_per_key, union_all
from pricevault.plans.catalog import normalize
from pricevault.plans.warehouse.load import merge_extracts
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    CATEGORIES,
    COUNT,
    ID,
    PRICE,
    PRODUCT_EXTRACTS,
    PRODUCTS,
    TEXT,
    TIME,
    USERS,
    Table,
)
from pricevault.sources.scratch import materialize
from pricevault.sources.store import Snapshot, part_label
from pricevault.sources.tables import Extract, filter_by_extract_time
from pricevault.streaming.sinks import (
    STATE_BUCKETS,
    Folders,
    AffectedBuckets,
    append_and_compact,
    commit_batch,
    batch_commit_writer,
    checkpointed_writer,
)

log = logging.getLogger(__name__)

# The extract timestamp as a digits-only string, which sorts chronologically.
EXTRACT_LABEL = "regexp_replace(string(extracted_at), '[^0-9]', '')"

PRODUCT_DELIVERIES = Table(
    "product_deliveries", {**PRODUCT_EXTRACTS.columns, "extract_rows": COUNT}
)
ADDED_USERS = Table("added_users", {**USERS.columns, "line_no": ID})
LAST_PRICES = Table(
    "last_prices",
    {
        "product_id": TEXT,
        "extracted_at": TIME,
        "new_price": PRICE,
        "new_currency": TEXT,
    },
)
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "product_id": TEXT,
        "extracted_at": TIME,
        "reason": TEXT,
        "old_price": PRICE,
        "new_price": PRICE,
        "old_currency": TEXT,
        "new_currency": TEXT,
    },
)


def grow_users(
    lines: DataFrame, store_dir: str, buckets: int = STATE_BUCKETS
) -> DataStreamWriter:
    """Insert users missing from the store's ``users`` table, keeping the lowest ``line_no`` per user.

    The initial users are never rewritten. New users are stored with their line numbers in a separate
    table, hash-partitioned into ``buckets``. A batch rewrites only the buckets it inserts into.
    """

    def merge_new_users(snapshot: Snapshot, users_df: DataFrame) -> Folders:
        new_users_df = materialize(
            deduplicate_inserts(users_df, snapshot.read(USERS), "user_id", "line_no")
        )
        affected = AffectedBuckets(snapshot, ADDED_USERS, new_users_df, buckets)
        return {
            ADDED_USERS: affected.replaced_by(
                first_per_key(
                    affected.rows.unionByName(new_users_df), ["user_id"], ["line_no"]
                )
            )
        }

    return batch_commit_writer(
        normalize.filter_valid_user_lines(normalize.parse_lines(lines)),
        store_dir,
        merge_new_users,
    )


def read_users(snapshot: Snapshot) -> DataFrame:
    """Return all users, with a null ``line_no`` for the store's initial users."""
    return snapshot.read(USERS).unionByName(
        snapshot.read(ADDED_USERS), allowMissingColumns=True
    )


def with_completion_markers(extracts: DataFrame) -> DataFrame:
    """Append a completion marker per extract with its row count in ``extract_rows``, as the producer does."""
    return union_all(
        [
            extracts,
            extracts.groupBy("extracted_at").agg(F.count("*").alias("extract_rows")),
        ]
    )


def merge_product_extracts(
    deliveries: DataFrame, category_extracts: DataFrame, warehouse_dir: str
) -> DataStreamWriter:
    """Merge each product extract once it is complete, after the categories with the same extract time.

    A merge treats a missing product as deleted, so rows are buffered in the warehouse's store until
    their extract's completion marker arrives and its row count matches exactly. An extract may be split
    across any batches, and an incomplete one blocks later ones. Excess rows, or rows at or before the
    warehouse's latest load time, fail the stream. Replaying a batch is a no-op and preserves its run ids.
    """
    spark = category_extracts.sparkSession

    def buffer_batch(snapshot: Snapshot, batch: DataFrame) -> Folders:
        write_result = snapshot.store.write(
            PRODUCT_DELIVERIES,
            batch,
            split_by=EXTRACT_LABEL,
            earliest="string(min(extracted_at))",
        )
        runs = Warehouse(snapshot).runs
        earliest = write_result.measured["earliest"]
        if runs and earliest and datetime.fromisoformat(earliest) <= runs[-1].load_time:
            raise ValueError(
                f"rows of {earliest} arrived after the run of {runs[-1].load_time}"
            )
        return {
            PRODUCT_DELIVERIES: snapshot.folders(PRODUCT_DELIVERIES)
            + write_result.folders
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, batch_id, warehouse_dir, buffer_batch)
        snapshot = Warehouse.at(spark, warehouse_dir).snapshot
        folders = snapshot.folders(PRODUCT_DELIVERIES)
        complete_extracts = _find_complete_extracts(snapshot.read(PRODUCT_DELIVERIES))
        extracts = []
        for label, extracted_at in complete_extracts.items():
            extract_df = snapshot.store.read(
                PRODUCT_DELIVERIES,
                [folder for folder in folders if part_label(folder) == label],
            )
            tables = {
                CATEGORIES: filter_by_extract_time(category_extracts, extracted_at),
                PRODUCTS: extract_df.filter("extract_rows IS NULL"),
            }
            extracts.append(Extract(extracted_at, tables))
        if extracts:
            pending_folders = [
                folder
                for folder in folders
                if part_label(folder) not in complete_extracts
            ]
            merge_extracts(spark, extracts, warehouse_dir).snapshot.commit(
                replace={PRODUCT_DELIVERIES: pending_folders}
            )

    return checkpointed_writer(deliveries, warehouse_dir).foreachBatch(process_batch)


def _find_complete_extracts(pending_df: DataFrame) -> dict[str, datetime]:
    """Map each buffered extract's label to its timestamp, stopping before the first incomplete extract."""
    counts_df = pending_df.groupBy(
        "extracted_at", F.expr(f"{EXTRACT_LABEL} AS label")
    ).agg(
        F.expr("count_if(extract_rows IS NULL) AS received"),
        F.max("extract_rows").alias("expected"),
    )
    extracts = sorted(counts_df.collect())
    complete_extracts = list(
        takewhile(lambda extract: extract.received == extract.expected, extracts)
    )
    for extracted_at, _, received, expected in extracts[len(complete_extracts) :]:
        if expected is not None and received > expected:
            raise ValueError(
                f"the extract of {extracted_at} has {received} rows, but its marker counts {expected}"
            )
        log.warning(
            "the extract of %s waits with %d rows of %s",
            extracted_at,
            received,
            expected or "an unknown number",
        )
    return {extract.label: extract.extracted_at for extract in complete_extracts}


def alert_on_prices(
    products: DataFrame,
    store_dir: str,
    threshold: Decimal = Decimal("0.1"),
    buckets: int = STATE_BUCKETS,
) -> DataStreamWriter:
    """Append an alert when a product's currency changes or its relative list price change reaches ``threshold``.

    Rows must arrive in time order, in batches of any size. Each product's latest price is committed with
    the alerts, hash-partitioned into ``buckets``. A batch reads and rewrites only its products' buckets.
    """
    window_clause = "OVER (PARTITION BY product_id ORDER BY extracted_at)"
    reason_expr = f"""
        CASE WHEN old_price IS NULL THEN NULL
             WHEN NOT old_currency <=> new_currency THEN 'currency'
             WHEN abs(new_price - old_price) < abs(old_price) * {threshold} THEN NULL
             WHEN new_price > old_price THEN 'rise'
             WHEN new_price < old_price THEN 'drop' END"""

    def detect_price_changes(snapshot: Snapshot, prices_df: DataFrame) -> Folders:
        affected = AffectedBuckets(snapshot, LAST_PRICES, prices_df, buckets)
        tagged_df = (
            affected.rows.unionByName(prices_df)
            .selectExpr(
                "*",
                f"lag(new_price) {window_clause} AS old_price",
                f"lag(new_currency) {window_clause} AS old_currency",
                f"lead(extracted_at) {window_clause} IS NULL AS is_last",
            )
            .selectExpr("*", f"{reason_expr} AS reason")
            .selectExpr(
                "*",
                "explode(array(IF(is_last, 'last', NULL), IF(reason IS NULL, NULL, 'alert'))) AS use",
            )
        )
        write_result = snapshot.store.write(
            PRICE_ALERTS, tagged_df.filter("use IS NOT NULL"), split_by="use"
        )
        return {
            LAST_PRICES: affected.replaced_by(
                snapshot.store.read(LAST_PRICES, write_result.part("last"))
            ),
            PRICE_ALERTS: append_and_compact(
                snapshot, PRICE_ALERTS, write_result.part("alert")
            ),
        }

    prices_df = products.selectExpr(
        "product_id",
        "extracted_at",
        "actual_price AS new_price",
        "currency AS new_currency",
    )
    return batch_commit_writer(prices_df, store_dir, detect_price_changes)
