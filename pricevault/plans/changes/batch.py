"""Apply a batch of change requests using joins instead of one statement per request.

Change kinds are applied in a fixed order: the five insert kinds, then ``set_currency``, then
``delete_product``. Within a kind, the result matches applying requests in ascending ``request_id`` order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import prefilter_keys, lookup_join, prepare_lookup_table
from pricevault.operators.keys import greatest, number_rows
from pricevault.operators.mutations import deduplicate_inserts, apply_updates
from pricevault.operators.rows import union_all
from pricevault.operators.skew import skew_join
from pricevault.plans.catalog.normalize import NAMED_PRODUCT_COLUMNS
from pricevault.schemas import (
    CATEGORIES,
    COUNT,
    ID,
    LOCATIONS,
    PRODUCTS,
    REVIEWS,
    TEXT,
    USERS,
    Table,
)
from pricevault.session import run_concurrently
from pricevault.sources.scratch import materialize
from pricevault.sources.store import Snapshot, TableStore

OUTCOMES = Table(
    "change_outcomes",
    {"request_id": ID, "change_kind": TEXT, "outcome": TEXT, "rows_affected": COUNT},
)
PRODUCT_AND_CHILDREN = (PRODUCTS, REVIEWS, LOCATIONS)

# Supported change kinds and the fields that must be non-null for each.
_REQUIRED_FIELDS_BY_KIND = {
    "add_category": ("category_name",),
    "add_product": ("product_id", "product_name", "actual_price"),
    "add_user": ("user_id", "user_name"),
    "add_review": ("review_id",),
    "add_location": (),
    "set_currency": (),
    "delete_product": (),
}

Tables = Mapping[Table, DataFrame]


def _well_formed_sql(kind: str) -> str:
    return " AND ".join(
        [
            f"change_kind = '{kind}'",
            *(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS_BY_KIND[kind]),
        ]
    )


def filter_requests_by_kind(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return ``request_id`` and ``columns`` for the well-formed requests of the given kind."""
    return requests.filter(_well_formed_sql(kind)).select("request_id", *columns)


def _select_inserts(
    requests: DataFrame, kind: str, target: DataFrame, *columns: str
) -> DataFrame:
    return deduplicate_inserts(
        filter_requests_by_kind(requests, kind, *columns),
        target,
        columns[0],
        "request_id",
    )


def new_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first insert request for each new product, with its category name."""
    return _select_inserts(requests, "add_product", products, *NAMED_PRODUCT_COLUMNS)


def apply_currency_updates(products: DataFrame, requests: DataFrame) -> DataFrame:
    return apply_updates(
        products,
        filter_requests_by_kind(requests, "set_currency", "product_id", "currency"),
        "product_id",
        "request_id",
    )


def get_delete_requests(requests: DataFrame) -> DataFrame:
    """Return the first delete request for each product, since later ones are no-ops."""
    deletes = filter_requests_by_kind(requests, "delete_product", "product_id").filter(
        "product_id IS NOT NULL"
    )
    return prepare_lookup_table(
        deletes.groupBy("product_id").agg(F.min("request_id").alias("request_id"))
    )


def find_cascade_deletes(tables: Tables, deletes: DataFrame) -> DataFrame:
    """Find the product, review and location rows removed by deleting the products in ``deletes``."""
    rows = union_all(
        tables[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key}) AS natural_key",
            "product_id",
        )
        for table in PRODUCT_AND_CHILDREN
    )
    return skew_join(rows, deletes, "product_id", "natural_key", "left_semi").select(
        *rows.columns
    )


def delete_products(tables: Tables, deletes: DataFrame) -> dict[Table, DataFrame]:
    """Return products, reviews and locations, excluding rows for the products in ``deletes``."""
    return {
        table: skew_join(tables[table], deletes, "product_id", table.key, "left_anti")
        for table in PRODUCT_AND_CHILDREN
    }


def _requests_for_existing_products(
    requests: DataFrame, kind: str, products: DataFrame, *columns: str
) -> DataFrame:
    candidates = filter_requests_by_kind(requests, kind, "product_id", *columns)
    return candidates.join(
        prefilter_keys(candidates, products, "product_id"), "product_id", "left_semi"
    )


def _validate_review_requests(
    requests: DataFrame, reviews: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the requests for each new review, up to and including the first where ``parents_exist`` is true.

    That request inserts the review and earlier ones are rejected. Later ones are ignored as duplicates.
    """
    inserts = filter_requests_by_kind(requests, "add_review", *REVIEWS.names)
    checked = inserts.join(
        prefilter_keys(inserts, reviews, "review_id"), "review_id", "left_anti"
    )
    for key, parents in (("product_id", products), ("user_id", users)):
        checked = checked.join(
            prefilter_keys(inserts, parents, key).selectExpr(
                key, f"{key} AS found_{key}"
            ),
            key,
            "left",
        )
    parents_exist = "product_id <=> found_product_id AND user_id <=> found_user_id"
    checked = materialize(
        checked.selectExpr(*inserts.columns, f"{parents_exist} AS parents_exist")
    )
    first_valid = (
        checked.filter("parents_exist")
        .groupBy("review_id")
        .agg(F.min("request_id").alias("winner"))
    )
    return lookup_join(checked, first_valid, "review_id", "left").filter(
        "request_id <= coalesce(winner, request_id)"
    )


def apply_changes(
    tables: Tables, requests: DataFrame, operational_dir: str
) -> Snapshot:
    """Commit the five updated tables together with the outcome of every request.

    The store tracks a high-water mark for each id column, so ids of deleted rows are never reused. Ids still
    referenced by a product are not reused either, so orphaned products are never linked to a new category.
    """
    store = TableStore(requests.sparkSession, operational_dir)
    last_ids = dict(store.snapshot().state.get("last_ids", {}))
    inserts: dict[Table, DataFrame] = {}

    def assign_ids(table: Table, rows: DataFrame) -> DataFrame:
        used_ids = union_all(
            df.select(table.key) for df in tables.values() if table.key in df.columns
        )
        last_id = max(last_ids.get(table.key, 0), greatest(used_ids, table.key))
        numbered = number_rows(rows, table.key, "request_id", after=last_id)
        last_ids[table.key] = last_id + numbered.count()
        return numbered

    def with_inserts(table: Table) -> DataFrame:
        return table.conform(tables[table]).union(table.conform(inserts[table]))

    inserts[CATEGORIES], product_inserts, inserts[USERS] = run_concurrently(
        store.spark,
        [
            lambda: assign_ids(
                CATEGORIES,
                _select_inserts(
                    requests, "add_category", tables[CATEGORIES], "category_name"
                ),
            ),
            lambda: materialize(new_products(requests, tables[PRODUCTS])),
            lambda: materialize(
                _select_inserts(requests, "add_user", tables[USERS], *USERS.names)
            ),
        ],
    )
    category_ids = (
        with_inserts(CATEGORIES)
        .groupBy("category_name")
        .agg(F.min("category_id").alias("category_id"))
    )
    inserts[PRODUCTS] = lookup_join(
        product_inserts, category_ids, "category_name", "left"
    )

    new_locations = _requests_for_existing_products(
        requests, "add_location", with_inserts(PRODUCTS), "country", "city"
    )
    inserts[LOCATIONS], checked_reviews = run_concurrently(
        store.spark,
        [
            lambda: assign_ids(LOCATIONS, new_locations),
            lambda: _validate_review_requests(
                requests, tables[REVIEWS], with_inserts(PRODUCTS), with_inserts(USERS)
            ),
        ],
    )
    inserts[REVIEWS] = checked_reviews.filter("parents_exist")

    after_inserts = {table: with_inserts(table) for table in inserts}
    deletes = get_delete_requests(requests)
    updated = after_inserts | delete_products(after_inserts, deletes)
    updated[PRODUCTS] = apply_currency_updates(updated[PRODUCTS], requests)

    delete_counts = (
        find_cascade_deletes(after_inserts, deletes)
        .groupBy("product_id")
        .count()
        .join(deletes, "product_id")
    )
    single_row_changes = [
        *inserts.values(),
        _requests_for_existing_products(
            requests, "set_currency", after_inserts[PRODUCTS]
        ),
    ]
    effects = [
        *(
            df.selectExpr("request_id", "1L AS rows_affected")
            for df in single_row_changes
        ),
        delete_counts.selectExpr("request_id", "count AS rows_affected"),
        checked_reviews.filter("NOT parents_exist").selectExpr(
            "request_id", "true AS orphan"
        ),
    ]
    return store.replace(
        {**updated, OUTCOMES: _build_outcomes(requests, union_all(effects))},
        last_ids=last_ids,
    )


def _build_outcomes(requests: DataFrame, effects: DataFrame) -> DataFrame:
    well_formed = " OR ".join(
        f"({_well_formed_sql(kind)})" for kind in _REQUIRED_FIELDS_BY_KIND
    )
    return (
        requests.selectExpr(
            "request_id", "change_kind", f"{well_formed} AS well_formed"
        )
        .join(effects, "request_id", "left")
        .selectExpr(
            "request_id",
            "change_kind",
            """CASE WHEN orphan OR NOT well_formed THEN 'rejected'
                    WHEN rows_affected > 0 THEN 'applied'
                    ELSE 'ignored' END AS outcome""",
            "coalesce(rows_affected, 0) AS rows_affected",
        )
    )
