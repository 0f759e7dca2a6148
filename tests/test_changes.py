from datetime import timedelta

import pytest

from pricevault.plans.changes import batch, expected_sql, queries
from pricevault.plans.warehouse.expected_sql import VERSION_COUNTS_PER_RUN
from pricevault.schemas import (
    CATEGORIES,
    CHANGE_REQUESTS,
    EXTRACTS_BY_TABLE,
    LOCATIONS,
    OPERATIONAL_TABLES,
    PRODUCTS,
    REVIEWS,
    STAGED_RATES,
    USERS,
)
from pricevault.sources.tables import read_current, read_table
from tests.awkward import RUN_TIMES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    read_data,
    read_latest_rows,
    run_sql,
    write_data,
)

EXPECTED = {
    queries.apply_change_batch: expected_sql.REQUEST_OUTCOMES,
    queries.change_batch_products: expected_sql.PRODUCTS_AFTER_CHANGES,
    queries.delete_products_cascade: expected_sql.ROWS_REMOVED_BY_CASCADE,
}
ADD_REQUEST_SPECS = {
    "add_category": (CATEGORIES, ["category_name"]),
    "add_product": (PRODUCTS, ["product_id", "product_name", "actual_price"]),
    "add_user": (USERS, ["user_id", "user_name"]),
    "add_review": (REVIEWS, ["review_id"]),
}
REQUEST_KINDS = [*ADD_REQUEST_SPECS, "add_location", "set_currency", "delete_product"]


class SequentialChangeModel:
    """Reference model that applies a data directory's change requests to its tables one at a time."""

    def __init__(self, data_dir):
        self.tables = {
            table: read_latest_rows(data_dir, table) for table in OPERATIONAL_TABLES
        }
        requests = sorted(
            read_data(data_dir, CHANGE_REQUESTS),
            key=lambda request: request["request_id"],
        )
        affected_counts = {
            r["request_id"]: self.apply(kind, r)
            for kind in REQUEST_KINDS
            for r in requests
            if r["change_kind"] == kind
        }
        self.outcomes = []
        for request in requests:
            count = affected_counts.get(request["request_id"])
            outcome = {None: "rejected", 0: "ignored"}.get(count, "applied")
            self.outcomes.append(
                (request["request_id"], request["change_kind"], outcome, count or 0)
            )

    def matching(self, table, column, request):
        return [
            row
            for row in self.tables[table]
            if request[column] is not None and row[column] == request[column]
        ]

    def insert(self, table, values):
        if table.key not in values:
            used_ids = (
                row.get(table.key) or 0 for rows in self.tables.values() for row in rows
            )
            values = {**values, table.key: max(used_ids) + 1}
        self.tables[table].append(dict(values))
        return 1

    def apply(self, kind, request):
        """Apply a request and return the number of affected rows, or None if it is rejected."""
        product_rows = self.matching(PRODUCTS, "product_id", request)
        if kind == "add_location":
            return self.insert(LOCATIONS, request) if product_rows else 0
        if kind == "set_currency":
            for row in product_rows:
                row["currency"] = request["currency"]
            return len(product_rows)
        if kind == "delete_product":
            rows_to_delete = [
                (t, row)
                for t in batch.PRODUCT_AND_CHILDREN
                for row in self.matching(t, "product_id", request)
            ]
            for table, row in rows_to_delete:
                self.tables[table].remove(row)
            return len(rows_to_delete)
        table, required_columns = ADD_REQUEST_SPECS[kind]
        if any(request[name] is None for name in required_columns):
            return None
        if self.matching(table, required_columns[0], request):
            return 0
        parents = (PRODUCTS, USERS) if table is REVIEWS else ()
        if any(
            request[p.key] is not None and not self.matching(p, p.key, request)
            for p in parents
        ):
            return None
        if table is PRODUCTS:
            category_rows = self.matching(CATEGORIES, "category_name", request)
            request = {
                **request,
                "category_id": min(
                    (row["category_id"] for row in category_rows), default=None
                ),
            }
        return self.insert(table, request)


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_batch_matches_sequential_model(spark, awkward_dir, tmp_path):
    tables = read_current(spark, awkward_dir, *OPERATIONAL_TABLES)
    snapshot = batch.apply_changes(
        tables, read_table(spark, awkward_dir, CHANGE_REQUESTS), tmp_path
    )
    expected = SequentialChangeModel(awkward_dir)
    assert_same_rows(snapshot.read(batch.OUTCOMES), expected.outcomes)
    for table, rows in expected.tables.items():
        assert_same_rows(
            snapshot.read(table),
            [tuple(row[name] for name in table.names) for row in rows],
        )


def test_deleted_location_id_is_not_reused(spark, tmp_path):
    rows_by_table = {
        PRODUCTS: [("p", "Lamp"), ("q", "Cord")],
        LOCATIONS: [(1, "p"), (2, "q")],
    }
    tables = {
        table: create_df(spark, table, rows_by_table.get(table, []))
        for table in OPERATIONAL_TABLES
    }
    for request in [(1, "delete_product", "q"), (2, "add_location", "p")]:
        snapshot = batch.apply_changes(
            tables, create_df(spark, CHANGE_REQUESTS, [request]), tmp_path
        )
        tables = {table: snapshot.read(table) for table in OPERATIONAL_TABLES}
    assert_same_rows(tables[LOCATIONS].select("location_id"), [(1,), (3,)])


def test_impact_matches_merge_of_changed_tables(spark, awkward_dir, tmp_path):
    next_run = {"extracted_at": RUN_TIMES[-1] + timedelta.resolution}
    extracts = {
        EXTRACTS_BY_TABLE[table]: read_latest_rows(awkward_dir, table)
        + [row | next_run for row in rows]
        for table, rows in SequentialChangeModel(awkward_dir).tables.items()
    }
    input_dir = write_data(
        tmp_path, {**extracts, STAGED_RATES: read_data(awkward_dir, STAGED_RATES)}
    )
    _, counts = run_sql(input_dir, VERSION_COUNTS_PER_RUN)
    assert_same_rows(
        queries.change_batch_impact(spark, awkward_dir),
        [row[2:] for row in counts if row[0] == 2],
    )


def test_impact_includes_table_with_stale_extract(spark, tmp_path):
    product = {
        "product_id": "p",
        "product_name": "Lamp",
        "category_id": 1,
        "actual_price": 5,
        "extracted_at": RUN_TIMES[1],
    }
    rows_by_table = {
        CATEGORIES: [(1, "Home", RUN_TIMES[1])],
        PRODUCTS: [product],
        LOCATIONS: [(1, "p", "UK", None, RUN_TIMES[0])],
    }
    tables = {
        EXTRACTS_BY_TABLE[table]: rows for table, rows in rows_by_table.items()
    } | {CHANGE_REQUESTS: [(1, "delete_product", "p")]}
    impact_df = queries.change_batch_impact(spark, write_data(tmp_path, tables)).filter(
        "closed_count > 0"
    )
    assert_same_rows(impact_df, [("products", 0, 1, 0), ("locations", 0, 1, 0)])


def test_new_category_does_not_reuse_id_referenced_by_orphaned_products(
    spark, tmp_path
):
    rows_by_table = {CATEGORIES: [(1, "Home")], PRODUCTS: [("p", "Lamp", 2)]}
    tables = {
        table: create_df(spark, table, rows_by_table.get(table, []))
        for table in OPERATIONAL_TABLES
    }
    snapshot = batch.apply_changes(
        tables,
        create_df(spark, CHANGE_REQUESTS, [(1, "add_category", None, "Toys")]),
        tmp_path,
    )
    assert_same_rows(snapshot.read(CATEGORIES), [(1, "Home"), (3, "Toys")])
