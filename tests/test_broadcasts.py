"""Tables that scale with the catalog use shuffle joins once large, even if Spark would auto-broadcast them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricevault.plans.star.dimensions import AppendableTable, grow_dimension
from pricevault.plans.warehouse.entities import PRODUCT
from pricevault.plans.warehouse.state import LoadedTable, Warehouse
from pricevault.plans.warehouse.table_load import with_parent_keys
from pricevault.schemas import DIM_PRODUCT, Table
from pricevault.sources.store import TableStore
from tests.support import get_executed_plan, collect_rows

pytestmark = pytest.mark.parametrize(
    ("size", "broadcast"), [(100, True), (150_000, False)]
)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


def write_key_only_products(
    store: TableStore, table: Table, row_count: int
) -> list[str]:
    """Write synthetic products with only the key columns populated."""
    df = store.spark.range(row_count).withColumns(
        {name: F.lit(None) for name in table.names}
    )
    key_columns = {table.key: F.col("id"), "product_id": F.expr("md5(string(id))")}
    return store.write(table, df.withColumns(key_columns)).folders


def test_closings_are_broadcast_only_when_small(store, size, broadcast):
    table = LoadedTable(
        size,
        write_key_only_products(store, PRODUCT.current, size + 1),
        write_key_only_products(store, PRODUCT.closings, size),
    )
    open_df = table.open_versions(store, PRODUCT)
    recent_df = table.recent_versions(store, PRODUCT)
    assert (
        collect_rows(open_df, "products_sk") == [(size,)]
        and recent_df.count() == size + 1
    )
    assert ["Broadcast" in get_executed_plan(df) for df in (open_df, recent_df)] == [
        broadcast
    ] * 2


def test_parent_table_is_broadcast_only_when_small(store, size, broadcast):
    products_df = store.read(
        PRODUCT.current, write_key_only_products(store, PRODUCT.current, size)
    )
    children_df = store.spark.range(size - 2, size + 1).selectExpr(
        "id", "md5(string(id)) AS product_id"
    )
    joined_df = with_parent_keys(children_df, {PRODUCT: products_df})
    assert dict(collect_rows(joined_df, "id", "product_sk")) == {
        size - 2: size - 2,
        size - 1: size - 1,
        size: None,
    }
    assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast


def test_dimension_load_uses_broadcast_only_when_small(
    store, monkeypatch, size, broadcast
):
    warehouse = Warehouse(
        store.snapshot().commit(
            {PRODUCT.current: write_key_only_products(store, PRODUCT.current, size + 1)}
        )
    )
    dimension = AppendableTable(
        store,
        DIM_PRODUCT,
        tuple(write_key_only_products(store, DIM_PRODUCT, size)),
        size,
    )
    monkeypatch.setattr(AppendableTable, "append", lambda _, df: df)
    new_members_df = grow_dimension(dimension, warehouse)
    assert len(new_members_df.collect()) == 1
    assert ("Broadcast" in get_executed_plan(new_members_df)) == broadcast
