import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.history import children, expected_sql, queries, timelines
from pricevault.schemas import PRODUCT_HISTORY, USER_HISTORY
from pricevault.sources.inherited import read_legacy_tables
from pricevault.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, name_of, collect_rows

TIMELINES = {
    queries.repair_product_history: expected_sql.HISTORY_WITHOUT_OVERLAPS,
    queries.repair_child_versions: expected_sql.REPAIRED_CHILDREN,
    queries.product_price_changes: expected_sql.LIST_PRICE_CHANGES,
    queries.lowest_prior_price: expected_sql.LOWEST_PRICES_OF_PRIOR_30_DAYS,
}
EXPECTED = {
    queries.open_product_versions: expected_sql.OPEN_PRODUCT_VERSIONS,
    queries.catalog_as_of: expected_sql.CATALOG_AS_OF_TIME,
    queries.live_products_per_day: expected_sql.ACTIVE_PRODUCTS_PER_DAY,
    queries.next_run_id: expected_sql.NEXT_AVAILABLE_IDS,
    queries.history_change_feed: expected_sql.CHANGES_PER_RUN,
    queries.rollback_last_run: expected_sql.HISTORY_AFTER_ROLLBACK,
    queries.time_weighted_price: expected_sql.MONTHLY_TIME_WEIGHTED_PRICES,
    **TIMELINES,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


@pytest.mark.parametrize("query", TIMELINES, ids=name_of)
def test_splitting_hot_product_keys_preserves_results(
    spark, awkward_dir, configure, query
):
    configure(
        {
            HOT_GROUP_SETTING: "15",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED[query])


def test_ids_start_at_one_in_empty_warehouse(spark, empty_dir):
    assert collect_rows(queries.next_run_id(spark, empty_dir)) == [(1, 1, 1, 1)]
    assert queries.rollback_last_run(spark, empty_dir).isEmpty()


def test_repair_intervals_is_idempotent(spark, awkward_dir):
    repaired_df = timelines.repair_intervals(
        read_table(spark, awkward_dir, PRODUCT_HISTORY)
    ).drop("shortened")
    assert_same_rows(
        timelines.repair_intervals(repaired_df), repaired_df.selectExpr("*", "false")
    )


def test_repair_keeps_or_quarantines_every_child_row_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    legacy_tables = read_legacy_tables(
        spark, awkward_dir, PRODUCT_HISTORY, USER_HISTORY, *children.CHILD_TABLES
    )
    snapshot = children.repair_histories(legacy_tables, tmp_path / "once")
    outcomes = {
        outcome
        for (outcome,) in collect_rows(snapshot.read(children.REPAIRS), "outcome")
    }
    assert outcomes == {"no_product", "no_user", "empty", "moved", "shortened"}
    for child, quarantine in children.QUARANTINE_TABLES.items():
        stored_keys = collect_rows(snapshot.read(child), child.key) + collect_rows(
            snapshot.read(quarantine), child.key
        )
        assert_same_rows(stored_keys, legacy_tables[child].select(child.key))
    repaired_tables = legacy_tables | {
        table: snapshot.read(table)
        for table in (PRODUCT_HISTORY, *children.CHILD_TABLES)
    }
    assert (
        children.repair_histories(repaired_tables, tmp_path / "twice")
        .read(children.REPAIRS)
        .isEmpty()
    )
