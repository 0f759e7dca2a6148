from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.reports import panels
from pricevault.plans.reports.source import ReportSource, Selection
from pricevault.plans.star import expected_sql, load, queries
from pricevault.plans.star.dimensions import DIMENSIONS, AppendableTable
from pricevault.plans.star.facts import IncrementalFacts, find_missing_facts
from pricevault.plans.star.runner import Home, load_in_full, run_nightly
from pricevault.plans.warehouse.entities import LOCATION, PRODUCT, RATE
from pricevault.plans.warehouse.load import full_load, merge_extracts
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import LoadOptions
from pricevault.schemas import (
    CATEGORIES,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_PRICING,
    LOCATIONS,
    PRICING_FACTS,
    PRODUCTS,
    STAGED_RATES,
)
from pricevault.sources.scratch import materialize
from pricevault.sources.tables import Extract, read_first_extract, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    get_executed_plan,
    read_data,
    collect_rows,
)

EXPECTED = {
    queries.star_date_dimension: expected_sql.DATE_DIMENSION,
    queries.star_incremental_load: expected_sql.FACTS_APPENDED_NIGHTLY,
    queries.catalog_file_to_report: expected_sql.FIRST_LOAD_PRICES_PER_CATEGORY,
    queries.rebuild_star_from_history: expected_sql.REBUILT_HISTORICAL_FACTS,
    queries.star_coverage_gaps: expected_sql.PRODUCTS_WITHOUT_FACTS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED[query])


def test_nightly_run_is_idempotent_across_restart_and_rerun(spark, sample_dir):
    assert_matches_sql(
        queries.nightly_run_with_restart(spark, sample_dir),
        sample_dir,
        expected_sql.NIGHTLY_FACTS_PER_CATEGORY,
    )


def test_full_load_builds_facts_from_open_versions(spark, awkward_dir):
    facts_df = queries.star_full_load(spark, awkward_dir)
    assert_matches_sql(
        facts_df.drop("pricing_sk"),
        awkward_dir,
        expected_sql.REBUILT_FACTS_WITHOUT_KEYS,
    )
    keys = collect_rows(facts_df, "pricing_sk")
    assert keys and len(set(keys)) == len(keys)


def test_full_load_builds_dimensions_from_open_versions(spark, awkward_dir):
    members_df = queries.star_full_dimensions(spark, awkward_dir)
    assert_matches_sql(
        members_df.drop("member_sk"),
        awkward_dir,
        expected_sql.OPEN_MEMBERS_WITHOUT_KEYS,
    )
    keys = collect_rows(members_df, "dimension_name", "member_sk")
    assert len(set(keys)) == len(keys)


def test_incremental_dimensions_keep_first_values_and_assign_increasing_surrogate_keys(
    spark, awkward_dir
):
    members_df = queries.star_incremental_dimensions(spark, awkward_dir)
    assert_matches_sql(
        members_df.drop("member_sk"),
        awkward_dir,
        expected_sql.FIRST_MEMBERS_WITHOUT_KEYS,
    )
    runs_by_key = defaultdict(dict)
    for dimension, key, run_id in sorted(
        collect_rows(members_df, "dimension_name", "member_sk", "run_id")
    ):
        assert key not in runs_by_key[dimension]
        runs_by_key[dimension][key] = run_id
    assert all(
        list(runs.values()) == sorted(runs.values()) for runs in runs_by_key.values()
    )


def test_appended_facts_continue_surrogate_key_sequence_without_gaps(spark, data_dir):
    appended_df = queries.append_new_facts(spark, data_dir)
    assert_matches_sql(
        appended_df.drop("pricing_sk"),
        data_dir,
        expected_sql.MISSING_FACTS_WITHOUT_KEYS,
    )
    next_key = (
        max(fact["pricing_sk"] for fact in read_data(data_dir, PRICING_FACTS)) + 1
    )
    keys = sorted(key for (key,) in collect_rows(appended_df, "pricing_sk"))
    assert keys and keys == list(range(next_key, next_key + len(keys)))


def test_no_facts_are_appended_without_an_extract(spark, empty_dir):
    assert queries.append_new_facts(spark, empty_dir).isEmpty()


def test_load_date_filter_is_pushed_down_to_fact_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    extract = read_first_extract(
        spark, sample_dir, CATEGORIES, PRODUCTS, LOCATIONS, STAGED_RATES
    )
    missing_df = find_missing_facts(
        extract, read_table(spark, sample_dir, PRICING_FACTS)
    )
    assert f"EqualTo(full_date,{extract.load_time.date()})" in get_executed_plan(
        missing_df
    )


def test_append_missing_facts_is_idempotent(spark, sample_dir, tmp_path):
    extract = read_first_extract(
        spark, sample_dir, CATEGORIES, PRODUCTS, LOCATIONS, STAGED_RATES
    )
    first_snapshot, second_snapshot = (
        load.append_missing_facts(
            extract, read_table(spark, sample_dir, PRICING_FACTS), tmp_path
        )
        for _ in range(2)
    )
    assert (
        first_snapshot.folders(PRICING_FACTS)
        and first_snapshot.tables == second_snapshot.tables
    )


def night(spark, day, product_name="Lamp", price=5, locations=(1,)):
    """Build a one-product extract for a day in March, with daily quotes up to that day (rate = day of month)."""
    product = {
        "product_id": "p",
        "product_name": product_name,
        "category_id": 1,
        "actual_price": price,
        "currency": "EUR",
    }
    tables = {
        CATEGORIES: [(1, "Home")],
        PRODUCTS: [product],
        LOCATIONS: [(location_id, "p", "UK", "London") for location_id in locations],
        STAGED_RATES: [
            (datetime(2025, 3, quote_day), "USD", "EUR", quote_day)
            for quote_day in range(1, day + 1)
        ],
    }
    return Extract(
        datetime(2025, 3, day, 1),
        {table: create_df(spark, table, rows) for table, rows in tables.items()},
    )


def test_location_added_after_full_load_joins_to_open_rate_versions(spark, tmp_path):
    home = Home(tmp_path)
    warehouse = full_load(
        spark, night(spark, 3), home.warehouse, LoadOptions(gap_free_keys=True)
    )
    assert_same_rows(
        warehouse.current(RATE).select("exchange_rates_sk"), [(1,), (2,), (3,)]
    )

    star = run_nightly(spark, [night(spark, 4, locations=(1, 2))], home)
    facts_df = (
        star.read(FACT_PRICING)
        .join(star.read(DIM_DATE), "date_sk")
        .join(star.read(DIM_LOCATION), "location_sk")
    )
    assert_same_rows(
        facts_df.selectExpr("day", "location_id", "int(rate_to_base)"),
        [(3, 1, 1), (3, 1, 2), (3, 1, 3), (3, 2, 1), (3, 2, 2), (4, 1, 4), (4, 2, 4)],
    )


def test_hot_product_facts_are_spread_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_GROUP_SETTING: "100"})
    extract = night(spark, 9)
    product_ids = ["hot", *map(str, range(600))]
    products = [
        {
            "product_id": product_id,
            "category_id": 1,
            "actual_price": 5,
            "currency": "EUR",
        }
        for product_id in product_ids
    ]
    locations = [
        (location_id, "hot" if location_id % 3 == 0 else str(location_id))
        for location_id in range(600)
    ]
    tables = {
        **extract.tables,
        PRODUCTS: create_df(spark, PRODUCTS, products),
        LOCATIONS: create_df(spark, LOCATIONS, locations),
    }
    star = load_in_full(Extract(extract.load_time, tables), Home(tmp_path))
    [(hot_product_sk,)] = collect_rows(
        star.read(DIM_PRODUCT).filter("product_id = 'hot'"), "product_sk"
    )
    rows_per_file = Counter(
        collect_rows(
            star.read(FACT_PRICING)
            .filter(f"product_sk = {hot_product_sk}")
            .selectExpr("input_file_name()")
        )
    )
    assert (
        rows_per_file.total() == 200 * 9
        and len(rows_per_file) >= 4
        and max(rows_per_file.values()) < rows_per_file.total() / 2
    )

    tables[LOCATIONS] = create_df(
        spark,
        LOCATIONS,
        locations + [(location_id, "hot") for location_id in range(600, 800)],
    )
    warehouse = merge_extracts(
        spark, [Extract(night(spark, 10).load_time, tables)], Home(tmp_path).warehouse
    )
    star = load.load_dimensions_incrementally(
        warehouse, Home(tmp_path).star, DIMENSIONS
    )
    incremental_df = IncrementalFacts(warehouse, 1).rows(
        {table: AppendableTable.of(star, table).keys() for table in DIMENSIONS}
    )
    rows_per_partition = Counter(
        collect_rows(incremental_df.selectExpr("spark_partition_id()"))
    )
    assert rows_per_partition.total() == 200 * 9 and len(rows_per_partition) >= 4


def test_run_id_filter_is_pushed_down_to_rate_and_location_scans(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    full_load(spark, night(spark, 3), tmp_path)
    incremental_facts = IncrementalFacts(
        merge_extracts(spark, [night(spark, 4, locations=(1, 2))], tmp_path),
        loaded_run=1,
    )
    dimension_keys = {
        table: materialize(table.empty(spark).select(*table.names[:2]))
        for table in DIMENSIONS
    }
    scans = [
        line
        for line in get_executed_plan(
            incremental_facts.rows(dimension_keys)
        ).splitlines()
        if "GreaterThan(insert_id,1)" in line
    ]
    assert any("rate_to_base" in scan for scan in scans) and any(
        "location_id" in scan for scan in scans
    )


def test_closing_superseded_rates_leaves_one_open_version_and_facts_unchanged(
    spark, tmp_path
):
    home = Home(tmp_path)
    run_nightly(
        spark,
        [night(spark, 3), night(spark, 4, price=6)],
        home,
        LoadOptions(close_superseded_rates=True),
    )
    tables = home.tables(spark)
    assert_same_rows(
        tables[RATE.history].selectExpr("int(rate_to_base)", "update_id"),
        [(3, 2), (4, None)],
    )
    assert_same_rows(
        tables[FACT_PRICING].selectExpr("int(rate_to_base)", "int(actual_price)"),
        [(3, 5), (4, 6)],
    )


def test_runner_recovers_from_interruption_during_and_after_warehouse_load(
    spark, tmp_path
):
    home = Home(tmp_path)
    extracts = [night(spark, 3), night(spark, 4, "Desk lamp", 6)]
    assert not run_nightly(spark, extracts[:1], home, stop_after=PRODUCT).version
    partial_warehouse = Warehouse.at(spark, home.warehouse)
    assert (
        partial_warehouse.current(PRODUCT).count() == 1
        and partial_warehouse.current(LOCATION).isEmpty()
    )
    with pytest.raises(ValueError, match="has not finished"):
        load.load_star_incrementally(partial_warehouse, home.star)

    merge_extracts(spark, extracts[:1], home.warehouse)
    star = run_nightly(spark, extracts, home)
    assert_same_rows(
        star.read(FACT_PRICING).select("date_sk", "actual_price"),
        [(1, Decimal(5)), (2, Decimal(6))],
    )
    assert collect_rows(star.read(DIM_PRODUCT), "product_name") == [("Lamp",)]
    assert run_nightly(spark, extracts, home).version == star.version

    latest_day_df = panels.get_detail_rows(
        ReportSource.from_star(star), Selection(first_date=date(2025, 3, 4))
    )
    assert len(
        collect_rows(latest_day_df)
    ) == 1 and "dynamicpruning" in get_executed_plan(latest_day_df)

    rebuilt_star = load.rebuild_star(spark, home.warehouse, home.star)
    assert collect_rows(rebuilt_star.read(FACT_PRICING), "actual_price") == [
        (Decimal(6),)
    ]
    assert collect_rows(rebuilt_star.read(DIM_PRODUCT), "product_name") == [
        ("Desk lamp",)
    ]
