"""Test reports, checks, history jobs and streams on a small synthetic dataset against hand-calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from pricevault import schemas
from pricevault.cli import discover_queries
from pricevault.plans.reports import panels
from pricevault.plans.reports.source import ReportSource, Selection
from tests.support import OPEN_END_TIME, assert_same_rows, write_data

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
FIRST = datetime(2025, 3, 30)
SECOND = datetime(2025, 3, 31)
DAY_1, DAY_2, DAY_3 = (datetime(2025, 1, day) for day in (1, 2, 3))
NINE = datetime(2025, 4, 2, 9)
HALF_PAST_NINE = datetime(2025, 4, 2, 9, 30)


def product(product_id, name, category_id, price, time, **overrides) -> dict:
    base_fields = {
        "product_id": product_id,
        "product_name": name,
        "category_id": category_id,
    }
    return {
        **base_fields,
        "actual_price": price,
        "currency": "EUR",
        "extracted_at": time,
        **overrides,
    }


def version(surrogate_key, product_id, price, start, end, insert_id, update_id) -> dict:
    scd_fields = {
        "start_date": start,
        "end_date": end,
        "source_id": 1,
        "insert_id": insert_id,
        "update_id": update_id,
    }
    return {
        **product(product_id, product_id, None, price, None),
        "products_sk": surrogate_key,
        "category_sk": 1,
        **scd_fields,
    }


def answer(rate) -> str:
    return json.dumps(
        {"result": "success", "base_code": "USD", "conversion_rates": {"EUR": rate}}
    )


SAMPLE_TABLES = {
    schemas.CATEGORY_EXTRACTS: [
        (1, "Home", FIRST),
        (2, "Toys", FIRST),
        (1, "House", SECOND),
    ],
    schemas.USER_EXTRACTS: [("u", "Sam", FIRST), ("u", "Sam", SECOND)],
    schemas.PRODUCT_EXTRACTS: [
        product("lamp", "Lamp", 1, 10, FIRST),
        product("kite", "Kite", 2, 4, FIRST),
        product("lamp", "Lamp", 1, 11, SECOND, discounted_price=12),
        product("kite", "Kite", 2, 4, SECOND),
    ],
    schemas.LOCATION_EXTRACTS: [
        (1, "lamp", "UK", "Leeds", FIRST),
        (2, "kite", "Peru", None, FIRST),
    ],
    schemas.STAGED_RATES: [(DAY_1, "USD", "EUR", 2), (DAY_1, "USD", "EUR", 2)],
    schemas.PRICING_FACTS: [
        (1, JAN, "lamp", 1, 1, 10, None, None, "EUR", 2),
        (2, JAN, "kite", 2, 2, 4, None, None, "EUR", 2),
        (3, FEB, "lamp", 1, 1, 20, None, 50, "EUR", 4),
        (4, MAR, "lamp", 1, 1, 6, None, None, "EUR", 2),
        (5, MAR, "kite", 2, 2, 5, None, None, "EUR", 2),
    ],
    schemas.CATEGORY_HISTORY: [(1, 1, "Home", DAY_1, OPEN_END_TIME, 1, 1, None)],
    schemas.PRODUCT_HISTORY: [
        version(1, "lamp", 10, DAY_1, DAY_2, 1, 2),
        version(2, "kite", 4, DAY_1, OPEN_END_TIME, 1, None),
        version(3, "lamp", 6, DAY_2, OPEN_END_TIME, 2, None),
        version(4, "kite", 5, DAY_3, OPEN_END_TIME, 3, None),
    ],
    schemas.RATE_RESPONSES: [
        (1, HALF_PAST_NINE, answer(2)),
        *[(2, NINE, answer(3))] * 2,
        (3, NINE, "<html>"),
    ],
    schemas.CATALOG_LINES: [
        {"line_no": line_no, "user_id": user_id, "user_name": name}
        for line_no, user_id, name in [
            (1, "u", "Other"),
            (2, "v", "Kim"),
            (3, "v", "Lee"),
            (4, "w", ""),
        ]
    ],
}

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "report_price_by_category": ("*", [("Home", 3, 12.0, 1), ("Toys", 2, 4.5, 2)]),
    "report_price_by_country": ("*", [("UK", 3, 12.0, 1), ("Peru", 2, 4.5, 2)]),
    "report_filter_options": (
        "*",
        [
            *[
                ("category", 1, "Home"),
                ("category", 2, "Toys"),
                ("product", 1, "Kite"),
                ("product", 2, "Lamp"),
            ],
            *[("country", 1, "Peru"), ("country", 2, "UK"), ("city", 1, "Leeds")],
            *[("min_date", 1, "2025-01-01"), ("max_date", 1, "2025-03-01")],
        ],
    ),
    "check_unique_keys": (
        "check_name key_time key_a key_b row_count",
        [("staged_rate", DAY_1, "USD", "EUR", 2)],
    ),
    "check_foreign_keys": ("*", [("product_extracts", "category_id", "2", 1)]),
    "check_single_open_version": ("*", [("product_history", "kite", 2, 2, 4)]),
    "check_version_intervals": ("*", [(4, "overlap", "kite")]),
    "check_discount_consistency": (
        "product_id problem",
        [("lamp", "dearer"), ("lamp", "half_given")],
    ),
    "extract_diff": (
        "*",
        [
            ("category_extracts", "1", "changed", "category_name"),
            ("category_extracts", "2", "gone", None),
            ("product_extracts", "lamp", "changed", "discounted_price,actual_price"),
        ],
    ),
    "audit_facts_against_history": ("*", [(3, "lamp", FEB, "differs", D(20), 3, D(6))]),
    "check_fact_volumes": (
        "*",
        [
            *[(1, JAN, 1, None, False), (1, FEB, 1, 1, False), (1, MAR, 1, 1, False)],
            *[(2, JAN, 1, None, False), (2, FEB, 0, 1, True), (2, MAR, 1, 0, False)],
        ],
    ),
    "audit_fact_rates": ("*", [(FEB, "EUR", D(4), 1, None)]),
    "stale_dimension_labels": ("*", [("category_name", "1", "Home", "House", 3)]),
    "open_product_versions": (
        "products_sk category_name category_open",
        [(key, "Home", True) for key in (2, 3, 4)],
    ),
    "catalog_as_of": (
        "product_id products_sk actual_price",
        [("lamp", 3, D(6)), ("kite", 4, D(5))],
    ),
    "next_run_id": ("*", [(4, 2, 5, 6)]),
    "history_change_feed": (
        "run_id product_id change_type changed_columns",
        [
            (1, "lamp", "insert", None),
            (1, "kite", "insert", None),
            (2, "lamp", "update", "actual_price"),
        ]
        + [(3, "kite", "insert", None)],
    ),
    "rollback_last_run": ("products_sk end_date", [(1, DAY_2), (2, None), (3, None)]),
    "repair_product_history": (
        "products_sk end_date shortened",
        [(1, DAY_2, False), (2, DAY_3, True), (3, None, False), (4, None, False)],
    ),
    "product_price_changes": (
        "products_sk old_price new_price price_ratio days_held",
        [(3, D(10), D(6), 0.6, 1), (4, D(4), D(5), 1.25, 2)],
    ),
    "time_weighted_price": (
        "product_id covered_seconds avg_actual_price",
        [("lamp", 172800.0, 8.0), ("kite", 172800.0, 4.0)],
    ),
    "lowest_prior_price": (
        "products_sk lowest_prior_price real_reduction",
        [(1, None, None), (2, None, None), (3, D(10), True), (4, D(4), False)],
    ),
    "stream_stage_rates": (
        "fetched_at rate",
        [(HALF_PAST_NINE, D(2)), (NINE, D(3)), (NINE, D(3))],
    ),
    "stream_latest_rates": ("*", [("USD", "EUR", 1, HALF_PAST_NINE, D(2))]),
    "stream_hourly_rate_bars": ("*", [("USD", "EUR", NINE, 2, D(3), D(3), D(2), D(2))]),
    "stream_catalog_users": ("*", [("u", "Sam", None), ("v", "Kim", 2)]),
    "stream_history_merge": (
        "product_id actual_price start_date end_date",
        [
            ("lamp", D(10), FIRST, SECOND),
            ("lamp", D(11), SECOND, None),
            ("kite", D(4), FIRST, None),
        ],
    ),
    "stream_price_alerts": (
        "*",
        [("lamp", SECOND, "rise", D(10), D(11), "EUR", "EUR")],
    ),
    "stream_report_totals": (
        "full_date category_name country avg_actual_price",
        [(JAN, "Home", "UK", 10.0), (FEB, "Home", "UK", 20.0), (MAR, "Home", "UK", 6.0)]
        + [(JAN, "Toys", "Peru", 4.0), (MAR, "Toys", "Peru", 5.0)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        discover_queries()[name](spark, shop).select(*columns.split()), expected_rows
    )


def test_live_products_per_day_counts_each_product_once(spark, shop):
    daily_counts = discover_queries()["live_products_per_day"](spark, shop).collect()
    assert sorted((row[0].day, row[-1]) for row in daily_counts) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_cube_aggregates_usd_prices(spark, shop):
    cube = discover_queries()["usd_price_cube"](spark, shop).filter(
        "group_level IN (5, 7)"
    )
    expected = [("Home", 3, 1, 13 / 3), ("Toys", 2, 1, 2.25), (None, 5, 2, 3.5)]
    assert_same_rows(
        cube.select("category_name", "row_count", "product_count", "avg_usd_price"),
        expected,
    )


def test_all_panels_apply_report_filter(spark, shop):
    source = ReportSource.from_tables(spark, shop)
    lamp_filter = Selection(last_date=FEB, products=["Lamp"], cities=["Leeds"])
    assert_same_rows(
        panels.get_detail_rows(source, lamp_filter).select(
            "pricing_sk", "category_name"
        ),
        [(1, "Home"), (3, "Home")],
    )
    assert_same_rows(
        panels.compute_price_trend(source, lamp_filter), [(JAN, 10.0), (FEB, 20.0)]
    )
    expected_cards = [("lamps", 2, 5, 1, 15.0, 50.0, 3.0, "$15.00", "50.0%", "3.0000")]
    assert_same_rows(
        panels.build_kpi_cards(source, {"lamps": lamp_filter}), expected_cards
    )
    expected_metrics = {
        "shown_rows": 2.0,
        "total_rows": 5.0,
        "country_count": 1.0,
        "avg_actual_price": 15.0,
    }
    expected_metrics |= {"avg_discount_percentage": 50.0, "avg_rate_to_base": 3.0}
    assert_same_rows(
        panels.dashboard(source, lamp_filter),
        [
            *((panel, None, None, value) for panel, value in expected_metrics.items()),
            *[("by_category", "Home", None, 15.0), ("by_country", "UK", None, 15.0)],
            *[("trend", "Lamp", JAN, 10.0), ("trend", "Lamp", FEB, 20.0)],
        ],
    )
