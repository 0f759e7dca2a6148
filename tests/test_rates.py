from collections import Counter
from datetime import datetime

import pytest

from pricevault.plans.rates import expected_sql, queries
from pricevault.plans.rates.routes import find_shortest_routes_from_usd
from pricevault.plans.rates.staging import REJECTED_RESPONSES, stage_responses
from pricevault.schemas import RATE_RESPONSES, STAGED_RATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    collect_rows,
    write_data,
)

EXPECTED = {
    queries.stage_rate_responses: expected_sql.STAGING_AFTER_APPEND,
    queries.product_latest_rate: expected_sql.PRODUCTS_AT_LATEST_RATE,
    queries.version_prices_in_usd: expected_sql.VERSIONS_WITH_RATE_AS_OF_START,
    queries.daily_rates_filled: expected_sql.FORWARD_FILLED_DAILY_RATES,
    queries.rate_spikes: expected_sql.QUOTE_OUTLIERS,
    queries.usd_prices_by_cross_rate: expected_sql.PRODUCTS_BY_SHORTEST_ROUTE,
}
NOON = datetime(2025, 4, 2, 12)
VALID_RESPONSE_BODY = '{"result": "success", "base_code": "USD", "conversion_rates": {"EUR": 0.5, "GBP": 0.25}}'
# Synthetic API responses, both valid and invalid.
RESPONSES = [
    (1, NOON, VALID_RESPONSE_BODY),
    (1, NOON, VALID_RESPONSE_BODY),
    (2, NOON, '{"result": "error"}'),
    (3, NOON, VALID_RESPONSE_BODY[:40]),
]


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_staging_appends_rates_and_records_rejected_responses(spark, tmp_path):
    stage_responses(create_df(spark, RATE_RESPONSES, RESPONSES[:1]), tmp_path)
    staged = stage_responses(create_df(spark, RATE_RESPONSES, RESPONSES[1:]), tmp_path)
    assert Counter(collect_rows(staged.read(STAGED_RATES), "target_currency")) == {
        ("EUR",): 2,
        ("GBP",): 2,
    }
    assert_same_rows(
        staged.read(REJECTED_RESPONSES),
        [(2, NOON, "not_success"), (3, NOON, "not_json")],
    )


def test_feed_health_counts_deliveries_and_distinct_responses(spark, tmp_path):
    health_df = queries.rate_feed_health(
        spark, write_data(tmp_path, {RATE_RESPONSES: RESPONSES})
    )
    day = NOON.date()
    assert_same_rows(
        health_df,
        [(day, "accepted", 2, 1), (day, "not_success", 1, 1), (day, "not_json", 1, 1)],
    )


def test_routes_are_directed_and_break_ties_by_full_currency_code(spark):
    edges = [
        ("USD", "A", 2),
        ("USD", "A1", 3),
        ("A", "Z", 5),
        ("A1", "Z", 7),
        ("Z", "USD", 9),
        ("FAR", "USD", 1),
    ]
    routes_df = find_shortest_routes_from_usd(
        create_df(spark, STAGED_RATES, [(NOON, *edge) for edge in edges])
    )
    assert_same_rows(
        routes_df.select("route", "rate_to_base"),
        [
            (["USD"], 1.0),
            (["USD", "A"], 2.0),
            (["USD", "A1"], 3.0),
            (["USD", "A", "Z"], 10.0),
        ],
    )
