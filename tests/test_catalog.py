import re
from collections import Counter
from decimal import Decimal

import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.catalog import expected_sql, normalize, profile, queries
from pricevault.plans.catalog.enrich import MARKETS, enrich_lines
from pricevault.plans.catalog.load import load_catalog, build_load_report
from pricevault.schemas import (
    CATALOG_LINES,
    CATEGORIES,
    LOCATIONS,
    PRODUCTS,
    RAW_CATALOG_LINES,
    REVIEWS,
    USERS,
)
from pricevault.sources.catalog_csv import read_exported_csv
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
    queries.ingest_catalog_file: expected_sql.LOADED_PRODUCT_SUMMARY,
    queries.ingest_categories: expected_sql.CATEGORIES_IN_FIRST_SEEN_ORDER,
    queries.ingest_products: expected_sql.FIRST_VALID_PRODUCTS,
    queries.ingest_users: expected_sql.FIRST_NAMED_USERS,
    queries.ingest_reviews: expected_sql.REVIEWS_WITH_LOADED_PARENTS,
    queries.ingest_locations: expected_sql.LOCATIONS_IN_FIRST_SEEN_ORDER,
    queries.ingest_quarantine: expected_sql.QUARANTINED_FIELDS,
    queries.check_required_values: expected_sql.REQUIRED_VALUE_COUNTS,
    queries.catalog_key_conflicts: expected_sql.CONFLICTING_KEYS,
    queries.category_path_rollup: expected_sql.CATEGORY_PATH_COUNTS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_expected_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_enrichment_preserves_fields_and_assigns_locations_uniformly(spark, data_dir):
    enriched_rows = collect_rows(queries.enrich_catalog_file(spark, data_dir))
    lines = read_data(data_dir, CATALOG_LINES)
    expected = [
        tuple(
            None if line[name] == "" else line[name] for name in RAW_CATALOG_LINES.names
        )
        for line in lines
    ]
    assert_same_rows([row[:-3] for row in enriched_rows], expected)

    location_counts = Counter(row[-3:] for row in enriched_rows)
    expected_count = len(lines) / 30
    assert set(location_counts) == {
        ("USD", country, city) for country, cities in MARKETS.items() for city in cities
    }
    assert all(
        abs(count - expected_count) <= 5 * expected_count**0.5
        for count in location_counts.values()
    )


def test_location_assignment_is_independent_of_partitioning(spark):
    lines_df = spark.range(200).toDF("line_no")
    assert_same_rows(enrich_lines(lines_df.repartition(7)), enrich_lines(lines_df))


def test_load_overwrites_tables_and_quarantines_invalid_fields(spark, tmp_path):
    def make_line(line_no, product_id, price, **fields):
        return {
            "line_no": line_no,
            "product_id": product_id,
            "product_name": "Lamp",
            "actual_price": price,
            **fields,
        }

    load_catalog(
        create_df(spark, CATALOG_LINES, [make_line(1, "earlier", "1", category="Old")]),
        tmp_path,
    )
    lines = [
        make_line(
            1,
            "p",
            "ask",
            category="Home|Light",
            review_id="r",
            user_id="u",
            country="UK",
        ),
        make_line(
            2,
            "p",
            "₹1,000",
            category="Toys",
            user_id="u",
            user_name="Sam",
            country="UK",
        ),
        make_line(3, "p", "5", country="India"),
        make_line(4, "unpriced", "", review_id="s", user_id="u"),
    ]
    snapshot = load_catalog(create_df(spark, CATALOG_LINES, lines), tmp_path)

    assert_same_rows(snapshot.read(CATEGORIES), [(1, "Home"), (2, "Toys")])
    assert collect_rows(
        snapshot.read(PRODUCTS), "product_id", "category_id", "actual_price"
    ) == [("p", 2, Decimal(1000))]
    assert collect_rows(snapshot.read(USERS)) == [("u", "Sam")]
    assert collect_rows(snapshot.read(REVIEWS)) == [("r", "p", "u", None, None)]
    assert_same_rows(
        snapshot.read(LOCATIONS), [(1, "p", "UK", None), (2, "p", "India", None)]
    )
    assert_same_rows(
        snapshot.read(normalize.QUARANTINE),
        [
            (1, "actual_price", "unreadable", "ask"),
            (4, "actual_price", "missing", None),
            (4, "product_id", "unknown_parent", "unpriced"),
        ],
    )


def test_ragged_csv_loads_short_records_and_quarantines_long_records(spark, tmp_path):
    # Intentionally malformed: more fields than the header.
    long_record = "2,q,Cord,Home,,7" + "," * 14
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(CATALOG_LINES.names), "1,p,Lamp,Home,,5", long_record])
    )
    lines_df = read_exported_csv(spark, tmp_path / "a.csv")
    snapshot = load_catalog(lines_df, tmp_path / "store")
    assert collect_rows(snapshot.read(normalize.QUARANTINE)) == [
        (2, "record", "too_many_fields", long_record)
    ]
    expected = [
        ("p", 0, 1, 0, Decimal(5), None, 0, 1),
        ("q", 0, 0, 1, None, None, 0, 0),
    ]
    assert_same_rows(build_load_report(lines_df, snapshot), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_review_text_is_never_shuffled_by_product_or_user(
    spark, awkward_dir, configure, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            HOT_GROUP_SETTING: "5",
        }
    )
    reviews_df = queries.ingest_reviews(spark, awkward_dir)
    assert not re.search(
        r"hashpartitioning\((product|user)_id", get_executed_plan(reviews_df)
    )
    assert_matches_sql(
        reviews_df, awkward_dir, expected_sql.REVIEWS_WITH_LOADED_PARENTS
    )


def assert_heavy_hitters(result_df, counts: Counter):
    ranked_rows = sorted(collect_rows(result_df))
    total = counts.total()
    assert [row[0] for row in ranked_rows] == list(range(1, min(20, len(counts)) + 1))
    assert ranked_rows == sorted(ranked_rows, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(estimate - counts[id_]) <= total / 1000 and line_count == total
        for _, id_, estimate, line_count in ranked_rows
    )
    top_ids = {row[1] for row in ranked_rows}
    assert len(top_ids) == len(ranked_rows)
    assert (
        max(counts[id_] for id_ in counts.keys() - top_ids)
        <= min(counts[id_] for id_ in top_ids) + total / 500
    )


def test_approx_heavy_products_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        line["product_id"]
        for line in read_data(data_dir, CATALOG_LINES)
        if line["product_id"]
    )
    assert_heavy_hitters(queries.approx_heavy_products(spark, data_dir), counts)


def test_top_products_returns_twenty_rows_with_single_heavy_hitter(spark):
    lines_df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS product_id"
    )
    counts = Counter(str(n) if n % 3 else "hot" for n in range(150_000))
    assert_heavy_hitters(profile.top_products_by_line_count(lines_df), counts)
