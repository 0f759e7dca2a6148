from collections import defaultdict

import pytest

from pricevault.plans.reports import expected_sql, panels, queries
from pricevault.plans.reports.preview import sample_per_category
from pricevault.plans.reports.source import ReportSource, Selection
from pricevault.schemas import PRICING_FACTS
from pricevault.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    name_of,
    get_executed_plan,
    read_data,
    collect_rows,
)

EXPECTED = {
    queries.price_dashboard: expected_sql.DASHBOARD_FIGURES,
    queries.report_rows: expected_sql.FILTERED_REPORT_ROWS,
    queries.report_kpis: expected_sql.KPI_CARDS,
    queries.report_price_by_category: expected_sql.MEAN_PRICE_BY_CATEGORY,
    queries.report_price_by_country: expected_sql.MEAN_PRICE_BY_COUNTRY,
    queries.report_price_trend: expected_sql.WATCHED_PRICE_TREND,
    queries.report_filter_options: expected_sql.FILTER_OPTIONS,
    queries.usd_price_cube: expected_sql.USD_PRICE_CUBE,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, EXPECTED[query])


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_reference_sql_when_broadcast_is_disabled(
    spark, awkward_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query",
    [queries.price_dashboard, queries.report_kpis, queries.report_filter_options],
    ids=name_of,
)
def test_empty_star_schema_still_returns_kpis_and_date_bounds(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED[query])


def test_unfiltered_dashboard_shows_all_rows_and_omits_trend(spark, awkward_dir):
    source = ReportSource.from_tables(spark, awkward_dir)
    metrics = dict(collect_rows(panels.dashboard(source), "panel", "figure"))
    assert metrics["shown_rows"] == metrics["total_rows"] > 0 and "trend" not in metrics
    with pytest.raises(ValueError, match="at least one product"):
        panels.compute_price_trend(source, Selection())


def test_date_range_filter_is_pushed_down_to_fact_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(queries.report_rows(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(full_date,2025-01-01)" in plan
        and "LessThanOrEqual(full_date,2025-03-01)" in plan
    )


def test_preview_samples_each_category_uniformly(spark, data_dir):
    facts_by_category = defaultdict(dict)
    samples_by_category = defaultdict(list)
    for fact in read_data(data_dir, PRICING_FACTS):
        facts_by_category[fact["category_id"]][fact["pricing_sk"]] = fact
    for row in (
        queries.sampled_report_preview(spark, data_dir).orderBy("pricing_sk").collect()
    ):
        samples_by_category[row.category_id].append(row)

    assert samples_by_category.keys() == facts_by_category.keys()
    for category, facts in facts_by_category.items():
        sample, rank_by_key = samples_by_category[category], {
            key: n for n, key in enumerate(sorted(facts), 1)
        }
        assert [row.sample_no for row in sample] == list(
            range(1, min(200, len(facts)) + 1)
        )
        assert len({row.pricing_sk for row in sample}) == len(sample)
        for row in sample:
            assert row.group_rows == len(facts)
            assert all(
                row[column] == facts[row.pricing_sk][column]
                for column in row.__fields__[3:]
            )
            assert (
                abs(
                    row.sample_no / len(sample)
                    - rank_by_key[row.pricing_sk] / len(facts)
                )
                <= 0.2
            )


def test_preview_is_independent_of_input_order(spark, sample_dir):
    facts_df = read_table(spark, sample_dir, PRICING_FACTS)
    assert_same_rows(
        sample_per_category(facts_df.repartition(5)), sample_per_category(facts_df)
    )
