from collections import Counter
from datetime import datetime

import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.quality import expected_sql, queries
from pricevault.plans.quality.integrity import find_violations
from pricevault.schemas import CATEGORIES, CATEGORY_HISTORY, PRODUCTS, STAGED_RATES
from tests.support import (
    INPUT_TABLES,
    OPEN_END_TIME,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    collect_rows,
    run_sql,
)

EXPECTED = {
    queries.check_unique_keys: expected_sql.DUPLICATE_KEY_VALUES,
    queries.check_foreign_keys: expected_sql.ORPHAN_FOREIGN_KEYS,
    queries.check_single_open_version: expected_sql.KEYS_WITH_MULTIPLE_OPEN_VERSIONS,
    queries.check_version_intervals: expected_sql.INVALID_VERSION_INTERVALS,
    queries.check_discount_consistency: expected_sql.INCONSISTENT_PRICES,
    queries.extract_diff: expected_sql.FIRST_TO_LATEST_DIFFERENCES,
    queries.audit_facts_against_history: expected_sql.FACT_HISTORY_MISMATCHES,
    queries.check_fact_volumes: expected_sql.FACTS_LOADED_PER_DATE,
    queries.audit_fact_rates: expected_sql.FACT_RATE_STAGING_MISMATCHES,
    queries.stale_dimension_labels: expected_sql.LABELS_CHANGED_SINCE_FIRST_EXTRACT,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_version_intervals_are_checked_when_hot_key_spans_partitions(
    spark, awkward_dir, configure
):
    configure(
        {
            HOT_GROUP_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(
        queries.check_version_intervals(spark, awkward_dir),
        awkward_dir,
        expected_sql.INVALID_VERSION_INTERVALS,
    )


def test_find_violations_covers_each_constraint_type(spark):
    tables = {
        CATEGORIES: [(1, "Home"), (1, "Toys"), (2, None), (3, None), (4, "Toys")],
        PRODUCTS: [("p", "Lamp", 7, None, 5), ("q", "Cord", None, None, 5)],
        STAGED_RATES: [(datetime(2025, 1, 1), "USD", "EUR", None)] * 2,
        CATEGORY_HISTORY: [
            (key, 1, "Home", datetime(2025, 1, key), OPEN_END_TIME, 1)
            for key in (1, 2, 3)
        ],
    }
    assert_same_rows(
        find_violations(
            {table: create_df(spark, table, rows) for table, rows in tables.items()}
        ),
        [
            ("categories", "primary_key", "category_id", 2),
            ("categories", "unique", "category_name", 2),
            ("categories", "not_null", "category_name", 2),
            ("products", "foreign_key", "category_id", 1),
            ("staged_rates", "not_null", "rate", 2),
            ("category_history", "single_open", "category_id", 3),
        ],
    )


def test_constraint_violation_counts_match_reference_sql_for_all_tables(
    spark, awkward_dir
):
    def get_relation_sql(name: str) -> str:
        if name.endswith("_extracts"):
            return f"(FROM {name} QUALIFY extracted_at = max(extracted_at) OVER ())"
        shared_table = (
            "star_dimensions" if name.startswith("dim_") else "entity_history"
        )
        is_input_table = name in {table.name for table in INPUT_TABLES}
        return (
            name
            if is_input_table
            else f"(FROM {shared_table} WHERE table_name = '{name}')"
        )

    actual = collect_rows(queries.check_stored_constraints(spark, awkward_dir))
    assert Counter(row[1] for row in actual) == {
        "primary_key": 16,
        "unique": 5,
        "foreign_key": 13,
        "not_null": 71,
    }
    assert len({row[0] for row in actual}) == 17
    statements = []
    for table, constraint, column, *_ in actual:
        parent_table = {"extracts": "{}_extracts", "history": "{}_history"}.get(
            table.split("_")[1], "dim_{}"
        )
        parent_table = parent_table.format(column[:-3])
        violation_predicate = {
            "not_null": "IS NULL",
            "foreign_key": f"NOT IN (SELECT #1 FROM {get_relation_sql(parent_table)})",
        }.get(
            constraint,
            f"IN (SELECT {column} FROM {get_relation_sql(table)} GROUP BY 1 HAVING count(*) > 1)",
        )
        count_exprs = f"count(*), count(*) FILTER ({column} {violation_predicate})"
        statements.append(
            f"SELECT '{table}', '{constraint}', '{column}', {count_exprs} FROM {get_relation_sql(table)}"
        )
    assert_same_rows(actual, run_sql(awkward_dir, " UNION ALL ".join(statements))[1])
