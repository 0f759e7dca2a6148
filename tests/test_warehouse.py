from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import product as combinations

import pyarrow.parquet as pq
import pytest

from pricevault.plans.warehouse import expected_sql, queries
from pricevault.plans.warehouse.archive import archive_versions
from pricevault.plans.warehouse.backfill import backfill
from pricevault.plans.warehouse.entities import CATEGORY, ENTITIES, PRODUCT, RATE, USER
from pricevault.plans.warehouse.load import (
    adopt_history,
    full_load,
    merge_extracts,
    merge_run_by_run,
)
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import LoadOptions
from pricevault.schemas import (
    CATEGORIES,
    CATEGORY_HISTORY,
    PRODUCT_EXTRACTS,
    PRODUCTS,
    STAGED_RATES,
    USER_EXTRACTS,
    USERS,
)
from pricevault.sources.tables import Extract, read_extracts
from tests.awkward import RUN_TIMES
from tests.support import (
    OPEN_END_TIME,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    read_data,
    collect_rows,
    run_sql,
    write_data,
)

EXPECTED = {
    queries.warehouse_full_load: expected_sql.FULL_LOAD_COUNTS,
    queries.warehouse_full_load_rates: expected_sql.FULL_LOAD_RATE_VERSIONS,
    queries.history_merge_categories: expected_sql.CATEGORY_HISTORY,
    queries.history_merge_products: expected_sql.PRODUCT_HISTORY,
    queries.history_merge_reviews: expected_sql.REVIEW_HISTORY,
    queries.history_merge_locations: expected_sql.LOCATION_HISTORY,
    queries.history_merge_rates: expected_sql.RATE_HISTORY,
    queries.history_skipped_rows: expected_sql.ROWS_WITHOUT_OPEN_PARENT,
    queries.archive_closed_versions: expected_sql.EXPIRED_VERSIONS_WITH_REFERENCE_COUNTS,
    queries.backfill_late_extract: expected_sql.USER_NAME_INTERVALS,
}
MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 3, day, 1) for day in (3, 4, 5))


def extract(spark, load_time, tables):
    return Extract(
        load_time,
        {table: create_df(spark, table, rows) for table, rows in tables.items()},
    )


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_expected_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED[query])


def test_incremental_load_reports_version_counts_per_run(spark, sample_dir):
    assert_matches_sql(
        queries.warehouse_incremental_load(spark, sample_dir),
        sample_dir,
        expected_sql.VERSION_COUNTS_PER_RUN,
    )


def test_warehouse_records_skipped_rows(spark, awkward_dir):
    warehouse = queries.build_merged_warehouse(spark, awkward_dir, *ENTITIES)
    assert_matches_sql(
        warehouse.skipped_rows(), awkward_dir, expected_sql.ROWS_WITHOUT_OPEN_PARENT
    )
    assert_matches_sql(
        warehouse.run_summary(), awkward_dir, expected_sql.VERSION_COUNTS_PER_RUN
    )


def test_user_surrogate_keys_are_contiguous(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history = queries.history_merge_users(spark, sample_dir)
    assert_matches_sql(
        history.drop("users_sk"), sample_dir, expected_sql.USER_HISTORY_WITHOUT_KEYS
    )
    keys, run_ids = zip(*sorted(collect_rows(history, "users_sk", "insert_id")))
    assert list(keys) == list(range(1, len(keys) + 1)) and list(run_ids) == sorted(
        run_ids
    )


def test_full_load_reviews_reference_parent_surrogate_keys(spark, sample_dir):
    reviews = queries.warehouse_full_load_reviews(spark, sample_dir)
    reviews_without_keys = reviews.drop("reviews_sk", "product_sk", "user_sk")
    assert_matches_sql(
        reviews_without_keys, sample_dir, expected_sql.FULL_LOAD_REVIEWS_WITHOUT_KEYS
    )
    rows = reviews.collect()
    assert sorted(row.reviews_sk for row in rows) == list(range(1, len(rows) + 1))
    for parent in ("product", "user"):
        pairs = {(row[f"{parent}_sk"], row[f"{parent}_id"]) for row in rows}
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({id_ for _, id_ in pairs})
        )


def test_merge_into_existing_history_continues_surrogate_key_sequence(spark, data_dir):
    changes = queries.merge_into_product_history(spark, data_dir)
    assert_matches_sql(
        changes.drop("opened_sk"),
        data_dir,
        expected_sql.PRODUCT_CHANGES_WITHOUT_NEW_KEYS,
    )
    next_key = (
        max(row["products_sk"] for row in read_data(data_dir, PRODUCT.history)) + 1
    )
    keys = sorted(
        key
        for (key,) in collect_rows(
            changes.filter("change_type <> 'deleted'"), "opened_sk"
        )
    )
    assert keys == list(range(next_key, next_key + len(keys)))


@dataclass
class RateVersion:
    quote: tuple
    is_open: bool = True


def expected_rate_versions(data_dir):
    """Return the expected rate versions per product version after a full load and a merge of each later extract."""
    columns, rows = run_sql(data_dir, expected_sql.PRODUCT_HISTORY)
    products = [dict(zip(columns, row)) for row in rows]
    extract_rows = read_data(data_dir, PRODUCT_EXTRACTS)
    staged_rates = read_data(data_dir, STAGED_RATES)
    rate_history = defaultdict(list)
    for run_index, load_time in enumerate(
        sorted({row["extracted_at"] for row in extract_rows})
    ):
        quotes_by_currency = defaultdict(list)
        for quote in staged_rates:
            if quote["base_currency"] == "USD" and quote["fetched_at"] <= load_time:
                quotes_by_currency[quote["target_currency"].rstrip(" ")].append(
                    (quote["fetched_at"], quote["rate"])
                )
        run_rows = [
            row
            for row in extract_rows
            if row["extracted_at"] == load_time and row["currency"] is not None
        ]
        quotes_by_product = {
            row["product_id"]: quotes_by_currency[row["currency"].rstrip(" ")]
            for row in run_rows
        }
        active_keys = {
            (p["product_id"], p["start_date"])
            for p in products
            if p["start_date"] <= load_time < (p["end_date"] or OPEN_END_TIME)
        }
        for key in active_keys | set(rate_history):
            quotes = quotes_by_product.get(key[0], [])
            current = max(
                (v for v in rate_history[key] if v.is_open),
                key=lambda version: version.quote,
                default=None,
            )
            needs_new_version = (
                quotes
                and key in active_keys
                and (current is None or current.quote != max(quotes))
            )
            if current and (needs_new_version or not quotes):
                current.is_open = False
            if needs_new_version:
                rate_history[key] += map(
                    RateVersion, [max(quotes)] if run_index else quotes
                )
    return {key: versions for key, versions in rate_history.items() if versions}


def test_merges_after_full_load_consider_only_latest_open_rate_version(spark, data_dir):
    expected = [
        (
            *key,
            len(versions),
            len(open_quote_times := [v.quote[0] for v in versions if v.is_open]),
            max(open_quote_times, default=None),
        )
        for key, versions in expected_rate_versions(data_dir).items()
    ]
    assert_same_rows(queries.rate_history_after_full_load(spark, data_dir), expected)


def test_unchanged_source_adds_no_versions_and_full_load_resets_history(
    spark, tmp_path
):
    source = extract(
        spark,
        MONDAY,
        {
            CATEGORIES: [(1, "Home")],
            PRODUCTS: [
                {
                    "product_id": "p",
                    "product_name": "Lamp",
                    "category_id": 1,
                    "actual_price": 5,
                    "currency": "EUR",
                }
            ],
            STAGED_RATES: [
                (MONDAY - timedelta(days), "USD", "EUR", 2) for days in (0, 1)
            ],
        },
    )
    merged = merge_extracts(
        spark, [source, replace(source, load_time=TUESDAY)], tmp_path
    )
    reloaded = full_load(
        spark,
        replace(source, load_time=WEDNESDAY),
        tmp_path,
        LoadOptions(every_quote=False),
    )
    for entity, source_id in ((CATEGORY, 1), (PRODUCT, 1), (RATE, 2)):
        (old,), (new,) = collect_rows(merged.history(entity)), collect_rows(
            reloaded.history(entity)
        )
        assert old[-5:] == (MONDAY, OPEN_END_TIME, source_id, 1, None)
        assert (
            new[-5:] == (WEDNESDAY, OPEN_END_TIME, source_id, 3, None)
            and new[0] > old[0]
        )


def test_failed_run_keeps_committed_tables_and_resumes_with_same_run_id(
    spark, tmp_path
):
    valid_extract = extract(
        spark, MONDAY, {CATEGORIES: [(1, "Home")], USERS: [("u", "Sam")]}
    )
    failing_df = spark.range(1).selectExpr(
        "'u' AS user_id", "raise_error('connection lost') AS user_name"
    )
    failing_extract = Extract(MONDAY, {**valid_extract.tables, USERS: failing_df})
    with pytest.raises(Exception, match="connection lost"):
        merge_extracts(spark, [failing_extract], tmp_path)
    assert Warehouse.at(spark, tmp_path).pending == ["users"]
    with pytest.raises(ValueError, match="must finish"):
        merge_extracts(spark, [replace(valid_extract, load_time=TUESDAY)], tmp_path)

    (resumed,) = merge_run_by_run(spark, [valid_extract], tmp_path)
    assert (
        collect_rows(resumed.history(USER), "insert_id")
        == collect_rows(resumed.history(CATEGORY), "insert_id")
        == [(1,)]
    )
    with pytest.raises(ValueError, match="older than the last run"):
        merge_extracts(
            spark, [replace(valid_extract, load_time=MONDAY - timedelta(1))], tmp_path
        )
    with pytest.raises(Exception, match="connection lost"):
        full_load(spark, failing_extract, tmp_path)
    assert (
        merge_extracts(spark, [valid_extract], tmp_path).snapshot.version
        == resumed.snapshot.version
    )


def test_load_requires_parent_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="without categories"):
        merge_extracts(spark, [extract(spark, MONDAY, {PRODUCTS: []})], tmp_path)


def test_merge_closes_only_adopted_open_version_with_highest_key(spark, tmp_path):
    existing_rows = [
        (4, 1, "Home", MONDAY, OPEN_END_TIME, 1, 7, None),
        (9, 1, "House", MONDAY, OPEN_END_TIME, 1, None, None),
    ]
    adopt_history(
        spark, {CATEGORY: create_df(spark, CATEGORY_HISTORY, existing_rows)}, tmp_path
    )
    merged = merge_extracts(
        spark,
        [extract(spark, TUESDAY, {CATEGORIES: [(1, "Home")]})],
        tmp_path,
        LoadOptions(gap_free_keys=True),
    )
    assert_same_rows(
        merged.history(CATEGORY),
        [
            existing_rows[0],
            (9, 1, "House", MONDAY, TUESDAY, 1, None, 8),
            (10, 1, "Home", TUESDAY, OPEN_END_TIME, 1, 8, None),
        ],
    )


@pytest.mark.parametrize("late", [0, 2, 3])
def test_backfill_handles_all_insert_update_delete_sequences(spark, tmp_path, late):
    rows = [
        ("".join(names), name, load_time)
        for names in combinations("ab-", repeat=len(RUN_TIMES))
        for name, load_time in zip(names, RUN_TIMES)
        if name != "-"
    ]
    input_dir = write_data(tmp_path / "data", {USER_EXTRACTS: rows})
    extracts = read_extracts(spark, input_dir, USERS)
    late_extract = extracts.pop(late)
    before = merge_extracts(spark, extracts, tmp_path / "warehouse")
    after = backfill(before, USER, late_extract)

    intervals = queries.select_version_columns(
        after, USER, "user_id", "user_name"
    ).drop("insert_id", "update_id")
    assert_matches_sql(intervals, input_dir, expected_sql.USER_NAME_INTERVALS)
    versions = after.history(USER).collect()
    run_ids = {run.load_time: run.run_id for run in after.runs}
    assert all(
        (v.insert_id, v.update_id) == (run_ids[v.start_date], run_ids.get(v.end_date))
        for v in versions
    )
    assert len({version.users_sk for version in versions}) == len(versions)
    assert {version[:3] for version in before.history(USER).collect()} <= {
        version[:3] for version in versions
    }
    open_counts = dict(
        collect_rows(
            after.run_summary().filter("table_name = 'users'"),
            "load_time",
            "open_count",
        )
    )
    assert open_counts == {
        load_time: sum(row[2] == load_time for row in rows) for load_time in RUN_TIMES
    }


def lamps(spark, load_time, **descriptions):
    rows = [
        {
            "product_id": product_id,
            "product_name": "Lamp",
            "category_id": 1,
            "actual_price": 5,
            "about_product": description,
        }
        for product_id, description in descriptions.items()
    ]
    return extract(spark, load_time, {CATEGORIES: [(1, "Home")], PRODUCTS: rows})


def test_backfill_that_would_orphan_child_rows_is_rejected(spark, tmp_path):
    warehouse = merge_extracts(
        spark, [lamps(spark, MONDAY, p="a"), lamps(spark, WEDNESDAY, p="a")], tmp_path
    )
    with pytest.raises(ValueError, match="stored products point to"):
        backfill(
            warehouse, CATEGORY, extract(spark, TUESDAY, {CATEGORIES: [(1, "House")]})
        )


def test_incremental_load_writes_only_changed_rows_until_compaction(spark, tmp_path):
    def merge_day(day, description):
        return merge_extracts(
            spark,
            [lamps(spark, MONDAY + timedelta(day), p=description, q="same")],
            tmp_path,
        )

    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    merge_day(0, None)
    initial_row_count = count_stored_rows()
    merge_day(1, None)
    assert count_stored_rows() == initial_row_count

    descriptions = [None, "", *"abcdef"]
    states = [
        merge_day(day, description)
        for day, description in enumerate(descriptions[1:], 2)
    ]
    assert [state.table(PRODUCT).stored_rows for state in states] == [
        3,
        4,
        5,
        6,
        7,
        8,
        2,
    ]
    for state, version_count in ((states[-2], 7), (states[-1], 8)):
        versions = collect_rows(
            state.history(PRODUCT).filter("product_id = 'p'").orderBy("start_date"),
            "about_product",
            "update_id",
        )
        assert versions == list(zip(descriptions, [*range(3, version_count + 2), None]))
    assert merge_day(9, descriptions[-1]).table(PRODUCT) == states[-1].table(PRODUCT)


def test_archiving_moves_versions_unchanged_and_is_idempotent(spark, tmp_path):
    extracts = [
        lamps(spark, MONDAY, p="a"),
        lamps(spark, TUESDAY, p="a", q="b"),
        lamps(spark, WEDNESDAY, p="a"),
    ]
    before = merge_extracts(spark, extracts, tmp_path)
    after = archive_versions(before, WEDNESDAY)
    [archived] = after.snapshot.read(PRODUCT.archive).collect()
    assert_same_rows(
        [*collect_rows(after.history(PRODUCT)), tuple(archived)],
        before.history(PRODUCT),
    )
    assert archive_versions(after, WEDNESDAY).snapshot.folders(
        PRODUCT.archive
    ) == after.snapshot.folders(PRODUCT.archive)
    merged = merge_extracts(
        spark, [lamps(spark, WEDNESDAY + timedelta(1), q="b")], tmp_path
    )
    [reinserted] = merged.current(PRODUCT).collect()
    assert reinserted.products_sk > archived.products_sk and reinserted.insert_id == 4
