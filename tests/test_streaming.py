import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricevault.plans.warehouse.entities import PRODUCT
from pricevault.plans.warehouse.queries import select_version_columns
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    CATALOG_LINES,
    CATEGORY_EXTRACTS,
    COUNT,
    PRODUCT_EXTRACTS,
    RATE_RESPONSES,
    USERS,
    Table,
)
from pricevault.sources.scratch import new_scratch_path
from pricevault.sources.store import TableStore
from pricevault.sources.tables import read_latest, read_table
from pricevault.streaming import catalog, expected_sql, queries, rates, sinks
from pricevault.streaming.landing import read_landing, replay
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    name_of,
    run_sql,
)

EXPECTED = {
    queries.stream_stage_rates: expected_sql.STAGED_FEED,
    queries.stream_latest_rates: expected_sql.LATEST_RATE_PER_PAIR,
    queries.stream_hourly_rate_bars: expected_sql.HOURLY_RATE_BARS,
    queries.stream_catalog_users: expected_sql.USERS_WITH_ADDITIONS,
    queries.stream_history_merge: expected_sql.STREAMED_PRODUCT_HISTORY,
    queries.stream_price_alerts: expected_sql.PRICE_ALERTS,
    queries.stream_report_totals: expected_sql.TOTALS_BY_DATE_CATEGORY_AND_COUNTRY,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_expected_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED[query])
    assert not spark.streams.active


def test_user_name_comes_from_lowest_line_number_even_if_it_arrives_last(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace({USERS: read_latest(spark, awkward_dir, USERS)})
    lines = read_table(spark, awkward_dir, CATALOG_LINES)
    replay(
        lines,
        CATALOG_LINES,
        F.expr("IF(line_no > 600, 1, 2)"),
        lambda stream: catalog.grow_users(stream, tmp_path),
    )
    assert store.snapshot().state["batch_id"] == 1
    assert_matches_sql(
        catalog.read_users(store.snapshot()),
        awkward_dir,
        expected_sql.USERS_WITH_ADDITIONS,
    )


def test_price_alerts_are_independent_of_batch_boundaries(spark, awkward_dir, tmp_path):
    products = read_table(spark, awkward_dir, PRODUCT_EXTRACTS)
    batch_number = F.expr(
        "IF(string(extracted_at) || product_id < '2025-03-31 01:00:00q2', 1, 2)"
    )
    replay(
        products,
        PRODUCT_EXTRACTS,
        batch_number,
        lambda stream: catalog.alert_on_prices(stream, tmp_path),
    )
    alerts = TableStore(spark, tmp_path).snapshot().read(catalog.PRICE_ALERTS)
    assert_matches_sql(alerts, awkward_dir, expected_sql.PRICE_ALERTS)


@pytest.mark.parametrize(
    "keep, read, sql",
    [
        (rates.keep_hourly_bars, rates.read_hourly_bars, expected_sql.HOURLY_RATE_BARS),
        (
            rates.keep_latest_rates,
            lambda snapshot: snapshot.read(rates.LATEST_RATES),
            expected_sql.LATEST_RATE_PER_PAIR,
        ),
    ],
    ids=["bars", "latest"],
)
def test_post_commit_crash_and_redelivery_do_not_create_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, keep, read, sql
):
    responses = read_table(spark, awkward_dir, RATE_RESPONSES)
    landing_dir = str(tmp_path / "landing")
    commit_batch = sinks.commit_batch

    def run_stream():
        writer = keep(
            read_landing(spark, landing_dir, RATE_RESPONSES), str(tmp_path / "store")
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def commit_and_crash(*args):
        commit_batch(*args)
        raise RuntimeError("power cut")

    responses.filter("response_id > 80").write.parquet(f"{landing_dir}/first")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(sinks, "commit_batch", commit_and_crash)
        run_stream()
    responses.filter("response_id < 120").write.parquet(f"{landing_dir}/second")
    run_stream()
    assert_matches_sql(
        read(TableStore(spark, tmp_path / "store").snapshot()), awkward_dir, sql
    )


def test_extract_is_merged_only_when_complete_and_late_rows_fail_the_stream(
    spark, awkward_dir, tmp_path
):
    categories = read_table(spark, awkward_dir, CATEGORY_EXTRACTS)
    landing_dir = str(tmp_path / "landing")
    deliveries = catalog.with_completion_markers(
        read_table(spark, awkward_dir, PRODUCT_EXTRACTS)
    )

    def ingest_rows(condition):
        deliveries.filter(condition).write.parquet(landing_dir, "append")
        stream = read_landing(spark, landing_dir, catalog.PRODUCT_DELIVERIES)
        writer = catalog.merge_product_extracts(
            stream, categories, str(tmp_path / "warehouse")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return Warehouse.at(spark, tmp_path / "warehouse")

    assert not ingest_rows("product_id IS NULL OR product_id < 'q2'").runs
    columns, _ = run_sql(awkward_dir, expected_sql.STREAMED_PRODUCT_HISTORY)
    history = select_version_columns(
        ingest_rows("product_id >= 'q2'"), PRODUCT, *columns[:-4]
    )
    assert_matches_sql(history, awkward_dir, expected_sql.STREAMED_PRODUCT_HISTORY)
    with pytest.raises(Exception, match="arrived after the run"):
        ingest_rows("product_id = 'p1'")


def test_single_row_batch_rewrites_one_bucket_unless_bucket_count_changes(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)

    def commit_users(batch_id, names, num_buckets):
        def merge_batch(snapshot, batch_df):
            affected = sinks.AffectedBuckets(snapshot, USERS, batch_df, num_buckets)
            return {USERS: affected.replaced_by(affected.rows.union(batch_df))}

        sinks.commit_batch(
            create_df(spark, USERS, [(name, name) for name in names]),
            batch_id,
            tmp_path,
            merge_batch,
        )
        return set(store.snapshot().folders(USERS))

    first = commit_users(0, map(str, range(99)), 4)
    second = commit_users(1, ["new"], 4)
    third = commit_users(2, ["newer"], 3)
    assert (
        len(first),
        len(second),
        len(first & second),
        len(third),
        len(second & third),
    ) == (4, 4, 3, 3, 0)
    assert (
        store.snapshot().read(USERS).distinct().count()
        == store.snapshot().read(USERS).count()
        == 101
    )


def test_tiered_compaction_limits_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLDERS_PER_TIER", 3)
    store = TableStore(spark, tmp_path)
    folder_counts = []

    def append_batch(snapshot, batch_df):
        return {
            USERS: sinks.append_and_compact(
                snapshot, USERS, store.write(USERS, batch_df).folders
            )
        }

    for batch_id in range(10):
        sinks.commit_batch(
            create_df(spark, USERS, [(str(batch_id), "Sam")]),
            batch_id,
            tmp_path,
            append_batch,
        )
        folder_counts.append(len(store.snapshot().folders(USERS)))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(
        store.snapshot().read(USERS), [(str(batch_id), "Sam") for batch_id in range(10)]
    )


def test_backlog_is_split_into_batches_regardless_of_file_age(spark, tmp_path):
    for i in range(3):
        path = tmp_path / f"{i}.parquet"
        pq.write_table(create_arrow_table(USERS, [(str(i), "Sam")]), path)
        os.utime(path, (0, 10**9 + i * 10**7))
    batch_sizes = []
    writer = sinks.checkpointed_writer(
        read_landing(spark, tmp_path, USERS, batch_bytes=1),
        new_scratch_path(spark, "store"),
    )
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_merge_summary_rewrites_only_affected_months(spark, tmp_path):
    visits = Table("visits", {"day": "date", "count": COUNT})
    january = date(2025, 1, 5)
    february = date(2025, 2, 5)
    store = TableStore(spark, tmp_path)

    def merge_batch(snapshot, batch_df):
        return {
            visits: sinks.merge_summary(
                snapshot,
                visits,
                batch_df,
                ["day"],
                "day",
                [F.sum("count").alias("count")],
            )
        }

    sinks.commit_batch(
        create_df(spark, visits, [(january, 1), (february, 2)]),
        0,
        tmp_path,
        merge_batch,
    )
    initial_folders = store.snapshot().folders(visits)
    sinks.commit_batch(
        create_df(spark, visits, [(february, 3)]), 1, tmp_path, merge_batch
    )
    assert_same_rows(store.snapshot().read(visits), [(january, 1), (february, 5)])
    assert [
        folder in store.snapshot().folders(visits) for folder in initial_folders
    ] == [True, False]
