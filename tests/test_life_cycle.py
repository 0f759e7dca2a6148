"""End-to-end pipeline tests over multiple runs, verified against the row-by-row reference model."""

from datetime import timedelta

import pytest

from pricevault.operators.skew import HOT_GROUP_SETTING
from pricevault.plans.quality.integrity import find_violations
from pricevault.plans.star import queries
from pricevault.plans.star.load import STAR_TABLES
from pricevault.plans.star.runner import Home, run_nightly, migrate_legacy_tables
from pricevault.plans.warehouse.entities import ENTITIES
from pricevault.schemas import CATEGORIES, LOCATIONS, OPERATIONAL_TABLES, PRODUCTS
from pricevault.sources.inherited import read_legacy_tables
from pricevault.sources.tables import read_extracts
from tests.model import ReferenceModel, read_extract_rows
from tests.support import assert_same_rows, name_of, read_latest_rows, collect_rows
from tests.test_changes import SequentialChangeModel


def test_facts_match_model_after_full_load(spark, awkward_dir, configure):
    configure({HOT_GROUP_SETTING: "20"})
    model = ReferenceModel(awkward_dir)
    for index, extract in enumerate(
        read_extract_rows(awkward_dir, CATEGORIES, PRODUCTS, LOCATIONS)
    ):
        model.run(*extract, full_load=index == 0)
    assert len({fact[-1] for fact in model.facts}) > 1
    assert_same_rows(queries.star_after_full_load(spark, awkward_dir), model.facts)


def test_stored_dashboard_matches_model_before_and_after_change_batch(spark, data_dir):
    model = ReferenceModel(data_dir)
    load_time = read_extract_rows(data_dir, *OPERATIONAL_TABLES)[-1][0]
    model.run(
        load_time,
        {table: read_latest_rows(data_dir, table) for table in OPERATIONAL_TABLES},
        full_load=True,
    )
    initial_metrics = model.dashboard()
    model.run(load_time + timedelta(1), SequentialChangeModel(data_dir).tables)
    assert_same_rows(
        queries.change_batch_to_dashboard(spark, data_dir),
        initial_metrics + model.dashboard(),
    )


def test_changes_match_model_after_migration(spark, data_dir):
    model = ReferenceModel(data_dir)
    model.inherit(data_dir)
    for extract in read_extract_rows(data_dir, *OPERATIONAL_TABLES):
        model.run(*extract)
    expected = [
        (*key, counts["added"], counts["closed"])
        for key, counts in model.changes.items()
    ]
    assert_same_rows(queries.take_over_stored_warehouse(spark, data_dir), expected)


def test_new_keys_after_migration_are_unique_and_do_not_match_dangling_foreign_keys(
    spark, awkward_dir, tmp_path
):
    def collect_key_violations() -> list[tuple]:
        return collect_rows(
            find_violations(home.tables(spark)).filter(
                "rule IN ('primary_key', 'foreign_key')"
            )
        )

    home = Home(tmp_path)
    history_tables = [entity.history for entity in ENTITIES]
    migrate_legacy_tables(
        spark,
        read_legacy_tables(spark, awkward_dir, *history_tables, *STAR_TABLES),
        home,
    )
    legacy_violations = collect_key_violations()
    run_nightly(
        spark,
        read_extracts(spark, awkward_dir, *(entity.source for entity in ENTITIES))[:1],
        home,
    )
    assert legacy_violations
    assert_same_rows(collect_key_violations(), legacy_violations)


@pytest.mark.parametrize(
    "query",
    [
        queries.star_after_full_load,
        queries.take_over_stored_warehouse,
        queries.rebuild_star_from_history,
    ],
    ids=name_of,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
