"""End-to-end jobs for one deployment: initial load, legacy migration and nightly load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricevault.plans.catalog.load import load_catalog
from pricevault.plans.changes.batch import apply_changes
from pricevault.plans.star.load import (
    STAR_TABLES,
    adopt_star,
    load_star_incrementally,
    rebuild_star,
)
from pricevault.plans.warehouse.entities import ENTITIES, Entity
from pricevault.plans.warehouse.load import adopt_history, full_load, merge_run_by_run
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import LoadOptions
from pricevault.schemas import OPERATIONAL_TABLES, STAGED_RATES, Table
from pricevault.session import run_concurrently
from pricevault.sources.store import Snapshot, TableStore
from pricevault.sources.tables import Extract, build_extract


class Home:
    """The directory layout of one deployment."""

    def __init__(self, root: str):
        root = str(root).rstrip("/")
        self.operational = f"{root}/operational"
        self.staging = f"{root}/staging"
        self.warehouse = f"{root}/warehouse"
        self.star = f"{root}/star"

    def tables(self, spark: SparkSession) -> dict[Table, DataFrame]:
        """Return the operational, staging, history and star tables as of their latest commits."""
        warehouse = Warehouse.at(spark, self.warehouse)
        tables = {entity.history: warehouse.history(entity) for entity in ENTITIES}
        tables_by_dir = {
            self.operational: OPERATIONAL_TABLES,
            self.staging: [STAGED_RATES],
            self.star: STAR_TABLES,
        }
        for store_dir, store_tables in tables_by_dir.items():
            snapshot = TableStore(spark, store_dir).snapshot()
            tables |= {table: snapshot.read(table) for table in store_tables}
        return tables


def run_initial_load(
    catalog: DataFrame,
    staged_rates: DataFrame,
    home: Home,
    load_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> Snapshot:
    """Load a catalog file, then fully load the warehouse and star schema. Return the star snapshot."""
    return load_in_full(
        build_extract(load_catalog(catalog, home.operational), staged_rates, load_time),
        home,
        options,
    )


def load_in_full(
    extract: Extract, home: Home, options: LoadOptions = LoadOptions()
) -> Snapshot:
    """Rebuild the warehouse and star schema from a single extract. Return the star snapshot."""
    spark = extract.tables[STAGED_RATES].sparkSession
    full_load(spark, extract, home.warehouse, options)
    return rebuild_star(spark, home.warehouse, home.star)


def migrate_legacy_tables(
    spark: SparkSession, tables: Mapping[Table, DataFrame], home: Home
) -> Snapshot:
    """Copy legacy history and star tables to a new deployment, ready for nightly runs. Return the star snapshot."""
    histories = {entity: tables[entity.history] for entity in ENTITIES}
    jobs = [
        partial(adopt_history, spark, histories, home.warehouse),
        partial(adopt_star, tables, home.star),
    ]
    return run_concurrently(spark, jobs)[1]


def run_life_cycle(
    extract: Extract, requests: DataFrame, home: Home, nightly_load_time: datetime
) -> tuple[Snapshot, Snapshot]:
    """Run a full load, a change batch and a nightly load. Return the star snapshot after each load."""
    spark = requests.sparkSession
    jobs = [
        partial(load_in_full, extract, home),
        partial(apply_changes, extract.tables, requests, home.operational),
    ]
    initial_star, updated_source = run_concurrently(spark, jobs)
    return initial_star, run_nightly(
        spark,
        [
            build_extract(
                updated_source, extract.tables[STAGED_RATES], nightly_load_time
            )
        ],
        home,
    )


def run_nightly(
    spark: SparkSession,
    extracts: Iterable[Extract],
    home: Home,
    options: LoadOptions = LoadOptions(),
    *,
    earlier_facts: DataFrame | None = None,
    stop_after: Entity | None = None,
) -> Snapshot:
    """Merge each extract into the warehouse and incrementally load the star schema. Return the star snapshot.

    Safe to restart at any point with the same extracts. If the star schema lags behind a completed
    warehouse run, it is brought up to date first. Completed work is not repeated.
    """
    warehouse = Warehouse.at(spark, home.warehouse)
    if warehouse.runs and not warehouse.pending:
        load_star_incrementally(warehouse, home.star, earlier_facts)
    for warehouse in merge_run_by_run(
        spark, extracts, home.warehouse, options, stop_after
    ):
        load_star_incrementally(warehouse, home.star, earlier_facts)
    return TableStore(spark, home.star).snapshot()
