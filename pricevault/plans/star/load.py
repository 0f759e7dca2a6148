"""Entry points that write to a stored star schema. Each call makes at most one commit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators.keys import greatest, number_rows, unique_key
from pricevault.plans.star import facts
from pricevault.plans.star.dimensions import (
    DIMENSIONS,
    AppendableTable,
    add_dates,
    adopt_dimension,
    commit_tables,
    grow_dimension,
)
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import DIM_DATE, FACT_PRICING, PRICING_FACTS, Table
from pricevault.session import run_concurrently
from pricevault.sources.store import Snapshot, TableStore
from pricevault.sources.tables import Extract

STAR_TABLES = (*DIMENSIONS, FACT_PRICING)


def rebuild_star(spark: SparkSession, warehouse_dir: str, star_dir: str) -> Snapshot:
    """Rebuild the dimension and fact tables from the warehouse's open versions."""
    store = TableStore(spark, star_dir)
    empty_tables = {table: AppendableTable(store, table) for table in STAR_TABLES}
    return _load(store.snapshot(), empty_tables, Warehouse.at(spark, warehouse_dir))


def adopt_star(tables: Mapping[Table, DataFrame], star_dir: str) -> Snapshot:
    """Initialize a star schema from existing tables, preserving their keys and any data quality issues."""
    store = TableStore(tables[FACT_PRICING].sparkSession, star_dir)
    snapshot = store.snapshot()
    if snapshot.version:
        raise ValueError(f"{star_dir} already holds a star")
    jobs = [
        partial(adopt_dimension, store, table, tables[table], tables[FACT_PRICING])
        for table in DIMENSIONS
    ]
    jobs.append(
        partial(AppendableTable(store, FACT_PRICING).append, tables[FACT_PRICING])
    )
    return commit_tables(snapshot, run_concurrently(store.spark, jobs))


def load_star_incrementally(
    warehouse: Warehouse, star_dir: str, earlier_facts: DataFrame | None = None
) -> Snapshot:
    """Append new dimension members, and facts whose (date, product, location) is not loaded yet.

    ``earlier_facts`` is a legacy fact table that uses natural keys. It is not copied: its dates seed
    the date dimension, new surrogate keys continue from its maximum, and its facts are excluded
    from the load. Pass it on every call, including the first.
    """
    star = TableStore(warehouse.store.spark, star_dir).snapshot()
    last_loaded_run_id = star.state.get("run_id")
    if last_loaded_run_id == warehouse.last_run_id:
        return star
    tables = {table: AppendableTable.of(star, table) for table in STAR_TABLES}
    if earlier_facts is not None and last_loaded_run_id is None:
        tables[DIM_DATE] = add_dates(tables[DIM_DATE], earlier_facts)
        tables[FACT_PRICING] = replace(
            tables[FACT_PRICING], last_key=greatest(earlier_facts, "pricing_sk")
        )
    return _load(star, tables, warehouse, earlier_facts, last_loaded_run_id)


def load_dimensions_incrementally(
    warehouse: Warehouse, star_dir: str, dimensions: Iterable[Table]
) -> Snapshot:
    """Append new members to the given dimensions without loading facts."""
    star = TableStore(warehouse.store.spark, star_dir).snapshot()
    jobs = [
        partial(grow_dimension, AppendableTable.of(star, table), warehouse)
        for table in dimensions
    ]
    return commit_tables(star, run_concurrently(star.store.spark, jobs))


def add_calendar_dates(df: DataFrame, star_dir: str) -> Snapshot:
    """Add the distinct ``full_date`` values of ``df`` to the date dimension."""
    star = TableStore(df.sparkSession, star_dir).snapshot()
    return commit_tables(star, [add_dates(AppendableTable.of(star, DIM_DATE), df)])


def append_missing_facts(
    extract: Extract, loaded_facts: DataFrame, additions_dir: str
) -> Snapshot:
    """Append the facts missing from ``loaded_facts`` for the extract's date to ``additions_dir``.

    Surrogate keys continue without gaps. Earlier additions count as loaded, so the call is idempotent.
    """
    additions = TableStore(loaded_facts.sparkSession, additions_dir).snapshot()
    existing = PRICING_FACTS.conform(loaded_facts).union(additions.read(PRICING_FACTS))
    missing = number_rows(
        facts.find_missing_facts(extract, existing),
        "pricing_sk",
        after=greatest(existing, "pricing_sk"),
    )
    return commit_tables(
        additions, [AppendableTable.of(additions, PRICING_FACTS).append(missing)]
    )


def _load(
    star: Snapshot,
    tables: Mapping[Table, AppendableTable],
    warehouse: Warehouse,
    earlier_facts: DataFrame | None = None,
    last_loaded_run_id: int | None = None,
) -> Snapshot:
    if warehouse.pending:
        raise ValueError(f"warehouse run {warehouse.last_run_id} has not finished")
    fact_table = tables[FACT_PRICING]
    *dimensions, candidates, date_rows = run_concurrently(
        star.store.spark,
        [
            *(
                partial(grow_dimension, tables[table], warehouse, last_loaded_run_id)
                for table in DIMENSIONS
            ),
            partial(facts.IncrementalFacts, warehouse, last_loaded_run_id),
            tables[DIM_DATE].read().select("date_sk", "full_date").collect,
        ],
    )
    # Every stored fact's date is already in the dimension, so facts for new dates need no duplicate check.
    dates = candidates.dates
    existing_dates = {key: day for key, day in date_rows if day in dates}

    if dates:
        new_facts = candidates.rows(
            {dimension.table: dimension.keys() for dimension in dimensions}
        )
        if existing_dates and earlier_facts is not None:
            new_facts = facts.exclude_existing_facts(
                new_facts,
                earlier_facts,
                facts.NATURAL_GRAIN,
                list(existing_dates.values()),
            )
        if existing_dates and fact_table.folders:
            loaded_facts = fact_table.read().filter(
                F.col("date_sk").isin(*existing_dates)
            )
            for dimension in (
                dimension
                for dimension in dimensions
                if dimension.table.key in facts.SURROGATE_GRAIN
            ):
                loaded_facts = dimension.with_main_keys(loaded_facts)
            new_facts = facts.exclude_existing_facts(
                new_facts, loaded_facts, facts.SURROGATE_GRAIN, list(existing_dates)
            )
        run_id = F.lit(warehouse.last_run_id)
        fact_table = fact_table.append(
            new_facts.withColumns(
                {"pricing_sk": unique_key(fact_table.last_key), "run_id": run_id}
            )
        )
    return commit_tables(star, [*dimensions, fact_table], run_id=warehouse.last_run_id)
