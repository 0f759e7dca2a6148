"""Entry points that write to a stored warehouse.

A run loads the entities whose source tables are present in its extract. Independent tables are
computed concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators.keys import greatest
from pricevault.operators.rows import union_all
from pricevault.operators.sizing import avoid_broadcast_unless_tiny
from pricevault.operators.skew import skew_join
from pricevault.operators.versions import LoadRun
from pricevault.plans.warehouse.backlog import Backlog
from pricevault.plans.warehouse.entities import ENTITIES, PRODUCT, RATE, Entity
from pricevault.plans.warehouse.state import LoadedTable, Warehouse, build_run_ledger
from pricevault.plans.warehouse.table_load import (
    LoadOptions,
    add_backlog,
    import_history_table,
    compact_table,
    load_table,
    source_rows,
)
from pricevault.session import job_pool, run_concurrently
from pricevault.sources.tables import Extract

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _MergeStep:
    """A single table merge within a run, and the tables still pending after it."""

    extract: Extract
    run: LoadRun
    entity: Entity
    pending: list[str]


def full_load(
    spark: SparkSession,
    extract: Extract,
    warehouse_dir: str,
    options: LoadOptions = LoadOptions(),
    after_run_id: int = 0,
) -> Warehouse:
    """Overwrite all history with initial versions of the extract's rows, in a single commit.

    The new run id follows the greater of the last stored run id and ``after_run_id``. Surrogate
    keys continue from the stored ones.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    run = LoadRun(max(warehouse.last_run_id, after_run_id) + 1, extract.load_time)
    empty_tables = {
        entity: LoadedTable(warehouse.last_key(entity)) for entity in ENTITIES
    }
    empty_tables[RATE] = replace(empty_tables[RATE], backlog=Backlog())
    futures: dict[Entity, Future] = {}

    def load_entity(entity: Entity) -> LoadedTable:
        parents = {parent: futures[parent].result() for parent in entity.parents}
        source = source_rows(entity, extract)
        table = load_table(
            warehouse.store, entity, source, run, empty_tables[entity], parents, options
        )
        if entity is RATE and options.every_quote:
            return add_backlog(
                warehouse.store,
                table,
                parents[PRODUCT],
                extract.tables[RATE.source],
                run,
                options,
            )
        return table

    with job_pool(spark) as submit:
        for entity in _get_extract_entities(extract):
            futures[entity] = submit(load_entity, entity)
        loaded_tables = {entity: future.result() for entity, future in futures.items()}
    return _replace_all_tables(
        warehouse,
        empty_tables | loaded_tables,
        runs=build_run_ledger([run]),
        last_run_id=run.run_id,
    )


def adopt_history(
    spark: SparkSession, histories: Mapping[Entity, DataFrame], warehouse_dir: str
) -> Warehouse:
    """Initialize a warehouse from existing history tables, so that merges continue their run ids and keys.

    Data quality issues are imported as is. See ``import_history_table`` for which versions count as open.
    Rates need no ``product_id``: it is looked up from their product version, and a rate with no matching
    version is treated as closed. New surrogate keys also start above any foreign key in the child tables,
    so a dangling reference never resolves to an unrelated row.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    if warehouse.snapshot.version:
        raise ValueError(f"{warehouse_dir} already holds a warehouse")
    if RATE in histories:
        products = avoid_broadcast_unless_tiny(
            histories[PRODUCT].selectExpr("products_sk AS product_sk", "product_id")
        )
        rates = skew_join(
            histories[RATE].drop("product_id"),
            products,
            "product_sk",
            RATE.history.key,
            "left",
        )
        histories = {**histories, RATE: rates}

    def import_entity(entity: Entity) -> tuple[LoadedTable, int | None]:
        table, run_id = import_history_table(warehouse.store, entity, histories[entity])
        foreign_key = f"{entity.noun}_sk"
        child_refs = [
            histories[child].select(foreign_key)
            for child in entity.children
            if child in histories
        ]
        last_key = (
            max(table.last_key, greatest(union_all(child_refs), foreign_key))
            if child_refs
            else table.last_key
        )
        return replace(table, last_key=last_key), run_id

    import_results = run_concurrently(
        spark, [partial(import_entity, entity) for entity in histories]
    )
    loaded_tables = {
        entity: table for entity, (table, _) in zip(histories, import_results)
    }
    last_run_id = max(
        (run_id for _, run_id in import_results if run_id is not None), default=0
    )
    return _replace_all_tables(
        warehouse, loaded_tables, runs=[], last_run_id=last_run_id
    )


def merge_extracts(
    spark: SparkSession,
    extracts: Iterable[Extract],
    warehouse_dir: str,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Merge one or more extracts into the stored warehouse and return its final state."""
    for warehouse in merge_run_by_run(spark, extracts, warehouse_dir, options):
        log.info("finished warehouse run %d", warehouse.last_run_id)
    return Warehouse.at(spark, warehouse_dir)


def merge_run_by_run(
    spark: SparkSession,
    extracts: Iterable[Extract],
    warehouse_dir: str,
    options: LoadOptions = LoadOptions(),
    stop_after: Entity | None = None,
) -> Iterator[Warehouse]:
    """Merge extracts in chronological order, yielding the warehouse after each completed run.

    Each table is committed atomically, parents first. Runs are identified by load time: an
    interrupted run resumes its uncommitted tables under the same run id, and a completed run is
    skipped. ``stop_after`` ends the last run early, once that table is committed.

    A table's merge starts as soon as its previous merge and its parents are written, so runs for
    several extracts overlap while the commits stay in order.
    """
    warehouse = initial = Warehouse.at(spark, warehouse_dir)
    steps = _plan_remaining_steps(initial, extracts)
    if stop_after is not None and steps:
        deferred_entities = ENTITIES[ENTITIES.index(stop_after) + 1 :]
        steps = [
            step
            for step in steps
            if step.run != steps[-1].run or step.entity not in deferred_entities
        ]

    def merge_table(
        step: _MergeStep, prior_futures: Mapping[Entity, Future]
    ) -> LoadedTable:
        def get_table_state(entity: Entity) -> LoadedTable:
            return (
                prior_futures[entity].result()
                if entity in prior_futures
                else initial.table(entity)
            )

        source = source_rows(step.entity, step.extract)
        target = get_table_state(step.entity)
        if target.current and not target.stored_rows:
            # Tables written before version 0.2 have no counters or digests. Compaction adds both.
            target = compact_table(initial.store, step.entity, target)
        parents = {parent: get_table_state(parent) for parent in step.entity.parents}
        return load_table(
            initial.store, step.entity, source, step.run, target, parents, options
        )

    with job_pool(spark) as submit:
        latest_futures: dict[Entity, Future] = {}
        futures = []
        for step in steps:
            latest_futures[step.entity] = submit(
                merge_table, step, dict(latest_futures)
            )
            futures.append(latest_futures[step.entity])
        for step, future in zip(steps, futures):
            warehouse = _commit_step(warehouse, step, future.result())
            if not step.pending:
                yield warehouse


def _get_extract_entities(extract: Extract) -> list[Entity]:
    entities = [entity for entity in ENTITIES if entity.source in extract.tables]
    for entity in entities:
        if missing_parents := [
            parent.name for parent in entity.parents if parent not in entities
        ]:
            raise ValueError(
                f"{entity.name} can't be loaded without {' and '.join(missing_parents)}"
            )
    return entities


def _plan_remaining_steps(
    warehouse: Warehouse, extracts: Iterable[Extract]
) -> list[_MergeStep]:
    runs, pending, last_run_id = (
        warehouse.runs,
        warehouse.pending,
        warehouse.last_run_id,
    )
    steps = []
    for extract in sorted(extracts, key=lambda extract: extract.load_time):
        entities = _get_extract_entities(extract)
        if pending and extract.load_time == runs[-1].load_time:
            entities = [entity for entity in entities if entity.name in pending]
            if len(entities) < len(pending):
                raise ValueError(
                    f"the run of {extract.load_time} still needs {', '.join(pending)}"
                )
            pending = []
        elif any(extract.load_time == run.load_time for run in runs):
            log.info(
                "the extract of %s was merged before and is passed over",
                extract.load_time,
            )
            continue
        elif pending:
            raise ValueError(
                f"the run of {runs[-1].load_time} must finish before another one starts"
            )
        elif runs and extract.load_time < runs[-1].load_time:
            raise ValueError(
                f"the extract of {extract.load_time} is older than the last run: backfill it"
            )
        else:
            last_run_id += 1
            runs.append(LoadRun(last_run_id, extract.load_time))
        table_names = [entity.name for entity in entities]
        steps += [
            _MergeStep(extract, runs[-1], entity, table_names[i:])
            for i, entity in enumerate(entities, 1)
        ]
    return steps


def _commit_step(
    warehouse: Warehouse, step: _MergeStep, table: LoadedTable
) -> Warehouse:
    entity = step.entity
    if table.skipped:
        log.info(
            "run %d skipped %s for want of a parent: see %s",
            step.run.run_id,
            entity.name,
            entity.skipped.name,
        )
    return Warehouse(
        warehouse.snapshot.commit(
            replace=table.replaced_tables(entity),
            append=table.added_folders(entity),
            runs=build_run_ledger([*warehouse.runs, step.run]),
            last_run_id=step.run.run_id,
            pending=step.pending,
            **table.counters(entity),
        )
    )


def _replace_all_tables(
    warehouse: Warehouse, loaded_tables: Mapping[Entity, LoadedTable], **state: Any
) -> Warehouse:
    folders_by_table = {}
    for entity, table in loaded_tables.items():
        folders_by_table |= table.replaced_tables(entity) | table.added_folders(entity)
        state |= table.counters(entity)
    return Warehouse(
        warehouse.snapshot.commit(replace=folders_by_table, pending=[], **state)
    )
