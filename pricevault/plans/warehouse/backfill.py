"""Backfill a late-arriving extract into a history table that already contains later runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import time_sql
from pricevault.operators.keys import unique_key
from pricevault.operators.rows import union_all
from pricevault.operators.versions import LoadRun, ScdSpec, build_initial_versions
from pricevault.plans.warehouse.entities import Entity
from pricevault.plans.warehouse.state import Warehouse, build_run_ledger
from pricevault.plans.warehouse.table_load import rewrite_table, with_parent_keys
from pricevault.sources.tables import Extract


def backfill(warehouse: Warehouse, entity: Entity, extract: Extract) -> Warehouse:
    """Rewrite the history of a table without parents as if the extract had arrived on time.

    Only the stored history, the run times and the late extract are read. The late run gets the
    next run ID. Splitting a version gives its later segment a new surrogate key, and child foreign
    keys are not updated, so a table with non-empty child tables is rejected.
    """
    if entity.parents:
        raise ValueError(
            f"{entity.name} has parents, whose versions would have to be worked in too"
        )
    if children := [
        child.name
        for child in entity.children
        if not warehouse.history(child).isEmpty()
    ]:
        raise ValueError(
            f"the stored {' and '.join(children)} point to versions of {entity.name}: merge all anew"
        )
    if extract.load_time.isoformat() <= warehouse.snapshot.state.get(
        "archived_until", ""
    ):
        raise ValueError(f"the versions of {extract.load_time} may have been archived")
    if warehouse.pending:
        raise ValueError(f"warehouse run {warehouse.last_run_id} has not finished")
    runs_by_time = {run.load_time: run for run in warehouse.runs}
    late_run = runs_by_time.get(
        extract.load_time, LoadRun(warehouse.last_run_id + 1, extract.load_time)
    )
    next_run = next(
        (run for run in warehouse.runs if run.load_time > late_run.load_time), None
    )

    key = entity.history.key
    source = build_initial_versions(
        with_parent_keys(extract.tables[entity.source], {}), entity.tracking, late_run
    )
    corrected = _splice_late_versions(
        warehouse.history(entity),
        entity.history.conform(source),
        entity.tracking,
        late_run,
        next_run,
    )
    last_key = warehouse.last_key(entity)
    table, _ = rewrite_table(
        warehouse.store,
        entity,
        corrected.withColumn(key, F.coalesce(key, unique_key(last_key))),
    )
    return Warehouse(
        warehouse.snapshot.commit(
            replace={**table.replaced_tables(entity), entity.past: table.past},
            runs=build_run_ledger([*warehouse.runs, late_run]),
            last_run_id=max(warehouse.last_run_id, late_run.run_id),
            **replace(table, last_key=max(last_key, table.last_key)).counters(entity),
        )
    )


def _close_at_run(versions: DataFrame, run: LoadRun) -> DataFrame:
    return versions.withColumns(
        {"end_date": F.expr(time_sql(run.load_time)), "update_id": F.lit(run.run_id)}
    )


def _splice_late_versions(
    history: DataFrame,
    late_versions: DataFrame,
    spec: ScdSpec,
    late_run: LoadRun,
    next_run: LoadRun | None,
) -> DataFrame:
    """Replace the history between ``late_run`` and ``next_run`` with the late-arriving versions.

    Each key has at most three segments to merge. Versions that don't touch the interval aren't shuffled.
    """
    is_affected = spans_late_run = (
        f"start_date <= {time_sql(late_run.load_time)} AND end_date >= {time_sql(late_run.load_time)}"
    )
    segments = [
        _close_at_run(history.filter(spans_late_run), late_run).filter(
            "start_date < end_date"
        )
    ]
    if next_run is None:
        segments.append(late_versions)
    else:
        next_run_time = time_sql(next_run.load_time)
        spans_next_run = f"start_date <= {next_run_time} AND end_date > {next_run_time}"
        reopen_columns = {
            "start_date": F.expr(next_run_time),
            "insert_id": F.lit(next_run.run_id),
        }
        retained_key = F.expr(
            f"IF(start_date >= {time_sql(late_run.load_time)}, {spec.surrogate_key}, NULL)"
        )
        segments.append(_close_at_run(late_versions, next_run))
        segments.append(
            history.filter(spans_next_run).withColumns(
                {**reopen_columns, spec.surrogate_key: retained_key}
            )
        )
        is_affected = f"({spans_late_run}) OR ({spans_next_run})"

    window = f"OVER (PARTITION BY {spec.key} ORDER BY start_date)"
    values = f"struct({', '.join(spec.values)})"
    extends_previous = (
        f"lag(end_date) {window} <=> start_date AND lag({values}) {window} <=> {values}"
    )
    merged = (
        union_all(segments)
        .selectExpr("*", f"{extends_previous} AS continues")
        .selectExpr("*", f"count_if(NOT continues) {window} AS stretch")
        .groupBy(spec.key, "stretch", *spec.values)
        .agg(
            F.max(spec.surrogate_key).alias(spec.surrogate_key),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.min_by("source_id", "start_date").alias("source_id"),
            F.min_by("insert_id", "start_date").alias("insert_id"),
            F.max_by("update_id", "start_date").alias("update_id"),
        )
    )
    return history.filter(f"NOT ({is_affected})").unionByName(merged.drop("stretch"))
