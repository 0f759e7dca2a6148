"""Archive expired versions from the history tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import time_sql
from pricevault.operators.rows import union_all
from pricevault.plans.warehouse.entities import ENTITIES, Entity
from pricevault.plans.warehouse.state import Warehouse
from pricevault.plans.warehouse.table_load import compact_table
from pricevault.session import job_pool
from pricevault.sources.store import Written


def build_expiry_predicate(cutoff: datetime) -> str:
    return f"end_date <= {time_sql(cutoff)}"


def with_reference_counts(
    versions: DataFrame, entity: Entity, retained: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add ``holder_count``: the number of ``retained`` child versions that reference each version."""
    if not entity.children:
        return versions.withColumn("holder_count", F.lit(0).cast("long"))
    key = entity.history.key
    foreign_keys = union_all(
        retained[child].selectExpr(f"{entity.noun}_sk AS {key}")
        for child in entity.children
    )
    counts = foreign_keys.groupBy(key).agg(F.count("*").alias("holder_count"))
    return versions.join(counts, key, "left").fillna(0, ["holder_count"])


def archive_versions(warehouse: Warehouse, cutoff: datetime) -> Warehouse:
    """Move versions closed at or before ``cutoff`` to each table's archive, unchanged and in one commit.

    Versions referenced by a retained child are also retained, so children are processed before their
    parents. The warehouse's counters prevent archived keys and run IDs from being reused.
    """
    if warehouse.pending:
        raise ValueError(f"warehouse run {warehouse.last_run_id} has not finished")
    warehouse, jobs = _compact_closings(warehouse), dict[Entity, Future]()
    store = warehouse.store

    def read_retained(entity: Entity) -> DataFrame:
        return warehouse.current(entity).unionByName(
            store.read(entity.past, jobs[entity].result().part("stays"))
        )

    def split_closed_versions(entity: Entity) -> Written:
        retained_children = {child: read_retained(child) for child in entity.children}
        closed = warehouse.snapshot.read(entity.past)
        expired = with_reference_counts(
            closed.filter(build_expiry_predicate(cutoff)), entity, retained_children
        )
        versions = union_all(
            [expired, closed.filter(f"NOT {build_expiry_predicate(cutoff)}")]
        )
        return store.write(
            entity.past, versions, split_by="IF(holder_count = 0, 'archived', 'stays')"
        )

    with job_pool(store.spark) as submit:
        for entity in reversed(ENTITIES):
            jobs[entity] = submit(split_closed_versions, entity)
        write_results = {entity: job.result() for entity, job in jobs.items()}
    return Warehouse(
        warehouse.snapshot.commit(
            replace={
                entity.past: result.part("stays")
                for entity, result in write_results.items()
            },
            append={
                entity.archive: result.part("archived")
                for entity, result in write_results.items()
            },
            archived_until=max(
                warehouse.snapshot.state.get("archived_until", ""), cutoff.isoformat()
            ),
        )
    )


def _compact_closings(warehouse: Warehouse) -> Warehouse:
    for entity in (entity for entity in ENTITIES if warehouse.table(entity).closings):
        table = compact_table(warehouse.store, entity, warehouse.table(entity))
        changes = table.replaced_tables(entity), table.added_folders(entity)
        warehouse = Warehouse(
            warehouse.snapshot.commit(*changes, **table.counters(entity))
        )
    return warehouse
