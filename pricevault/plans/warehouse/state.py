"""Read access to a stored warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.times import time_sql
from pricevault.operators.rows import union_all
from pricevault.operators.sizing import avoid_broadcast_unless_tiny
from pricevault.operators.skew import HotKeys
from pricevault.operators.versions import LoadRun
from pricevault.plans.warehouse.backlog import Backlog
from pricevault.plans.warehouse.entities import (
    ENTITIES,
    LOCATION,
    PRODUCT,
    RATE,
    REVIEW,
    Entity,
)
from pricevault.schemas import COUNT, ID, TEXT, TIME, Table
from pricevault.sources.store import Snapshot, TableStore

RUN_SUMMARY = Table(
    "run_summary",
    {
        "run_id": ID,
        "load_time": TIME,
        "table_name": TEXT,
        "opened_count": COUNT,
        "closed_count": COUNT,
        "open_count": COUNT,
    },
)


def build_run_ledger(runs: Iterable[LoadRun]) -> list[list]:
    """Serialize the distinct runs in chronological order for the commit metadata."""
    return [
        [run.run_id, run.load_time.isoformat()]
        for run in sorted(set(runs), key=lambda run: run.load_time)
    ]


@dataclass(frozen=True)
class LoadedTable:
    """The folders and counters of one history table. ``past`` and ``skipped`` list only the folders a run appends."""

    last_key: int
    current: list[str] = field(default_factory=list)
    closings: list[str] = field(default_factory=list)
    stored_rows: int = 0
    closed_rows: int = 0
    backlog: Backlog | None = None
    past: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)

    def open_versions(self, store: TableStore, entity: Entity) -> DataFrame:
        versions = store.read(entity.current, self.current)
        if not self.closings:
            return versions
        return versions.join(
            self._closings(store, entity), entity.history.key, "left_anti"
        )

    def recent_versions(self, store: TableStore, entity: Entity) -> DataFrame:
        """Return the open versions and those closed since the last compaction."""
        versions = store.read(entity.history, self.current)
        key = entity.history.key
        if not self.closings:
            return versions
        closings = self._closings(store, entity).toDF(key, "closed_at", "closed_by")
        overrides = {
            "end_date": "coalesce(closed_at, end_date)",
            "update_id": "coalesce(closed_by, update_id)",
        }
        columns = [
            f"{overrides.get(name, name)} AS {name}" for name in entity.history.names
        ]
        return versions.join(closings, key, "left").selectExpr(*columns)

    def _closings(self, store: TableStore, entity: Entity) -> DataFrame:
        return avoid_broadcast_unless_tiny(store.read(entity.closings, self.closings))

    def replaced_tables(self, entity: Entity) -> dict[Table, list[str]]:
        backlog_tables = self.backlog.tables if self.backlog else {}
        return {
            entity.current: self.current,
            entity.closings: self.closings,
            **backlog_tables,
        }

    def added_folders(self, entity: Entity) -> dict[Table, list[str]]:
        return {entity.past: self.past, entity.skipped: self.skipped}

    def counters(self, entity: Entity) -> dict[str, Any]:
        return {
            entity.history.key: self.last_key,
            f"{entity.name}_rows": [self.stored_rows, self.closed_rows],
        }


@dataclass(frozen=True)
class Warehouse:
    """A committed warehouse snapshot. Counters are stored in the commit metadata to avoid table scans."""

    snapshot: Snapshot

    @classmethod
    def at(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        return cls(TableStore(spark, warehouse_dir).snapshot())

    @property
    def store(self) -> TableStore:
        return self.snapshot.store

    @property
    def runs(self) -> list[LoadRun]:
        """The runs since the last full load, oldest first."""
        return [
            LoadRun(run_id, datetime.fromisoformat(time))
            for run_id, time in self.snapshot.state.get("runs", [])
        ]

    @property
    def last_run_id(self) -> int:
        return self.snapshot.state.get("last_run_id", 0)

    @property
    def pending(self) -> list[str]:
        """The tables that the last run has not merged yet. Empty once the run completes."""
        return self.snapshot.state.get("pending", [])

    def last_key(self, entity: Entity) -> int:
        return self.snapshot.state.get(entity.history.key, 0)

    def table(self, entity: Entity) -> LoadedTable:
        snapshot = self.snapshot
        row_counts_key = f"{entity.name}_rows"
        folders = snapshot.folders(entity.current), snapshot.folders(entity.closings)
        backlog = Backlog.of(snapshot) if entity is RATE else None
        return LoadedTable(
            self.last_key(entity),
            *folders,
            *snapshot.state.get(row_counts_key, (0, 0)),
            backlog,
        )

    def current(self, entity: Entity) -> DataFrame:
        """Return the open versions without scanning the ``past`` table."""
        return self._with_backlog(
            entity,
            self.table(entity).open_versions(self.store, entity).drop("text_digest"),
        )

    def opened_after(self, entity: Entity, run_id: int | None) -> DataFrame:
        """Return the open versions inserted after ``run_id``, or all of them if it is None. Older files are skipped."""
        if run_id is None:
            return self.current(entity)
        # Versions inserted by the last merge can't be closed yet or be in the backlog.
        last_run_only = run_id + 1 == self.last_run_id and len(self.runs) > 1
        versions = (
            self.snapshot.read(entity.current).drop("text_digest")
            if last_run_only
            else self.current(entity)
        )
        return versions.filter(f"insert_id > {run_id}")

    def history(self, entity: Entity) -> DataFrame:
        """Return all open and closed versions, excluding archived ones."""
        versions = self.table(entity).recent_versions(self.store, entity)
        if self.snapshot.folders(entity.past):
            versions = versions.union(self.snapshot.read(entity.past))
        return self._with_backlog(entity, versions)

    def _with_backlog(self, entity: Entity, versions: DataFrame) -> DataFrame:
        backlog = Backlog.of(self.snapshot)
        return (
            versions.union(backlog.read(self.store))
            if entity is RATE and backlog.written
            else versions
        )

    def _as_opened(self, entity: Entity) -> DataFrame:
        """Return all versions without joining ``closings``. Recently closed versions still appear open."""
        folders = self.snapshot.folders(entity.current) + self.snapshot.folders(
            entity.past
        )
        return self._with_backlog(entity, self.store.read(entity.history, folders))

    def _run_events(self, entity: Entity) -> DataFrame:
        closings = self.snapshot.read(entity.closings).selectExpr("NULL", "update_id")
        return self._as_opened(entity).select("insert_id", "update_id").union(closings)

    def history_with_parents(self, entity: Entity) -> DataFrame:
        """Return all versions with the ``<parent>_id`` and ``<parent>_start_date`` of their parent versions."""
        versions = self.history(entity)
        for parent in entity.parents:
            prefix = parent.noun
            join_key = f"{parent.noun}_sk"
            parent_versions = self._as_opened(parent).selectExpr(
                f"{parent.history.key} AS {join_key}",
                f"{prefix}_id",
                f"start_date AS {prefix}_start_date",
            )
            hot_keys = HotKeys.before_join(
                self._as_opened(entity), parent_versions, join_key
            )
            versions = hot_keys.join(
                versions.drop(f"{prefix}_id"),
                parent_versions,
                join_key,
                entity.history.key,
            )
        return versions

    def skipped_rows(self) -> DataFrame:
        """Return the source rows skipped in any run because a parent had no open version."""
        return union_all(
            self.snapshot.read(entity.skipped).selectExpr(
                "start_date AS extracted_at",
                f"'{entity.name}' AS table_name",
                f"string({entity.tracking.key}) AS natural_key",
                "missing_parent",
                "parent_id",
            )
            for entity in (PRODUCT, REVIEW, LOCATION)
        )

    def run_summary(self) -> DataFrame:
        """Count the versions opened, closed and left open per run and table, by scanning the tables."""
        spark = self.store.spark
        if not self.runs:
            return RUN_SUMMARY.empty(spark)
        values_sql = ", ".join(
            f"({run.run_id}L, {time_sql(run.load_time)}, '{entity.name}', 0, 0)"
            for run in self.runs
            for entity in ENTITIES
        )
        zero_counts = spark.sql(
            f"VALUES {values_sql} AS grid(run_id, load_time, table_name, opened, closed)"
        )
        events = [
            self._run_events(entity).selectExpr(
                f"'{entity.name}' AS table_name",
                "stack(2, insert_id, 1, 0, update_id, 0, 1) AS (run_id, opened, closed)",
            )
            for entity in ENTITIES
        ]
        counts = (
            union_all([zero_counts, *events])
            .filter("run_id IS NOT NULL")
            .groupBy("run_id", "table_name")
            .agg(
                F.max("load_time").alias("load_time"),
                F.sum("opened").alias("opened_count"),
                F.sum("closed").alias("closed_count"),
            )
        )
        open_count_sql = "sum(opened_count - closed_count) OVER (PARTITION BY table_name ORDER BY load_time)"
        return RUN_SUMMARY.conform(
            counts.withColumn("open_count", F.expr(open_count_sql)).filter(
                "load_time IS NOT NULL"
            )
        )
