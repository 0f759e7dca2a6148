"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder breaks concurrent readers. Jobs therefore
write only new folders, then publish one small commit file that lists the folders of each table.
Readers see the previous snapshot until the commit, and a failed job leaves the tables unchanged.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricevault.schemas import Table
from pricevault.session import run_concurrently
from pricevault.sources.files import Folder
from pricevault.sources.scratch import new_scratch_path, write_measured

_COMMITS = "_commits"
_PART = "part"


@dataclass(frozen=True)
class Written:
    """The result of a write: its uncommitted folders and observed metrics."""

    folders: list[str]
    measured: Mapping[str, Any]

    def part(self, label: str) -> list[str]:
        """Return the folder of one ``split_by`` partition as a list, which is empty if it had no rows."""
        return [folder for folder in self.folders if part_label(folder) == label]


def part_label(folder: str) -> str:
    """Return a folder's ``split_by`` partition value, or an empty string if it has none."""
    return folder.partition(f"/{_PART}=")[2]


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:012d}.json"


class TableStore:
    """A folder of tables that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> TableStore:
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, prefix))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, found by binary search because streaming jobs create many commits."""

        def is_uncommitted(version: int) -> bool:
            return not self.root.exists(_commit_file(version))

        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        latest = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        return (
            Snapshot(self, **json.loads(self.root.read_text(_commit_file(latest))))
            if latest
            else Snapshot(self)
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        split_by: str | None = None,
        **metric_exprs: str,
    ) -> Written:
        """Write rows to a new folder, optionally partitioned by the SQL expression ``split_by``."""
        folder = f"{table.name}/write={uuid4()}"
        if split_by is None:
            metrics = write_measured(
                table.conform(rows),
                self.root / folder,
                *table.partitioned_by,
                **metric_exprs,
            )
            return Written([folder], metrics)
        rows = table.conform(rows, f"{split_by} AS {_PART}")
        metrics = write_measured(rows, self.root / folder, _PART, **metric_exprs)
        partitions = [
            f"{folder}/{name}"
            for name in self.root.list(folder)
            if name.startswith(f"{_PART}=")
        ]
        return Written(partitions, metrics)

    def read(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [self.root / folder for folder in folders]
        if not table.partitioned_by:
            return self.spark.read.schema(table.ddl).parquet(
                *paths, recursiveFileLookup=True
            )
        # With the table folder as basePath, ``write`` is an extra partition level and pruning still works below it.
        reader = self.spark.read.schema(f"{table.ddl}, write string").option(
            "basePath", self.root / table.name
        )
        return reader.parquet(*paths).select(*table.names)

    def replace(self, tables: Mapping[Table, DataFrame], **state: Any) -> Snapshot:
        """Replace the contents of several tables in one commit, creating any that don't exist."""
        previous = self.snapshot()
        results = run_concurrently(
            self.spark, [partial(self.write, *entry) for entry in tables.items()]
        )
        return previous.commit(
            replace={table: result.folders for table, result in zip(tables, results)},
            **state,
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a store at one commit, unaffected by later commits."""

    store: TableStore
    version: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)

    def folders(self, table: Table) -> list[str]:
        return self.tables.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self.store.read(table, self.folders(table))

    def superseded_folders(self) -> list[str]:
        """Return the paths this snapshot doesn't reference: replaced data and orphaned output of failed jobs.

        The store never deletes them. They are safe to delete once no job is running and no reader holds an older snapshot.
        """
        root = self.store.root
        referenced = {folder for folders in self.tables.values() for folder in folders}
        split_writes = {
            folder.rpartition("/")[0] for folder in referenced if part_label(folder)
        }
        all_writes = {
            f"{table}/{name}"
            for table in root.list()
            if table[0] not in "_."
            for name in root.list(table)
        }
        partitions = {
            f"{write}/{name}"
            for write in split_writes
            for name in root.list(write)
            if name.startswith(f"{_PART}=")
        }
        return sorted(
            root / folder
            for folder in (all_writes - split_writes | partitions) - referenced
        )

    def commit(
        self,
        replace: Mapping[Table, Sequence[str]] | None = None,
        append: Mapping[Table, Sequence[str]] | None = None,
        **state: Any,
    ) -> Snapshot:
        """Atomically commit written folders together with the job's ``state``, such as its progress.

        Raises ``FileExistsError`` if another job has committed since this snapshot was taken.
        """
        tables = dict(self.tables)
        for table, folders in (replace or {}).items():
            tables[table.name] = list(folders)
        for table, folders in (append or {}).items():
            tables[table.name] = [*tables.get(table.name, []), *folders]
        manifest = {
            "version": self.version + 1,
            "tables": tables,
            "state": {**self.state, **state},
        }
        self.store.root.make(_COMMITS)
        self.store.root.publish_text(
            _commit_file(self.version + 1), json.dumps(manifest)
        )
        return Snapshot(self.store, **manifest)
