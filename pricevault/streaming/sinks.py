"""Commit micro-batches to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricevault.schemas import Table
from pricevault.sources.store import Snapshot, TableStore, part_label

STATE_BUCKETS = 16
FOLDERS_PER_TIER = 16

_TIER = "tier"

Folders = Mapping[Table, Sequence[str]]
BatchHandler = Callable[[Snapshot, DataFrame], Folders]


def checkpointed_writer(stream: DataFrame, store_dir: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{store_dir}/_progress")


def commit_batch(
    batch: DataFrame, batch_id: int, store_dir: str, fold: BatchHandler
) -> None:
    """Apply a batch to the store unless it has already been committed.

    ``fold`` writes new folders and returns the full folder list of each table it changes. These are
    committed with the batch id, so a batch that Spark replays after a failure is a no-op.
    """
    snapshot = TableStore(batch.sparkSession, store_dir).snapshot()
    if batch_id > snapshot.state.get("batch_id", -1):
        snapshot.commit(replace=fold(snapshot, batch), batch_id=batch_id)


def batch_commit_writer(
    stream: DataFrame, store_dir: str, fold: BatchHandler
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch through ``commit_batch``."""
    return checkpointed_writer(stream, store_dir).foreachBatch(
        lambda batch, batch_id: commit_batch(batch, batch_id, store_dir, fold)
    )


def append_and_compact(
    snapshot: Snapshot, table: Table, new_folders: Sequence[str]
) -> list[str]:
    """Return an append-only table's folders after adding ``new_folders`` and running tiered compaction.

    Once a tier reaches ``FOLDERS_PER_TIER`` folders, they are compacted into one folder in the next tier.
    After n batches, about log n folders remain and each row has been rewritten about log n times.
    """
    store, folders = snapshot.store, [*snapshot.folders(table), *new_folders]
    for tier in count():
        tier_folders = [folder for folder in folders if _parse_tier(folder) == tier]
        if len(tier_folders) < FOLDERS_PER_TIER:
            return folders
        compacted = store.write(
            table, store.read(table, tier_folders), split_by=f"'{_TIER}{tier + 1}'"
        )
        folders = [
            folder for folder in folders if folder not in tier_folders
        ] + compacted.folders


def _parse_tier(folder: str) -> int:
    return int(part_label(folder).partition(_TIER)[2] or 0)


class AffectedBuckets:
    """The hash buckets of a keyed table that a batch can modify. Each bucket is stored as one folder.

    The bucket count is encoded in the folder names. If it changes, the next batch rebuckets all rows.
    """

    def __init__(
        self, snapshot: Snapshot, table: Table, batch: DataFrame, num_buckets: int
    ):
        self._store, self._table = snapshot.store, table
        self._label = f"pmod(xxhash64({table.key}), {num_buckets}) || 'of{num_buckets}'"
        existing_folders = snapshot.folders(table)
        affected_labels = (
            {label for (label,) in batch.selectExpr(self._label).distinct().collect()}
            if existing_folders
            else set()
        )
        folder_labels = {folder: part_label(folder) for folder in existing_folders}
        self._others = [
            f
            for f, label in folder_labels.items()
            if label not in affected_labels and label.endswith(f"of{num_buckets}")
        ]
        self.rows = snapshot.store.read(
            table, [folder for folder in existing_folders if folder not in self._others]
        )

    def replaced_by(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` as the new contents of the affected buckets and return the table's full folder list."""
        rebalanced_df = rows.withColumn("bucket", F.expr(self._label)).hint(
            "rebalance", "bucket"
        )
        return (
            self._others
            + self._store.write(self._table, rebalanced_df, split_by="bucket").folders
        )


def merge_summary(
    snapshot: Snapshot,
    table: Table,
    partial_df: DataFrame,
    group_keys: Sequence[str],
    time: str,
    agg_exprs: Sequence[Column],
) -> list[str]:
    """Merge a batch's partial aggregates into a summary table partitioned by the month of ``time``.

    Only the partitions affected by the batch are read and rewritten. Returns the table's full folder list.
    """
    store = snapshot.store
    month_expr = f"trunc(date({time}), 'month')"
    new_folders = store.write(table, partial_df, split_by=month_expr).folders
    overlapping_months = set(map(part_label, new_folders)) & set(
        map(part_label, snapshot.folders(table))
    )
    folders = snapshot.folders(table) + new_folders
    if not overlapping_months:
        return folders
    overlapping_df = store.read(
        table,
        [folder for folder in folders if part_label(folder) in overlapping_months],
    )
    merged = store.write(
        table, overlapping_df.groupBy(*group_keys).agg(*agg_exprs), split_by=month_expr
    )
    return [
        folder for folder in folders if part_label(folder) not in overlapping_months
    ] + merged.folders
