"""Append-only dimension loads. Existing members keep their surrogate keys and original attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import calendar_parts
from pricevault.operators.keys import greatest, unique_key
from pricevault.operators.sizing import avoid_broadcast_unless_tiny
from pricevault.operators.skew import skew_join
from pricevault.plans.warehouse.entities import CATEGORY, LOCATION, PRODUCT, RATE
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    ID,
    Table,
)
from pricevault.sources.store import Snapshot, TableStore

DIMENSION_SOURCES = {
    DIM_CATEGORY: CATEGORY,
    DIM_PRODUCT: PRODUCT,
    DIM_LOCATION: LOCATION,
}
DIMENSIONS = (DIM_DATE, *DIMENSION_SOURCES)
# For duplicate members of an imported star schema, map each extra surrogate key to the canonical key new facts use.
DUPLICATE_KEY_TABLES = {
    table: Table(f"{table.name}_twins", {table.key: ID, "main_sk": ID})
    for table in DIMENSIONS
}


@dataclass(frozen=True)
class AppendableTable:
    """A star schema table and its maximum surrogate key. Appends must be committed separately."""

    store: TableStore
    table: Table
    folders: tuple[str, ...] = ()
    last_key: int = 0
    twins: tuple[str, ...] = ()

    @classmethod
    def of(cls, snapshot: Snapshot, table: Table) -> AppendableTable:
        duplicate_key_folders = (
            tuple(snapshot.folders(DUPLICATE_KEY_TABLES[table]))
            if table in DUPLICATE_KEY_TABLES
            else ()
        )
        return cls(
            snapshot.store,
            table,
            tuple(snapshot.folders(table)),
            snapshot.state.get(table.key, 0),
            duplicate_key_folders,
        )

    def read(self) -> DataFrame:
        return self.store.read(self.table, self.folders)

    def keys(self) -> DataFrame:
        """Return the canonical surrogate key for each natural key in the dimension."""
        keys = self.read().select(*self.table.names[:2])
        return (
            keys.join(self._twins(), self.table.key, "left_anti")
            if self.twins
            else keys
        )

    def with_main_keys(self, facts: DataFrame) -> DataFrame:
        """Remap this dimension's foreign key in ``facts`` to the canonical key returned by ``keys``."""
        if not self.twins:
            return facts
        surrogate_key = self.table.key
        joined = skew_join(facts, self._twins(), surrogate_key, "pricing_sk", "left")
        return joined.withColumn(
            surrogate_key, F.coalesce("main_sk", surrogate_key)
        ).drop("main_sk")

    def _twins(self) -> DataFrame:
        return avoid_broadcast_unless_tiny(
            self.store.read(DUPLICATE_KEY_TABLES[self.table], self.twins)
        )

    def append(self, keyed_rows: DataFrame) -> AppendableTable:
        write_result = self.store.write(
            self.table, keyed_rows, top=f"max({self.table.key})"
        )
        if write_result.measured["top"] is None:
            return self
        return replace(
            self,
            folders=(*self.folders, *write_result.folders),
            last_key=write_result.measured["top"],
        )


def commit_tables(
    snapshot: Snapshot, updated_tables: Sequence[AppendableTable], **state: Any
) -> Snapshot:
    folders = {table.table: table.folders for table in updated_tables}
    duplicate_key_folders = {
        DUPLICATE_KEY_TABLES[table.table]: table.twins
        for table in updated_tables
        if table.table in DUPLICATE_KEY_TABLES
    }
    return snapshot.commit(
        replace=folders | duplicate_key_folders,
        **{table.table.key: table.last_key for table in updated_tables},
        **state,
    )


def adopt_dimension(
    store: TableStore, table: Table, members: DataFrame, facts: DataFrame
) -> AppendableTable:
    """Import an external dimension, dropping exact duplicates. New keys start above any key in it or in ``facts``."""
    surrogate_key, natural_key = table.names[:2]
    imported = AppendableTable(store, table).append(members.distinct())
    keyed_members = imported.read().dropna(subset=natural_key)
    key_counts = keyed_members.groupBy(natural_key).agg(
        F.min(surrogate_key).alias("main_sk"), F.count("*").alias("count")
    )
    duplicate_keys = avoid_broadcast_unless_tiny(key_counts.filter("count > 1"))
    write_result = store.write(
        DUPLICATE_KEY_TABLES[table],
        keyed_members.join(duplicate_keys, natural_key).filter(
            f"{surrogate_key} <> main_sk"
        ),
        count="count(*)",
    )
    last_key = max(imported.last_key, greatest(facts, surrogate_key))
    return replace(
        imported,
        last_key=last_key,
        twins=tuple(write_result.folders) if write_result.measured["count"] else (),
    )


def add_dates(
    dimension: AppendableTable, dated: DataFrame, run_id: int | None = None
) -> AppendableTable:
    """Append missing ``full_date`` values, assigning consecutive surrogate keys in date order.

    The dates are sorted in a single array, whose size is bounded by the number of calendar days.
    """
    new_dates = dated.select("full_date").join(
        dimension.read(), "full_date", "left_anti"
    )
    keyed_dates = (
        new_dates.selectExpr("sort_array(collect_set(full_date)) AS dates")
        .selectExpr("posexplode(dates) AS (position, full_date)")
        .selectExpr(f"position + {dimension.last_key + 1}L AS date_sk", "full_date")
    )
    return dimension.append(
        keyed_dates.withColumns(
            {**calendar_parts("full_date"), "run_id": F.lit(run_id)}
        )
    )


def grow_dimension(
    dimension: AppendableTable, warehouse: Warehouse, loaded_run: int | None = None
) -> AppendableTable:
    """Append a member for each open version missing from the dimension. Dates come from open rate versions.

    Versions that were open at ``loaded_run`` are already loaded, so their files are skipped.
    """
    if dimension.table is DIM_DATE:
        rate_dates = warehouse.opened_after(RATE, loaded_run).selectExpr(
            "date(start_date) AS full_date"
        )
        return add_dates(dimension, rate_dates, warehouse.last_run_id)
    entity = DIMENSION_SOURCES[dimension.table]
    new_versions = warehouse.opened_after(entity, loaded_run)
    members = new_versions.selectExpr(
        *dimension.table.names[1:-1], f"{warehouse.last_run_id} AS run_id"
    )
    existing_keys = avoid_broadcast_unless_tiny(
        dimension.read().select(entity.tracking.key)
    )
    new_members = members.join(existing_keys, entity.tracking.key, "left_anti")
    return dimension.append(
        new_members.withColumn(dimension.table.key, unique_key(dimension.last_key))
    )
