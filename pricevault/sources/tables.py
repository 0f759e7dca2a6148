"""Read input tables and their extracts from a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.times import time_sql
from pricevault.operators.rows import union_all
from pricevault.schemas import (
    EXTRACTS_BY_TABLE,
    OPERATIONAL_TABLES,
    STAGED_RATES,
    Table,
)
from pricevault.sources.store import Snapshot

MIN_EXTRACT_TIME = datetime.min

_FILE_MTIME_MICROS = "unix_micros(_metadata.file_modification_time)"


@dataclass(frozen=True)
class Extract:
    """The input to one warehouse run: full snapshots of operational tables, plus the staged rates."""

    load_time: datetime
    tables: Mapping[Table, DataFrame]


def build_extract(
    snapshot: Snapshot, staged_df: DataFrame, load_time: datetime
) -> Extract:
    """Build one run's extract from stored operational tables and the staged rates."""
    tables = {table: snapshot.read(table) for table in OPERATIONAL_TABLES}
    return Extract(load_time, {**tables, STAGED_RATES: staged_df})


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def filter_by_extract_time(extracts_df: DataFrame, extract_time: datetime) -> DataFrame:
    return extracts_df.filter(f"extracted_at = {time_sql(extract_time)}")


class ExtractArchive:
    """Stored extracts of operational tables, indexed by extract time.

    Parquet scans can't push down ``timestamp_ntz`` filters, so every run would scan all extracts.
    To avoid this, one job collects each extract's timestamp and the range of its file modification
    times. Files outside that range are skipped without being opened.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: Iterable[Table]):
        self.rows = {
            table: read_table(spark, data_dir, EXTRACTS_BY_TABLE[table])
            for table in tables
        }
        self._written = {table.name: {} for table in self.rows}
        mtimes_df = union_all(
            df.selectExpr(
                f"'{table.name}' AS name",
                "extracted_at",
                f"{_FILE_MTIME_MICROS} AS written",
            )
            for table, df in self.rows.items()
        )
        mtime_ranges_df = mtimes_df.groupBy("name", "extracted_at").agg(
            F.min("written"), F.max("written")
        )
        for table_name, extract_time, min_mtime, max_mtime in mtime_ranges_df.collect():
            self._written[table_name][extract_time] = min_mtime, max_mtime

    @property
    def run_times(self) -> list[datetime]:
        """The distinct extract times across all tables, in ascending order."""
        return sorted(set().union(*self._written.values()))

    def at(self, table: Table, extract_time: datetime) -> DataFrame:
        if extract_time not in self._written[table.name]:
            return self.rows[table].limit(0)
        return filter_by_extract_time(self.rows[table], extract_time).filter(
            F.expr(_FILE_MTIME_MICROS).between(*self._written[table.name][extract_time])
        )

    def earliest(self, table: Table) -> DataFrame:
        return self.at(table, min(self._written[table.name], default=MIN_EXTRACT_TIME))

    def latest(self, table: Table) -> DataFrame:
        return self.at(table, max(self._written[table.name], default=MIN_EXTRACT_TIME))


def read_current(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the latest extract of each given operational table."""
    archive = ExtractArchive(spark, data_dir, tables)
    return {table: archive.latest(table) for table in tables}


def read_latest(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_current(spark, data_dir, table)[table]


def read_present_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read each operational table's latest extract and the staged rates. The load time is the latest extract time."""
    archive = ExtractArchive(spark, data_dir, OPERATIONAL_TABLES)
    tables = {table: archive.latest(table) for table in OPERATIONAL_TABLES}
    staged_df = read_table(spark, data_dir, STAGED_RATES)
    return Extract(
        max(archive.run_times, default=MIN_EXTRACT_TIME),
        {**tables, STAGED_RATES: staged_df},
    )


def read_extracts(spark: SparkSession, data_dir: str, *tables: Table) -> list[Extract]:
    """Return one extract per distinct extract time across the tables, including the staged rates if requested."""
    archive = ExtractArchive(
        spark, data_dir, [table for table in tables if table is not STAGED_RATES]
    )
    staged_tables = (
        {STAGED_RATES: read_table(spark, data_dir, STAGED_RATES)}
        if STAGED_RATES in tables
        else {}
    )
    return [
        Extract(
            extract_time,
            {table: archive.at(table, extract_time) for table in archive.rows}
            | staged_tables,
        )
        for extract_time in archive.run_times
    ]


def read_first_extract(spark: SparkSession, data_dir: str, *tables: Table) -> Extract:
    """Return the earliest extract, or an empty extract at ``MIN_EXTRACT_TIME`` if the tables are empty."""
    extracts = read_extracts(spark, data_dir, *tables)
    return (
        extracts[0]
        if extracts
        else Extract(MIN_EXTRACT_TIME, {table: table.empty(spark) for table in tables})
    )
