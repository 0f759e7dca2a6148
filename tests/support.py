"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricevault import schemas
from pricevault.schemas import Table

OPEN_END_TIME = datetime(9999, 12, 31)

INPUT_TABLES = (
    schemas.CATALOG_LINES,
    schemas.RATE_RESPONSES,
    schemas.STAGED_RATES,
    *schemas.EXTRACTS_BY_TABLE.values(),
    schemas.CHANGE_REQUESTS,
    schemas.CATEGORY_HISTORY,
    schemas.PRODUCT_HISTORY,
    schemas.PRICING_FACTS,
    schemas.ENTITY_HISTORY,
    schemas.LEGACY_RATE_HISTORY,
    schemas.STAR_DIMENSIONS,
    schemas.STAR_FACTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.PRICE: pa.decimal128(10, 2),
    schemas.PERCENTAGE: pa.decimal128(5, 2),
    schemas.RATING: pa.decimal128(3, 2),
    schemas.RATE: pa.decimal128(18, 8),
}

Row = Mapping | Sequence


def create_arrow_table(table: Table, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null; decimals may be numbers or strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.names, row)) for row in rows
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_data(data_dir: Path, tables: Mapping[Table, Iterable[Row]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_data(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _order(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that values and types match, ignoring row order. Floats are compared with a 1e-9 tolerance."""
    actual, expected = (
        sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def name_of(query) -> str:
    return query.__name__


def read_latest_rows(data_dir: str, table: Table) -> list[dict]:
    """Return the rows from the latest extract of an operational table."""
    rows = read_data(data_dir, schemas.EXTRACTS_BY_TABLE[table])
    latest_time = max(row["extracted_at"] for row in rows)
    return [row for row in rows if row["extracted_at"] == latest_time]
