"""Read and write the flat catalog file: UTF-8 CSV with a header and one record per product and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators.keys import number_rows
from pricevault.schemas import CATALOG_LINES, TEXT, Table

# RFC 4180: a quote is escaped by doubling it, and a quoted field may span lines.
_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# An explicit line separator stops the parser from rewriting carriage returns inside fields.
_LINE_SEPARATOR = "\n"
# Limit the file size because each file is read by a single task.
_LINES_PER_FILE = 200_000
# Matches a field and its leading comma.
_FIELD_PATTERN = ',(?:"(?:[^"]++|"")*+")?[^,]*+'

EXTRA_FIELDS_COLUMN = "_surplus_fields"
RAW_RECORD_COLUMN = "_raw_record"


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write catalog records to a new folder of CSV files, preserving field values exactly."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE).csv(
        path,
        lineSep=_LINE_SEPARATOR,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_catalog_csv(
    spark: SparkSession, path: str, table: Table = CATALOG_LINES
) -> DataFrame:
    """Read files in the format written by ``write_catalog_csv``. Empty fields become null.

    The read fails if the header doesn't match the schema of ``table``. Multiline CSV files are not
    splittable, so deliver a large catalog as multiple files.
    """
    df = (
        spark.read.schema(table.ddl)
        .options(**_READ_OPTIONS)
        .csv(str(path), lineSep=_LINE_SEPARATOR)
    )
    return df.selectExpr("line_no", *_build_empty_to_null_exprs(table))


def read_exported_csv(
    spark: SparkSession, path: str, table: Table = CATALOG_LINES
) -> DataFrame:
    """Read CSV files that may have been exported by another system.

    Columns are matched by name, extra columns are passed through, and any line ending is accepted. If
    there is no ``line_no`` column, records are numbered across files in path order.

    A wrong field count does not fail the read, and missing fields are null. ``_surplus_fields`` is the
    record's field count minus the header's. When it is nonzero, ``_raw_record`` holds the raw text.
    """
    header = spark.read.options(**_READ_OPTIONS).csv(str(path)).columns
    missing_cols = [name for name in table.names[1:] if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    schema_ddl = ", ".join(f"`{name}` {TEXT}" for name in (*header, RAW_RECORD_COLUMN))
    reader = spark.read.schema(schema_ddl).options(**_READ_OPTIONS)
    df = reader.csv(
        str(path), mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD_COLUMN
    )
    if "line_no" not in header:
        indexed_df = df.selectExpr(
            "*", "_metadata.file_path AS _path", "monotonically_increasing_id() AS _row"
        )
        df = number_rows(indexed_df, "line_no", "_path", "_row")
    extra_cols = [
        f"`{name}`"
        for name in header
        if name not in CATALOG_LINES.columns and name not in table.columns
    ]
    field_count_sql = f"array_size(regexp_extract_all(',' || {RAW_RECORD_COLUMN}, '{_FIELD_PATTERN}', 0))"
    diagnostic_exprs = (
        f"coalesce({field_count_sql} - {len(header)}, 0) AS {EXTRA_FIELDS_COLUMN}",
        RAW_RECORD_COLUMN,
    )
    return df.selectExpr(
        "bigint(line_no) AS line_no",
        *_build_empty_to_null_exprs(table),
        *extra_cols,
        *diagnostic_exprs,
    )


def drop_malformed_records(df: DataFrame) -> DataFrame:
    """Drop records with more fields than the header, since their values may be in the wrong columns."""
    if EXTRA_FIELDS_COLUMN not in df.columns:
        return df
    return df.filter(f"{EXTRA_FIELDS_COLUMN} <= 0").drop(
        EXTRA_FIELDS_COLUMN, RAW_RECORD_COLUMN
    )


def long_records(df: DataFrame) -> DataFrame:
    return df.filter(f"{EXTRA_FIELDS_COLUMN} > 0").select("line_no", RAW_RECORD_COLUMN)


def _build_empty_to_null_exprs(table: Table) -> list[str]:
    return [
        f"IF(`{name}` = '', NULL, `{name}`) AS `{name}`" for name in table.names[1:]
    ]
