"""Enrich each line of a raw catalog file with a currency and a location."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.money import BASE_CURRENCY
from pricevault.schemas import Table
from pricevault.sources.catalog_csv import (
    EXTRA_FIELDS_COLUMN,
    long_records,
    read_catalog_csv,
    drop_malformed_records,
    write_catalog_csv,
)
from pricevault.sources.scratch import write_measured

log = logging.getLogger(__name__)

# The markets that catalog lines are assigned to, with three cities each.
MARKETS = {
    "USA": ("New York", "Los Angeles", "Chicago"),
    "India": ("Mumbai", "Delhi", "Bangalore"),
    "UK": ("London", "Manchester", "Birmingham"),
    "Germany": ("Berlin", "Munich", "Hamburg"),
    "France": ("Paris", "Lyon", "Marseille"),
    "Japan": ("Tokyo", "Osaka", "Kyoto"),
    "Canada": ("Toronto", "Vancouver", "Montreal"),
    "Australia": ("Sydney", "Melbourne", "Brisbane"),
    "Brazil": ("Sao Paulo", "Rio de Janeiro", "Brasilia"),
    "China": ("Beijing", "Shanghai", "Shenzhen"),
}


def enrich_lines(lines_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``currency``, ``country`` and ``city`` columns.

    The location is chosen by hashing the line number, so it is uniformly distributed and
    deterministic across runs and task retries.
    """
    location_exprs = [
        f"named_struct('country', '{country}', 'city', '{city}')"
        for country, cities in MARKETS.items()
        for city in cities
    ]
    location = F.expr(
        f"array({', '.join(location_exprs)})[int(pmod(xxhash64(line_no, {seed}L), {len(location_exprs)}))]"
    )
    return lines_df.withColumns(
        {
            "currency": F.lit(BASE_CURRENCY),
            "country": location["country"],
            "city": location["city"],
        }
    )


def write_enriched(lines_df: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Write the enriched lines to a new CSV directory and read them back.

    Records that ``read_exported_csv`` flagged as having too many fields are quarantined in the
    ``_long_records`` Parquet table under ``output_dir``.
    """
    enriched_df = enrich_lines(drop_malformed_records(lines_df), seed)
    write_catalog_csv(enriched_df, output_dir)
    if EXTRA_FIELDS_COLUMN in lines_df.columns:
        quarantine_path = f"{output_dir}/_long_records"
        if count := write_measured(
            long_records(lines_df), quarantine_path, count="count(*)"
        )["count"]:
            log.warning(
                "%d records have too many fields: see %s", count, quarantine_path
            )
    return read_catalog_csv(
        lines_df.sparkSession,
        output_dir,
        Table("enriched_lines", dict(enriched_df.dtypes)),
    )
