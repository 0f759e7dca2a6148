"""Read legacy history and star schema tables from a data folder and conform them to this library's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault import schemas
from pricevault.schemas import Table
from pricevault.sources.tables import read_table

# Tables that share one input table, with ``table_name`` as the discriminator column.
SHARED_INPUTS = {
    **dict.fromkeys(
        (schemas.USER_HISTORY, schemas.REVIEW_HISTORY, schemas.LOCATION_HISTORY),
        schemas.ENTITY_HISTORY,
    ),
    **dict.fromkeys(
        (
            schemas.DIM_DATE,
            schemas.DIM_CATEGORY,
            schemas.DIM_PRODUCT,
            schemas.DIM_LOCATION,
        ),
        schemas.STAR_DIMENSIONS,
    ),
}
_DEDICATED_INPUTS = {
    schemas.RATE_HISTORY: schemas.LEGACY_RATE_HISTORY,
    schemas.FACT_PRICING: schemas.STAR_FACTS,
}


def read_legacy_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a legacy history, dimension or fact table. Columns missing from the legacy schema are null."""
    source_table = SHARED_INPUTS.get(table) or _DEDICATED_INPUTS.get(table, table)
    df = read_table(spark, data_dir, source_table)
    if table in SHARED_INPUTS:
        df = df.filter(F.col("table_name") == table.name).withColumnRenamed(
            source_table.key, table.key
        )
    return table.conform(
        df.withColumns(
            {name: F.lit(None) for name in table.names if name not in df.columns}
        )
    )


def read_legacy_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    return {table: read_legacy_table(spark, data_dir, table) for table in tables}
