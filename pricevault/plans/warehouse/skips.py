"""Find the rows that merges would skip using only the extracts' ids, without loading a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import time_sql
from pricevault.operators.joins import measured
from pricevault.operators.rows import union_all
from pricevault.operators.skew import HotKeys
from pricevault.plans.warehouse.entities import (
    CATEGORY,
    LOCATION,
    PRODUCT,
    REVIEW,
    USER,
    Entity,
)
from pricevault.plans.warehouse.table_load import with_missing_parent
from pricevault.schemas import TEXT, TIME, Table
from pricevault.sources.tables import ExtractArchive

SKIPPED_ROWS = Table(
    "skipped_rows",
    {
        "extracted_at": TIME,
        "table_name": TEXT,
        "natural_key": TEXT,
        "missing_parent": TEXT,
        "parent_id": TEXT,
    },
)


def skipped_rows(archive: ExtractArchive) -> DataFrame:
    """Return the rows that merging the extracts into an empty warehouse would skip, for all runs at once."""
    open_rows = {entity: archive.rows[entity.source] for entity in (CATEGORY, USER)}

    def flag_missing_parents(entity: Entity) -> DataFrame:
        df = source = archive.rows[entity.source]
        for parent in entity.parents:
            join_keys = [f"{parent.noun}_id", "extracted_at"]
            lookup = open_rows[parent].selectExpr(*join_keys, f"0 AS {parent.noun}_sk")
            df = HotKeys.before_join(source, lookup, join_keys[0]).join(
                df, lookup, join_keys, entity.source.key, "left"
            )
        return with_missing_parent(df, entity.parents)

    open_rows[PRODUCT] = measured(
        _find_open_products(flag_missing_parents(PRODUCT), archive)
    )
    return union_all(
        SKIPPED_ROWS.conform(
            flag_missing_parents(entity)
            .filter("missing_parent IS NOT NULL")
            .withColumns(
                {
                    "table_name": F.lit(entity.name),
                    "natural_key": F.col(entity.tracking.key),
                }
            )
        )
        for entity in (PRODUCT, REVIEW, LOCATION)
    )


def _find_open_products(products: DataFrame, archive: ExtractArchive) -> DataFrame:
    """Return the products that have an open version in each run.

    A product is open from the first run that also contains its category, until a run omits the product.
    """
    run_times_sql = (
        f"CAST(array({', '.join(map(time_sql, archive.run_times))}) AS array<{TIME}>)"
    )
    row_number_sql = "row_number() OVER (PARTITION BY product_id ORDER BY extracted_at)"
    is_open_sql = "max(missing_parent IS NULL) OVER (PARTITION BY product_id, absences ORDER BY extracted_at)"
    return (
        products.selectExpr(
            "*",
            f"array_position({run_times_sql}, extracted_at) - {row_number_sql} AS absences",
        )
        .selectExpr("product_id", "extracted_at", f"{is_open_sql} AS is_open")
        .filter("is_open")
    )
