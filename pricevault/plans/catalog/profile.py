"""Profile a catalog file before loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.text import (
    category_levels,
    comparison_struct_sql,
    null_if_empty,
    clean_text_field,
)
from pricevault.operators.rows import union_all
from pricevault.schemas import CATALOG_LINES, TEXT_LIMITS

# Functional dependencies: fields that should match across all lines with the same key.
_DEPENDENT_FIELDS = {
    "product_id": (
        "product_name",
        "category",
        "discounted_price",
        "actual_price",
        "currency",
    ),
    "user_id": ("user_name",),
    "review_id": ("product_id", "user_id", "review_title", "review_content"),
}


def required_value_counts(lines: DataFrame) -> DataFrame:
    """Count null, empty and overlong values in each required or length-limited column in a single pass."""
    names = [
        *(name for name in TEXT_LIMITS if name in CATALOG_LINES.columns),
        "actual_price",
    ]

    def column_stats_sql(name: str) -> str:
        too_long_sql = (
            f"count_if(length({name}) > {TEXT_LIMITS[name]})"
            if name in TEXT_LIMITS
            else "0L"
        )
        return f"""struct('{name}' AS column_name, count(*) AS line_count,
                          count(*) - count({name}) AS null_count, count_if({name} = '') AS empty_count,
                          {too_long_sql} AS too_long_count, bigint(max(length({name}))) AS max_length)"""

    column_stats = lines.selectExpr(
        f"array({', '.join(map(column_stats_sql, names))}) AS columns"
    )
    return column_stats.selectExpr("inline(columns)")


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with conflicting values, some of which would be lost by deduplicating to the first line."""
    return union_all(
        _find_conflicts_for_key(lines, key, fields)
        for key, fields in _DEPENDENT_FIELDS.items()
    )


def _find_conflicts_for_key(
    lines: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    return (
        lines.filter(f"{key} <> ''")
        .withColumns({name: null_if_empty(name) for name in fields})
        .groupBy(
            clean_text_field(key).alias("key_value"),
            F.expr(comparison_struct_sql(fields)),
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy(F.lit(key).alias("key_name"), "key_value")
        .agg(
            F.count("*").alias("variant_count"),
            F.sum("lines").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter("variant_count > 1")
    )


def roll_up_category_paths(lines: DataFrame) -> DataFrame:
    """Count lines and distinct products for every category path prefix.

    Lines are pre-aggregated by path and product, so each path is split once per product.
    """
    line_counts = lines.groupBy(
        "category", null_if_empty("product_id").alias("product_id")
    ).count()
    return (
        line_counts.withColumn("levels", category_levels("category"))
        .selectExpr(
            "product_id", "count", "levels", "posexplode(levels) AS (position, level)"
        )
        .groupBy(
            F.expr("array_join(slice(levels, 1, position + 1), '|') AS category_path"),
            F.expr("position + 1 AS path_depth"),
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def top_products_by_line_count(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the products with the most lines. Each task shuffles one partial count per product; counts are exact."""
    ids = lines.select("product_id").filter("product_id <> ''")
    top_products = (
        ids.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .limit(top_n)
    )
    summary = top_products.selectExpr(
        "sort_array(collect_list(struct(-count AS fewer, product_id AS id))) AS ranked"
    )
    summary = summary.withColumn("total_lines", ids.agg(F.count("*")).scalar())
    return summary.selectExpr(
        "posexplode(ranked) AS (position, product)", "total_lines"
    ).selectExpr(
        "position + 1 AS heavy_rank",
        "product.id AS product_id",
        "-product.fewer AS line_estimate",
        "total_lines",
    )
