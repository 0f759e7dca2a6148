"""Point-in-time catalog snapshots and daily active product counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.times import IS_OPEN, first_day_at_or_after, time_sql
from pricevault.operators.rows import last_per_key


def with_categories(
    products: DataFrame, categories: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``category_sk`` to add the category version's ID, name and open flag to each product version."""
    category_versions = categories.selectExpr(
        "categories_sk AS category_sk",
        "category_id",
        "category_name",
        f"{IS_OPEN} AS category_open",
    )
    return products.join(category_versions, "category_sk", how).fillna(
        False, ["category_open"]
    )


def get_versions_as_of(
    history: DataFrame, business_key: str, surrogate_key: str, as_of: datetime
) -> DataFrame:
    """Return the version valid at ``as_of`` for each business key, breaking ties by highest surrogate key."""
    valid_versions = history.filter(
        f"start_date <= {time_sql(as_of)} AND end_date > {time_sql(as_of)}"
    )
    return last_per_key(valid_versions, [business_key], [surrogate_key])


def count_active_products_per_day(
    products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count distinct active products per category at noon of each day, from the first start date to the last.

    Each version's active days are encoded as a bitmap of 64-bit words. A bitwise OR per product
    deduplicates overlapping versions without shuffling one row per product and day.
    """
    last_day = products.selectExpr("unix_date(date(max(start_date)))").scalar()
    day_ranges = with_categories(products, categories, "inner").select(
        "category_id",
        "product_id",
        first_day_at_or_after("start_date", "12:00:00").alias("first_day"),
        F.least(first_day_at_or_after("end_date", "12:00:00") - 1, last_day).alias(
            "last_day"
        ),
    )
    start_mask_sql = "shiftleft(-1L, greatest(first_day - word * 64, 0))"
    end_mask_sql = "shiftrightunsigned(-1L, greatest(word * 64 + 63 - last_day, 0))"
    return (
        day_ranges.filter("first_day <= last_day")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(first_day, 6), shiftright(last_day, 6))) AS word",
        )
        .groupBy("category_id", "product_id", "word")
        .agg(F.expr(f"bit_or({start_mask_sql} & {end_mask_sql}) AS days"))
        .groupBy("category_id", "word", "days")
        .count()
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(days, bit) = 1")
        .groupBy(
            F.expr("date_from_unix_date(word * 64 + bit) AS full_date"), "category_id"
        )
        .agg(F.sum("count").alias("product_count"))
    )
