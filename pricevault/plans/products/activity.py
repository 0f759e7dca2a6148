"""Review and location metrics for products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.skew import skew_join

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def summarize_product_activity(
    products: DataFrame, reviews: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add review and location metrics to each product, aggregating both tables before the joins."""
    review_stats = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.avg(F.length("review_content")).alias("avg_content_length"),
    )
    location_stats = locations.groupBy("product_id").agg(
        F.count("*").alias("location_count"),
        F.count_distinct("country").alias("country_count"),
    )
    return (
        products.join(review_stats, "product_id", "left")
        .join(location_stats, "product_id", "left")
        .fillna(
            0, ["review_count", "reviewer_count", "location_count", "country_count"]
        )
    )


def estimate_distinct_reviewers(
    review_extracts: DataFrame, product_extracts: DataFrame
) -> DataFrame:
    """Estimate distinct reviewers per category and extract, plus a category total with a null ``extracted_at``.

    The total merges the per-extract HyperLogLog sketches instead of rescanning the reviews.
    """
    join_keys = ["product_id", "extracted_at"]
    product_categories = product_extracts.filter("category_id IS NOT NULL").select(
        *join_keys, "category_id"
    )
    reviewers = review_extracts.filter("user_id IS NOT NULL").selectExpr(
        *join_keys, "xxhash64(user_id) AS user"
    )
    sketches = (
        skew_join(reviewers, product_categories, join_keys, "user")
        .groupBy("category_id", "extracted_at")
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("user", _HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        sketches.withColumn(
            "extracted_at", F.expr("explode(array(extracted_at, NULL))")
        )
        .groupBy("category_id", "extracted_at")
        .agg(
            F.sum("reviews").alias("review_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewer_estimate"),
        )
    )
