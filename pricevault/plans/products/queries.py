"""Product analytics over the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.plans.products import activity, segments
from pricevault.plans.products.categorize import (
    evaluate_per_category,
    predict_categories,
)
from pricevault.plans.products.discounts import predict_discounts
from pricevault.plans.products.relistings import find_relisting_groups
from pricevault.plans.rates.quotes import get_valid_quotes, with_usd_price
from pricevault.schemas import (
    LOCATIONS,
    PRODUCT_EXTRACTS,
    PRODUCTS,
    REVIEW_EXTRACTS,
    REVIEWS,
    STAGED_RATES,
)
from pricevault.sources.tables import read_current, read_latest, read_table


def _read_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = get_valid_quotes(read_table(spark, data_dir, STAGED_RATES))
    return with_usd_price(read_latest(spark, data_dir, PRODUCTS), quotes)


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current product with its review and location metrics."""
    products, reviews, locations = read_current(
        spark, data_dir, PRODUCTS, REVIEWS, LOCATIONS
    ).values()
    return activity.summarize_product_activity(
        products.select("product_id", "rating"), reviews, locations
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each category, per extract and across all extracts."""
    reviews, products = (
        read_table(spark, data_dir, table)
        for table in (REVIEW_EXTRACTS, PRODUCT_EXTRACTS)
    )
    return activity.estimate_distinct_reviewers(reviews, products)


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current products that are connected by shared names or links."""
    return find_relisting_groups(read_latest(spark, data_dir, PRODUCTS))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's category from its text, to fill missing labels and detect incorrect ones."""
    return predict_categories(read_latest(spark, data_dir, PRODUCTS))


def category_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision and recall per category, to show which predictions are reliable."""
    return evaluate_per_category(predict_missing_category(spark, data_dir))


def fit_discount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's expected discount from its category, price and rating."""
    return predict_discounts(_read_priced_products(spark, data_dir))


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current products into five segments by USD price, discount and rating."""
    return segments.cluster_products(_read_priced_products(spark, data_dir))
