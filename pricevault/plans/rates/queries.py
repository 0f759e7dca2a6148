"""Exchange rate jobs on the ``staged_rates`` and ``rate_responses`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.money import convert_to_usd
from pricevault.plans.rates import quotes
from pricevault.plans.rates.routes import find_shortest_routes_from_usd
from pricevault.plans.rates.spikes import find_spikes
from pricevault.plans.rates.staging import stage_responses
from pricevault.schemas import PRODUCT_HISTORY, PRODUCTS, RATE_RESPONSES, STAGED_RATES
from pricevault.sources.rate_feed import parse_responses
from pricevault.sources.store import TableStore
from pricevault.sources.tables import read_latest, read_table


def stage_rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append quotes from the raw API responses to a copy of the staging table and return the copy."""
    store = TableStore.in_scratch(spark, "staging")
    store.replace({STAGED_RATES: read_table(spark, data_dir, STAGED_RATES)})
    return stage_responses(
        read_table(spark, data_dir, RATE_RESPONSES), store.root.path
    ).read(STAGED_RATES)


def rate_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate API responses per day and validation result, to show when and why staging rejects them."""
    return (
        parse_responses(read_table(spark, data_dir, RATE_RESPONSES))
        .groupBy(
            F.expr("date(fetched_at) AS full_date"),
            F.expr("coalesce(rejection, 'accepted') AS verdict"),
        )
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct("response_id").alias("response_count"),
        )
    )


def product_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with the latest USD quote for their currency and their price in USD."""
    staged_rates = read_table(spark, data_dir, STAGED_RATES)
    return quotes.with_usd_price(
        read_latest(spark, data_dir, PRODUCTS), quotes.get_usd_quotes(staged_rates)
    ).select(
        "product_id",
        "currency",
        "actual_price",
        "fetched_at",
        "rate_to_base",
        "usd_price",
    )


def version_prices_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product version's prices to USD using the rate as of its ``start_date``."""
    valid_quotes = quotes.get_valid_quotes(read_table(spark, data_dir, STAGED_RATES))
    return quotes.join_quotes_as_of(
        read_table(spark, data_dir, PRODUCT_HISTORY), valid_quotes, "start_date"
    ).select(
        "products_sk",
        "product_id",
        "fetched_at",
        "rate_to_base",
        convert_to_usd("actual_price").alias("usd_price"),
        convert_to_usd("discounted_price").alias("usd_discounted_price"),
    )


def daily_rates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled USD rate per currency and day, with the age of the source quote."""
    return quotes.forward_fill_daily_quotes(
        quotes.get_valid_quotes(read_table(spark, data_dir, STAGED_RATES))
    )


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed quotes that deviate from their daily median by more than 20%."""
    return find_spikes(read_table(spark, data_dir, RATE_RESPONSES))


def usd_prices_by_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all current product prices to USD using the cross rate along the shortest conversion route."""
    routes = find_shortest_routes_from_usd(read_table(spark, data_dir, STAGED_RATES))
    return quotes.join_quotes(
        read_latest(spark, data_dir, PRODUCTS), routes, "left"
    ).select(
        "product_id",
        F.array_join("route", ">").alias("route_text"),
        "rate_to_base",
        convert_to_usd("actual_price").alias("usd_price"),
    )
