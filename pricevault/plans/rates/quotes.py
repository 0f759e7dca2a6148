"""Select and join quotes from staged rates. A quote's ``rate_to_base`` is units of its currency per USD."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.money import BASE_CURRENCY, currency_code, convert_to_usd
from pricevault.functions.times import time_sql
from pricevault.operators.asof import as_of_join
from pricevault.operators.joins import prepare_lookup_table
from pricevault.operators.rows import last_per_key
from pricevault.operators.sizing import repartition_for_fan_out

# Prefer the latest quote, breaking ties by the highest rate.
_QUOTE_ORDER = ["fetched_at", "rate_to_base"]


def get_usd_quotes(staged_rates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return USD quotes keyed by ``currency_code``, optionally only those fetched at or before ``as_of``."""
    quotes = staged_rates.filter(f"base_currency = '{BASE_CURRENCY}'")
    if as_of is not None:
        quotes = quotes.filter(f"fetched_at <= {time_sql(as_of)}")
    return quotes.select(
        currency_code("target_currency").alias("currency_code"),
        "fetched_at",
        F.expr("rate AS rate_to_base"),
    )


def get_valid_quotes(staged_rates: DataFrame) -> DataFrame:
    """Return USD quotes with a positive rate, which are safe to divide prices by."""
    return get_usd_quotes(staged_rates.filter("rate > 0"))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return prepare_lookup_table(last_per_key(quotes, ["currency_code"], _QUOTE_ORDER))


def join_quotes(df: DataFrame, quotes: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to ``quotes`` on its normalized ``currency`` column."""
    return df.withColumn("currency_code", currency_code("currency")).join(
        quotes, "currency_code", how
    )


def join_all_quotes(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each product to every quote for its currency, repartitioning first for the fan-out."""
    return join_quotes(repartition_for_fan_out(products, "product_id"), quotes)


def with_usd_price(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the latest quote and the USD list price, dropping products whose currency has no quote."""
    return join_quotes(products, get_latest_quotes(quotes)).withColumn(
        "usd_price", convert_to_usd("actual_price")
    )


def join_quotes_as_of(df: DataFrame, quotes: DataFrame, time_column: str) -> DataFrame:
    """Join each row to the latest quote for its currency as of ``time_column``, with nulls if there is none."""
    keyed_df = df.withColumn("currency_code", currency_code("currency"))
    return as_of_join(keyed_df, quotes, "currency_code", time_column, _QUOTE_ORDER)


def forward_fill_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Forward-fill one quote per currency and day, from its first quote date to the latest date of any currency.

    Quotes are deduplicated first, so each currency's window partition has at most one row per day.
    """
    dated_quotes = quotes.withColumn("quoted_on", F.expr("date(fetched_at)"))
    closing_quotes = last_per_key(
        dated_quotes, ["currency_code", "quoted_on"], _QUOTE_ORDER
    )
    day_before_next = F.expr(
        "lead(quoted_on) OVER (PARTITION BY currency_code ORDER BY quoted_on) - 1"
    )
    intervals = closing_quotes.withColumn("until", day_before_next).withColumn(
        "until", F.coalesce("until", dated_quotes.agg(F.max("quoted_on")).scalar())
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, datediff(until, quoted_on))) AS age_days"
    ).selectExpr(
        "currency_code AS target_currency",
        "quoted_on + age_days AS full_date",
        "fetched_at",
        "rate_to_base AS rate",
        "age_days",
    )
