"""Health checks for the append-only star schema: partial loads, unmatched rates and stale labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.money import currency_code
from pricevault.operators.joins import lookup_join
from pricevault.plans.rates.quotes import get_usd_quotes
from pricevault.sources.scratch import materialize


def check_load_volumes(facts: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Count facts per category and date; counts below ``min_ratio`` times the previous date's are ``suspect``.

    From its first date on, each category gets a row for every date in the fact table, so drops to zero are detected.
    """
    daily_counts = materialize(facts.groupBy("category_id", "full_date").count())
    all_dates = daily_counts.agg(F.collect_set("full_date")).scalar()
    first_dates = (
        daily_counts.groupBy("category_id")
        .agg(F.min("full_date").alias("since"))
        .withColumn("calendar", all_dates)
    )
    zero_counts = first_dates.selectExpr(
        "category_id",
        "explode(filter(calendar, day -> day > since)) AS full_date",
        "0L",
    )
    filled_counts = (
        daily_counts.union(zero_counts)
        .groupBy("category_id", "full_date")
        .agg(F.sum("count").alias("fact_count"))
    )
    previous_count_sql = (
        "lag(fact_count) OVER (PARTITION BY category_id ORDER BY full_date)"
    )
    return filled_counts.selectExpr(
        "*", f"{previous_count_sql} AS previous_count"
    ).selectExpr(
        "*", f"coalesce(fact_count < previous_count * {min_ratio}, false) AS suspect"
    )


def find_unmatched_rates(facts: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Return fact rates with no matching USD quote for their currency on or before the fact date."""
    quoted_rates = (
        get_usd_quotes(staged_rates)
        .groupBy("currency_code", "rate_to_base")
        .agg(F.min("fetched_at").alias("first_quoted"))
    )
    fact_rates = (
        facts.filter("rate_to_base IS NOT NULL")
        .groupBy(
            "full_date",
            currency_code("currency").alias("currency_code"),
            "rate_to_base",
        )
        .agg(F.count("*").alias("fact_count"))
    )
    return (
        lookup_join(fact_rates, quoted_rates, ["currency_code", "rate_to_base"], "left")
        .filter("first_quoted IS NULL OR date(first_quoted) > full_date")
        .selectExpr(
            "full_date",
            "currency_code AS currency",
            "rate_to_base",
            "fact_count",
            "first_quoted",
        )
    )


def find_stale_labels(
    extracts: DataFrame, key: str, label_columns: Sequence[str], facts: DataFrame
) -> DataFrame:
    """Return labels that differ between a key's first and last extract, with the number of affected facts."""
    stack_args = ", ".join(
        f"'{label}', first.{label}, last.{label}" for label in label_columns
    )
    timestamped_labels = F.struct("extracted_at", *label_columns)
    changed_labels = (
        extracts.groupBy(key)
        .agg(
            F.min(timestamped_labels).alias("first"),
            F.max(timestamped_labels).alias("last"),
        )
        .selectExpr(
            key,
            f"stack({len(label_columns)}, {stack_args}) AS (label_name, shown_label, latest_label)",
        )
        .filter("NOT shown_label <=> latest_label")
    )
    return changed_labels.join(facts.groupBy(key).count(), key, "left").selectExpr(
        "label_name",
        f"string({key}) AS natural_key",
        "shown_label",
        "latest_label",
        "coalesce(count, 0) AS fact_count",
    )
