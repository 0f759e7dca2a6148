"""Operations on each product's time-ordered versions. A skewed product may have too many versions for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.running import OrderedGroups, agg_following, agg_preceding

_TIME_ORDER = ["start_date", "products_sk"]


def find_price_changes(history: DataFrame) -> DataFrame:
    """Return versions that changed the list price or currency, with the number of days the old price was in effect."""
    versions = history.select("product_id", *_TIME_ORDER, "actual_price", "currency")
    product_groups = OrderedGroups(versions, "product_id")
    previous_version = agg_preceding(
        "max", "struct(start_date, products_sk, actual_price, currency)"
    )
    with_previous = product_groups.running(versions, _TIME_ORDER, old=previous_version)
    first_or_changed = with_previous.filter(
        "NOT (old.actual_price <=> actual_price AND old.currency <=> currency)"
    )
    ratio_sql = "try_divide(double(actual_price), double(old.actual_price))"
    return (
        product_groups.running(
            first_or_changed, _TIME_ORDER, held_since=agg_preceding("max", "start_date")
        )
        .filter("old IS NOT NULL")
        .selectExpr(
            "products_sk",
            "product_id",
            "start_date AS changed_at",
            "old.actual_price AS old_price",
            "actual_price AS new_price",
            "old.currency AS old_currency",
            "currency AS new_currency",
            f"IF(old.currency <=> currency, {ratio_sql}, NULL) AS price_ratio",
            "datediff(date(start_date), date(held_since)) AS days_held",
        )
    )


def repair_intervals(history: DataFrame) -> DataFrame:
    """Remove empty intervals, duplicates and overlaps. ``shortened`` flags truncated end dates.

    Versions of a product with the same start date are deduplicated by keeping the highest
    surrogate key. Each end date is capped at the next version's start date.
    """
    versions = history.filter("end_date > start_date")
    next_start = agg_following("min", "start_date")
    with_next_start = OrderedGroups(history, "product_id").running(
        versions, _TIME_ORDER, next_start=next_start
    )
    return (
        with_next_start.filter("NOT next_start <=> start_date")
        .withColumn("shortened", F.expr("coalesce(next_start < end_date, false)"))
        .withColumn("end_date", F.least("end_date", "next_start"))
        .drop("next_start")
    )


def compute_monthly_weighted_prices(history: DataFrame) -> DataFrame:
    """Compute the time-weighted average list price per product, currency and month, up to the latest start date."""
    max_start_date = history.agg(F.max("start_date")).scalar()
    month_overlap_sql = """least(until, CAST(add_months(month_start, 1) AS timestamp_ntz))
                 - greatest(start_date, CAST(month_start AS timestamp_ntz))"""
    month_diff_sql = (
        "(year(until) - year(start_date)) * 12 + month(until) - month(start_date)"
    )
    return (
        history.withColumn("until", F.least("end_date", max_start_date))
        .filter("until > start_date")
        .selectExpr("*", f"explode(sequence(0, {month_diff_sql})) AS months_on")
        .selectExpr(
            "*",
            "add_months(trunc(date(start_date), 'month'), months_on) AS month_start",
        )
        .selectExpr(
            "*", f"double(CAST({month_overlap_sql} AS decimal(18,6))) AS seconds"
        )
        .filter("seconds > 0")
        .groupBy("product_id", "currency", "month_start")
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            F.expr(
                "sum(double(actual_price) * seconds) / sum(seconds) AS avg_actual_price"
            ),
            F.min("actual_price").alias("min_price"),
            F.max("actual_price").alias("max_price"),
        )
    )


def compute_lowest_prior_prices(
    history: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each version's selling price with the lowest price in effect in the preceding ``lookback_days``.

    A version counts as prior from just after its start until ``lookback_days`` after its end. Time
    is split into blocks of ``lookback_days``, so that interval never starts and ends in the same
    block: it always covers a prefix or a suffix of each block it overlaps. A running minimum in
    each direction then gives every version's result, avoiding a quadratic self-join per product.
    """

    def block_sql(time_column: str) -> str:
        return f"int(floor(unix_date(date({time_column})) / {lookback_days}))"

    version_columns = ["product_id", "currency", "products_sk", "selling_price"]
    versions = history.selectExpr(
        "*",
        "coalesce(discounted_price, actual_price) AS selling_price",
        f"end_date + INTERVAL {lookback_days} DAYS AS expiry",
    )
    # At equal timestamps, sort interval ends, then lookups, then interval starts, so both bounds are exclusive.
    end_role, lookup_role, start_role = range(3)
    interval_events = (
        versions.filter("end_date > start_date")
        .withColumn(
            "last_block", history.selectExpr(block_sql("max(start_date)")).scalar()
        )
        .selectExpr(
            "*",
            f"explode(sequence({block_sql('start_date')}, least({block_sql('expiry')}, last_block))) AS block",
        )
        .selectExpr(
            "*", f"IF(block = {block_sql('expiry')}, {end_role}, {start_role}) AS role"
        )
        .selectExpr(
            *version_columns,
            "block",
            f"IF(role = {end_role}, expiry, start_date) AS moment",
            "role",
        )
    )
    events = interval_events.union(
        versions.selectExpr(
            *version_columns, block_sql("start_date"), "start_date", str(lookup_role)
        )
    )

    events = OrderedGroups(events, "product_id", "currency", "block").running(
        events,
        ["moment", "role", "products_sk"],
        begun=agg_preceding("sum", f"int(role = {start_role})"),
        least_begun=agg_preceding(
            "min", f"IF(role = {start_role}, selling_price, NULL)"
        ),
        ending=agg_following("sum", f"int(role = {end_role})"),
        least_ending=agg_following(
            "min", f"IF(role = {end_role}, selling_price, NULL)"
        ),
    )
    return events.filter(f"role = {lookup_role}").selectExpr(
        "products_sk",
        "product_id",
        "selling_price",
        "coalesce(begun, 0) + coalesce(ending, 0) AS prior_count",
        "least(least_begun, least_ending) AS lowest_prior_price",
        "selling_price < least(least_begun, least_ending) AS real_reduction",
    )
