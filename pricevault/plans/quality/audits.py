"""Checks that values agree: within a product, between extracts, and between facts and history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.text import changed_columns, comparable
from pricevault.functions.times import IS_OPEN
from pricevault.operators.rows import last_per_key
from pricevault.operators.running import OrderedGroups, before
from pricevault.operators.skew import materialize_counts
from pricevault.schemas import Table
from pricevault.sources.scratch import materialize_measured

_PRICE_PROBLEMS = {
    "price_not_positive": "actual_price <= 0",
    "dearer": "discounted_price > actual_price",
    "percentage_range": "discount_percentage NOT BETWEEN 0 AND 100",
    "half_given": "(discounted_price IS NULL) <> (discount_percentage IS NULL)",
    # More than one point off, multiplied through by the price so that the test is exact.
    "mismatch": """actual_price > 0
        AND abs(100 * (actual_price - discounted_price) - discount_percentage * actual_price) > actual_price""",
}
_INTERVAL_PROBLEMS = {
    "empty": "end_date <= start_date",
    "overlap": "end_date > start_date AND start_date < covered_until",
    "gap": "end_date > start_date AND start_date > covered_until",
    "no_insert_id": "insert_id IS NULL",
    "bad_update_id": f"({IS_OPEN}) = (update_id IS NOT NULL)",
}
_AUDITED = "struct(actual_price, discounted_price, discount_percentage, currency)"


def _each_problem(conditions: Mapping[str, str]) -> Column:
    found = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in conditions.items()
    )
    return F.expr(f"explode(array({found})) AS problem")


def price_contradictions(products: DataFrame) -> DataFrame:
    """One row per way in which a product's two prices and its discount contradict each other."""
    prices = ("discounted_price", "actual_price", "discount_percentage")
    return products.select(
        "product_id", _each_problem(_PRICE_PROBLEMS), *prices
    ).filter("problem IS NOT NULL")


def interval_problems(history: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """One row per version and fault in its dates or run ids.

    Each version's start is compared with the latest end among the key's earlier, non-empty versions.
    """
    versions = history.select(
        surrogate_key, key, "start_date", "end_date", "insert_id", "update_id"
    )
    reach = before("max", "IF(end_date > start_date, end_date, NULL)")
    versions = OrderedGroups(versions, key).running(
        versions, ["start_date", surrogate_key], covered_until=reach
    )
    return versions.select(
        surrogate_key, _each_problem(_INTERVAL_PROBLEMS), key
    ).filter("problem IS NOT NULL")


def differences(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """The keys that are new, gone or changed between two copies of a table, with the changed columns."""
    key, *values = table.names
    packed = comparable(values)
    both = old.selectExpr(key, f"{packed} AS old").join(
        new.selectExpr(key, f"{packed} AS new"), key, "full"
    )
    return both.filter("NOT old <=> new").select(
        F.expr(f"string({key}) AS natural_key"),
        F.expr(
            "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' ELSE 'changed' END AS change_type"
        ),
        F.when(
            F.expr("old IS NOT NULL AND new IS NOT NULL"),
            changed_columns("old", "new", values),
        ).alias("changed_columns"),
    )


def facts_against_history(facts: DataFrame, history: DataFrame) -> DataFrame:
    """The facts that have no product version at the end of their day, or other prices than it has.

    A product has the same prices in all its places, so the distinct prices of each product and day
    are audited, and only the failures are joined back to the facts. The calendar bounds the list of dates.
    """
    grain = ["product_id", "full_date"]
    shown = facts.withColumn("shown", F.expr(_AUDITED))
    distinct, found = materialize_measured(
        shown.groupBy(*grain, "shown").count(), days="collect_set(unix_date(full_date))"
    )
    first, end = (
        F.expr(f"unix_date(date({name}))") for name in ("start_date", "end_date")
    )
    days = F.filter(
        F.lit(sorted(found["days"])).cast("array<int>"),
        lambda day: (day >= first) & (day < end),
    )
    held = history.select("*", F.explode(days).alias("day")).selectExpr(
        "product_id",
        "date_from_unix_date(day) AS full_date",
        "products_sk",
        f"{_AUDITED} AS version",
    )
    failed = distinct.join(
        last_per_key(held, grain, ["products_sk"]), grain, "left"
    ).filter("NOT version <=> shown")
    failed, hot = materialize_counts(failed, "product_id", "count")
    return hot.join(shown, failed, [*grain, "shown"], "pricing_sk").selectExpr(
        "pricing_sk",
        *grain,
        "IF(products_sk IS NULL, 'no_version', 'differs') AS problem",
        "actual_price AS fact_price",
        "products_sk",
        "version.actual_price AS version_price",
    )
