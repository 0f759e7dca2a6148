"""Rebuild the star schema from closed and open versions. Using only open versions would lose historical facts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.keys import unique_key
from pricevault.operators.rows import first_per_key
from pricevault.operators.skew import FanOutJoin, HotKeys, materialize_counts, skew_join
from pricevault.plans.star.dimensions import (
    DIMENSION_SOURCES,
    AppendableTable,
    add_dates,
    commit_tables,
)
from pricevault.plans.star.facts import SURROGATE_GRAIN, NATURAL_GRAIN, PRODUCT_MEASURES
from pricevault.schemas import (
    CATEGORY_HISTORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_PRICING,
    LOCATION_HISTORY,
    PRODUCT_HISTORY,
    RATE_HISTORY,
    TIME,
    Table,
)
from pricevault.session import run_concurrently
from pricevault.sources.store import Snapshot, TableStore

# The fact schema plus held_from: the earliest time at which all four of a fact's source versions were valid.
HISTORICAL_FACTS = Table(
    FACT_PRICING.name,
    {**FACT_PRICING.columns, "held_from": TIME},
    FACT_PRICING.partitioned_by,
)


def rebuild_historical_star(
    histories: Mapping[Table, DataFrame], star_dir: str
) -> Snapshot:
    """Rebuild the star schema with one fact per (date, product, location) across the full history.

    A fact requires product, category, rate and location versions whose validity intervals all overlap.
    Its date is the rate's start date. Deduplication keeps the candidate with the earliest overlap, breaking
    ties by latest rate version. Dimension members, including deleted ones, use their first version's names.
    """
    store = TableStore(histories[PRODUCT_HISTORY].sparkSession, star_dir)
    snapshot = store.snapshot()
    rates = histories[RATE_HISTORY].withColumn("full_date", F.expr("date(start_date)"))
    locations = histories[LOCATION_HISTORY].filter(
        "location_id IS NOT NULL AND product_sk IS NOT NULL"
    )

    def write_table(table: Table, df: DataFrame) -> AppendableTable:
        return AppendableTable(store, table).append(
            df.withColumns({table.key: unique_key(0), "run_id": F.lit(None)})
        )

    def build_dimension(dimension: Table) -> AppendableTable:
        history = DIMENSION_SOURCES[dimension].history
        natural_key = dimension.names[1]
        versions = histories[history].select(
            *dimension.names[1:-1], "start_date", history.key
        )
        first_versions = first_per_key(
            versions.dropna(subset=natural_key),
            [natural_key],
            ["start_date", history.key],
        )
        return write_table(dimension, first_versions)

    jobs = [partial(add_dates, AppendableTable(store, DIM_DATE), rates)]
    jobs += [partial(build_dimension, table) for table in DIMENSION_SOURCES]
    *dimensions, fan_out = run_concurrently(
        store.spark, [*jobs, partial(_fan_out, rates, locations)]
    )
    date_keys, category_keys, product_keys, location_keys = (
        dimension.keys() for dimension in dimensions
    )

    def select_with_validity(
        versions: DataFrame, alias: str, *columns: str
    ) -> DataFrame:
        return versions.selectExpr(*columns, f"struct(start_date, end_date) AS {alias}")

    categories = select_with_validity(
        histories[CATEGORY_HISTORY].join(category_keys, "category_id"),
        "c",
        "categories_sk",
        "category_sk",
    )
    products = select_with_validity(
        histories[PRODUCT_HISTORY],
        "p",
        "products_sk",
        "product_id",
        "category_sk AS categories_sk",
        *PRODUCT_MEASURES,
    )
    product_versions = skew_join(
        products.join(categories, "categories_sk"),
        product_keys,
        "product_id",
        "products_sk",
    )
    dated_rates = rates.join(date_keys, "full_date")
    rate_versions = select_with_validity(
        dated_rates,
        "r",
        "product_sk AS products_sk",
        "date_sk",
        "rate_to_base",
        "exchange_rates_sk",
    )
    location_versions = select_with_validity(
        locations.join(location_keys, "location_id"),
        "l",
        "product_sk AS products_sk",
        "location_sk",
    )
    candidates = (
        fan_out.join(
            location_versions,
            rate_versions.join(product_versions, "products_sk"),
            ["products_sk"],
            "location_sk",
        )
        .withColumn(
            "held_from", F.greatest(*[f"{alias}.start_date" for alias in "cprl"])
        )
        .filter(
            F.col("held_from") < F.least(*[f"{alias}.end_date" for alias in "cprl"])
        )
        .withColumn("age", F.bitwise_not("exchange_rates_sk"))
        .select(
            *SURROGATE_GRAIN,
            "category_sk",
            *PRODUCT_MEASURES,
            "rate_to_base",
            "held_from",
            "age",
        )
    )
    facts = first_per_key(candidates, SURROGATE_GRAIN, ["held_from", "age"])
    return commit_tables(
        snapshot, [*dimensions, write_table(HISTORICAL_FACTS, facts)], run_id=None
    )


def get_loaded_grain(star_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the distinct (date, product, location) natural keys that a star schema's facts resolve to."""
    grain = star_tables[FACT_PRICING].select(*SURROGATE_GRAIN).dropna()
    resolved = grain
    for dimension, salt_by in (
        (DIM_DATE, "location_sk"),
        (DIM_PRODUCT, "location_sk"),
        (DIM_LOCATION, "product_sk"),
    ):
        members = star_tables[dimension].select(*dimension.names[:2]).distinct()
        resolved = HotKeys.before_join(grain, members, dimension.key).join(
            resolved, members, dimension.key, salt_by
        )
    return resolved.select(*NATURAL_GRAIN).distinct()


def _fan_out(rates: DataFrame, locations: DataFrame) -> FanOutJoin:
    join_keys = rates.selectExpr("product_sk", "true AS is_rate").union(
        locations.selectExpr("product_sk", "false")
    )
    pair_counts = join_keys.groupBy("product_sk").agg(
        F.expr("count_if(is_rate) * count_if(NOT is_rate) AS pairs")
    )
    pair_counts, hot_keys = materialize_counts(pair_counts, "product_sk", "pairs")
    return FanOutJoin(pair_counts.agg(F.sum("pairs")).first()[0] or 0, hot_keys)
