"""Build pricing facts: one row per open rate version and open location of a product version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import prepare_lookup_table
from pricevault.operators.rows import union_all
from pricevault.operators.sizing import avoid_broadcast_unless_tiny
from pricevault.operators.skew import FanOutJoin, HotKeys, get_hot_key_threshold
from pricevault.plans.rates.quotes import get_latest_quotes, get_usd_quotes, join_quotes
from pricevault.plans.warehouse.entities import CATEGORY, LOCATION, PRODUCT, RATE
from pricevault.plans.warehouse.state import Warehouse
from pricevault.schemas import (
    CATEGORIES,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    LOCATIONS,
    MEASURE_COLUMNS,
    PRODUCTS,
    STAGED_RATES,
    Table,
)
from pricevault.sources.scratch import materialize_measured
from pricevault.sources.tables import Extract

NATURAL_GRAIN = ["full_date", "product_id", "location_id"]
SURROGATE_GRAIN = ["date_sk", "product_sk", "location_sk"]

PRODUCT_MEASURES = [name for name in MEASURE_COLUMNS if name != "rate_to_base"]


class IncrementalFacts:
    """Candidate facts from the current warehouse state for a star schema loaded up to ``loaded_run``.

    Facts whose rate and location were both open by that run are already processed. The rest are split
    into new rates with all their locations and old rates with new locations, so each run filter can be
    pushed down to its scan. An initial pass over the keys counts both kinds and materializes the
    products that have candidates.
    """

    def __init__(self, warehouse: Warehouse, loaded_run: int | None):
        self._warehouse = warehouse
        self._loaded_run = loaded_run
        is_new = (
            "true"
            if loaded_run is None
            else f"coalesce(insert_id > {loaded_run}, false)"
        )
        rates = warehouse.current(RATE).selectExpr(
            "product_sk", f"{is_new} AS new_rate", "start_date"
        )
        locations = warehouse.current(LOCATION).selectExpr(
            "product_sk", f"{is_new} AS new_place"
        )
        per_product = union_all([rates, locations]).groupBy(
            F.col("product_sk").alias("products_sk")
        )
        fact_counts = per_product.agg(
            F.expr("count_if(new_rate) * count(new_place) AS of_new_rates"),
            F.expr("count_if(NOT new_rate) * count_if(new_place) AS of_old_rates"),
            F.expr("sort_array(collect_set(unix_date(date(start_date)))) AS days"),
        )
        candidate_products = (
            warehouse.current(PRODUCT)
            .selectExpr(
                "products_sk",
                "product_id",
                "category_sk AS categories_sk",
                *PRODUCT_MEASURES,
            )
            .join(
                warehouse.current(CATEGORY).select("categories_sk", "category_id"),
                "categories_sk",
            )
            .join(
                fact_counts.selectExpr(
                    "*", "of_new_rates + of_old_rates AS facts"
                ).filter("facts > 0"),
                "products_sk",
            )
        )
        self._offers, self._totals = materialize_measured(
            candidate_products,
            facts="coalesce(sum(facts), 0)",
            of_old_rates="sum(of_old_rates)",
            most="coalesce(max(facts), 0)",
            days="array_distinct(flatten(collect_set(days)))",
        )
        is_skewed = self._totals["most"] > get_hot_key_threshold(candidate_products)
        hot_keys = (
            HotKeys.among(self._offers, "products_sk", "facts")
            if is_skewed
            else HotKeys()
        )
        self._fan_out = FanOutJoin(self._totals["facts"], hot_keys)

    @property
    def dates(self) -> set[date]:
        """The possible dates of the candidates. Only these dates need to be checked for existing facts."""
        return {
            date(1970, 1, 1) + timedelta(epoch_day)
            for epoch_day in self._totals["days"]
        }

    def rows(self, dimension_keys: Mapping[Table, DataFrame]) -> DataFrame:
        """Return the candidate facts with the natural and surrogate keys of all four dimensions.

        Locations are first joined to their dimension, and rates to their product. The fan-out join
        runs last, salting the locations of hot products to spread them across tasks.
        """
        warehouse = self._warehouse
        loaded_run = self._loaded_run
        join_inputs = {
            "of_new_rates": (
                warehouse.opened_after(RATE, loaded_run),
                warehouse.current(LOCATION),
            )
        }
        if self._totals["of_old_rates"]:
            old_rates = warehouse.current(RATE).filter(
                f"insert_id IS NULL OR insert_id <= {loaded_run}"
            )
            join_inputs["of_old_rates"] = old_rates, warehouse.opened_after(
                LOCATION, loaded_run
            )

        def union_join_side(side_index: int, *columns: str) -> DataFrame:
            return union_all(
                sides[side_index].selectExpr(
                    "product_sk AS products_sk", f"'{kind}' AS kind", *columns
                )
                for kind, sides in join_inputs.items()
            )

        product_keys, location_keys = (
            avoid_broadcast_unless_tiny(dimension_keys[table])
            for table in (DIM_PRODUCT, DIM_LOCATION)
        )
        products = self._offers.join(dimension_keys[DIM_CATEGORY], "category_id").join(
            product_keys, "product_id"
        )
        rates = union_join_side(
            0, "date(start_date) AS full_date", "rate_to_base"
        ).join(dimension_keys[DIM_DATE], "full_date")
        product_rates = rates.join(products, "products_sk").filter(
            "kind = 'of_new_rates' OR of_old_rates > 0"
        )
        locations = union_join_side(1, "location_id").join(location_keys, "location_id")
        # Omit `kind` when it is a literal: Spark would constant-fold it out of the join key and add its own shuffle.
        join_keys = ["products_sk", "kind"] if len(join_inputs) > 1 else ["products_sk"]
        return self._fan_out.join(
            locations, product_rates, join_keys, "location_id"
        ).drop("kind")


def exclude_existing_facts(
    candidates: DataFrame,
    existing_facts: DataFrame,
    grain: Sequence[str],
    dates: Sequence,
) -> DataFrame:
    """Return candidates whose ``grain`` key is not loaded yet, reading existing facts only for ``dates``.

    Existing keys are deduplicated before the shuffle because Spark can't split skewed partitions on
    the right side of an anti join.
    """
    date_literals = [
        F.lit(str(day)).cast(existing_facts.schema[grain[0]].dataType) for day in dates
    ]
    existing_keys = (
        existing_facts.filter(F.col(grain[0]).isin(date_literals))
        .select(*grain)
        .distinct()
    )
    return candidates.join(existing_keys, list(grain), "left_anti")


def find_missing_facts(extract: Extract, existing_facts: DataFrame) -> DataFrame:
    """Return facts for the extract date that are missing from a partially loaded fact table, by natural key."""
    load_date = extract.load_time.date()
    products = extract.tables[PRODUCTS].join(
        extract.tables[CATEGORIES], "category_id", "left_semi"
    )
    quotes = get_latest_quotes(
        get_usd_quotes(extract.tables[STAGED_RATES], extract.load_time)
    )
    product_rates = join_quotes(products, quotes).select(
        "product_id", "category_id", *MEASURE_COLUMNS
    )
    locations = extract.tables[LOCATIONS].selectExpr(
        f"DATE '{load_date}' AS full_date", "product_id", "location_id"
    )
    return exclude_existing_facts(
        locations, existing_facts, NATURAL_GRAIN, [load_date]
    ).join(product_rates, "product_id")


def find_coverage_gaps(
    products: DataFrame,
    categories: DataFrame,
    locations: DataFrame,
    staged_rates: DataFrame,
) -> DataFrame:
    """Return extracted products that would produce no facts, with flags for a missing category, rate or location."""
    first_quotes = (
        get_usd_quotes(staged_rates)
        .groupBy("currency_code")
        .agg(F.min("fetched_at").alias("quoted_since"))
    )
    products_with_locations = locations.selectExpr(
        "product_id", "true AS placed"
    ).distinct()
    enriched_products = join_quotes(
        products, prepare_lookup_table(first_quotes), "left"
    ).join(
        categories.selectExpr("category_id", "true AS categorised"),
        "category_id",
        "left",
    )
    return (
        enriched_products.join(products_with_locations, "product_id", "left")
        .selectExpr(
            "product_id",
            "currency",
            "categorised IS NULL AS no_category",
            "coalesce(quoted_since > extracted_at, true) AS no_rate",
            "placed IS NULL AS no_location",
        )
        .filter("no_category OR no_rate OR no_location")
    )
