"""Price analytics over the ``pricing_facts`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.plans.prices import indexes
from pricevault.schemas import PRICING_FACTS, STAGED_RATES
from pricevault.sources.tables import read_table


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained USD price index per category from products matched across consecutive dates."""
    return indexes.compute_chained_category_index(
        read_table(spark, data_dir, PRICING_FACTS)
    )


def product_date_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a catalog-wide USD price index that separates date effects from product effects."""
    return indexes.compute_fixed_effects_index(
        read_table(spark, data_dir, PRICING_FACTS)
    )
