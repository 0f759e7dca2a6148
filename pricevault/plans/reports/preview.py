"""Fact sampling for star schemas that are too large for the dashboard's data table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import lookup_join


def sample_per_category(
    facts: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of up to ``sample_size`` facts per category, regardless of row order.

    Each fact's key is hashed to a value between 0 and 1, and the lowest values are selected.
    Only rows below a threshold are shuffled and sorted. On average ``2 * sample_size + 400`` rows per
    category pass it, so the probability of an undersized sample is below 1e-80.
    """
    keyed_facts = facts.selectExpr("*", "struct(category_id) AS category")
    category_counts = (
        facts.groupBy("category_id")
        .count()
        .selectExpr("struct(category_id) AS category", "count AS group_rows")
    )
    return (
        lookup_join(keyed_facts, category_counts, "category")
        .withColumn(
            "lot",
            F.expr(
                f"shiftrightunsigned(xxhash64(pricing_sk, {seed}L), 11) / pow(2, 53)"
            ),
        )
        .filter(f"lot * group_rows < {2 * sample_size + 400}")
        .withColumn(
            "draw",
            F.expr(
                "row_number() OVER (PARTITION BY category_id ORDER BY lot, pricing_sk)"
            ),
        )
        .filter(f"draw <= {sample_size}")
        .withColumn(
            "sample_no",
            F.expr("row_number() OVER (PARTITION BY category_id ORDER BY pricing_sk)"),
        )
        .drop("category", "lot", "draw")
    )
