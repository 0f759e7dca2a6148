"""Means stored as exact sums and counts, so they can be aggregated in stages and across batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricevault.schemas import COUNT

# Decimal scale of each averaged fact column.
MEASURE_SCALES = {"actual_price": 2, "discount_percentage": 2, "rate_to_base": 8}

TOTAL_COLUMNS = {
    "row_count": COUNT,
    **{
        f"{name}_total": f"decimal(38,{scale})"
        for name, scale in MEASURE_SCALES.items()
    },
    **{f"{name}_count": COUNT for name in MEASURE_SCALES},
}


def build_total_aggregates() -> list[Column]:
    """Return the expressions that aggregate facts into sums and counts."""
    return [
        F.expr("count(*) AS row_count"),
        *[F.expr(f"sum({name}) AS {name}_total") for name in MEASURE_SCALES],
        *[F.expr(f"count({name}) AS {name}_count") for name in MEASURE_SCALES],
    ]


def build_rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up sums and counts to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def mean(name: str) -> Column:
    """Compute ``avg_<name>`` from its sum and count, scaled to whole numbers so equal means compare equal."""
    scale_factor = 10 ** MEASURE_SCALES[name]
    return F.expr(
        f"try_divide(double({name}_total * {scale_factor}), double({name}_count) * {scale_factor}) AS avg_{name}"
    )
