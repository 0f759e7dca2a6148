"""Currency code normalization, USD conversion and formatting of averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "USD"


def currency_code(currency_col: str) -> Column:
    """Normalize a currency code for comparison. Fixed-width sources pad codes with trailing spaces."""
    return F.rtrim(currency_col)


def convert_to_usd(price_col: str, rate_col: str = "rate_to_base") -> Column:
    """Convert a price to USD using a rate in currency units per USD. Returns null unless the rate is positive."""
    return F.expr(f"IF({rate_col} > 0, double({price_col}) / double({rate_col}), NULL)")


def format_mean(total: str, count: str, decimal_places: int) -> Column:
    """Format ``total / count`` as a string, rounding half up with integer arithmetic so that ties are exact."""
    scale_factor = 10**decimal_places
    scaled_abs_sql = (
        f"(abs({total}) * {2 * scale_factor} + {count}) div nullif(2 * {count}, 0)"
    )
    scaled_mean_sql = (
        f"CAST(IF({total} < 0, -1, 1) * ({scaled_abs_sql}) AS decimal(20,0))"
    )
    return F.expr(
        f"string(CAST({scaled_mean_sql} / {scale_factor} AS decimal(30,{decimal_places})))"
    )
