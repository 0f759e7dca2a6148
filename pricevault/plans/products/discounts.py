"""Per-category ridge regression of discount on price and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import lookup_join


def predict_discounts(priced_products: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit and apply discount = a + b ln(usd_price) + c rating per category, with an L2 penalty on b and c.

    A single aggregation computes each category's means and co-moments, and the 2x2 normal equations
    are solved in closed form, so a category's products never need to be collected in one task.
    """
    features = priced_products.filter(
        "category_id IS NOT NULL AND rating IS NOT NULL AND usd_price > 0"
    ).selectExpr(
        "*",
        "ln(usd_price) AS x",
        "double(rating) AS r",
        "double(discount_percentage) AS y",
    )
    moments = (
        features.filter("y IS NOT NULL")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("training_count"),
            *[F.expr(f"avg({a}) AS mean_{a}") for a in "xry"],
            *[
                F.expr(f"count(*) * var_pop({a}) + {l2_penalty}D AS {a}{a}")
                for a in "xr"
            ],
            *[
                F.expr(f"count(*) * covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("xr", "xy", "ry")
            ],
        )
    )
    models = moments.selectExpr(
        "*",
        "(xy * rr - ry * xr) / (xx * rr - xr * xr) AS b",
        "(ry * xx - xy * xr) / (xx * rr - xr * xr) AS c",
    )
    return lookup_join(features, models, "category_id").selectExpr(
        "product_id",
        "category_id",
        "usd_price",
        "discount_percentage",
        "training_count",
        "mean_y + b * (x - mean_x) + c * (r - mean_r) AS expected_discount",
    )
