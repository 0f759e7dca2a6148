"""Category classification from product text."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.operators.joins import measured
from pricevault.operators.sizing import repartition_for_fan_out
from pricevault.sources.scratch import materialize_measured

log = logging.getLogger(__name__)

_TOKEN_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from its name and description, excluding its own label (leave-one-out).

    Each token votes for its most frequent category among the other products, weighted by how
    specific it is to that category. Removing a product's own label from the counts can only promote
    a token's second-ranked category, so the top two per token give exact leave-one-out results.
    Products with no informative token fall back to the majority label. Logs the held-out accuracy.
    """
    text = F.lower(F.concat_ws(" ", "product_name", "about_product"))
    token = F.explode(F.array_distinct(F.split(text, _TOKEN_DELIMITER_PATTERN))).alias(
        "word"
    )
    tokens = (
        repartition_for_fan_out(products, "product_id")
        .select("product_id", "category_id", token)
        .filter("word <> ''")
    )
    model = (
        tokens.filter("category_id IS NOT NULL")
        .groupBy("word", "category_id")
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("uses"),
            F.expr(
                "sort_array(collect_list(struct(count AS uses, category_id AS label)), false) AS ranked"
            ),
        )
        .selectExpr(
            "word", "uses", "get(ranked, 0) AS first", "get(ranked, 1) AS second"
        )
    )

    def leave_one_out_sql(column: str) -> str:
        return f"struct({column}.uses - int({column}.label <=> category_id) AS uses, {column}.label AS label)"

    # Use integer weights so that their sum doesn't depend on row order.
    weight_sql = (
        "bigint(1e6 * pow(choice.uses / (uses - int(category_id IS NOT NULL) + 1), 2))"
    )
    top_labels = (
        tokens.join(measured(model), "word")
        .selectExpr(
            "*",
            f"greatest({leave_one_out_sql('first')}, {leave_one_out_sql('second')}) AS choice",
        )
        .filter("choice.uses > 0")
        .groupBy("product_id", F.expr("choice.label AS label"))
        .agg(F.expr(f"sum({weight_sql}) AS votes"))
        .groupBy("product_id")
        .agg(F.expr("max(struct(votes, label)).label AS voted"))
    )
    predicted_label = F.coalesce(
        "voted", _leave_one_out_majority_label(products)
    ).alias("predicted_category_id")
    predictions, metrics = materialize_measured(
        products.join(top_labels, "product_id", "left").select(
            "product_id", "category_id", predicted_label
        ),
        labelled="count(category_id)",
        correct="count_if(category_id = predicted_category_id)",
    )
    if metrics["labelled"]:
        log.info(
            "held-out accuracy: %.3f of %d labels",
            metrics["correct"] / metrics["labelled"],
            metrics["labelled"],
        )
    return predictions


def evaluate_per_category(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per category from the leave-one-out predictions for labelled products."""
    unpivot_sql = "stack(2, category_id, 1, 0, predicted_category_id, 0, 1) AS (label, given, predicted)"
    return (
        predictions.filter("category_id IS NOT NULL")
        .selectExpr(unpivot_sql, "int(category_id <=> predicted_category_id) AS hit")
        .filter("label IS NOT NULL")
        .groupBy(F.col("label").alias("category_id"))
        .agg(
            F.sum("given").alias("labelled_count"),
            F.sum("predicted").alias("predicted_count"),
            F.expr("sum(given * hit) AS correct_count"),
        )
        .selectExpr(
            "*",
            "try_divide(correct_count, predicted_count) AS precision",
            "try_divide(correct_count, labelled_count) AS recall",
        )
    )


def _leave_one_out_majority_label(products: DataFrame) -> Column:
    label_counts = (
        products.filter("category_id IS NOT NULL").groupBy("category_id").count()
    )
    top_two = label_counts.orderBy(F.desc("count"), F.desc("category_id")).take(2)
    candidates = [
        f"struct({count}L - int(category_id <=> {label}) AS size, {label}L AS label)"
        for label, count in top_two
    ]
    if not candidates:
        return F.expr("CAST(NULL AS bigint)")
    majority_sql = f"array_max(array({', '.join(candidates)}))"
    return F.expr(f"IF({majority_sql}.size > 0, {majority_sql}.label, NULL)")
