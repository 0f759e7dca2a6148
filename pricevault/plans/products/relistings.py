"""Detection of relisted (duplicate) products."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.components import connected_components
from pricevault.operators.skew import materialize_counts
from pricevault.sources.scratch import materialize

_NORMALIZED_NAME = (
    f"translate(trim(product_name), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NORMALIZED_LINK = "substring_index(product_link, '?', 1)"


def find_relisting_groups(products: DataFrame) -> DataFrame:
    """Group products into connected components by shared name or link, using the lowest product ID as group ID.

    Products that share a match key are connected to one hub product rather than pairwise, so a key
    shared by n products yields n edges. Rows with a hot key are spread across many tasks to avoid skew.
    """
    match_keys_sql = (
        f"explode(array('n' || {_NORMALIZED_NAME}, 'l' || {_NORMALIZED_LINK})) AS value"
    )
    match_keys = products.selectExpr("product_id", match_keys_sql).filter(
        "length(value) > 1"
    )
    shared_keys = match_keys.groupBy("value").agg(
        F.min("product_id").alias("hub"), F.count("*").alias("holders")
    )
    shared_keys, hot_keys = materialize_counts(
        shared_keys.filter("holders > 1"), "value", "holders"
    )
    edges = hot_keys.join(match_keys, shared_keys, "value", "product_id").selectExpr(
        "product_id AS a", "hub AS b"
    )

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "product_id")
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    groups, hot_components = materialize_counts(groups, "component", "group_size")
    return products.join(
        hot_components.join(members, groups, "component", "product_id"),
        "product_id",
        "left",
    ).selectExpr(
        "product_id",
        "coalesce(group_id, product_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
