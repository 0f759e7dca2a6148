"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.skew import materialize_counts
from pricevault.sources.scratch import materialize, materialize_measured

_PASSES_BY_NAME = 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the ID of one member node.

    Each iteration labels every node with the minimum of itself and its neighbours, then merges
    nodes that share a label. The first iterations order by node ID, which immediately collapses
    stars centred on a minimum ID. Later ones each use a new hash order, which shrinks any graph by
    a constant fraction in expectation, so a chain takes O(log n) iterations. Each iteration is
    materialized to shared storage and also computes node degrees, so that its joins can salt
    high-degree nodes across many tasks.
    """
    contractions = []
    edges_df = materialize(edges_df.filter("a <> b"))
    for iteration in count():
        priority = (
            "neighbour"
            if iteration < _PASSES_BY_NAME
            else f"struct(xxhash64(neighbour, {iteration}), neighbour)"
        )
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        assignments_df = neighbours_df.groupBy("node").agg(
            F.expr(f"min_by(neighbour, {priority}) AS component"),
            F.expr("count_if(neighbour <> node) AS degree"),
        )
        mapping_df, hot_keys = materialize_counts(assignments_df, "node", "degree")
        mapping_df = mapping_df.drop("degree")
        contractions.append((mapping_df, hot_keys))
        remapped_df = hot_keys.join(
            hot_keys.join(edges_df, mapping_df.toDF("a", "new_a"), "a", "b"),
            mapping_df.toDF("b", "new_b"),
            "b",
            "a",
        )
        contracted_df = remapped_df.filter("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges_df, metrics = materialize_measured(
            contracted_df.distinct(), edges="count(*)"
        )
        if not metrics["edges"]:
            break

    labels_df, _ = contractions.pop()
    for mapping_df, hot_keys in reversed(contractions):
        relabelled_df = hot_keys.join(
            mapping_df,
            labels_df.toDF("component", "later"),
            "component",
            "node",
            "left",
        )
        labels_df = relabelled_df.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels_df
