"""Extract root-to-leaf conversation paths from reply trees and rank them by score.

Ancestors are resolved by pointer doubling: each self-join doubles the distance covered, so a depth of
1,000 takes ten joins. These joins carry only ids and aggregates. Text is attached after the paths are
selected, in a single shuffle that leaves the output partitioned by tree for downstream grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.corpus import freeing_shuffles, written
from pricevault.operators.joins import measured
from pricevault.operators.rows import last_per_key, union_all
from pricevault.operators.running import OrderedGroups, agg_preceding
from pricevault.operators.skew import HotKeys, get_hot_key_threshold, skew_join
from pricevault.sources.scratch import materialize_measured

_PATH_COLUMNS = ["tree_id", "leaf_id", "score", "n_turns"]
_PRECEDENCE_COLUMNS = ["score", "parent_id"]
_SCORE_SQL = "coalesce(nanvl(double(score), 0D), 0D) AS score"
_CONTENT_EXPRS = ["coalesce(role, '') AS role", "coalesce(text, '') AS text"]


@dataclass(frozen=True)
class ReplyTrees:
    """The structure and content of a set of messages, both keyed by ``tree_id`` and ``message_id``.

    ``links`` holds ``parent_id`` and ``score``. ``contents`` holds ``said``, a struct whose last fields
    are ``role`` and ``text``. If a message has several content rows, the maximum struct is used.
    """

    links: DataFrame
    contents: DataFrame

    @classmethod
    def of_messages(cls, messages: DataFrame) -> ReplyTrees:
        """Build trees from rows of ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

        The input is scanned twice. Null or NaN scores become 0, and null roles or texts become empty
        strings. Rows with a null tree or message id are dropped, and duplicates on both ids resolve to
        the highest-scoring row.
        """
        valid_messages = messages.filter(
            "tree_id IS NOT NULL AND message_id IS NOT NULL"
        )
        valid_messages = valid_messages.selectExpr(
            "tree_id", "message_id", "parent_id", _SCORE_SQL, *_CONTENT_EXPRS
        )
        content = F.struct(*_PRECEDENCE_COLUMNS, "role", "text").alias("said")
        return cls(
            valid_messages.drop("role", "text"),
            valid_messages.select("tree_id", "message_id", content),
        )

    @classmethod
    def of_turns(cls, conversations: DataFrame) -> ReplyTrees:
        """Build linear trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        Each turn's parent is the previous turn. Every row with a ``conv_id`` becomes a message, including
        duplicates. Null turns sort last, and ties are broken by role and text. Null roles or texts become
        empty strings.
        """
        valid_turns = conversations.filter("conv_id IS NOT NULL")
        turns = _renumber_turns(
            valid_turns.selectExpr(
                "conv_id AS tree_id", "turn AS message_id", *_CONTENT_EXPRS
            )
        )
        ids = turns.select("tree_id", "message_id")
        links = OrderedGroups(ids, "tree_id").running(
            ids, ["message_id"], parent_id=agg_preceding("max", "message_id")
        )
        content = F.struct("role", "text").alias("said")
        return cls(
            links.withColumn("score", F.lit(0.0)),
            turns.select("tree_id", "message_id", content),
        )


def best_paths(trees: ReplyTrees, top_k: int | None = 1) -> DataFrame:
    """Return one row per message on each tree's ``top_k`` paths, or on all paths if ``top_k`` is ``None``.

    The output has ``tree_id``, ``leaf_id``, the path's ``score`` and ``n_turns``, and the message's
    ``position`` from the root, ``role`` and ``text``. A path's score is the mean of its message scores.
    Ties are broken by longest path, then by smallest leaf id.

    A message with a null or missing parent is a root. Messages in or descended from a cycle have no
    root and are excluded. Empty input produces no rows.
    """
    return union_all(paths_by_tree_size(trees, top_k))


def paths_by_tree_size(trees: ReplyTrees, top_k: int | None) -> list[DataFrame]:
    """Return ``best_paths`` split into regular trees (partitioned by tree) and any trees too large for one task."""
    with freeing_shuffles(trees.links):
        raw_links = trees.links.selectExpr(
            "*",
            f"{_node_key_sql('message_id')} AS node",
            f"{_node_key_sql('parent_id')} AS parent",
        )
        raw_links, metrics = materialize_measured(raw_links, messages="count(*)")
        large_tree_ids = (
            HotKeys.of(raw_links, "tree_id").values
            if metrics["messages"] > get_hot_key_threshold(raw_links)
            else ()
        )
        links = written(last_per_key(raw_links, ["node"], _PRECEDENCE_COLUMNS))
        levels = _build_ancestor_levels(links)
        path_nodes = _expand_paths(_select_best_leaves(links, levels, top_k), levels)

    is_large = F.col("tree_id").isin(*large_tree_ids)
    path_dfs = [
        _fetch_by_tree(path_nodes.filter(~is_large), trees.contents.filter(~is_large))
    ]
    if large_tree_ids:
        path_dfs.append(
            _fetch_by_message(
                path_nodes.filter(is_large), trees.contents.filter(is_large)
            )
        )
    return [
        paths.select(*_PATH_COLUMNS, "position", "said.role", "said.text")
        for paths in path_dfs
    ]


def _node_key_sql(id_column: str) -> str:
    """Return a SQL expression for a message key that is unique across trees."""
    return f"concat(length(string(tree_id)), ':', string(tree_id), string({id_column}))"


def _renumber_turns(turns: DataFrame) -> DataFrame:
    """Renumber conversations with null or duplicate turn numbers. Only these conversations are sorted by text."""
    counts = turns.groupBy("tree_id", "message_id").count()
    irregular_trees = counts.filter("count > 1 OR message_id IS NULL").selectExpr(
        "tree_id", "true AS irregular"
    )
    irregular_trees = measured(irregular_trees.distinct())
    if irregular_trees.isEmpty():
        return turns
    flagged_turns = skew_join(turns, irregular_trees, "tree_id", "text", "left")
    irregular_turns = flagged_turns.filter("irregular").withColumn(
        "last", F.isnull("message_id")
    )
    order_by = ["last", "message_id", "role", "text"]
    ranked = OrderedGroups(irregular_turns, "tree_id").running(
        irregular_turns, order_by, earlier=agg_preceding("sum", "1")
    )
    renumbered = written(
        ranked.selectExpr(
            "tree_id", "coalesce(earlier, 0) AS message_id", "role", "text"
        )
    )
    return (
        flagged_turns.filter("irregular IS NULL")
        .drop("irregular")
        .unionByName(renumbered)
    )


def _build_ancestor_levels(links: DataFrame) -> list[DataFrame]:
    """Build the ancestor tables by pointer doubling.

    Level ``k`` holds each message's 2^k-th ancestor (``above``) and the ``depth`` and ``total`` score up
    to it. Once a message reaches its root, ``above`` is null and it is omitted from later levels.
    """
    level = links.selectExpr(
        "node",
        "tree_id",
        "message_id",
        "parent AS above",
        "1L AS depth",
        "score AS total",
    )
    levels = [level]
    num_unresolved = level.filter("above IS NOT NULL").count()
    while num_unresolved:
        all_nodes = union_all(
            [*(prev_level.filter("above IS NULL") for prev_level in levels[:-1]), level]
        )
        ancestors = all_nodes.selectExpr(
            "node AS above", "struct(above, depth, total) AS next"
        )
        unresolved = level.filter("above IS NOT NULL")
        hot_keys = (
            HotKeys.of(unresolved, "above")
            if num_unresolved > get_hot_key_threshold(links)
            else HotKeys()
        )
        next_level = hot_keys.join(
            unresolved, ancestors.hint("merge"), "above", "node", "left"
        ).selectExpr(
            "node",
            "tree_id",
            "message_id",
            "next.above",
            "depth + coalesce(next.depth, 0) AS depth",
            "total + coalesce(next.total, 0) AS total",
        )
        level, metrics = materialize_measured(next_level, climbing="count(above)")
        levels.append(level)
        # In a forest, every join resolves at least one message to its root. No progress means only cycles remain.
        num_unresolved = (
            metrics["climbing"] if metrics["climbing"] < num_unresolved else 0
        )
    return levels


def _select_best_leaves(
    links: DataFrame, levels: list[DataFrame], top_k: int | None
) -> DataFrame:
    resolved = union_all(level.filter("above IS NULL") for level in levels)
    leaves = resolved.join(
        links.selectExpr("parent AS node").distinct().hint("merge"), "node", "left_anti"
    )
    paths = leaves.selectExpr(
        "tree_id",
        "message_id AS leaf_id",
        "total / depth AS score",
        "depth AS n_turns",
        "node",
    )
    if top_k is None:
        return paths
    # Spark applies the per-tree rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("n_turns"), "leaf_id"
    )
    return (
        paths.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_k)
        .drop("rank")
    )


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into every ``node`` and ``position`` on its path, applying the longest jumps first.

    A path is added at the first jump that fits its length, so a few deep trees don't force all rows
    through every join.
    """
    leaves = written(
        leaves.selectExpr(*_PATH_COLUMNS, "node", "n_turns - 1 AS position")
    )
    path_nodes = leaves.limit(0)
    for power, level in reversed(list(enumerate(levels[:-1]))):
        path_nodes = path_nodes.union(
            leaves.filter(f"position >= {2**power} AND position < {2 ** (power + 1)}")
        )
        ancestors = (
            level.filter("above IS NOT NULL").select("node", "above").hint("merge")
        )
        stack_expr = f"stack(2, node, position, above, position - {2**power}) AS (node, position)"
        path_nodes = (
            path_nodes.join(ancestors, "node", "left")
            .selectExpr(*_PATH_COLUMNS, stack_expr)
            .filter("position >= 0")
        )
    return written(path_nodes.union(leaves.filter("position = 0")))


def _fetch_by_tree(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach content with a window, because a join would repartition by message and split trees across tasks."""
    combined = union_all([path_nodes, contents]).repartition("tree_id")
    combined = combined.withColumn(
        "node", F.expr(f"coalesce(node, {_node_key_sql('message_id')})")
    )
    with_content = combined.withColumn(
        "said", F.max("said").over(Window.partitionBy("tree_id", "node"))
    )
    return with_content.filter("position IS NOT NULL")


def _fetch_by_message(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    node_contents = contents.groupBy(
        F.expr(f"{_node_key_sql('message_id')} AS node")
    ).agg(F.max("said").alias("said"))
    return HotKeys.of(path_nodes, "node").join(
        path_nodes, node_contents.hint("merge"), "node", "leaf_id"
    )
