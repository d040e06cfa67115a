"""Flatten reply trees into linear conversations using only DataFrame functions.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Leaf-to-root
paths are enumerated by pointer jumping: each self-join doubles the distance covered, so a thread of a
thousand replies takes ten iterations. These joins shuffle only ids. Texts are never materialized and are
usually shuffled once, to the task that assembles their conversation.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.frames import split_by_bloom_filter, sanitize_text
from closebook.sources.scratch import materialize, staged

LARGE_TREE_THRESHOLD = 1000
"""Trees with more messages than this are pruned to their best paths before being shuffled to a single task."""


def link_turns(
    turns: DataFrame, *, conversation_column: str = "conv_id", turn_column: str = "turn"
) -> DataFrame:
    """Convert numbered turns with ``role`` and ``text`` into messages whose parent is the previous turn.

    Every row becomes a message, including duplicates. Gaps in turn numbers are ignored, ties are
    broken by role and text, and null turn numbers sort last. A null role or text becomes an empty string,
    and rows with a null conversation id form one conversation. Other columns are dropped.

    Consecutive turn numbers are used directly as ids, so only the remaining conversations need sorting.
    """
    normalized_turns = turns.select(
        F.col(conversation_column).alias("tree_id"),
        F.col(turn_column).try_cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    by_conversation = (
        normalized_turns.groupBy("tree_id", "turn").count().groupBy("tree_id")
    )
    is_consecutive = "count(turn) = sum(count) AND try_subtract(max(turn), min(turn)) <=> count(turn) - 1 AS counts_up"
    nonconsecutive_trees = by_conversation.agg(F.expr(is_consecutive)).filter(
        "NOT counts_up"
    )
    tree_hash = F.xxhash64("tree_id")
    turns_to_renumber, consecutive_turns = split_by_bloom_filter(
        normalized_turns,
        tree_hash,
        materialize(nonconsecutive_trees.select(tree_hash.alias("hash"))),
    )

    position = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    return consecutive_turns.union(
        turns_to_renumber.withColumn("turn", position)
    ).selectExpr(
        "tree_id",
        "turn AS message_id",
        "try_subtract(turn, 1) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def best_branches(messages: DataFrame, *, per_tree: int = 1) -> DataFrame:
    """Return each tree's best paths as ``tree_id``, ``branch`` (rank), ``branch_score``, ``turn``, ``role``, ``text``.

    A path's score is the mean of its messages' finite scores. Unscored paths rank last; ties are broken by
    longest path, then by smallest leaf id. Only the top ``per_tree`` paths per tree from each task are
    shuffled for ranking, so very wide trees are supported.

    A message whose parent is null or missing is a root. Messages with a null id or whose ancestors form
    a cycle are dropped. Duplicate ids within a tree are deduplicated by keeping the highest score. Null is
    a valid ``tree_id``. Other columns are ignored.
    """
    score = F.col("score").try_cast("decimal(28,10)").alias("score")
    valid_messages = messages.filter(F.col("message_id").isNotNull()).select(
        "tree_id",
        F.col("message_id").alias("id"),
        F.struct(score, "parent_id", "role", "text").alias("message"),
    )
    best_edge = F.max(F.struct("message.score", "message.parent_id")).alias("link")
    unique_nodes = valid_messages.groupBy("tree_id", "id").agg(
        best_edge, F.count("*").alias("copies")
    )
    with staged(
        unique_nodes.selectExpr("struct(tree_id, id) AS node", "link.*", "copies")
    ) as nodes:
        positions = materialize(_get_branch_positions(nodes, per_tree))
        tree_sizes = nodes.groupBy(F.xxhash64("node.tree_id").alias("hash")).agg(
            F.sum("copies").alias("size")
        )
        large_trees = materialize(
            tree_sizes.filter(F.col("size") > LARGE_TREE_THRESHOLD).select("hash")
        )
    return _join_message_content(positions, valid_messages, large_trees)


def _get_branch_positions(nodes: DataFrame, per_tree: int) -> DataFrame:
    """Return ``tree_id``, ``id`` and ``place`` (branch, branch score and turn) for each message on a best path."""
    paths = root_paths(
        nodes.selectExpr("node", "struct(node.tree_id, parent_id AS id) AS parent")
    )
    by_leaf = paths.join(nodes.select("node", "score"), "node").groupBy("leaf")
    branches = by_leaf.agg(
        F.avg("score").alias("branch_score"), F.count("*").alias("length")
    )
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("length"), "leaf"
    )
    top_branches = branches.withColumn(
        "branch", F.row_number().over(rank_window)
    ).filter(F.col("branch") <= per_tree)
    position_expr = "struct(branch, double(branch_score) AS branch_score, length - 1 - height AS turn) AS place"
    return paths.join(top_branches, "leaf").selectExpr("node.*", position_expr)


def _join_message_content(
    positions: DataFrame, messages: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Add role and text to each position. The result is partitioned by tree, so assembling it needs no shuffle."""
    large_tree_messages, small_tree_messages = split_by_bloom_filter(
        messages, F.xxhash64("tree_id"), large_trees
    )
    best_path_messages = (
        large_tree_messages.groupBy("tree_id", "id")
        .agg(F.max("message").alias("message"))
        .join(
            positions.selectExpr("struct(tree_id, id) AS node"),
            F.expr("struct(tree_id, id) = node"),
            "left_semi",
        )
    )
    return (
        small_tree_messages.unionByName(best_path_messages)
        .unionByName(positions, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn(
            "message", F.max("message").over(Window.partitionBy("tree_id", "id"))
        )
        .filter("place IS NOT NULL")
        .select("tree_id", "place.*", "message.role", "message.text")
    )


def root_paths(edges: DataFrame) -> DataFrame:
    """Expand (``node``, ``parent``) edges into leaf-to-root paths as (``leaf``, ``node``, ``height``) rows."""
    with ExitStack() as stack:
        valid_edges = edges.join(
            edges.selectExpr("node AS parent"), "parent", "left_semi"
        )
        ancestors = stack.enter_context(
            staged(valid_edges.selectExpr("node", "parent AS above"))
        )
        parents = ancestors.selectExpr("above AS node").distinct()

        # Level k maps each node to its ancestor 2 ** k steps up. Levels shrink until only cycles remain.
        levels, previous_count, row_count = [], None, ancestors.count()
        while row_count and row_count != previous_count:
            levels.append(ancestors)
            next_hop = ancestors.selectExpr("node AS above", "above AS further")
            ancestors = stack.enter_context(
                staged(
                    ancestors.join(next_hop, "above").selectExpr(
                        "node", "further AS above"
                    )
                )
            )
            previous_count, row_count = row_count, ancestors.count()

        leaves = edges.select("node").join(
            parents.unionByName(ancestors.select("node")), "node", "left_anti"
        )
        paths = leaves.selectExpr("node AS leaf", "node", "0L AS height")
        for level, ancestors in reversed(list(enumerate(levels))):
            node_and_ancestor = f"inline(array(struct(node, height), struct(above AS node, height + {1 << level} AS height)))"
            paths = (
                paths.join(ancestors, "node", "left")
                .selectExpr("leaf", node_and_ancestor)
                .filter("node IS NOT NULL")
            )
        return materialize(paths)
