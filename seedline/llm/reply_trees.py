"""Convert reply trees to conversations by selecting the top-scoring root-to-leaf paths of each tree.

Paths are found by pointer doubling. Each self-join doubles the distance from a message to its ancestor
pointer and accumulates the scores, so a thread of depth d takes log d rounds, over ids and scores only.
Texts are joined at the end and shuffled once, by tree. Only the texts of very large trees are shuffled
twice, so that no single task receives such a tree in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedline.llm.chat_template import TURNS_PER_PART, format_conversations
from seedline.llm.corpus import materialize_with_row_ids, text_or_empty
from seedline.llm.skew import salted_lookup
from seedline.operators.joins import HotKeys, lookup, stack
from seedline.operators.ranking import with_running_totals
from seedline.session import scratch_table

BRANCH_COLUMNS = ["tree_id", "leaf_id", "rank", "score", "n_turns"]


def _text_key() -> Column:
    """Build a key from a message's role and a 128-bit text digest, used instead of the text while computing paths."""
    digest = F.substring(F.unhex(F.sha2(text_or_empty("text"), 256)), 1, 16)
    return F.struct(text_or_empty("role").alias("role"), digest.alias("digest")).alias(
        "text_key"
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return one ``node`` per message id, with its parent node in ``up`` (null for roots)."""
    top_scored = F.expr("max(struct(score, text_key, parent_id)) AS best")
    nodes = materialize_with_row_ids(
        edges.groupBy("tree_id", "message_id")
        .agg(top_scored)
        .select("tree_id", "message_id", "best.*")
    )
    # Struct equality is null-safe on fields, so messages with a null tree id still join to their parents.
    parents = nodes.filter("message_id IS NOT NULL").selectExpr(
        "struct(tree_id, message_id AS parent_id) AS parent", "row_id AS up"
    )
    replies = nodes.selectExpr(
        "*", "row_id AS node", "struct(tree_id, parent_id) AS parent"
    )
    return scratch_table(
        salted_lookup(replies, parents, ["parent"]).drop(
            "row_id", "parent", "parent_id"
        )
    )


def _compute_depths_and_jumps(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and score totals of nodes that reach a root, and jump tables for 1, 2, 4, ... steps."""
    state = nodes.selectExpr(
        "node",
        "up",
        "1L AS depth",
        "coalesce(score, 0) AS total",
        "bigint(score IS NOT NULL) AS scored",
    )
    resolved_dfs, jump_tables = [], []
    while True:
        resolved_dfs.append(state.filter("up IS NULL"))
        n_resolved, n_pending = state.selectExpr(
            "count_if(up IS NULL)", "count(up)"
        ).first()
        # Each round resolves at least one node of any unfinished path to a root; if none resolved, only cycles remain.
        if not n_resolved or not n_pending:
            return stack(resolved_dfs), jump_tables
        pending_df = state.filter("up IS NOT NULL")
        jump_tables.append(pending_df.select("node", "up"))
        doubled_df = salted_lookup(
            pending_df,
            stack([*resolved_dfs, pending_df]),
            {"up": "node"},
            "inner",
            "upper_",
        )
        sum_exprs = [
            f"{name} + upper_{name} AS {name}" for name in ("depth", "total", "scored")
        ]
        state = scratch_table(
            doubled_df.selectExpr("node", "upper_up AS up", *sum_exprs)
        )


def _select_top_leaves(
    nodes: DataFrame, path_stats: DataFrame, branches_per_tree: int
) -> DataFrame:
    parents = nodes.select("up").distinct()
    leaves = lookup(
        nodes.select("tree_id", "message_id", "node"),
        parents,
        {"node": "up"},
        "left_anti",
    )
    branches = lookup(leaves, path_stats, ["node"], "inner").selectExpr(
        "tree_id",
        "message_id AS leaf_id",
        "try_divide(total, scored) AS score",
        "node",
        "depth AS n_turns",
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("n_turns"), "leaf_id"
    )
    return branches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= branches_per_tree
    )


def _build_top_paths(edges: DataFrame, branches_per_tree: int) -> DataFrame:
    """Return ``BRANCH_COLUMNS``, ``turn`` and ``text_key`` for each turn of the selected paths."""
    nodes = _build_nodes(edges)
    path_stats, jump_tables = _compute_depths_and_jumps(nodes)
    paths = _select_top_leaves(nodes, path_stats, branches_per_tree).withColumn(
        "turn", F.col("n_turns") - 1
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = f"inline(array(struct(node, turn), struct(up AS node, turn - {2**level} AS turn)))"
        paths = (
            lookup(paths, jump_table, ["node"])
            .selectExpr(*BRANCH_COLUMNS, node_and_ancestor)
            .filter("node IS NOT NULL")
        )
    return scratch_table(
        lookup(paths, nodes.select("node", "text_key"), ["node"], "inner").drop("node")
    )


def _join_texts_by_tree(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each turn to its text, leaving the rows partitioned by tree so that formatting can reuse the partitioning."""
    text_window = Window.partitionBy("tree_id", "text_key").orderBy(
        F.asc_nulls_first("turn")
    )
    text = F.first("text").over(
        text_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        stack([paths, texts])
        .repartition("tree_id")
        .withColumn("text", text)
        .filter("turn IS NOT NULL")
    )


def _join_texts_by_digest(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each turn to its text without shuffling a whole tree into one partition."""
    return salted_lookup(
        paths, texts.drop("tree_id").dropDuplicates(["text_key"]), ["text_key"], "inner"
    )


def _format_paths(
    paths: DataFrame, messages: DataFrame, turns_per_part: int
) -> DataFrame:
    texts = messages.select("tree_id", _text_key(), text_or_empty("text").alias("text"))
    large_tree_hashes = HotKeys(messages, ["tree_id"]).hashes
    is_large = F.xxhash64("tree_id").isin(large_tree_hashes)
    turn_dfs = [_join_texts_by_tree(paths.filter(~is_large), texts.filter(~is_large))]
    if large_tree_hashes:
        turn_dfs.append(
            _join_texts_by_digest(paths.filter(is_large), texts.filter(is_large))
        )
    role = F.col("text_key.role")
    return stack(
        format_conversations(
            turns.withColumn("role", role), BRANCH_COLUMNS, turns_per_part
        )
        for turns in turn_dfs
    )


def format_reply_trees(
    messages: DataFrame,
    branches_per_tree: int = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each tree's top-scoring root-to-leaf paths with ``format_conversations``, keyed by ``BRANCH_COLUMNS``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. A branch's score is the mean of its message scores, ignoring null and NaN. Ties go
    to the longer branch and then to the smaller leaf id; branches without any score rank last.

    A message whose parent is null or missing is a root. Messages on or below a cycle have no root and
    are dropped. Rows are deduplicated by tree and message id, keeping the highest score. A null tree id
    is treated like any other tree id, and a message with a null id has no replies. Texts are never
    truncated, and a null role or text becomes an empty string. Empty input gives empty output.
    """
    edges = messages.select(
        "tree_id",
        "message_id",
        F.col("parent_id").cast(messages.schema["message_id"].dataType),
        F.expr("nanvl(double(score), NULL) AS score"),
        _text_key(),
    )
    return _format_paths(
        _build_top_paths(edges, branches_per_tree), messages, turns_per_part
    )


def format_threads(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) like ``format_reply_trees``, each replying to the previous row.

    Every row is a message, including duplicates. Null turns sort last, and equal turns are ordered by role
    and then by text digest.
    """
    messages = conversations.selectExpr("conv_id AS tree_id", "turn", "role", "text")
    # Materialize so that computing the range bounds does not hash every text a second time.
    turns = scratch_table(messages.select("tree_id", "turn", _text_key()))
    numbered_turns = with_running_totals(
        turns, ["tree_id"], [F.asc_nulls_last("turn"), "text_key"], {"place": F.lit(1)}
    )
    edges = numbered_turns.selectExpr(
        "tree_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "0D AS score",
        "text_key",
    )
    return _format_paths(_build_top_paths(edges, 1), messages, turns_per_part)
