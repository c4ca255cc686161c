"""Convert reply trees into training conversations.

Each root-to-leaf path is a candidate conversation. Pointer jumping via self-joins computes all path
lengths and scores in about log2(depth) iterations. The same jump tables then expand the selected
leaves into full paths. The traversal uses only ids; message text is joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.chat_template import render
from tillhouse.llm.corpus import whole_text
from tillhouse.llm.tasks import map_rows
from tillhouse.sources.scratch import materialize

MESSAGE_KEYS = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows into linear reply chains.

    All rows are kept. Ties on ``turn`` are broken by role and text, and null turns sort last. Each
    conversation is numbered in a single task, which adds no new size limit because it must already
    fit in one formatted row.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    position = F.row_number().over(turn_window)
    return turns.select("conv_id", "turn", whole_text("role"), whole_text()).select(
        "conv_id",
        position.alias("message_id"),
        F.when(position > 1, position - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add struct join keys, which match even when ``conv_id`` is null."""

    def node_key(id_column: str):
        ids = F.col("conv_id").cast("long"), F.col(id_column).cast("long")
        return F.struct(*(field.alias(name) for field, name in zip(ids, MESSAGE_KEYS)))

    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    nodes = messages.filter(F.col("message_id").isNotNull()).select(
        node_key("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), node_key("parent_id")).alias("above"),
        score.alias("total"),
        whole_text("role"),
        whole_text(),
    )
    dedup_window = Window.partitionBy("node").orderBy(
        F.desc("total"), "above", "role", "text"
    )
    return nodes.withColumn("version", F.row_number().over(dedup_window)).filter(
        "version = 1"
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Double the distance of each ancestor pointer (``above``), summing turn counts and scores."""
    ancestor_jumps = jumps.toDF("above", "further", "more_turns", "more_total")
    extended = jumps.filter("above IS NOT NULL").join(ancestor_jumps, "above", "left")
    return extended.selectExpr(
        "node",
        "further AS above",
        "turns + coalesce(more_turns, 0) AS turns",
        "total + coalesce(more_total, 0) AS total",
    ).union(jumps.filter("above IS NULL"))


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables until all nodes reach their roots. Table ``k`` points ``2**k`` levels up.

    In a forest each iteration resolves at least one node, so no progress means only cycles remain.
    """
    tables = [nodes.selectExpr("node", "above", "1L AS turns", "total")]
    prev_remaining = None
    while (remaining := tables[-1].filter("above IS NOT NULL").count()) not in (
        0,
        prev_remaining,
    ):
        tables.append(materialize(_double_jumps(tables[-1]), "jumps"))
        prev_remaining = remaining
    return tables


def _rank_paths(nodes: DataFrame, root_paths: DataFrame, branches: int) -> DataFrame:
    parents = nodes.select(F.col("above").alias("node")).distinct()
    paths = root_paths.filter("above IS NULL").join(parents, "node", "left_anti")
    paths = paths.selectExpr("node", "total / turns AS score")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("score"), "node.message_id"
    )
    ranked = paths.withColumn("branch", F.row_number().over(rank_window))
    return ranked.filter(F.col("branch") <= branches)


def _expand_paths(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """List each path's nodes with their ``height`` above the leaf, doubling per jump table."""
    path_nodes = paths.selectExpr(
        "struct(node.conv_id, branch, node.message_id AS leaf_id, score) AS path",
        "node",
        "0L AS height",
    )
    for level, jumps in reversed(list(enumerate(jump_tables))):
        pair_expr = f"array(struct(node, height), struct(above AS node, height + {2**level} AS height))"
        path_nodes = path_nodes.join(jumps.select("node", "above"), "node")
        path_nodes = path_nodes.selectExpr("path", f"inline({pair_expr})").filter(
            "node IS NOT NULL"
        )
    return path_nodes


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, with ties broken by lowest leaf id. Returns ``conv_id``,
    ``branch`` (the rank), ``leaf_id``, ``score``, the ``formatted`` text, and ``loss_spans`` (the
    code point ranges of the assistant messages).

    A message with a null or missing parent is a root. Null roles and texts default to empty strings
    and null scores to 0. All rows with a null ``conv_id`` form one conversation. Rows with the same
    id are deduplicated, keeping the highest score. Messages with a null id or a cycle in their
    ancestry are excluded.
    """
    nodes = materialize(_build_nodes(messages), "messages")
    *jump_tables, root_paths = _build_jump_tables(nodes)
    path_nodes = _expand_paths(_rank_paths(nodes, root_paths, branches), jump_tables)
    turns = F.sort_array(F.collect_list(F.struct("height", "role", "text")), asc=False)
    paths = path_nodes.join(nodes, "node").groupBy("path").agg(turns.alias("turns"))

    def format_path(*row):
        yield *row[:-1], *render((turn["role"], turn["text"]) for turn in row[-1])

    return map_rows(
        paths.select("path.*", "turns"),
        format_path,
        "conv_id long, branch int, leaf_id long, score double, formatted string, "
        "loss_spans array<struct<start int, end int>>",
    )
