"""Conversion of reply trees into training conversations, using only DataFrame operations.

Self-joins implement pointer doubling on ids and scores, so scoring every root-to-leaf path in a
tree of depth ``d`` takes ``log2(d)`` iterations. The same ancestor pointers then expand the best
paths into messages. Texts are joined and formatted only after that.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.chat_template import ChatTemplate
from starloom.llm.columns import text_or_empty
from starloom.operators.keyed import first_per_key, repeated_keys
from starloom.scaling import lookup, materialize, sparse_lookup, walk_groups
from starloom.scaling.sizing import groups_are_small

_MESSAGE_KEYS = ["conv_id", "message_id"]
_TEXT_KEYS = ["conv_id", "text_key"]


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format the top ``branches`` of each conversation (all if ``None``), one row per branch.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. Branches are ranked by the mean score of their messages, then by
    length, then by the smaller leaf id. The result has ``conv_id``, ``branch_rank``, ``leaf_id``,
    ``branch_score``, ``n_turns``, the ``formatted`` text and ``loss_spans``: the start and
    exclusive end, in code points, of each text whose role is in ``loss_roles``.

    Each row must fit in a single task. ``turns_per_row`` splits a branch of any length into rows
    of at most that many turns, numbered by a one-based ``part_no``. Concatenating their texts
    gives the full branch. Spans are relative to each part; ``n_turns`` remains the branch total.

    Null roles and texts become empty strings, null scores become 0, and rows with a null
    ``conv_id`` form one conversation. Messages with a null id are dropped. A message with a null
    or missing parent is a root. Messages are deduplicated by id, keeping the highest score.
    Messages in or descended from a cycle have no root and are dropped. Nothing is truncated.
    Empty input produces empty output.
    """
    texts = _with_text_key(messages.filter("message_id IS NOT NULL"), "message_id")
    edges = texts.select(
        *_MESSAGE_KEYS,
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("parent_id"),
        "text_key",
    )
    tree = materialize(first_per_key(edges, _MESSAGE_KEYS, ["score"], descending=True))
    selected_turns = _join_texts(_select_best_paths(tree, branches), tree, texts)
    return _format_turns(selected_turns, template, loss_roles, turns_per_row)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format linear conversations of ``(conv_id, turn, role, text)`` like ``format_reply_trees``.

    Null turn numbers sort last, and ties are broken by role and then text. Duplicate rows are
    kept as separate turns.
    """
    texts = _with_text_key(turns.select("conv_id", "turn", "role", "text"), "turn")
    turn_keys = ["conv_id", "turn", "role"]
    with_counts = sparse_lookup(
        texts, materialize(repeated_keys(texts, turn_keys)), turn_keys, "left"
    )
    with_sort_keys = with_counts.selectExpr(
        *turn_keys,
        "text_key",
        "turn IS NULL AS is_last",
        "if(occurrences > 1, text, NULL) AS tiebreak",
    )
    sort_cols = ["is_last", "turn", "role", "tiebreak"]
    numbered = walk_groups(
        materialize(with_sort_keys), ["conv_id"], sort_cols, position="message_id"
    )
    reply_exprs = "0.0d AS score", "nullif(message_id - 1, 0) AS parent_id", "text_key"
    tree = materialize(numbered.selectExpr(*_MESSAGE_KEYS, *reply_exprs))
    selected_turns = _join_texts(_select_best_paths(tree, 1), tree, texts)
    return _format_turns(selected_turns, template, loss_roles, turns_per_row)


def _with_text_key(df: DataFrame, id_col: str) -> DataFrame:
    """Add a hash key for joining a message back to its role and text within a conversation."""
    df = df.withColumns({"role": text_or_empty("role"), "text": text_or_empty("text")})
    return df.withColumn("text_key", F.xxhash64(id_col, "role", "text"))


def _select_best_paths(tree: DataFrame, branches: int | None) -> DataFrame:
    paths, ancestor_tables = _aggregate_root_paths(tree)
    return _expand_branches(
        _rank_branches(_find_leaves(paths, tree), branches), ancestor_tables
    )


def _aggregate_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return root-to-message path totals, and ancestor tables for distances 1, 2, 4, etc."""
    segments = messages.selectExpr(
        "conv_id", "message_id", "parent_id AS above", "score AS total", "1L AS n_turns"
    )
    completed, ancestor_tables = [], []
    while True:
        pending = segments.filter("above IS NOT NULL")
        completed.append(segments.filter("above IS NULL"))
        total_count, pending_count = segments.agg(
            F.count("*"), F.count("above")
        ).first()
        # A rooted tree completes a path in every iteration, so no progress means only cycles remain.
        if not pending_count or (ancestor_tables and pending_count == total_count):
            return reduce(DataFrame.union, completed), ancestor_tables
        ancestor_tables.append(pending.select("conv_id", "message_id", "above"))
        next_segments = reduce(DataFrame.union, completed, pending).toDF(
            "conv_id", "above", "next_above", "next_total", "next_turns"
        )
        joined = lookup(
            pending, next_segments, ["conv_id", "above"], "left", nulls_match=True
        )
        segments = materialize(
            joined.selectExpr(
                "conv_id",
                "message_id",
                "next_above AS above",
                "total + coalesce(next_total, 0) AS total",
                "n_turns + coalesce(next_turns, 0) AS n_turns",
            )
        )


def _find_leaves(paths: DataFrame, messages: DataFrame) -> DataFrame:
    parents = messages.selectExpr("conv_id", "parent_id AS message_id").distinct()
    return lookup(
        paths, parents, _MESSAGE_KEYS, "anti", nulls_match=True, skewed=False
    ).selectExpr(
        "conv_id", "message_id AS leaf_id", "total / n_turns AS branch_score", "n_turns"
    )


def _rank_branches(leaves: DataFrame, branches: int | None) -> DataFrame:
    with_sort_keys = materialize(
        leaves.selectExpr("*", "-branch_score AS worse", "-n_turns AS shorter")
    )
    sort_cols = ["worse", "shorter", "leaf_id"]
    ranked = walk_groups(
        with_sort_keys, ["conv_id"], sort_cols, position="branch_rank"
    ).drop("worse", "shorter")
    return (
        ranked if branches is None else ranked.filter(F.col("branch_rank") <= branches)
    )


def _expand_branches(
    selected_branches: DataFrame, ancestor_tables: Sequence[DataFrame]
) -> DataFrame:
    """Expand each branch to one row per message, doubling the covered length each iteration."""
    turns = materialize(
        selected_branches.selectExpr(
            "*", "leaf_id AS message_id", "n_turns AS position"
        )
    )
    for level, ancestors in enumerate(ancestor_tables):
        distance = 1 << level
        eligible_turns = turns.filter(F.col("position") > distance)
        ancestor_turns = lookup(
            eligible_turns, ancestors, _MESSAGE_KEYS, nulls_match=True
        ).withColumns(
            {"message_id": F.col("above"), "position": F.col("position") - distance}
        )
        turns = turns.union(materialize(ancestor_turns.select(turns.columns)))
    return turns


def _join_texts(turns: DataFrame, tree: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each turn to its role and text.

    If every tree fits in a task, a single shuffle by conversation is also reused for formatting.
    """
    turns = lookup(
        turns, tree.select(*_MESSAGE_KEYS, "text_key"), _MESSAGE_KEYS, nulls_match=True
    )
    texts = texts.select(*_TEXT_KEYS, "role", "text")
    if not groups_are_small(texts, ["conv_id"]):
        return lookup(
            turns, texts.dropDuplicates(_TEXT_KEYS), _TEXT_KEYS, nulls_match=True
        )
    combined = turns.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    window = Window.partitionBy(_TEXT_KEYS)
    filled_cols = {
        name: F.first(name, ignorenulls=True).over(window) for name in ("role", "text")
    }
    return combined.withColumns(filled_cols).filter("position IS NOT NULL")


def _format_turns(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    turns_per_row: int | None,
) -> DataFrame:
    group_keys = ["conv_id", "branch_rank"]
    if turns_per_row is not None:
        if turns_per_row < 1:
            raise ValueError("turns_per_row must be positive")
        turns = turns.withColumn("part_no", F.ceil(F.col("position") / turns_per_row))
        group_keys.append("part_no")
    window = Window.partitionBy(group_keys).orderBy("position")
    text_end = F.sum(F.length("piece")).over(window) - len(template.turn_end)
    span = F.struct((text_end - F.length("body")).alias("start"), text_end.alias("end"))
    formatted_turn = F.concat(
        template.header(F.col("role")), "body", F.lit(template.turn_end)
    )
    with_spans = (
        turns.withColumn("body", template.escape(F.col("text")))
        .withColumn("piece", formatted_turn)
        .withColumn("span", F.when(F.col("role").isin(list(loss_roles)), span))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "piece")))
    return with_spans.groupBy(*group_keys, "leaf_id", "branch_score", "n_turns").agg(
        F.array_join(sorted_turns["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
