"""Test reply tree formatting against a Python traversal, and chat template round trips.

All conversations in these tests are synthetic.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.chat import format_conversations, format_reply_trees
from starloom.llm.chat_template import COMMON_SPECIAL_TOKENS, ChatTemplate
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, score double, role string, text string"
)
TURNS_SCHEMA = "conv_id int, turn int, role string, text string"


def parse_formatted_chats(
    formatted_df, template=ChatTemplate(), by="branch_rank"
) -> dict:
    """Return the parsed turns and loss span texts, keyed by ``conv_id`` and the ``by`` column."""
    turns = template.parse(F.col("formatted"))
    masked_texts = template.masked_texts(F.col("formatted"), F.col("loss_spans"))
    rows = formatted_df.select("conv_id", by, turns, masked_texts).collect()
    return {(row[0], row[1]): (list(map(tuple, row[2])), row[3]) for row in rows}


def expected_parse_result(turns: list[tuple]) -> tuple:
    turns = [(role or "", text or "") for role, text in turns]
    return turns, [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("branches", [2, None])
def test_branches_match_python_tree_traversal(spark, request, branches):
    if branches is None:
        request.getfixturevalue("large")
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(12):
        paths = {None: []}
        for message_id in rng.sample(range(100), rng.randint(1, 25)):
            parent_id = rng.choice(list(paths)[-1 - conv_id % 4 :])
            role = ["user", "assistant"][len(paths[parent_id]) % 2]
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.randint(0, 2),
                    role,
                    f"text {message_id}",
                )
            )
            paths[message_id] = [*paths[parent_id], rows[-1]]
        parent_ids = {path[-1][2] for path in paths.values() if path}
        leaf_paths = [
            path for node_id, path in paths.items() if node_id not in parent_ids
        ]
        leaf_paths.sort(
            key=lambda p: (-sum(row[3] for row in p) / len(p), -len(p), p[-1][1])
        )
        for rank, path in enumerate(leaf_paths[:branches], 1):
            expected[conv_id, rank] = expected_parse_result([row[4:] for row in path])
    formatted_df = format_reply_trees(
        table(spark, MESSAGES_SCHEMA, rows), branches=branches
    )
    assert parse_formatted_chats(formatted_df) == expected and not uses_python_udf(
        formatted_df
    )


def test_template_round_trips_text_and_escapes_special_tokens(spark):
    rng = random.Random(2)
    fragments = [
        *COMMON_SPECIAL_TOKENS,
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "<|im_",
        "<",
        "\\",
        "\n",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["$1"]
        + ["".join(rng.choices(fragments, k=6)) for _ in range(289)]
    )
    turns = [
        (rng.choice(["user", "assistant", "assistant", None, text]), text)
        for text in texts
    ]
    rows = [(turn_no // 3, turn_no, *turn) for turn_no, turn in enumerate(turns)]
    formatted_df = format_conversations(table(spark, TURNS_SCHEMA, rows))
    assert parse_formatted_chats(formatted_df) == {
        (n, 1): expected_parse_result(turns[3 * n : 3 * n + 3]) for n in range(100)
    }
    for (text,) in formatted_df.select("formatted").collect():
        assert {
            text.count(f"<|im_{marker}|>") for marker in ("start", "sep", "end")
        } == {3}
        assert not [token for token in COMMON_SPECIAL_TOKENS if token in text]


def test_orders_long_conversation_with_ties_duplicates_and_null_turn_numbers(spark):
    rows = [(None, 0, None, "z"), (None, 0, "user", "a"), (None, 0, "user", "b")]
    rows += [(None, 2 * (n // 2) + 2, "assistant", "again") for n in range(70)]
    rows += [(None, None, "assistant", "last")]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows[::-1]), "message_id", "score", "position"
    )
    assert parse_formatted_chats(format_conversations(turns_df)) == {
        (None, 1): expected_parse_result([row[2:] for row in rows])
    }


def test_splits_long_branch_across_rows_without_losing_turns(spark, large):
    turns = [(["user", "assistant"][n % 2], f"</s> é {n}") for n in range(7)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, *turns[0])]
    parts_df = format_conversations(table(spark, TURNS_SCHEMA, rows), turns_per_row=3)
    expected = {
        (1, n + 1): expected_parse_result(turns[3 * n : 3 * n + 3]) for n in range(3)
    }
    assert parse_formatted_chats(parts_df, by="part_no") == expected | {
        (2, 1): expected_parse_result(turns[:1])
    }
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", physical_plan(parts_df))
    branch_shuffle_keys = [keys for keys in shuffle_keys if "branch_rank" in keys]
    assert branch_shuffle_keys and all(
        "part_no" in keys for keys in branch_shuffle_keys
    )


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, None, "user", "orphan"),
        (1, 2, 1, 1.0, "assistant", "worse"),
        (1, 2, 1, 2.0, "assistant", "better"),
        (1, 2, 1, 2.0, "assistant", "better"),
        (1, None, 2, 9.0, "user", "no id"),
        (2, 1, 2, 0.0, "user", "cycle"),
        (2, 2, 1, 0.0, "user", "cycle"),
        (2, 3, 1, 0.0, "user", "under a cycle"),
        (3, 1, 1, 0.0, "user", "its own parent"),
    ]
    messages_df = with_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, rows), "above", "formatted", "version"
    )
    template = ChatTemplate("[INST]", "[/INST]", "</s>")
    (row,) = format_reply_trees(messages_df, template).collect()
    assert (
        row.formatted == "[INST]user[/INST]orphan</s>[INST]assistant[/INST]better</s>"
    )
    assert (row.leaf_id, row.branch_score, row.n_turns, row.loss_spans) == (
        2,
        1,
        2,
        [(49, 55)],
    )
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("##", "<b>", "<c>"), ("<a>",) * 3]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
