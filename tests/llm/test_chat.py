"""Tests for reply trees and the chat template. All messages are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from seedline.llm import jobs
from seedline.llm.chat_template import format_conversations, parse_conversation
from seedline.llm.corpus import read_table
from seedline.llm.jobs_sql import FORMATTING_AUDIT_SQL
from seedline.llm.reply_trees import format_reply_trees
from seedline.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import LONG_TEXT, run_sql, load_shared_table

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id int, role string, text string, score double"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_branches(spark, messages, branches_per_tree):
    messages_df = create_local_df(spark, messages, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS turn", "0 AS rank", "0 AS row_id"
    )
    formatted_df = format_reply_trees(messages_df, branches_per_tree).select(
        "tree_id", "rank", parse_conversation()["turns"]["text"]
    )
    return {(tree_id, rank): texts for tree_id, rank, texts in formatted_df.collect()}


def test_top_branches_match_exhaustive_path_search(spark):
    rng = random.Random(0)
    parents = {
        (tree_id, n): rng.randrange(max(n - tree_id, 0), n) if n else None
        for tree_id in (1, 3, 50)
        for n in range(40)
    }
    scores = {node: float(rng.randrange(3)) for node in parents}
    expected = {}
    for tree_id in (1, 3, 50):
        paths = [[n] for n in set(range(40)) - {parents[tree_id, n] for n in range(40)}]
        for path in paths:
            while parents[tree_id, path[0]] is not None:
                path.insert(0, parents[tree_id, path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[tree_id, n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank): list(map(str, path))
            for rank, path in enumerate(paths[:3], 1)
        }
    messages = [
        (*node, parents[node], "user", str(node[1]), scores[node]) for node in parents
    ]
    assert collect_branches(spark, messages, 3) == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        *[
            (None, 1, None, "user", "root", None),
            (None, 2, 1, None, None, float("nan")),
        ],
        *[
            (None, None, 1, "assistant", "no id", -5.0),
            (2, 5, 404, "user", "orphan", None),
        ],
        *[
            (2, 6, 5, "assistant", "worse", 0.0),
            *[(2, 6, 5, "assistant", "better", 1.0)] * 2,
        ],
        *[
            (3, 1, 2, "user", "loop", 9.0),
            (3, 2, 1, "user", "loop", 9.0),
            (3, 3, 2, "user", "below", 9.0),
        ],
        (4, 1, 1, "user", "own parent", 1.0),
    ]
    expected = {
        (None, 1): ["root", "no id"],
        (None, 2): ["root", ""],
        (2, 1): ["orphan", "better"],
    }
    assert collect_branches(spark, messages, 5) == expected


def test_skewed_tree_is_formatted_like_regular_trees(spark, monkeypatch):
    monkeypatch.setattr("seedline.operators.joins.HOT_ROWS", 500)
    skewed_rows = [
        (None, 0, None, "user", "ask", 0.0),
        *[(None, n, 0, "assistant", str(n), n / 2) for n in range(1, 3000)],
    ]
    regular_rows = [
        (1, 0, None, "user", "ask", 0.0),
        (1, 1, 0, "assistant", "2999", 0.0),
    ]
    expected = {
        (None, 1): ["ask", "2999"],
        (None, 2): ["ask", "2998"],
        (1, 1): ["ask", "2999"],
    }
    assert collect_branches(spark, skewed_rows + regular_rows, 2) == expected


def test_template_escapes_special_tokens_in_text_and_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "assistant",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(300)
        for turn in range(4)
    ]
    formatted_df = format_conversations(
        create_local_df(spark, turns, CONVERSATION_SCHEMA), ["conv_id"]
    )
    for row in formatted_df.withColumn("read", parse_conversation()).collect():
        expected_turns = [
            turn[2:] for turn in turns[4 * row.conv_id : 4 * row.conv_id + 4]
        ]
        assert row.formatted.count("<|") == 8 and row.read.turns == expected_turns
        assert row.read.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_formats_single_conversation_with_loss_mask(spark):
    turns_df = create_local_df(
        spark, [(1, 1, "assistant", "é<|"), (1, 0, "user", "Hi")], CONVERSATION_SCHEMA
    )
    row = format_conversations(turns_df, ["conv_id"]).first()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né<\\|<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é<\\|"]


@pytest.mark.parametrize(
    "rows",
    [
        [
            (None, 0, "user", None),
            *[(None, 7, "assistant", "twice")] * 2,
            (None, 7, "user", LONG_TEXT),
            (None,) * 4,
        ],
        [],
    ],
    ids=["odd", "none"],
)
@pytest.mark.parametrize("turns_per_part", [1000, 2], ids=["whole", "in parts"])
def test_audit_reports_every_row_of_a_conversation_in_order(
    spark, rows, turns_per_part
):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "twicetwice")
    ]
    expected = (
        [(None, 5, digests[0], 10, digests[1], len(transcript) + 5 * 22)]
        if rows
        else []
    )
    assert (
        to_sorted_tuples(
            jobs.audit_formatting(
                create_local_df(spark, rows[::-1], CONVERSATION_SCHEMA), turns_per_part
            )
        )
        == expected
    )


def test_job_round_trips_shared_conversations(spark):
    rows = to_sorted_tuples(load_shared_table("conversations"))
    expected = {
        conv_id: [row[2:] for row in conv_rows]
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
    }
    formatted_df = jobs.formatted_conversations(spark, get_shared_data_dir("sf0.01"))
    assert (
        dict(formatted_df.select("conv_id", parse_conversation()["turns"]).collect())
        == expected
    )


def test_audit_matches_reference_sql_on_shared_conversations(spark):
    expected = run_sql(
        FORMATTING_AUDIT_SQL, conversations=load_shared_table("conversations")
    )
    assert_same_rows(
        jobs.audit_formatting(
            read_table(spark, get_shared_data_dir("sf0.01"), "conversations")
        ),
        expected,
    )
