"""Test reply trees against a Python reference, and chat template round trips. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest

from skymart.llm.chat_template import (
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from skymart.llm.reply_trees import (
    build_reply_chains,
    select_best_branches,
    select_segmented_branches,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import SCHEMAS, make_dataframe, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"


def get_branch_paths(branches_df) -> dict[tuple, list[int]]:
    paths = defaultdict(list)
    for row in sorted(branches_df.collect(), key=lambda row: row.position):
        assert row.position == len(paths[row.conv_id, row.leaf_id])
        paths[row.conv_id, row.leaf_id].append(row.message_id)
    return paths


@pytest.mark.parametrize("branches", [2, None])
def test_best_branches_match_reference_on_random_trees(spark, branches):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (2, 1), (17, 1), (30, 3), (200, 200)]
    ):
        ids = rng.sample(range(1000), size)
        scores, paths = {message_id: rng.randint(-2, 2) for message_id in ids}, {
            ids[0]: ids[:1]
        }
        for index, message_id in enumerate(ids[1:], 1):
            paths[message_id] = [
                *paths[rng.choice(ids[max(index - max_lookback, 0) : index])],
                message_id,
            ]
        parents = {
            message_id: path[-2] if path[1:] else None
            for message_id, path in paths.items()
        }
        rows += [
            (conv_id, message_id, parents[message_id], scores[message_id], "user", "")
            for message_id in ids
        ]
        leaf_paths = [
            path
            for message_id, path in paths.items()
            if message_id not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {(conv_id, path[-1]): path for path in leaf_paths[:branches]}
    assert (
        get_branch_paths(
            select_best_branches(make_dataframe(spark, MESSAGES_SCHEMA, rows), branches)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark, nothing_is_small):
    edges = [
        *[(1, 5, 99, None), (1, 6, 5, float("nan")), (1, 7, 5, -1.0)],
        *[
            (2, 1, 2, 0.0),
            (2, 2, 1, 0.0),
            (2, 3, 1, 9.0),
            (2, 4, 4, 0.0),
            (2, 8, None, 0.0),
        ],
        *[
            (None, 1, None, 0.0),
            (None, 2, 1, 0.0),
            (None, 2, 1, 0.0),
            (None, None, 2, 0.0),
        ],
    ]
    messages_df = add_conflicting_columns(
        make_dataframe(spark, MESSAGES_SCHEMA, [(*edge, None, None) for edge in edges]),
        "position",
        "above",
    )
    assert get_branch_paths(select_best_branches(messages_df)) == {
        (1, 6): [5, 6],
        (2, 8): [8],
        (None, 2): [1, 2],
    }


def test_distributes_large_trees_and_keeps_minimum_duplicate_message(spark):
    large_tree = [
        (
            None,
            message_id,
            0 if message_id else None,
            float(message_id),
            "user",
            f"reply {message_id}",
        )
        for message_id in range(500)
    ]
    duplicates = [
        (1, 2, 1, 1.0, "user", "a"),
        (1, 2, 1, 0.0, "user", "c"),
        (1, 2, 1, 0.0, "user", "b"),
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGES_SCHEMA,
        [*large_tree, (1, 1, None, 0.0, None, None), *duplicates],
    )
    small_trees_df, large_trees_df = select_segmented_branches(
        messages_df, segment_turns=100
    )
    assert {
        (row.conv_id, row.position, row.text) for row in small_trees_df.collect()
    } == {(1, 0, None), (1, 1, "b")}
    assert sorted((row.position, row.text) for row in large_trees_df.collect()) == [
        (0, "reply 0"),
        (1, "reply 499"),
    ]


def test_texts_are_shuffled_once(spark):
    rows = [
        (conv_id, turn, "user", "hello") for conv_id in range(3) for turn in range(2)
    ]
    formatted_df = format_conversations(
        build_reply_chains(make_dataframe(spark, SCHEMAS["conversations"], rows))
    )
    for result_df in (formatted_df, digest_conversations(formatted_df)):
        assert (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
            == 1
        )


@pytest.mark.parametrize("joined", [False, True], ids=["broadcast", "joined"])
def test_segments_long_conversations_without_data_loss(spark, request, joined):
    if joined:
        request.getfixturevalue("nothing_is_small")
    chats = {
        conv_id: [
            (["user", "assistant"][turn % 2], f"é {conv_id} {turn}")
            for turn in range(length)
        ]
        for conv_id, length in [(None, 7), (1, 3), (2, 6)]
    }
    # The last conversation has gaps in its turn numbers.
    rows = [
        (conv_id, turn * (conv_id or 1), *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    chains_df = build_reply_chains(
        make_dataframe(spark, SCHEMAS["conversations"], rows[::-1])
    )
    formatted_df = format_conversations(chains_df, segment_turns=3)
    segments = sorted(
        parse_conversations(formatted_df).collect(), key=lambda row: row.segment
    )
    assert [len(row.turns) for row in segments if row.conv_id is None] == [3, 3, 1]
    expected = []
    for conv_id, chat in chats.items():
        expected_text = "".join(
            f"<turn>{role}<text>{text}</turn>\n" for role, text in chat
        )
        assert (
            "".join(row.formatted for row in segments if row.conv_id == conv_id)
            == expected_text
        )
        turns_digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in chat).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in chat if role == "assistant")
        expected.append(
            (
                conv_id,
                len(chat),
                turns_digest,
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
                len(expected_text),
            )
        )
    assert_same_rows(
        digest_conversations(formatted_df).drop("leaf_id").collect(), expected
    )


def test_renders_template_and_loss_mask(spark):
    answers = [(1, 2, 1, 0.0, "assistant", "no"), (1, 3, 1, 1.0, "assistant", "a\\")]
    rows = [(1, 1, None, 0.0, "user", "é</turn>"), *answers]
    (row,) = format_conversations(
        make_dataframe(spark, MESSAGES_SCHEMA, rows)
    ).collect()
    assert (
        row.formatted
        == "<turn>user<text>é<\\/turn></turn>\n<turn>assistant<text>a\\\\</turn>\n"
    )
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"a\\\\"]


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "<",
        "/turn>",
        "\n",
        "😀",
        "$1",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", "user", None, generate_adversarial_text()]),
            rng.choice(
                [None, generate_adversarial_text(), generate_adversarial_text()]
            ),
        )
        for conv_id in range(40)
        for turn in range(4)
    ]
    rows.append((40, 0, "assistant", "long " * 300_000))
    chains_df = build_reply_chains(
        make_dataframe(spark, SCHEMAS["conversations"], rows)
    )
    conversations = parse_conversations(format_conversations(chains_df)).collect()
    assert len(conversations) == 41
    for row in conversations:
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_tied_and_null_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 9, None, "c"),
    ]
    rows += [
        (2, -(2**63), "user", "least"),
        (2, 2**63 - 1, "user", "greatest"),
        (3, None, None, "alone"),
    ]
    turns_df = add_conflicting_columns(
        make_dataframe(spark, SCHEMAS["conversations"], rows),
        "tree",
        "task",
        "message_id",
    )
    messages = build_reply_chains(turns_df).orderBy("conv_id", "message_id").collect()
    assert [row.text for row in messages] == [
        "a",
        "a",
        "b",
        "c",
        "last",
        "least",
        "greatest",
        "alone",
    ]
    assert all(
        row.parent_id == prev.message_id
        for prev, row in pairwise(messages)
        if row.conv_id == prev.conv_id
    )


def test_empty_input_returns_no_conversations(spark):
    chains_df = build_reply_chains(make_dataframe(spark, SCHEMAS["conversations"], []))
    assert digest_conversations(format_conversations(chains_df)).collect() == []
