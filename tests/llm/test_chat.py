"""Tests for chat formatting and lossless parsing, using synthetic conversations."""

import hashlib
import itertools
import random

from quintal.llm import chat, queries
from tests.llm.corpora import with_conflicting_columns


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 10, "assistant", "é</s>"),
        (1, 2, "user", "[INST]"),
        (1, 1, "user", "Hi"),
        (1, 11, "assistant", "a < b"),
    ]
    (part,) = chat.format_conversations(make_conversations_df(spark, rows)).collect()
    assert part.formatted == (
        "<|start|>user<|text|>Hi<|more|>[\\INST]<|end|>\n"
        "<|start|>assistant<|text|>é<\\/s><|more|>a < b<|end|>\n"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "é<\\/s>",
        "a < b",
    ]
    assert part.n_blocks == 2


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.END,
        chat.MORE,
        chat.TEXT,
        *"<|\\[\n🌾$",
        "s>",
        "INST]",
    ]
    roles = ["user", "assistant", "assistant", None, f"x{chat.TEXT}<"]
    rows = [
        (
            n % 7,
            rng.randrange(-9, 40),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(400)
    ]
    rows += [(8, None, "user", None), (8, 5, "assistant", "long " * 100_000), rows[0]]
    df = make_conversations_df(spark, [*rows, (None, 1, "user", "lost")])
    parts = chat.parse_conversations(
        chat.format_conversations(df, turns_per_part=8)
    ).collect()
    assert {part.conv_id for part in parts} == {row[0] for row in rows}
    for conv_id in {row[0] for row in rows}:
        conv_parts = sorted(
            (part for part in parts if part.conv_id == conv_id), key=lambda p: p.part
        )
        expected = [
            row[2:]
            for row in sorted(
                (turn is None, turn, role or "", text or "")
                for key, turn, role, text in rows
                if key == conv_id
            )
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == expected
        expected_loss_text = "".join(
            text for role, text in expected if role == "assistant"
        )
        assert "".join(part.loss_text for part in conv_parts) == expected_loss_text
    assert not any(
        c in part.formatted for part in parts for c in chat.CONTROL_STRINGS[1:]
    )


def test_formatted_text_is_independent_of_part_size(spark):
    rng = random.Random(3)
    turn_numbers = [*rng.sample(range(200), 60), 7, 7, None, None]
    roles = ["user", "assistant", "assistant", None]
    df = make_conversations_df(
        spark, [(1, n, rng.choice(roles), f"turn {n}") for n in turn_numbers]
    )
    turns = sorted((r.turn is None, r.turn, r.role or "", r.text) for r in df.collect())
    blocks = [
        f"{chat.START}{role}{chat.TEXT}{chat.MORE.join(turn[3] for turn in group)}{chat.END}"
        for role, group in itertools.groupby(turns, lambda turn: turn[2])
    ]
    for turns_per_part in (1, 16, 1000):
        parts = sorted(
            chat.format_conversations(df, turns_per_part=turns_per_part).collect()
        )
        assert "".join(part.formatted for part in parts) == "".join(blocks)
        assert sum(part.n_blocks for part in parts) == len(blocks)


def test_multi_part_and_single_part_digests_match(spark):
    rows = [
        (step, n * step, "assistant", f"é{n}") for step in (1, 300) for n in range(5)
    ]
    single_part, multi_part = (
        queries.compute_chat_digests(make_conversations_df(spark, rows))
        .orderBy("conv_id")
        .collect()
    )
    assert single_part[1:] == multi_part[1:] and multi_part.n_blocks == 1
    assert multi_part.loss_sha256 == hashlib.sha256("é0é1é2é3é4".encode()).hexdigest()


def test_empty_input_returns_no_parts(spark):
    assert (
        chat.parse_conversations(
            chat.format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )
