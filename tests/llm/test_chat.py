"""Tests for chat formatting. All conversations are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tabulon.llm.chat import PLAIN, format_conversations
from tabulon.llm.queries import chat_formatting
from tabulon.sources.tables import get_table_path
from tests.llm.samples import with_clashing_columns
from tests.support import create_df, get_executed_plan, rows_of

SCHEMA = "conv_id long, turn long, role string, text string"


def drop_prefix_conversations(conversations):
    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    }


def collect_full_texts(result):
    texts = {}
    for conv_id, _, text in rows_of(result.select("conv_id", "part", "text")):
        texts[conv_id] = texts.get(conv_id, "") + text
    return texts


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_drops_prefix_and_duplicate_conversations_regardless_of_turn_numbering(
    spark, turns_per_part
):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {
        n: rng.choices(turn_choices, k=rng.randrange(1, 6)) for n in range(200)
    }
    rows = [
        (n, turn_number, *turn)
        for n, turns in conversations.items()
        for turn_number, turn in zip(
            sorted(rng.sample(range(-6, 12), len(turns))), turns, strict=True
        )
    ]
    rng.shuffle(rows)
    result = format_conversations(create_df(spark, rows, SCHEMA), PLAIN, turns_per_part)
    expected = drop_prefix_conversations(conversations)
    assert collect_full_texts(result) == {
        n: "".join(f"{role}: {text}\n\n" for role, text in turns)
        for n, turns in expected.items()
    }
    expected_copies = {
        n: list(conversations.values()).count(turns) for n, turns in expected.items()
    }
    assert {row.conv_id: row.n_copies for row in result.collect()} == expected_copies


def test_trained_spans_cover_assistant_messages(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Größe? 🙂"),
        ("assistant", "Groß."),
        ("user", "?"),
        ("assistant", ""),
    ]
    [row] = format_conversations(
        create_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA)
    ).collect()
    assert row.text.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n"
    )
    assert [row.text[begin:end] for begin, end in row.trained_spans] == [
        "Groß.<|im_end|>\n",
        "<|im_end|>\n",
    ]
    assert (row.part, row.n_turns) == (0, 5)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (2, 7, "user", "hi"),
        (3, 0, "use", "rhi"),
        (4, 0, "user", "x" * 1_000_000),
        (None, 0, "user", "stray"),
    ]
    result = format_conversations(
        with_clashing_columns(create_df(spark, rows, SCHEMA)), PLAIN
    )
    assert rows_of(result.select("conv_id", "part", "n_turns")) == [
        (1, 0, 4),
        (3, 0, 1),
        (4, 0, 1),
    ]
    assert collect_full_texts(result) == {
        1: "user: hi\n\nuser: a\n\nuser: b\n\nunknown: \n\n",
        3: "use: rhi\n\n",
        4: f"user: {'x' * 1_000_000}\n\n",
    }


def test_splits_long_conversation_into_bounded_parts(spark, as_if_large):
    rows = [
        (conv_id, n, "user", str(n))
        for conv_id, size in [(1, 2999), (2, 3000)]
        for n in range(size)
    ]
    result = format_conversations(create_df(spark, rows, SCHEMA))
    assert rows_of(result.select("conv_id", "part", "n_turns")) == [
        (2, 0, 1024),
        (2, 1, 1024),
        (2, 2, 952),
    ]


@pytest.mark.parametrize(
    "number",
    [lambda n: None, lambda n: 7, lambda n: n * 10**9],
    ids=["null", "tied", "sparse"],
)
def test_part_size_is_bounded_regardless_of_turn_numbering(spark, as_if_large, number):
    sizes = {1: 249, 2: 250, 3: 250, 4: 50}
    rows = [
        (conv_id, number(n), "user", f"{n:03}")
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    rows += rows[::3] + [(5, 0, "user", "again")] * 150
    result = format_conversations(
        create_df(spark, rows, SCHEMA), PLAIN, turns_per_part=100
    )
    counts = rows_of(result.select("conv_id", "part", "n_turns", "n_copies"))
    assert counts == [(2, 0, 100, 2), (2, 1, 100, 2), (2, 2, 50, 2), (5, 0, 1, 1)]
    assert collect_full_texts(result) == {
        2: "".join(f"user: {n:03}\n\n" for n in range(250)),
        5: "user: again\n\n",
    }


def test_formatting_shuffles_texts_and_retained_keys_once_each(
    spark, sample_tables, as_if_large
):
    assert (
        get_executed_plan(chat_formatting(spark, sample_tables)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_sample_conversations(spark, sample_tables):
    conversations = {}
    for row in (
        pq.read_table(get_table_path(sample_tables, "conversations"))
        .sort_by("turn")
        .to_pylist()
    ):
        conversations.setdefault(row["conv_id"], []).append(
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        )
    expected = {
        conv_id: "".join(turns)
        for conv_id, turns in drop_prefix_conversations(conversations).items()
    }
    assert collect_full_texts(chat_formatting(spark, sample_tables)) == expected
