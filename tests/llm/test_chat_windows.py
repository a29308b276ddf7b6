"""Tests for chat windowing. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, length

from meterline.llm.chat_windows import (
    ChatTemplate,
    conversation_digests,
    format_windows,
    parse_windows,
)
from meterline.sources.tables import read_table
from tests.llm.support import collect_without_python_udfs, table, with_extra_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def windows_by_conversation(spark, rows, **limits) -> dict:
    conversations = with_extra_columns(
        table(spark, rows, SCHEMA), "end", "tokens", "system", "number"
    )
    windows = parse_windows(
        format_windows(conversations, count_tokens=length, **limits)
    )
    grouped = defaultdict(list)
    for window in (
        windows.withColumn("turns", TEMPLATE.parse(col("text")))
        .orderBy("part", "first_token")
        .collect()
    ):
        grouped[window.conv_id].append(window)
    return grouped


def greedy_windows(
    turns: list[tuple[str, str]], budget: int, history: int
) -> list[list[tuple[str, str]]]:
    def count_tokens(window_turns):
        return sum(len(text) + 4 for _, text in window_turns)

    system = turns[:1] if turns[0][0] == "system" else []
    windows = [turns[:1]]
    for index, turn in enumerate(turns[1:], 1):
        if count_tokens([*windows[-1], turn]) > budget:
            overlap = turns[max(len(system), index - history) : index]
            while overlap and (
                count_tokens(overlap) > history
                or count_tokens([*system, *overlap, turn]) > budget
            ):
                overlap = overlap[1:]
            windows.append(system + overlap)
        windows[-1].append(turn)
    return windows


def test_windows_match_greedy_reference(spark):
    rng, conversations = Random(1), {}
    for conv_id in range(40):
        turns = [
            (
                ["user", "assistant"][n % 2],
                "xyz"[n % 3] * rng.choice([0, 3, 9, 20, 45, 130]),
            )
            for n in range(20)
        ]
        conversations[conv_id] = [("system", "be brief")] * (conv_id % 2) + turns[
            : rng.randint(1, 20)
        ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    result = windows_by_conversation(spark, rows, budget=100, history=30)
    for conv_id, turns in conversations.items():
        windows = result[conv_id]
        assert [window.turns for window in windows] == greedy_windows(turns, 100, 30)
        assert [turn for window in windows for turn in window.new_turns] == turns
        assert "".join(w.loss_text for w in windows) == "".join(
            text for role, text in turns if role == "assistant"
        )
        for window in windows:
            assert window.n_tokens == sum(len(turn.text) + 4 for turn in window.turns)
            assert window.n_tokens <= 100 or (
                window.over_budget and len(window.new_turns) == 1
            )


@pytest.mark.parametrize("spacing", [1, 1000])
def test_long_conversation_preserves_system_turn_and_history(spark, spacing):
    turns = [("system", "rules")] + [
        (["user", "assistant"][n % 2], f"turn {n}") for n in range(5000)
    ]
    rows = [(None, n * spacing, *turn) for n, turn in enumerate(turns)]
    windows = windows_by_conversation(spark, rows, budget=100, history=30)[None]
    assert {window.part for window in windows} == {0, 1, 2}
    assert [turn for window in windows for turn in window.new_turns] == turns
    assert all(
        window.turns[0] == turns[0] and window.n_tokens <= 100 for window in windows
    )
    assert all(window.n_repeated >= 3 for window in windows[1:])


def test_control_tokens_are_escaped_and_restored(spark):
    rng = Random(2)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "|",
        "\n",
        "$1",
        "<\\/s>",
        "<|end",
        "\N{GRINNING FACE}",
    ]
    turns = [
        (rng.choice(["assistant", "<|text|>"]), "".join(rng.choices(fragments, k=5)))
        for _ in range(200)
    ]
    windows = windows_by_conversation(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )[1]
    assert [turn for window in windows for turn in window.new_turns] == turns
    assert "".join(w.loss_text for w in windows) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not any(
        token in window.text for window in windows for token in TEMPLATE.reserved
    )
    assert all(
        window.text.count(TEMPLATE.end) == len(window.turns) for window in windows
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 0, "user", "a"),
    ]
    result = windows_by_conversation(spark, [*rows, (None, 0, "system", "alone")])
    assert result[1][0].turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert [(window.turns, window.loss_spans) for window in result[None]] == [
        ([("system", "alone")], [])
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = table(spark, [], SCHEMA)
    assert conversation_digests(format_windows(empty_df)).collect() == []
    with pytest.raises(ValueError):
        format_windows(empty_df, budget=10, history=10)
    with pytest.raises(ValueError):
        ChatTemplate(end="\n")


def test_formatting_uses_no_python_udfs(spark, sample_dir):
    conversations = read_table(spark, sample_dir, "conversations")
    assert collect_without_python_udfs(
        lambda: conversation_digests(format_windows(conversations))
    )
