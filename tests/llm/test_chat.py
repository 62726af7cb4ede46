"""Test that only maximal conversations are rendered. All chat turns are synthetic."""

import random
from collections import Counter

from keepbook.llm.chat import render_maximal_conversations
from keepbook.operators.frames import create_small_df
from tests.llm.corpora import count_values, with_clashing_columns

TURNS_DDL = "conv_id long, turn long, role string, text string"


def format_chatml(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_snapshot_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("assistant", "b")]
    logs = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 5)))
        for conv_id in range(200)
    }
    logs[200] = tuple(rng.choices(messages, k=500))
    logs[201] = logs[200][:499]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, log in logs.items()
        for i, turn in enumerate(log)
    ]
    rng.shuffle(rows)

    copy_counts = Counter(logs.values())
    prefixes = {log[:length] for log in copy_counts for length in range(len(log))}
    first_ids = {
        log: conv_id for conv_id, log in reversed(logs.items()) if log not in prefixes
    }
    result = render_maximal_conversations(
        create_small_df(spark, rows, TURNS_DDL), part_turns=64
    )
    assert count_values(
        result, "conv_id", "part", "n_turns", "n_copies", "text"
    ) == Counter(
        (
            conv_id,
            i // 64,
            len(log[i : i + 64]),
            copy_counts[log],
            format_chatml(log[i : i + 64]),
        )
        for log, conv_id in first_ids.items()
        for i in range(0, len(log), 64)
    )


def test_deduplicates_across_short_and_long_conversations(spark):
    log = [("user", f"question {n}") for n in range(7)]
    logs = {1: log[:4], 2: log[:5], 3: log, 4: log[1:4], 5: log[1:4], 6: log[1:3]}
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in logs.items()
        for i, turn in enumerate(turns)
    ]
    # Duplicate rows make conversations 5 and 6 look long, though both are shorter than part_turns.
    rows += [row for row in rows if row[0] in (5, 6)] * 3
    result = render_maximal_conversations(
        create_small_df(spark, rows, TURNS_DDL), part_turns=4
    )
    assert count_values(result, "conv_id", "part", "n_copies", "text") == Counter(
        [
            (3, 0, 1, format_chatml(log[:4])),
            (3, 1, 1, format_chatml(log[4:])),
            (4, 0, 2, format_chatml(log[1:4])),
        ]
    )


def test_renders_edge_case_turns_with_loss_spans(spark):
    long_answer = "é😀" * 100_000
    rows = [
        (1, 0, None, "Hi"),
        (1, None, "assistant", None),
        (1, 5, "assistant", long_answer),
    ] * 2
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 7, "user", "y"),
        (3, 7, "user", "x"),
    ]
    rows += [(None, 0, "user", "lost"), (4, 9, "unknown", "Hi")]
    turns = with_clashing_columns(
        create_small_df(spark, rows, TURNS_DDL), "part", "message", "turns"
    )
    first, second = render_maximal_conversations(turns).orderBy("conv_id").collect()
    assert first.text == format_chatml(
        [("unknown", "Hi"), ("assistant", long_answer), ("assistant", "")]
    )
    loss_span_texts = [first.text[start:end] for start, end in first.loss_spans]
    assert loss_span_texts == [f"{long_answer}<|im_end|>\n", "<|im_end|>\n"]
    assert (second.conv_id, second.n_turns, second.n_copies, second.loss_spans) == (
        2,
        2,
        2,
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        render_maximal_conversations(create_small_df(spark, [], TURNS_DDL)).collect()
        == []
    )
