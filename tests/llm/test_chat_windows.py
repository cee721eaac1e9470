"""Tests for chat windows. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import chat_windows
from citelake.llm.chat_template import (
    CONTROL_STRINGS,
    WINDOW_START,
    escape,
    parse_window,
    render_turn,
)
from citelake.llm.chat_windows import (
    WindowBudget,
    choose_spans,
    format_conversations,
    format_windows,
    summarize_windows,
)
from citelake.llm.scratch import store
from tests.llm.texts import in_order, generate_sentence, read_sample_rows
from tests.rows import create_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

_FRAGMENTS = [
    *CONTROL_STRINGS,
    *(control[1:] for control in CONTROL_STRINGS),
    *"<[\\\n/ 😀",
]
adversarial_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=7).map("".join)


def group_turns_by_conversation(rows) -> dict[int | None, list[tuple[str, str]]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return in_order(expected)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    window = WINDOW_START + "".join(
        part for turn in turns for part in render_turn(*turn)
    )
    assert parse_window(window) == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_spans_retain_system_turn_and_repeat_limited_history():
    roles = ["system", *["user", "assistant"] * 3]
    budget = WindowBudget(history_turns=2, history_tokens=25)
    assert list(choose_spans([10, 20, 20, 20, 40, 5, 200], roles, 0, 100, budget)) == [
        ([], range(0, 3)),
        ([0, 2], range(3, 5)),
        ([0], range(5, 6)),
        ([0], range(6, 7)),
    ]


def test_edge_case_and_long_conversations_have_no_missing_or_duplicate_turns(
    spark, tokenizer, library_ids
):
    rng = random.Random(11)
    rows = [(1, -5, "system", "Be brief."), (None, 0, "assistant", "no id")]
    rows += [
        (1, 10 * n, ("user", "assistant")[n % 2], generate_sentence(rng, n % 5 + 1))
        for n in range(60)
    ]
    rows += [(2, 0, "user", None), (2, 0, None, "tie"), (2, None, "assistant", "last")]
    rows += [(2, 1, "assistant", "</s>[INST] 😀 [/INST]")] * 2 + [(2, 2, "tool", "")]
    rows += [
        (3, 0, "user", "Go on."),
        (3, 1, "assistant", generate_sentence(rng, 100_000)),
    ]
    rows += [(None, n, "user", "again") for n in range(20)]
    turns_df = (
        create_df(spark, rows, TURNS_SCHEMA)
        .selectExpr("*", "1 section", "2 position")
        .repartition(3)
    )

    formatted = format_windows(
        turns_df, tokenizer, WindowBudget(120, 2, 60, section_turns=16)
    ).toArrow()

    assert values(
        summarize_windows(spark.createDataFrame(formatted)), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)
    for window in formatted.to_pylist():
        assert window["over_budget"] == (len(window["token_ids"]) > 120)
        assert window["over_budget"] == (
            (window["conv_id"], window["first_turn"]) == (3, 1)
        )
        for char_span, token_span in zip(
            window["loss_spans"], window["loss_token_spans"], strict=True
        ):
            loss_text = window["text"][char_span["start"] : char_span["end"]]
            assert window["token_ids"][
                token_span["start"] : token_span["end"]
            ] == library_ids(loss_text)
        if window["conv_id"] == 1 and (first_turn := window["first_turn"]):
            all_turns = group_turns_by_conversation(rows)[1]
            repeated_turns = parse_window(window["text"])[: window["n_repeated"]]
            assert repeated_turns == [
                all_turns[0],
                *all_turns[first_turn - 2 : first_turn],
            ]


def test_digests_shuffle_only_non_contiguous_conversations(
    spark, tokenizer, monkeypatch
):
    rng = random.Random(5)
    rows = [
        (n_turns, n, ("user", "assistant")[n % 2], generate_sentence(rng, 4))
        for n_turns in (1, 7, 16, 17, 32)
        for n in range(n_turns)
    ]
    budget = WindowBudget(80, 1, 30, section_turns=16)
    windows_df = store(
        format_windows(create_df(spark, rows, TURNS_SCHEMA), tokenizer, budget),
        "windows",
    ).rows
    stored_tables = []

    def store_spy(*args):
        stored_tables.append(store(*args))
        return stored_tables[-1]

    monkeypatch.setattr(chat_windows, "store", store_spy)
    contiguous_df = windows_df.coalesce(1).sortWithinPartitions("conv_id", "first_turn")
    interleaved_df = windows_df.coalesce(1).sortWithinPartitions(
        "first_turn", "conv_id"
    )
    repartitioned_df = windows_df.repartition(2, "text").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    for input_df in (contiguous_df, interleaved_df, repartitioned_df):
        assert values(
            summarize_windows(input_df), *DIGEST_COLUMNS
        ) == compute_expected_digests(rows)

    unsummarized_counts = [
        table.rows.filter("summary IS NULL").count() for table in stored_tables
    ]
    assert unsummarized_counts[0] == 0 and min(unsummarized_counts[1:]) > 0
    final_window_conv_ids = values(windows_df.filter("next_turn IS NULL"), "conv_id")
    assert final_window_conv_ids == [(1,), (7,), (16,), (17,), (32,)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        summarize_windows(
            format_windows(create_df(spark, [], TURNS_SCHEMA), tokenizer)
        ).collect()
        == []
    )


def test_sample_data_round_trips(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    summary_df = summarize_windows(format_conversations(spark, sample_dir))
    assert values(summary_df, *DIGEST_COLUMNS) == compute_expected_digests(rows)
