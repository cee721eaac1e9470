"""Split conversations into token-limited training windows, training on each answer exactly once."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citelake.llm.arrays import iter_text_chunks
from citelake.llm.chat_template import WINDOW_START, parse_window, render_turn, unescape
from citelake.llm.corpus import read_corpus
from citelake.llm.scratch import store
from citelake.llm.tokenizing import BYTE_BPE, Tokenizer
from citelake.llm.words import CHUNK_BYTES
from citelake.operators.numbering import number_rows

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "next_turn": pa.int64(),
        "n_repeated": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "token_ids": pa.list_(pa.int32()),
        "loss_token_spans": _SPANS_TYPE,
        "over_budget": pa.bool_(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_SUMMARY_INPUT_COLUMNS = (
    "conv_id",
    "first_turn",
    "next_turn",
    "n_repeated",
    "text",
    "loss_spans",
)
_WINDOW_OR_SUMMARY_SCHEMA = pa.schema(
    [
        *map(WINDOW_SCHEMA.field, _SUMMARY_INPUT_COLUMNS),
        ("summary", pa.struct(_SUMMARY_SCHEMA)),
    ]
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the history it may repeat.

    Conversations longer than ``section_turns`` are split into sections of that size and formatted
    by separate tasks. Windows end at section boundaries, but their history can cross them.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


def format_windows(
    turns_df: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``WINDOW_SCHEMA`` rows.

    A window contains whole turns: ``n_repeated`` context turns (the conversation's first system
    turn and the most recent history), followed by new turns from position ``first_turn`` up to
    ``next_turn``, which is null in the last window. Each turn is new in exactly one window.
    ``loss_spans`` (code point offsets into ``text``) and ``loss_token_spans`` cover the text of
    the new assistant turns, so repeated answers are masked.

    Nothing is truncated: a turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. Null texts and roles are treated as empty, and null ids form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Other columns are ignored, and empty input produces no rows.
    """
    turns_df = turns_df.selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    build_windows = partial(_build_window_batches, tokenizer=tokenizer, budget=budget)
    return (
        _assign_sections(turns_df, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "is_new", *_turn_order())
        .drop("turn")
        .mapInArrow(build_windows, from_arrow_schema(WINDOW_SCHEMA))
    )


def summarize_windows(windows_df: DataFrame) -> DataFrame:
    """Parse windows into per-conversation counts and checksums to detect lost or duplicated turns.

    ``turns_sha256`` hashes the role and text of each new turn, each followed by a line feed.
    ``loss_sha256`` hashes the unescaped text within the loss spans.

    Windows may arrive in any order. Conversations whose windows are contiguous and ordered, as
    nearly all are after formatting, are summarized within their partition. Only the rest are
    shuffled and then hashed incrementally.
    """
    partial_df = store(
        windows_df.select(*_SUMMARY_INPUT_COLUMNS).mapInArrow(
            _summarize_complete_conversations,
            from_arrow_schema(_WINDOW_OR_SUMMARY_SCHEMA),
        ),
        "chat-digests",
    ).rows
    remaining_summaries_df = (
        partial_df.where("summary IS NULL")
        .select(*_SUMMARY_INPUT_COLUMNS)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(_build_summary_batches, from_arrow_schema(_SUMMARY_SCHEMA))
    )
    return (
        partial_df.where("summary IS NOT NULL")
        .select("summary.*")
        .union(remaining_summaries_df)
    )


def format_conversations(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_BPE
) -> DataFrame:
    """Format all conversations as windows of at most 2,048 tokens, with their loss masks."""
    turns_df = read_corpus(spark, data_dir, "conversations")
    return format_windows(turns_df, Tokenizer(spark, tokenizer_file))


def choose_spans(
    token_counts: Sequence[int],
    roles: Sequence[str],
    n_context: int,
    capacity: int,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's repeated and new turn indices, using prefix sums of the token counts.

    The first ``n_context`` turns may be repeated as context but are never new.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    system_turn = roles.index("system") if "system" in roles else len(roles)
    start = n_context
    while start < len(token_counts):
        retained = [system_turn] if system_turn < start else []
        remaining = capacity - sum(token_counts[turn] for turn in retained)

        # The first new turn has priority over history. A system turn in the history counts twice.
        history_budget = min(budget.history_tokens, remaining - token_counts[start])
        oldest = max(start - budget.history_turns, 0)
        oldest = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, oldest, start
        )
        history = [turn for turn in range(oldest, start) if turn != system_turn]
        remaining -= sum(token_counts[turn] for turn in history)

        end = max(
            start + 1, bisect_right(prefix_sums, prefix_sums[start] + remaining) - 1
        )
        if start + 1 < end < len(token_counts) and roles[end] == "assistant":
            end -= 1  # Keep a prompt in the same window as its response
        yield sorted(retained + history), range(start, end)
        start = end


def _turn_order() -> list:
    return [F.col("turn").asc_nulls_last(), "role", "text"]


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add the ``section``, ``last_section`` and ``is_new`` columns.

    Turns that a later section may need as context are also replicated into that section.
    """
    size = budget.section_turns
    counts_df = turns_df.groupBy(F.struct("conv_id").alias("conv")).count()
    long_convs = store(
        counts_df.where(f"count > {size}").select("conv"), "long-conversations"
    )
    keyed_df = turns_df.withColumn("conv", F.struct("conv_id"))
    unsplit_exprs = [
        *turns_df.columns,
        "0L AS section",
        "0L AS last_section",
        "true AS is_new",
    ]
    if not long_convs.n_rows:
        return turns_df.selectExpr(*unsplit_exprs)

    short_df = keyed_df.join(long_convs.for_join(), "conv", "left_anti")
    long_df = keyed_df.join(long_convs.for_join(), "conv", "left_semi")
    numbered_df = number_rows(long_df, ["conv"], _turn_order(), "position")
    first_position = F.expr("min(position) AS system")
    system_turns_df = (
        numbered_df.where("role = 'system'").groupBy("conv").agg(first_position)
    )
    last_use = f"IF(position = system, group_rows, position + {budget.history_turns})"
    sections = (
        f"sequence(position DIV {size}, least({last_use} DIV {size}, last_section))"
    )
    return (
        numbered_df.join(
            store(system_turns_df, "system-turns").for_join(), "conv", "left"
        )
        .selectExpr("*", f"(group_rows - 1) DIV {size} AS last_section")
        .selectExpr("*", f"posexplode({sections}) AS (copy, section)")
        .selectExpr(*turns_df.columns, "section", "last_section", "copy = 0 AS is_new")
        .union(short_df.selectExpr(*unsplit_exprs))
    )


class _RenderedTurn(NamedTuple):
    """A turn's opening marker, text and closing marker, as string ``parts`` and token ``ids``."""

    conv_id: int | None
    section: int
    last_section: int
    is_new: bool
    role: str
    parts: tuple[str, ...]
    ids: tuple[np.ndarray, ...]


def _render_turns(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[_RenderedTurn]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        rows = chunk.to_pylist()
        rendered = [render_turn(row["role"], row.pop("text")) for row in rows]
        ids, offsets = tokenizer.encode(
            pa.array([part for parts in rendered for part in parts])
        )
        for row, parts, part_ids in zip(
            rows, rendered, batched(np.split(ids, offsets[1:-1]), 3)
        ):
            yield _RenderedTurn(**row, parts=parts, ids=part_ids)


def _build_window_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, budget: WindowBudget
) -> Iterator[pa.RecordBatch]:
    def iter_windows() -> Iterator[dict]:
        start_ids, _ = tokenizer.encode(pa.array([WINDOW_START]))
        capacity = budget.tokens - len(start_ids)
        sections = groupby(
            _render_turns(batches, tokenizer), attrgetter("conv_id", "section")
        )
        for (conv_id, section), group in sections:
            turns = list(group)
            token_counts = [sum(map(len, turn.ids)) for turn in turns]
            roles = [turn.role for turn in turns]
            n_context = sum(not turn.is_new for turn in turns)
            turn_offset = section * budget.section_turns - n_context
            end = len(turns) if section == turns[0].last_section else None
            for context, new in choose_spans(
                token_counts, roles, n_context, capacity, budget
            ):
                window = _build_window(
                    start_ids, [turns[turn] for turn in (*context, *new)], len(context)
                )
                yield window | {
                    "conv_id": conv_id,
                    "first_turn": turn_offset + new.start,
                    "next_turn": None if new.stop == end else turn_offset + new.stop,
                    "over_budget": len(window["token_ids"]) > budget.tokens,
                }

    return _to_record_batches(iter_windows(), WINDOW_SCHEMA)


def _build_window(
    start_ids: np.ndarray, turns: list[_RenderedTurn], n_repeated: int
) -> dict:
    parts = [WINDOW_START, *(part for turn in turns for part in turn.parts)]
    ids = [start_ids, *(part for turn in turns for part in turn.ids)]
    loss_indices = [
        3 * i + 2 for i in range(n_repeated, len(turns)) if turns[i].role == "assistant"
    ]

    def get_loss_spans(segments: Sequence) -> list[tuple[int, int]]:
        offsets = list(accumulate(map(len, segments), initial=0))
        return [(offsets[i], offsets[i + 1]) for i in loss_indices]

    return {
        "n_repeated": n_repeated,
        "text": "".join(parts),
        "loss_spans": get_loss_spans(parts),
        "token_ids": np.concatenate(ids, dtype=np.int32),
        "loss_token_spans": get_loss_spans(ids),
    }


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Group consecutive windows by ``conv_id``."""
    windows = (
        row
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    return groupby(windows, itemgetter("conv_id"))


def _summarize_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace consecutive windows that cover a whole conversation with one ``summary`` row."""

    def iter_rows() -> Iterator[dict]:
        for conv_id, group in _group_by_conversation(batches):
            for windows in batched(group, _ROWS_PER_BATCH):
                starts, ends = zip(*map(itemgetter("first_turn", "next_turn"), windows))
                if (0, *ends) == (*starts, None):
                    yield {"summary": _summary(conv_id, windows)}
                else:
                    yield from windows

    return _to_record_batches(iter_rows(), _WINDOW_OR_SUMMARY_SCHEMA)


def _build_summary_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_summary(*group) for group in _group_by_conversation(batches)), _SUMMARY_SCHEMA
    )


def _summary(conv_id: int | None, windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for window in windows:
        text = window["text"]
        turns = parse_window(text)[window["n_repeated"] :]
        loss_text = "".join(
            unescape(text[s["start"] : s["end"]]) for s in window["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        for name, increment in zip(counts, (len(turns), len(loss_text), len(text), 1)):
            counts[name] += increment
    digests = {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema)
