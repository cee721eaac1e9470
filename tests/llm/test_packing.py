"""Tests for sequence packing with the minimum bin slack heuristic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.bin_slack import solve_subset_sum, plan_placements
from citelake.llm.packing import pack, pack_documents
from tests.llm.texts import (
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    generate_sentence,
    read_sample_rows,
)
from tests.rows import fail_first_task_attempts, values


def assert_gapless(stretches: list[tuple[int, int]]) -> int:
    end = 0
    for start, length in sorted(stretches):
        assert start == end and length > 0
        end += length
    return end


@given(
    st.dictionaries(st.integers(1, 20), st.integers(0, 5), max_size=4),
    st.integers(0, 40),
)
@settings(deadline=None)
def test_subset_sum_is_optimal(counts, capacity):
    subset = solve_subset_sum(counts, capacity)
    sums = (
        np.dot(list(counts), quantities)
        for quantities in product(*(range(n + 1) for n in counts.values()))
    )
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(counts)


@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 30), max_size=8),
    st.integers(0, 32),
)
@settings(deadline=None)
def test_plan_places_every_token_once_within_max_slack(histogram, max_slack):
    spans_by_piece = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for (
        group,
        length,
        first_slot,
        slots_per_sequence,
        first_sequence,
        offset,
    ) in plan_placements(histogram, 32, max_slack):
        for n in range(group.n_pieces):
            sequence, slot = divmod(first_slot + n, slots_per_sequence)
            spans_by_piece[group.piece_length, group.first_rank + n].append(
                (group.skip, length)
            )
            spans_by_sequence[first_sequence + sequence].append(
                (offset + slot * length, length)
            )

    placed_lengths = {
        piece: assert_gapless(spans) for piece, spans in spans_by_piece.items()
    }
    assert placed_lengths == {
        (length, n): length for length in histogram for n in range(histogram[length])
    }
    sequence_lengths = [
        assert_gapless(spans_by_sequence[n]) for n in range(len(spans_by_sequence))
    ]
    assert all(0 < n <= 32 for n in sequence_lengths) and all(
        n >= 32 - max_slack for n in sequence_lengths[:-1]
    )


def test_plan_stays_small_for_large_piece_counts():
    assert (
        len(plan_placements({1100: 10**12, 700: 10**11, 2048: 10**12}, 2048, 16)) < 1000
    )


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, library_ids, large_data_plans
):
    rng = random.Random(10)
    docs = [
        (n, generate_sentence(rng, rng.choice([9, 9, n]))) for n in range(90)
    ] + make_edge_case_docs()

    packed_df = pack(
        fail_first_task_attempts(create_documents_df(spark, docs)),
        tokenizer,
        100,
        pad_id=7,
        max_slack=2,
    )

    pieces = defaultdict(dict)
    sequences = packed_df.orderBy("sequence_id").toArrow().to_pylist()
    for row in sequences:
        ids, n_tokens = (
            np.frombuffer(row["token_ids"], row["dtype"]).tolist(),
            row["n_tokens"],
        )
        assert n_tokens == assert_gapless(
            [(p["offset"], p["length"]) for p in row["pieces"]]
        )
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
        for p in row["pieces"]:
            pieces[p["doc_id"]][p["start"]] = ids[
                p["offset"] : p["offset"] + p["length"]
            ]
    reconstructed = {
        i: [n for _, ids in sorted(parts.items()) for n in ids]
        for i, parts in pieces.items()
    }
    assert reconstructed == {
        doc_id: [*library_ids(text), 1]
        for doc_id, text in dedupe_docs_by_id(docs).items()
    }
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert min(row["n_tokens"] for row in sequences[:-1]) >= 98


def test_power_of_two_length_is_not_padded(spark, tokenizer):
    packed_df = pack(create_documents_df(spark, [(1, None), (2, "")]), tokenizer)
    assert values(packed_df, "n_tokens", "token_ids") == [(2, b"\1\0\1\0")]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(create_documents_df(spark, []), tokenizer).collect() == []


def test_sample_data_packing_is_lossless_and_near_optimal(
    spark, sample_dir, library_ids
):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ids = {doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in docs}
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, total, sequence, offset in values(
        pack_documents(spark, sample_dir)
    ):
        assert (crc, total) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence].append((offset, length))

    assert all(
        assert_gapless(spans_by_doc[doc_id]) == len(ids[doc_id]) for doc_id in ids
    )
    sequence_lengths = list(map(assert_gapless, spans_by_sequence.values()))
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2
    )
