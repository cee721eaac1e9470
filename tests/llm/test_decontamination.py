"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.decontamination import (
    decontaminate,
    find_benchmark_overlap,
    find_overlap,
)
from citelake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    ASCII_LOWER,
    assert_extra_columns_preserved,
    create_documents_df,
    in_order,
    make_edge_case_docs,
    generate_sentence,
    read_sample_rows,
    windows,
)
from tests.rows import create_df, values

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def compute_expected_contamination(
    docs, items, min_words=10, item_fraction=1.0
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for ngram in windows(
            words, min(min_words, math.ceil(item_fraction * len(words)))
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    rows = []
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matches = [
            (i, ngram)
            for n in widths
            for i, ngram in enumerate(windows(words, n))
            if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + k for start, ngram in matches for k in range(len(ngram))
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({i for _, ngram in matches for i in item_ids_by_ngram[ngram]}),
            )
        )
    return in_order(rows)


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
@settings(deadline=None, max_examples=300)
def test_automaton_finds_longest_match_and_all_matching_windows(items, text):
    widths = [min(3, len(item)) for item in items]
    automaton = SuffixAutomaton.build(items, widths)
    for end, (state, length) in enumerate(automaton.stream(text), 1):
        match_lengths = (
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        assert length == max(match_lengths, default=0)
        matched_items = {
            i
            for window in automaton.windows_ending(state, length)
            for i in automaton.items_of(window)
        }
        assert matched_items == {
            i
            for i, n in enumerate(widths)
            if 0 < n <= end and text[end - n : end] in items[i]
        }


@pytest.mark.parametrize(("share", "max_bytes"), [(1.0, 1 << 20), (0.5, 150)])
def test_edge_case_overlap_matches_brute_force_with_any_number_of_automata(
    spark, share, max_bytes
):
    rng = random.Random(3)
    items = [(n, generate_sentence(rng, 2 + n, vocabulary=4)) for n in range(12)]
    items += [
        items[0],
        (2, "W0, w9"),
        (20, None),
        (21, "?!"),
        (None, "ÉTÉ"),
        (22, "twice"),
    ]
    docs = [
        (n, generate_sentence(rng, n, vocabulary=5)) for n in range(80)
    ] + make_edge_case_docs()

    overlap_df = find_overlap(
        create_documents_df(spark, docs),
        create_df(spark, items, ITEMS_SCHEMA),
        5,
        share,
        max_bytes,
    )

    assert values(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == compute_expected_contamination(docs, items, 5, share)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    clean_text = generate_sentence(random.Random(4), 60)
    benchmark_text = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12"
    docs = [
        (1, f"Été: {benchmark_text.upper()}!\n{clean_text}"),
        (2, f"See {benchmark_text}"),
        (3, benchmark_text[:26]),
        (4, None),
    ]
    docs_df = create_documents_df(spark, docs)
    items_df = create_df(spark, [(7, f"{benchmark_text} q13")], ITEMS_SCHEMA)

    rows = decontaminate(docs_df, items_df).toArrow().to_pylist()

    assert sorted((row["doc_id"], row["text"]) for row in rows) == [
        (1, f"Été: !\n{clean_text}"),
        *docs[2:],
    ]
    assert_extra_columns_preserved(rows)
    first_row = values(
        find_overlap(docs_df, items_df), "doc_id", "longest_match", "spans"
    )[0]
    assert first_row == (1, 12, [{"first_word": 1, "end_word": 13}])


def test_handles_empty_tables(spark):
    empty_items_df = create_df(spark, [], ITEMS_SCHEMA)
    assert values(
        find_overlap(create_documents_df(spark, [(1, "a b")]), empty_items_df), "n_hit"
    ) == [(0,)]
    assert (
        find_overlap(
            create_documents_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_overlap_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in compute_expected_contamination(
            docs, items
        )
    ]
    assert [
        row[:6] for row in values(find_benchmark_overlap(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)
