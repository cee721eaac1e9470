"""Tests for substring deduplication across documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from citelake.llm.substring_dedup import (
    counted_twice,
    remove_repeated_passages,
    deduplicate_substrings,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    generate_sentence,
    read_sample_rows,
    spaced_words,
    windows,
)
from tests.rows import fail_first_task_attempts, values


def dedupe_substrings_brute_force(docs, width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in dedupe_docs_by_id(docs).items():
        words = spaced_words(text)
        ngrams = windows(words, width)
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(width)
        }
        seen.update(ngrams)
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows.append((doc_id, len(words), len(removed), cleaned_text))
    return rows


def test_sketch_has_no_false_negatives_and_few_false_positives():
    unique_hashes = (
        np.random.default_rng(1).choice(1 << 32, 100_000, replace=False).astype("<u4")
    )
    is_duplicate = counted_twice(np.concatenate([unique_hashes, unique_hashes[:500]]))
    assert is_duplicate[:500].all() and is_duplicate[-500:].all()
    assert is_duplicate[500:-500].mean() < 0.01


def test_edge_cases_match_brute_force_with_many_blocks_and_task_retries(
    spark, large_data_plans
):
    rng = random.Random(5)
    passage = generate_sentence(rng, 9)
    docs = [
        (n, generate_sentence(rng, n % 40, vocabulary=6)) for n in range(150)
    ] + make_edge_case_docs()
    docs += [
        (200 + n, f"{passage} {generate_sentence(rng, n)} {passage}") for n in range(60)
    ]

    cleaned_df = deduplicate_substrings(
        fail_first_task_attempts(create_documents_df(spark, docs)),
        4,
        True,
        block_bytes=2000,
    )

    actual = values(
        cleaned_df, "doc_id", "n_words", "n_removed", "coalesce(cleaned_text, '')"
    )
    assert actual == dedupe_substrings_brute_force(docs, 4)


def test_preserves_whitespace_and_extra_columns(spark):
    docs = [(1, "a b c a b c"), (2, "x\ta b\nc  y\n"), (3, None)]
    rows = (
        deduplicate_substrings(create_documents_df(spark, docs), 3)
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [row["cleaned_text"] for row in rows] == ["a b c a b c", "x\t  y\n", None]
    assert rows[1]["spans"] == [{"first_word": 1, "end_word": 4}]
    assert_extra_columns_preserved(rows, replaced=("n_words",))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = dedupe_substrings_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 13
    )
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    assert [
        row[:4] for row in values(remove_repeated_passages(spark, sample_dir))
    ] == expected
