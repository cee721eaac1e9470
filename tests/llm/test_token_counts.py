"""Tests for token totals maintained incrementally from signed deltas."""

from __future__ import annotations

from collections import defaultdict

import pytest

from citelake.llm.token_counts import TokenLedger, book_token_counts, count_tokens
from citelake.sources.snapshots import SnapshotTable
from tests.llm.texts import (
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    read_sample_rows,
)
from tests.rows import create_df, values

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens long, n_bytes long"


def test_counts_match_reference_tokenizer_on_edge_cases(spark, tokenizer, library_ids):
    docs_df = create_documents_df(spark, make_edge_case_docs()).selectExpr(
        "*", "'web' source", "string(NULL) lang"
    )
    assert values(
        count_tokens(docs_df, tokenizer), "doc_id", "n_tokens", "n_bytes"
    ) == [
        (doc_id, len(library_ids(text)), len((text or "").encode()))
        for doc_id, text in dedupe_docs_by_id(make_edge_case_docs()).items()
    ]
    assert count_tokens(docs_df.limit(0), tokenizer).collect() == []


def test_totals_reflect_inserts_updates_and_deletes(spark, out_dir, large_data_plans):
    ledger = TokenLedger(spark, out_dir)
    initial_rows = [
        (1, "web", "en", "v1", 10, 1),
        (1, "web", "en", "v1", 10, 1),
        (1, "web", "en", "v2", 11, 1),
        (2, "web", "en", "v1", 20, 2),
        (2, "web", "en", "v2", 22, 2),
        (3, None, None, "v1", 30, 3),
        (3, None, None, "v1", 29, 3),
        (4, "web", "de", "v1", None, None),
        (None, "web", "en", "v1", 99, 9),
    ]
    updated_rows = [(1, "books", "en", "v1", 15, 4), (4, "web", "de", "v1", 40, 5)]
    deletes_df = create_df(spark, [(2,), (2,), (4,), (77,), (None,)], "doc_id bigint")

    assert ledger.commit(
        "a",
        create_df(spark, initial_rows, TOKEN_COUNTS_SCHEMA).selectExpr(
            "*", "5 AS n_docs"
        ),
    )
    assert ledger.commit(
        "b", create_df(spark, updated_rows, TOKEN_COUNTS_SCHEMA), deletes_df
    )
    assert not ledger.commit("a", create_df(spark, initial_rows, TOKEN_COUNTS_SCHEMA))
    assert ledger.commit("c", deleted=deletes_df.filter("doc_id = 2"))

    assert TokenLedger(spark, out_dir).batch_ids() == ["a", "b", "c"]
    assert values(ledger.totals()) == [
        (None, None, "v1", 1, 30, 3),
        ("books", "en", "v1", 1, 15, 4),
        ("web", "de", "v1", 1, 40, 5),
        ("web", "en", "v2", 1, 11, 1),
    ]


def test_compaction_drops_cancelled_entries_and_preserves_totals(spark, out_dir):
    ledger = TokenLedger(spark, out_dir)
    initial_df = create_df(
        spark,
        [(n, "web", None, "v1", 10 * n, n) for n in (1, 2, 3)],
        TOKEN_COUNTS_SCHEMA,
    )
    updates_df = create_df(
        spark,
        [(1, "web", None, "v1", 15, 1), (2, "books", "en", "v1", 7, 2)],
        TOKEN_COUNTS_SCHEMA,
    )
    assert ledger.compact() == []
    ledger.commit("a", initial_df)
    ledger.commit("b", updates_df, deleted=initial_df.filter("doc_id = 3"))

    assert len(ledger.compact()) == 2

    journal = SnapshotTable(spark, out_dir).current().notes["journal"]
    assert [part["n_rows"] for part in journal] == [2]
    assert values(ledger.totals(), "source", "n_tokens") == [("books", 7), ("web", 15)]
    assert not ledger.commit("a", initial_df)
    assert ledger.commit("c", deleted=initial_df.filter("doc_id <> 2"))
    assert values(ledger.totals()) == [("books", "en", "v1", 1, 7, 2)]


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, out_dir, monkeypatch
):
    ledger = TokenLedger(spark, out_dir)
    counts_df = create_df(spark, [(1, "web", "en", "v1", 7, 1)], TOKEN_COUNTS_SCHEMA)

    def fail_publish(*_):
        raise OSError("made-up outage")

    assert ledger.commit("empty")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "publish", fail_publish)
        ledger.commit("a", counts_df)

    assert ledger.report().collect() == []
    assert ledger.commit("a", counts_df)
    assert values(ledger.totals(), "n_docs", "n_tokens") == [(1, 7)]


def test_sample_data_counting_is_idempotent_and_includes_subtotals(
    spark, sample_dir, out_dir, library_ids
):
    expected = defaultdict(int)
    for source, lang, text in read_sample_rows(
        sample_dir, "documents", "source", "lang", "text"
    ):
        for group in ((source, lang), (source, None), (None, lang), (None, None)):
            expected[group] += len(library_ids(text))

    book_token_counts(spark, sample_dir, out_dir)
    report = values(
        book_token_counts(spark, sample_dir, out_dir), "source", "lang", "n_tokens"
    )

    assert {(source, lang): n_tokens for source, lang, n_tokens in report} == expected
