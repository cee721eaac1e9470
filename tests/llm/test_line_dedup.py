"""Tests for fuzzy line deduplication by edit distance."""

from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from citelake.llm import scratch
from citelake.llm.line_dedup import (
    dedupe_document_lines,
    drop_repeated_lines,
    deduplicate_lines,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    generate_sentence,
    read_sample_rows,
    spaced_words,
)
from tests.rows import get_physical_plan, values


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def dedupe_lines_brute_force(docs, max_edits: int) -> list[tuple]:
    seen_by_length, rows = defaultdict(set), []
    for doc_id, text in dedupe_docs_by_id(docs).items():
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if spaced_words(line):
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                if any(
                    is_within_edit_distance(line, other, max_edits)
                    for n in lengths
                    for other in seen_by_length[n]
                ):
                    removed.append(line_no)
                seen_by_length[len(line)].add(line)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows.append((doc_id, removed, text and cleaned_text))
    return rows


def generate_docs_with_edited_lines(base_lines: list[str]) -> list[tuple[int, str]]:
    rng, lines = random.Random(8), []
    for line in base_lines * 5:
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
            )
            inserted = rng.choice(["", "a", "😀"])
            line = line[:pos] + inserted + line[pos + rng.randrange(2) :]
        lines.append(line)
    rng.shuffle(lines)
    return [(n, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]


def generate_short_lines() -> list[str]:
    rng = random.Random(9)
    return ["".join(rng.choices("aaabé ", k=n % 15)) for n in range(90)]


def test_edit_distance_one_matches_brute_force_on_edge_cases(spark, large_data_plans):
    docs = generate_docs_with_edited_lines(
        generate_short_lines()
        + [generate_sentence(random.Random(-n), n) for n in range(1, 60)]
    )
    docs += [
        *make_edge_case_docs(),
        (9000, "\n".join(["-" * 30_000, "-" * 30_001, "-" * 29_000])),
    ]
    docs += [(9001, "xqq\nqqq\nqzq")]
    cleaned_df = drop_repeated_lines(create_documents_df(spark, docs))
    assert values(
        cleaned_df, "doc_id", "removed_lines", "text"
    ) == dedupe_lines_brute_force(docs, 1)


@pytest.mark.parametrize("edits", [0, 2])
def test_other_edit_distances_match_brute_force(spark, edits):
    docs = generate_docs_with_edited_lines(generate_short_lines())
    cleaned_df = drop_repeated_lines(create_documents_df(spark, docs), edits)
    assert values(
        cleaned_df, "doc_id", "removed_lines", "text"
    ) == dedupe_lines_brute_force(docs, edits)


def test_drops_emptied_documents_without_python_udfs(spark, monkeypatch):
    plans, original_store = [], scratch.store
    monkeypatch.setattr(
        scratch, "store", lambda df, name: original_store(capture_plan(df), name)
    )

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    docs = [
        (1, "first line\n\nfirst line"),
        (2, "first lime\n"),
        (3, "first line!\nnew"),
        (4, None),
    ]
    input_df = create_documents_df(spark, docs)
    deduped_df = capture_plan(deduplicate_lines(input_df))

    assert deduped_df.columns == input_df.columns
    rows = deduped_df.toArrow().to_pylist()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == [
        (1, "first line\n"),
        (3, "new"),
        (4, None),
    ]
    assert_extra_columns_preserved(rows)
    assert not any(
        node in "".join(plans) for node in ("Python", "InArrow", "Pandas", "Cartesian")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = dedupe_lines_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 1
    )
    cleaned_df = dedupe_document_lines(spark, sample_dir)
    assert values(cleaned_df, "doc_id", "removed_lines", "text") == expected
