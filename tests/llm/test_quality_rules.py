"""Tests for line-level cleaning and document quality filtering. The junk lines are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from citelake.llm.quality_rules import (
    LINE_RULES,
    assess_quality,
    judge_document_quality,
    filter_by_quality,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    create_documents_df,
    in_order,
    make_edge_case_docs,
    generate_sentence,
    read_sample_rows,
    spaced_words,
    windows,
)
from tests.rows import get_physical_plan, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        i + k
        for i, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "<|>"]
    docs = [
        (n, "".join(rng.choices(fragments, k=n * 3))) for n in range(120)
    ] + make_edge_case_docs()
    half_repeated = " ".join(map(str, [*range(13), *range(13), *range(100, 126)]))
    docs += [(200, half_repeated), (201, half_repeated.rsplit(" ", 1)[0])]

    actual = values(
        assess_quality(create_documents_df(spark, docs)), "doc_id", *METRIC_COLUMNS
    )

    assert actual == in_order(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    )
    assert [row[-1] for row in actual if row[0] in (200, 201)] == [False, True]


def test_each_rule_removes_matching_lines_and_keeps_prose(spark):
    expected_rules = {
        "a heading without any end": ["unpunctuated"],
        "buy$$$ now%%% and*** win.": ["punctuation_noise"],
        "THIS IS ALL VERY LOUD.": ["shouting"],
        "Products | About us | Contact.": ["navigation"],
        "« Read more...": ["navigation"],
        "This site uses cookies to work.": ["boilerplate"],
        "A sentence ends here. Then comes a stray word": [],
        'They said, "It is so."': [],
        "NASA and the EU met, as a > b.": [],
        "这是一个句子。": [],
        "A.": [],
        "  ": [],
    }
    rows = (
        assess_quality(create_documents_df(spark, list(enumerate(expected_rules))))
        .toArrow()
        .to_pylist()
    )
    assert {
        row["text"]: [r for r in LINE_RULES if row[f"n_{r}"]] for row in rows
    } == expected_rules
    assert all(
        row["cleaned_text"] == ("" if expected_rules[row["text"]] else row["text"])
        for row in rows
    )


def test_drops_document_only_if_cleaning_removes_too_much(spark):
    prose = generate_sentence(random.Random(2), 70)
    menu = " | ".join(map(str, range(100, 170)))
    docs = [
        (1, f"Home\n{prose}\n\nSign in"),
        (2, f"{prose}\n{menu}"),
        (3, "Too short."),
        (4, None),
    ]
    input_df = create_documents_df(spark, docs).selectExpr("*", "0L AS n_chars")

    filtered_df = filter_by_quality(input_df)

    assert filtered_df.columns == input_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    rows = filtered_df.toArrow().to_pylist()
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in rows] == [
        (1, f"{prose}\n", len(prose) + 1)
    ]
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []


def test_sample_data_metrics_are_exact_and_decisions_agree_with_labels(
    spark, sample_dir
):
    actual = values(
        judge_document_quality(spark, sample_dir), "doc_id", *METRIC_COLUMNS, "kept"
    )
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in sorted(docs)
    ]

    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row[0]), row[-1]) for row in actual if not row[-2]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
