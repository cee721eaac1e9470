"""Tests for the exact Jaccard similarity join on shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from citelake.llm.jaccard_join import (
    group_similar_documents,
    keep_one_per_class,
    find_similar_pairs,
    cluster_by_similarity,
)
from citelake.llm.jaccard_join_sql import SIMILARITY_GROUPS
from citelake.llm.shingles import count_shared_shingles
from tests.llm.texts import (
    ASCII_LOWER,
    assert_extra_columns_preserved,
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    generate_sentence,
    spaced_words,
    windows,
)
from tests.rows import assert_same_table, run_sql, values


def build_shingles(text: str | None, width: int) -> frozenset:
    words = spaced_words((text or "").translate(ASCII_LOWER))
    return frozenset(windows(words, min(width, len(words))))


def generate_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate texts of varied length with chains of edited copies, above and below the threshold."""
    rng, texts = random.Random(6), []
    copies_by_size = dict.fromkeys((1, 2, 4, 9, 14, 20, 31, 45, 68, 100, 230), 7) | {
        60: 90
    }
    for n_words, n_copies in copies_by_size.items():
        variants = [generate_sentence(rng, n_words, vocabulary=300).split()]
        for _ in range(n_copies):
            words = list(rng.choice(variants[:9]))
            for _ in range(rng.randrange(2 + n_words // 50)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                inserted = [generate_sentence(rng, 1)] * rng.randrange(3)
                words[position : position + rng.randrange(2)] = inserted
            variants.append(words)
        texts += [rng.choice([" ", "\n"]).join(words) for words in variants]
    texts += [texts[-1].upper()]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs()]


def linked_pairs(shingle_sets: dict[int, frozenset], threshold: float) -> list[tuple]:
    min_similarity = Fraction(str(threshold))
    return [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and len(x & y) * (1 + min_similarity) >= min_similarity * (len(x) + len(y))
    ]


def test_overlap_counts_are_exact_for_rare_and_common_shingles():
    rng = random.Random(7)
    shared_text = generate_sentence(rng, 2500)
    texts = [
        None,
        "a",
        "A",
        *(shared_text[n * 40 :] + generate_sentence(rng, 50, 3) for n in range(24)),
    ]
    shingle_sets = [build_shingles(text, 9) for text in texts]
    sizes, overlap_counts = count_shared_shingles(pa.array(texts), 9)
    assert sizes.tolist() == list(map(len, shingle_sets))
    indexed_sets = list(enumerate(shingle_sets))
    assert overlap_counts.tolist() == [
        [len(x & y) * (i < j) for j, y in indexed_sets] for i, x in indexed_sets
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (2, 0.5)])
def test_similar_pairs_match_brute_force(spark, width, threshold):
    shingle_sets = {
        doc_id: build_shingles(text, width)
        for doc_id, text in dedupe_docs_by_id(generate_near_duplicate_docs()).items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }

    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, generate_near_duplicate_docs()),
        width,
        threshold,
        30_000,
    )

    assert values(members_df) == [
        (i, len(x), canonical_ids.get(x, i)) for i, x in shingle_sets.items()
    ]
    assert values(pairs_df) == linked_pairs(
        {i: shingle_sets[i] for i in sorted(canonical_ids.values())}, threshold
    )


def test_clusters_match_connected_components_with_multi_block_cells(
    spark, large_data_plans
):
    shingle_sets = {
        doc_id: build_shingles(text, 5)
        for doc_id, text in dedupe_docs_by_id(generate_near_duplicate_docs()).items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in linked_pairs(shingle_sets, 0.8):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)

    clusters_df = cluster_by_similarity(
        create_documents_df(spark, generate_near_duplicate_docs()), block_bytes=20_000
    )

    assert values(clusters_df) == [
        (i, len(x), min(components[i])) for i, x in shingle_sets.items()
    ]


def test_threshold_is_inclusive_and_earliest_document_is_kept(spark):
    docs = [
        (5, "a b c d e"),
        (7, "a b c d"),
        (9, "b c d e"),
        (8, "a b c"),
        (1, ""),
        (2, ""),
    ]
    rows = (
        keep_one_per_class(create_documents_df(spark, docs), 1, 0.8)
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["doc_id"] for row in rows) == [1, 2, 5, 8]
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_similarity(create_documents_df(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(SIMILARITY_GROUPS, sample_dir, tables=["documents"])
    assert_same_table(group_similar_documents(spark, sample_dir), expected)
