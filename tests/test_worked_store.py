"""Tests for store audits and reports against hand-computed results. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from citelake.audits import changes, stored
from citelake.reports import authors, journals, links, subjects
from tests.rows import make_authors, make_citation, day, values


def make_citation_with_ids(uid: int, *ids: tuple[str, str | None], **fields) -> dict:
    """Build a citation with article IDs from the given (ID type, value) pairs."""
    article_ids = [{"idtype": id_type, "value": value} for id_type, value in ids]
    return make_citation(uid, articleids=article_ids, **fields)


def test_overwrite_audit_counts_nulled_filled_changed_and_unchanged_values(
    spark, data_dir_with
):
    citations = [make_citation(1, title="old"), make_citation(2)]
    titles = [
        (1, None),
        (1, None),
        (1, ""),
        (1, "old"),
        (2, ""),
        (2, None),
        (3, "a"),
        (None, "b"),
    ]
    staged = [make_citation(uid, title=title, ds=day(1)) for uid, title in titles]
    data_dir = data_dir_with(citations=citations, staged_citations=staged)
    counts_by_column = {
        name: counts
        for name, *counts in values(changes.null_overwrite_audit(spark, data_dir))
    }
    assert counts_by_column.pop("title") == [2, 1, 1, 2]
    assert list(counts_by_column.values()) == [[0, 0, 0, 6]] * 41


def test_column_profile_counts_code_points_and_array_elements(spark, data_dir_with):
    fields = [("😀😀", ["a", None]), ("NA", [None, "a"]), ("", []), (None, ["a", None])]
    citations = [
        make_citation(n, title=title, lang=lang)
        for n, (title, lang) in enumerate(fields)
    ]
    profile_df = stored.store_column_profile(spark, data_dir_with(citations=citations))
    assert values(
        profile_df.filter("column_name IN ('issn', 'lang', 'title', 'uid')")
    ) == [
        ("issn", 4, 4, 0, 0, None),
        ("lang", 4, 0, 1, 3, 2),
        ("title", 4, 1, 1, 3, 2),
        ("uid", 4, 0, 0, 4, None),
    ]


def test_consistency_audit_returns_one_row_per_violation(spark, data_dir_with):
    author_fields = {
        "authors": make_authors("Ash A", "Bay B"),
        "sortfirstauthor": "Ash A",
    }
    status_dates = {"received": "2030/02/02", "accepted": "2030/02/01 23:59"}
    history = [
        {"pubstatus": status, "date": date_str}
        for status, date_str in status_dates.items()
    ]
    citations = [
        make_citation_with_ids(
            1, ("self", " 01"), lastauthor=" Bay B", **author_fields
        ),
        make_citation_with_ids(2, ("self", "1"), lastauthor="bay b", **author_fields),
        make_citation_with_ids(3, ("self", "3"), history=history, epubdate=None),
    ]
    assert values(
        stored.record_consistency_audit(spark, data_dir_with(citations=citations))
    ) == [
        (2, "last_author"),
        (2, "self_id"),
        (3, "accepted_before_received"),
        (3, "missing_date"),
    ]


def test_crosswalk_uses_first_id_per_type_and_clusters_use_all_ids(
    spark, data_dir_with
):
    citations = [
        make_citation_with_ids(1, ("doi", " "), ("doi", " 10/A "), ("doi", "10/b")),
        make_citation_with_ids(2, ("doi", "10/a"), ("pii", "S1")),
        make_citation_with_ids(3, ("pii", "s1"), ("archive", "X")),
        make_citation_with_ids(4, ("doi", "10/b")),
        make_citation_with_ids(5, ("pii", "10/a"), ("doi", None), ("archive", "X")),
    ]
    data_dir = data_dir_with(citations=citations)
    assert values(stored.article_id_crosswalk(spark, data_dir)) == [
        (1, "10/a", None, None, 2),
        (2, "10/a", "S1", None, 2),
        (3, None, "s1", "X", 0),
        (4, "10/b", None, None, 1),
        (5, None, "10/a", "X", 0),
    ]
    clusters_df = stored.duplicate_citation_clusters(spark, data_dir)
    assert values(clusters_df) == [(uid, 1, 4) for uid in (1, 2, 3, 4)]


def test_coauthor_components_exclude_group_authors(spark, data_dir_with):
    group_author = {"name": "Study Group", "authtype": "Group"}
    author_lists = [
        make_authors("Cox", " Bay"),
        [*make_authors("Bay", "Ash"), group_author],
        [*make_authors("ash"), group_author],
    ]
    citations = [
        make_citation(uid, authors=author_list)
        for uid, author_list in enumerate(author_lists)
    ]
    assert values(
        authors.coauthor_components(spark, data_dir_with(citations=citations))
    ) == [
        *((name, "Ash", 3, 2) for name in ("Ash", "Bay", "Cox")),
        ("ash", "ash", 1, 1),
    ]


def test_journal_directory_uses_most_frequent_name_with_lexicographic_tiebreak(
    spark, data_dir_with
):
    names = ["b", "b", "C", "C", "A", "", "", "", None]
    citations = [
        make_citation(
            n,
            nlmuniqueid="J",
            source=name,
            pubdate=datetime(2020 + n, 1, 1) if n else None,
        )
        for n, name in enumerate(names)
    ]
    data_dir = data_dir_with(citations=[*citations, make_citation(99, nlmuniqueid="")])
    assert values(journals.journal_directory(spark, data_dir)) == [
        ("J", "C", None, None, None, 3, 9, datetime(2021, 1, 1), datetime(2028, 1, 1))
    ]


def test_rollup_sums_records_and_counts_distinct_authors_per_level(
    spark, data_dir_with
):
    july = datetime(2030, 7, 1)
    citations = [
        make_citation(
            1,
            nlmuniqueid="J",
            authors=make_authors("Ash"),
            pubtype=["Review Article"] * 2,
        ),
        make_citation(
            2, nlmuniqueid="J", authors=make_authors("Ash", "Bay"), sortpubdate=july
        ),
        make_citation(3, nlmuniqueid="J", sortpubdate=None),
    ]
    assert values(
        journals.journal_output_rollup(spark, data_dir_with(citations=citations))
    ) == [
        ("journal", "J", 0, 0, 2, 1, 2),
        ("month", "J", 2030, 6, 1, 1, 1),
        ("month", "J", 2030, 7, 1, 0, 2),
        ("total", "", 0, 0, 2, 1, 2),
        ("year", "J", 2030, 0, 2, 1, 2),
    ]


def test_counts_citations_after_earliest_retraction_notice(spark, data_dir_with):
    june = datetime(2030, 6, 1)
    july = datetime(2030, 7, 1)
    citations = [
        make_citation(1, refs=["cites 1", "retracts 1"]),
        make_citation(2, refs=["retracts 1", "retracts 99"], epubdate=None),
        make_citation(3, refs=["retracts 1"], epubdate=june),
        make_citation(4, refs=["cites 1"], epubdate=june),
        make_citation(5, refs=["cites 1", "cites 01"], epubdate=july),
    ]
    impact_df = links.cites_after_retraction(spark, data_dir_with(citations=citations))
    assert values(impact_df) == [(1, 3, june, 2, 1)]


def test_citation_rank_redistributes_dangling_node_score_to_all_nodes(
    spark, data_dir_with
):
    citations = [
        make_citation(1, refs=["cites 2", "cites 2", "cites 1", "cites 9"]),
        make_citation(2),
    ]
    # The citing record's score s converges to the solution of s = 0.15 / 2 + 0.85 * (1 - s) / 2.
    assert values(links.citation_rank(spark, data_dir_with(citations=citations))) == [
        (1, pytest.approx(20 / 57), 0),
        (2, pytest.approx(37 / 57), 1),
    ]


def test_update_chain_uses_highest_earlier_target_as_parent(spark, data_dir_with):
    targets_by_uid = {1: [5], 2: [], 3: [1], 5: [2, 3, 4], 6: [1]}
    citations = [
        make_citation(uid, refs=[f"updates {n}" for n in targets])
        for uid, targets in targets_by_uid.items()
    ]
    assert values(
        links.update_chain_roots(spark, data_dir_with(citations=citations))
    ) == [
        (1, None, 1, 0, 6, 4),
        (3, 1, 1, 1, 6, 4),
        (5, 3, 1, 2, 6, 4),
        (6, 1, 1, 1, 6, 4),
    ]


def test_previous_share_is_zero_for_new_label_and_null_after_missing_year(
    spark, data_dir_with
):
    records = [
        (2027, ["eng"]),
        (2029, ["eng", "eng"]),
        (2029, [None]),
        (2030, ["eng", "ger"]),
    ]
    citations = [
        make_citation(uid, pubdate=datetime(year, 1, 1), lang=lang)
        for uid, (year, lang) in enumerate(records)
    ]
    shares_df = subjects.pubtype_language_shares(
        spark, data_dir_with(citations=citations)
    )
    assert values(shares_df.filter("facet = 'lang'").drop("facet")) == [
        (2027, "eng", 1, 1.0, None),
        (2029, "", 1, 0.5, None),
        (2029, "eng", 1, 0.5, None),
        (2030, "eng", 1, 1.0, 0.5),
        (2030, "ger", 1, 1.0, 0.0),
    ]


def test_trending_word_requires_three_titles_and_previous_quarter_data(
    spark, data_dir_with
):
    titles_by_month = {
        1: ["fever", "cough"],
        4: ["Rash, fever", "RASH rash fever", "rash fever flu", "flu flu flu"],
        10: ["flu"] * 3,
    }
    citations = [
        make_citation(10 * month + n, title=title, epubdate=datetime(2030, month, 9))
        for month, titles in titles_by_month.items()
        for n, title in enumerate(titles)
    ]
    assert values(
        subjects.title_word_trends(spark, data_dir_with(citations=citations))
    ) == [
        (date(2030, 4, 1), 1, "rash", 3, 0, 2.0),
        (date(2030, 4, 1), 2, "fever", 3, 1, 1.0),
    ]
