"""Tests for model accuracy on the holdout set and for data leakage from it."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest

from citelake.audits.feeds import get_daily_hit_counts
from citelake.models.feed_volume import forecast_feed_volume, forecast_hits
from citelake.models.namesakes import disambiguate_authors
from citelake.models.online_dates import impute_epubdate
from citelake.models.review_articles import classify_review_articles
from citelake.models.topics import title_topics
from citelake.reports.authors_sql import AUTHORSHIPS
from citelake.sources.tables import read_table
from citelake.terms_sql import DELIVERIES_CTES, first_per_group, milestone_date_sql
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    assert_same_table,
    make_authors,
    make_citation,
    day,
    feed,
    run_sql,
    make_search_response,
    values,
)

MODELS = [classify_review_articles, impute_epubdate, disambiguate_authors]


@pytest.mark.parametrize("job", [*MODELS, title_topics, forecast_feed_volume])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", MODELS)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, data_dir_with, job
):
    tables = generate_edge_case_tables(seed=1)
    for record in tables["citations"]:
        if record["uid"] % 5 == 0:
            relabelled_authors = [
                a and {**a, "clusterid": "other"} for a in record.get("authors") or []
            ]
            record.update(
                authors=relabelled_authors,
                pubtype=["Letter"],
                epubdate=datetime(1999, 1, 1),
            )
    predictions_df = job(spark, data_dir_with(**tables)).drop("label")
    assert values(predictions_df) == values(job(spark, awkward_dir).drop("label"))


def test_review_classifier_exceeds_auc_threshold(spark, sample_dir):
    scores_pdf = classify_review_articles(spark, sample_dir).toPandas()
    holdout_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.label.notna()]
    is_review = holdout_pdf.label.astype(bool)
    ranks = holdout_pdf.score.rank()[is_review]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (~is_review).sum()
    assert auc > 0.8
    assert scores_pdf.score.between(0, 1).all()


def test_review_classifier_returns_default_score_without_training_labels(
    spark, data_dir_with
):
    unlabelled = make_citation(1, title="Fever")
    held_out = make_citation(5, pubtype=["Letter"])
    data_dir = data_dir_with(citations=[unlabelled, held_out])
    assert values(classify_review_articles(spark, data_dir), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_imputed_epubdate_median_error_is_within_two_days(spark, sample_dir):
    median_error_expr = "median(abs(datediff(known_day, estimated_day)))"
    assert values(impute_epubdate(spark, sample_dir), median_error_expr)[0][0] <= 2


def test_epubdate_is_imputed_when_another_date_is_available(spark, awkward_dir):
    expected_sql = f"""WITH {DELIVERIES_CTES}
        SELECT uid, epubdate::DATE AS known_day,
            coalesce({milestone_date_sql("entered")}, pubdate, sortpubdate) IS NOT NULL AS estimated
        FROM keyed {first_per_group("uid", "copy_id DESC")} AND (epubdate IS NULL OR uid % 5 = 0)"""
    estimates_df = impute_epubdate(spark, awkward_dir)
    coverage_df = estimates_df.selectExpr(
        "uid", "known_day", "estimated_day IS NOT NULL AS estimated"
    )
    assert_same_table(coverage_df, run_sql(expected_sql, awkward_dir))


def test_author_disambiguation_has_high_pairwise_precision_and_recall(
    spark, sample_dir
):
    ground_truth_pdf = run_sql(AUTHORSHIPS, sample_dir).to_pandas()
    mentions_pdf = (
        disambiguate_authors(spark, sample_dir)
        .toPandas()
        .merge(ground_truth_pdf, validate="1:1")
    )
    assert len(mentions_pdf) == len(ground_truth_pdf)
    assert mentions_pdf.groupby("person", dropna=False).name.nunique().max() == 1

    confusion_matrix = Counter(
        (a.clusterid == b.clusterid, a.person == b.person)
        for _, name_group in mentions_pdf.dropna(subset="clusterid").groupby("name")
        for a, b in combinations(name_group.itertuples(), 2)
        if a.uid != b.uid and 0 in (a.uid % 5, b.uid % 5)
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.95
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.95


def test_shared_coauthors_link_mentions_for_any_author_list_size(spark, data_dir_with):
    same_name_authors = [
        {"name": "Li X", "authtype": "Person", "clusterid": f"c{n}"} for n in (1, 2)
    ]
    citations = [
        make_citation(uid, authors=[author])
        for uid, author in enumerate(same_name_authors, start=1)
    ]
    for size in (24, 25, 300):
        for uid in (10 * size + 1, 10 * size + 2):
            names = (
                f"Both {size} {n}" if n < 3 else f"One {uid} {n}"
                for n in range(size - 1)
            )
            citations.append(make_citation(uid, authors=make_authors("Li X", *names)))

    mentions_df = disambiguate_authors(spark, data_dir_with(citations=citations))

    assignments = set(
        values(mentions_df.where("name = 'Li X' AND uid > 2"), "uid DIV 10", "person")
    )
    assert len(assignments) == len({person for _, person in assignments}) == 3


def test_every_title_gets_a_topic_with_large_sparse_vocabulary(spark, data_dir_with):
    citations = [
        make_citation(n, title=f"a{n} b{n} c{n // 2} d{n // 2}") for n in range(14_000)
    ]
    citations.append(make_citation(14_000, title="Alone"))
    topics_df = title_topics(spark, data_dir_with(citations=citations), n_topics=3)
    assert values(topics_df, "count(topic)", "count(suggested_term)") == [
        (len(citations), len(citations))
    ]


def test_topic_model_recovers_synthetic_topics(spark, data_dir_with):
    rng = random.Random(5)
    topics = ["heart", "lung", "skin", "bone"]

    def make_title(topic: str) -> str:
        words = [f"{topic}{rng.randrange(15)}" for _ in range(4)]
        return " ".join([*words, "of the", f"general{rng.randrange(9)}"])

    citations = [
        make_citation(uid, title=make_title(topics[uid % 4])) for uid in range(400)
    ]
    citations += [make_citation(400), make_citation(401, title="Of the")]

    topics_df = title_topics(spark, data_dir_with(citations=citations), n_topics=4)

    *titled, no_title, only_stop_words = values(topics_df, "uid", "suggested_term")
    assert all(term.startswith(topics[uid % 4]) for uid, term in titled)
    assert (no_title, only_stop_words) == ((400, None), (401, None))


def test_forecast_outperforms_previous_day_baseline(spark, large_sample_dir):
    feeds_df = read_table(spark, large_sample_dir, "feeds")
    searches_df = read_table(spark, large_sample_dir, "search_responses")
    hits = {
        (feed_id, ds): count
        for feed_id, ds, count in values(get_daily_hit_counts(searches_df))
    }
    errors = Counter()
    for day_no in (12, 15, 18, 21):
        forecast_df = forecast_hits(
            feeds_df, searches_df.where(f"ds < '{day(day_no)}'")
        )
        for feed_id, predicted in values(forecast_df, "feed_id", "expected_count"):
            actual = hits.get((feed_id, day(day_no)))
            baseline = hits.get((feed_id, day(day_no - 1)))
            if actual is not None and baseline is not None:
                errors.update(
                    forecast=abs(predicted - actual), repeat=abs(baseline - actual)
                )
    assert 0 < errors["forecast"] < errors["repeat"]


def test_searches_are_split_for_feed_near_result_limit_but_not_new_feed(
    spark, data_dir_with
):
    searches = [make_search_response(n, n, [], count=19_000) for n in range(1, 9)]
    feeds = [feed(1), feed(2), feed(3, end_date=day(8))]
    forecast_df = forecast_feed_volume(
        spark, data_dir_with(feeds=feeds, search_responses=searches)
    )
    actual = values(forecast_df, "feed_id", "ds", "expected_count", "n_searches")
    assert actual == [(1, day(9), 19_000, 3), (2, day(9), None, 1)]


def test_forecast_uses_full_history(spark, data_dir_with):
    searches = [
        make_search_response(n, n, [], count=30_000 if n == 5 else 100)
        for n in range(1, 61)
    ]
    forecast_df = forecast_feed_volume(
        spark, data_dir_with(feeds=[feed(1)], search_responses=searches)
    )
    assert values(
        forecast_df, "n_days", "expected_count", "peak_count", "n_searches"
    ) == [(60, 100, 30_000, 4)]
