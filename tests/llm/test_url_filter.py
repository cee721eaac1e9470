"""Tests for URL filtering. All hosts and word counts are synthetic."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.segmentation import segment
from citelake.llm.url_filter import (
    DEFAULT_RULES,
    SEED_WORDS,
    judge_page_urls,
    classify_urls,
)
from tests.llm.texts import ASCII_LOWER, dedupe_docs_by_id, read_sample_rows
from tests.rows import create_df, values

WORDS = "best lucky spin garden tools city news daily recipes slots a".split()


def match_url_rules(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].translate(ASCII_LOWER), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in DEFAULT_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def run_url_filter(spark, pages, rules=DEFAULT_RULES, **options):
    pages_df = create_df(spark, pages, "page_id bigint, url string").selectExpr(
        "*", "1 host", "2 verdict"
    )
    word_counts_df = create_df(
        spark, [(word, 100) for word in WORDS], "word string, n bigint"
    )
    rules_df = create_df(spark, list(rules), "verdict string, host string, path string")
    return classify_urls(pages_df, rules_df, word_counts_df, **options)


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 50)),
)
@settings(deadline=None)
def test_viterbi_finds_most_probable_segmentation(name, counts):
    def cost(words):
        return -sum(
            math.log(counts.get(w, 0) / 999 or 26 ** -len(w) / 1000) for w in words
        )

    separator_combinations = product(["", " "], repeat=len(name))
    segmentations = (
        "".join(map(str.__add__, name, separators)).split()
        for separators in separator_combinations
    )
    actual = segment(name, counts, 999)
    assert "".join(actual) == name
    assert cost(actual) == pytest.approx(min(map(cost, segmentations)))


def test_applies_longest_matching_rule_to_edge_case_urls(spark, large_data_plans):
    urls = [
        "https://WWW.Example.COM/en/1?x=/fr/#y",
        "https://a.www.example.com/en/",
        "https://shop.example.com/en/1",
        "https://shop.example.com/EN/1",
        "https://badexample.com/en/1",
        "https://example.com",
        "https://example.com?next=http://other.net/es/",
        "https://É.net/es/\nmore",
        "https://internet/es/",
        "https://x.net:80/fr/",
        "x://net/fr/" + "ab" * 5000,
        "example.com/en/",
        "://",
        "",
        None,
    ]
    pages = [*enumerate(urls), (0, urls[0]), (1, None), (None, urls[2])]
    rules = [
        *DEFAULT_RULES,
        DEFAULT_RULES[0],
        ("allow", "net", "/es/"),
        ("block", None, "/"),
    ]

    actual = values(
        run_url_filter(spark, pages, rules),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )

    expected = [
        (page_id, *match_url_rules(url))
        for page_id, url in dedupe_docs_by_id(pages).items()
    ]
    assert actual == [(*row[:4], row[4] or "allow") for row in expected]


def test_model_learns_words_associated_with_seed_words_and_labels(spark):
    blocked_names = ["luckyspincasino", "pokerluckyspin", "bestluckyspin"]
    allowed_names = [
        "gardentools",
        "citynews",
        "dailyrecipes",
        "bestrecipes",
        "dailygarden",
        "citytools",
    ]
    urls = [f"https://{name}.org/slots" for name in (*blocked_names, "spinlucky")]
    urls += [f"https://{name}.org/news" for name in allowed_names] + [
        "https://citynews.org/news"
    ] * 200
    labels_df = create_df(
        spark, [("bestluckyspin.org", True)], "host string, blocked boolean"
    )

    classified_df = run_url_filter(spark, list(enumerate(urls)), host_labels=labels_df)

    actual = values(classified_df, "page_id", "verdict", "tokens")
    assert [verdict for _, verdict, _ in actual] == ["block"] * 4 + ["allow"] * 206
    assert actual[0][2] == ["lucky", "spin", "casino", "org", "slots"]


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]).collect() == []


def test_sample_data_follows_rules_and_otherwise_blocks_only_seed_word_hosts(
    spark, sample_dir
):
    expected = []
    for page_id, url in sorted(read_sample_rows(sample_dir, "pages", "page_id", "url")):
        host, path, rule, verdict = match_url_rules(url)
        seed_matches = set(re.findall("[a-z]+", host)).intersection(SEED_WORDS)
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ("block" if seed_matches else "allow"),
            )
        )
    assert [row[:5] for row in values(judge_page_urls(spark, sample_dir))] == expected
