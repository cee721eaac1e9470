"""Allow or block pages by URL, using explicit rules with a token-based classifier as fallback.

The host and path are split into runs of letters, which are segmented into words (see
``segmentation``) and scored by a multinomial naive Bayes model. The model is trained on all URLs
with weak supervision: hosts that contain a seed word are labeled as blocked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.sql import literal, sql_literals
from citelake.functions.text import ascii_lower
from citelake.llm.corpus import deduplicate_by_key, read_corpus
from citelake.llm.scratch import MaterializedTable, Workspace, store
from citelake.llm.segmentation import MAX_WORD_LETTERS, segment_names
from citelake.sources.tables import create_literal_table

# Each rule is (verdict, host, path prefix).
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Words that flag a host as gambling, pornography, drugs, piracy, spam or advertising.
SEED_WORDS = (
    "casino bets betting poker jackpot adult porn escort pills viagra warez torrent spam ads"
).split()

# Minimum relative frequency of a seed word, so that segmentation finds it inside longer names.
_SEED_SHARE = 1e-5
_SMOOTHING = 0.1
_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_MARKUP = literal(r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&\w+;")


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``word``, a lowercased run of letters, in ``text``."""
    words = texts.selectExpr(f"explode({_extract_letter_runs('text')}) AS word")
    return words.groupBy("word").agg(F.expr("count(*) AS n"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
    host_labels: DataFrame | None = None,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``tokens``.

    The host follows the first ``://`` and has A-Z lowercased; the path runs from there to ``?`` or
    ``#``. ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains by path prefix. The longest matching rule applies, with ties resolved to block. If no
    rule matches, the page is blocked when its ``score``, the model's log odds, is positive.

    ``word_counts`` is the output of ``count_words``. ``host_labels`` (``host``, ``blocked``)
    overrides the labels derived from seed words. If either class has no training examples, all
    token weights are zero.

    A URL that is null, empty or lacks ``://`` gets an empty host and path and is allowed. URLs are
    never truncated. Null and duplicate ids are handled by ``deduplicate_by_key``. Rules containing
    a null never match. Other columns are ignored, and empty input returns no rows.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, {n}), '')" for n in (1, 2)
    )
    urls = deduplicate_by_key(
        pages.select("page_id", "url"), "page_id", "url"
    ).selectExpr(
        "page_id",
        f"{ascii_lower(host)} AS host",
        f"{path} AS path",
    )
    with Workspace(pages.sparkSession) as workspace:
        stored_counts = workspace.store(word_counts, "word-counts").rows
        vocabulary = workspace.store(
            _add_seed_words(stored_counts, seed_words), "vocabulary"
        ).rows
        tokens = workspace.store(
            _tokenize_urls(urls, vocabulary, workspace), "url-tokens"
        ).rows
        labels = workspace.store(
            _label_hosts(tokens, seed_words, host_labels), "host-labels"
        )
        scores = store(
            _score_pages(tokens, *_train_naive_bayes(tokens, labels, workspace)),
            "url-scores",
        ).rows

    model_verdict = "IF(score > 0, 'block', 'allow')"
    return (
        urls.join(_find_best_rules(urls, rules), "page_id", "left")
        .join(scores, "page_id", "left")
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            f"coalesce(verdict, {model_verdict}) AS verdict",
            "coalesce(score, 0) AS score",
            "coalesce(tokens, array()) AS tokens",
        )
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, building the segmentation vocabulary from the page text."""
    pages = read_corpus(spark, data_dir, "pages")
    rule_rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in DEFAULT_RULES]
    rules = create_literal_table(
        spark, rule_rows, "verdict string, host string, path string"
    )
    visible_text = pages.selectExpr(f"regexp_replace(html, {_MARKUP}, ' ') AS text")
    return classify_urls(pages, rules, count_words(visible_text))


def _extract_letter_runs(text_expr: str) -> str:
    return rf"array_remove(split(lower({text_expr}), '\\P{{L}}+'), '')"


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each page with a match."""
    rule_table = store(
        rules.selectExpr("host AS domain", "path AS prefix", "verdict")
        .dropna()
        .distinct(),
        "rules",
    )
    max_depth = (
        rule_table.rows.agg(F.expr(r"max(size(split(domain, '\\.')))")).first()[0] or 1
    )
    domains = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    rank_key = "struct(length(domain || prefix), verdict, domain || prefix AS rule)"
    return (
        urls.selectExpr(
            "page_id", "path", f"explode(array_distinct({domains})) AS domain"
        )
        .join(rule_table.for_join(), "domain")
        .filter("startswith(path, prefix)")
        .groupBy("page_id")
        .agg(F.expr(f"max({rank_key}) AS best"))
        .select("page_id", "best.rule", "best.verdict")
    )


def _add_seed_words(word_counts: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    counts = word_counts.select("word", "n").filter(
        f"length(word) <= {MAX_WORD_LETTERS}"
    )
    pseudocount = math.ceil(_SEED_SHARE * (counts.agg(F.sum("n")).first()[0] or 1))
    seed_rows = [{"word": word, "n": pseudocount} for word in seed_words]
    seeds = create_literal_table(
        counts.sparkSession, seed_rows, "word string, n bigint"
    )
    return counts.union(seeds).groupBy("word").agg(F.expr("sum(n) AS n"))


def _tokenize_urls(
    urls: DataFrame, vocabulary: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one row per token of each page's host and path, with its position in ``place``."""
    names = urls.selectExpr(
        "page_id", "host", "posexplode(array(host, path)) AS (part_no, part)"
    ).selectExpr(
        "page_id",
        "host",
        "part_no",
        f"posexplode({_extract_letter_runs('part')}) AS (name_no, name)",
    )
    segmented = workspace.store(segment_names(names, vocabulary), "name-words")
    return (
        names.join(segmented.for_join(), "name")
        .selectExpr("*", "posexplode(words) AS (word_no, token)")
        .selectExpr(
            "page_id", "host", "struct(part_no, name_no, word_no) AS place", "token"
        )
    )


def _label_hosts(
    tokens: DataFrame, seed_words: Sequence[str], host_labels: DataFrame | None
) -> DataFrame:
    is_seed = f"place.part_no = 0 AND array_contains(array({sql_literals(seed_words)}), token)"
    seed_labels = tokens.groupBy("host").agg(F.expr(f"bool_or({is_seed}) AS blocked"))
    if host_labels is None:
        return seed_labels
    overrides = host_labels.groupBy("host").agg(F.expr("bool_or(blocked) AS given"))
    labels = seed_labels.join(overrides, "host", "left")
    return labels.selectExpr("host", "coalesce(given, blocked) AS blocked")


def _train_naive_bayes(
    tokens: DataFrame, labels: MaterializedTable, workspace: Workspace
) -> tuple[MaterializedTable, float]:
    """Return each token's log-likelihood ratio (``weight``) and the prior log odds of blocking.

    Each host is one training example, made of the distinct tokens of all its pages, so large sites
    do not dominate.
    """
    counts = workspace.store(
        tokens.select("host", "token")
        .distinct()
        .join(labels.for_join(), "host")
        .groupBy("token")
        .agg(
            F.expr("count_if(blocked) AS bad"), F.expr("count_if(NOT blocked) AS good")
        ),
        "token-counts",
    )
    totals = counts.rows.agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    ).first()
    smoothing_mass = _SMOOTHING * counts.n_rows
    log_p_blocked, log_p_allowed = (
        F.log(
            (F.col(class_name) + _SMOOTHING)
            / ((totals[class_name] or 0) + smoothing_mass)
        )
        for class_name in ("bad", "good")
    )
    weight = log_p_blocked - log_p_allowed if all(totals) else F.lit(0.0)
    n_blocked, n_allowed = labels.rows.selectExpr(
        "count_if(blocked)", "count_if(NOT blocked)"
    ).first()
    weights = workspace.store(
        counts.rows.select("token", weight.alias("weight")), "token-weights"
    )
    return weights, math.log((n_blocked + 1) / (n_allowed + 1))


def _score_pages(
    tokens: DataFrame, weights: MaterializedTable, prior: float
) -> DataFrame:
    sorted_tokens = "sort_array(collect_list(struct(place, token, weight))) AS found"
    return (
        tokens.join(weights.for_join(), "token")
        .groupBy("page_id")
        .agg(F.expr(sorted_tokens))
        .selectExpr(
            "page_id",
            f"aggregate(found.weight, double({prior}), (sum, weight) -> sum + weight) AS score",
            "found.token AS tokens",
        )
    )
