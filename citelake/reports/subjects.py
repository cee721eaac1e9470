"""Reports by subject: term searches, trending title words, publication types and languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import modification_day
from citelake.functions.sql import evaluate_once, let
from citelake.functions.text import distinct_words
from citelake.operators.dedupe import keep_first, top_n_per_group
from citelake.operators.joins import broadcast_if_small, salted_join, union_by_name
from citelake.operators.numbering import number_rows
from citelake.plans.store import read_citations
from citelake.runtime import (
    checkpoint,
    checkpoint_and_count,
    is_broadcastable,
    run_concurrently,
    write_scratch_table,
)
from citelake.sources.searches import MAX_LISTED_IDS
from citelake.sources.tables import read_table

# The run days whose search window includes the ``modified`` date.
_RUN_DAYS = "array(date_add(modified, 1), date_add(modified, 2))"


def build_term_lookups(feeds: DataFrame) -> DataFrame:
    """Split each ``term`` into a join key (its rarest ``word`` across terms) and the ``others``."""
    term_words = (
        feeds.select("term")
        .distinct()
        .selectExpr("term", evaluate_once(distinct_words("term"), "wanted"))
        .selectExpr("*", "explode(wanted) AS word")
    )
    word_counts = term_words.groupBy("word").agg(F.expr("count(*) AS n_terms"))
    rarest_first = ["n_terms", "length(word) DESC", "word"]
    rarest = keep_first(
        salted_join(term_words, word_counts, ["word"]), ["term"], rarest_first
    )
    return rarest.selectExpr("term", "word", "array_remove(wanted, word) AS others")


def find_term_matches(feeds: DataFrame, citations: DataFrame) -> DataFrame:
    """Return (``term``, ``uid``, ``modified``) for each title that contains every word of a term.

    Terms are joined to titles on a single word, and the candidates are then filtered on the
    remaining words. This avoids join fan-out on common words that many terms share.
    """
    records = citations.filter("uid IS NOT NULL")
    titles = (
        records.selectExpr(
            "uid", "title", evaluate_once(modification_day(), "modified")
        )
        .filter("modified IS NOT NULL")
        .selectExpr("uid", "modified", evaluate_once(distinct_words("title"), "words"))
    )
    uids_are_unique, lookups = run_concurrently(
        feeds.sparkSession,
        records.groupBy("uid").count().filter("count > 1").isEmpty,
        lambda: write_scratch_table(build_term_lookups(feeds), "terms"),
    )
    if not uids_are_unique:
        candidates = _look_up_by_uid(write_scratch_table(titles, "titles"), lookups)
    elif is_broadcastable(lookups):
        # A broadcast join needs no shuffle, so each exploded row can keep the full word array.
        title_words = titles.selectExpr("*", "explode(words) AS word")
        candidates = salted_join(title_words, lookups, ["word"])
    else:
        candidates = _look_up_many_terms(write_scratch_table(titles, "titles"), lookups)
    has_remaining_words = "size(others) = 0 OR size(array_except(others, words)) = 0"
    return candidates.filter(has_remaining_words).select("term", "uid", "modified")


def search_store(
    feeds: DataFrame, citations: DataFrame, cap: int = MAX_LISTED_IDS
) -> DataFrame:
    """Return the match count and the ``cap`` highest uids for each term and run day.

    Each match counts towards two run days, usually in the same month. Matches are therefore
    aggregated by term and month, falling back to daily aggregation for groups larger than ``cap``.
    """
    group_keys = ["term", "month"]
    months_expr = f"array_distinct(transform({_RUN_DAYS}, ds -> trunc(ds, 'month')))"
    matches = checkpoint(find_term_matches(feeds, citations)).selectExpr(
        "*", f"explode({months_expr}) AS month"
    )
    hot_keys, n_hot_keys = checkpoint_and_count(
        matches.groupBy(group_keys).count().filter(f"count > {cap}")
    )
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    results = _search_by_month(matches.join(hot_keys, group_keys, "left_anti"))
    if n_hot_keys:
        hot_key_results = _search_by_day(
            matches.join(hot_keys, group_keys, "left_semi"), cap
        )
        results = results.unionByName(hot_key_results)
    return results.selectExpr(
        "term",
        "ds",
        "found_count",
        "array_join(CAST(uids AS array<string>), ',') AS ids",
        f"found_count > {cap} AS truncated",
    )


def compute_facet_shares(citations: DataFrame) -> DataFrame:
    """Compute yearly record shares by publication type and language, with prior-year shares."""

    def facet_expr(facet: str) -> str:
        non_empty_labels = f"array_distinct(filter({facet}, label -> label <> ''))"
        labels = let(
            "labels", non_empty_labels, "IF(size(labels) > 0, labels, array(''))"
        )
        return f"transform({labels}, label -> named_struct('facet', '{facet}', 'label', label))"

    records = citations.filter("pubdate IS NOT NULL").selectExpr(
        "*", "year(pubdate) AS pub_year"
    )
    yearly_totals = _count_by_period(records, "pub_year")
    previous_count = _previous_period_count("pub_year", "PARTITION BY facet, label")
    return (
        records.selectExpr(
            "pub_year", f"inline(concat({facet_expr('pubtype')}, {facet_expr('lang')}))"
        )
        .groupBy("pub_year", "facet", "label")
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", f"{previous_count} AS n_before")
        .join(yearly_totals, "pub_year")
        .selectExpr(
            "pub_year",
            "facet",
            "label",
            "n AS n_records",
            "n / total AS share",
            "coalesce(n_before, 0) / total_before AS share_before",
        )
    )


def find_trending_words(
    citations: DataFrame, top_n: int = 10, min_titles: int = 3
) -> DataFrame:
    """Return each quarter's ``top_n`` title words by smoothed lift over the previous quarter."""
    titles = citations.filter("title IS NOT NULL AND epubdate IS NOT NULL").selectExpr(
        "title", "4 * year(epubdate) + quarter(epubdate) - 1 AS quarter_no"
    )
    previous_count = _previous_period_count("quarter_no", "PARTITION BY word")
    word_counts = (
        titles.selectExpr("quarter_no", f"explode({distinct_words('title')}) AS word")
        .groupBy("quarter_no", "word")
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", f"coalesce({previous_count}, 0) AS n_before")
        .filter(f"n >= {min_titles}")
        .join(_count_by_period(titles, "quarter_no"), "quarter_no")
        .filter("total_before > 0")
    )
    # Within a quarter, lift is proportional to this ratio. Using 25 decimal places keeps distinct
    # ratios distinct and equal ones tied, which doubles would not guarantee.
    growth_ratio = (
        "CAST(n + 1 AS decimal(25, 12)) / CAST(n_before + 1 AS decimal(12, 0))"
    )
    order_by = [f"{growth_ratio} DESC", "n DESC", "word"]
    return top_n_per_group(
        word_counts, ["quarter_no"], order_by, top_n, "place"
    ).selectExpr(
        "make_date(int(quarter_no DIV 4), quarter_no % 4 * 3 + 1, 1) AS quarter_start",
        "place",
        "word",
        "n AS n_titles",
        "n_before",
        "((n + 1) / total) / ((n_before + 1) / total_before) AS lift",
    )


def windowed_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily term search against the store, applying the service's cap on listed ids."""
    feeds = read_table(spark, data_dir, "feeds")
    return search_store(feeds, read_citations(spark, data_dir))


def pubtype_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of publication types and languages per year."""
    return compute_facet_shares(read_citations(spark, data_dir))


def title_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each quarter's top ten trending title words, as candidates for new search terms."""
    return find_trending_words(read_citations(spark, data_dir))


def _look_up_by_uid(titles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join titles to lookups on ``word``, then rejoin on uid for the matching titles' ``words``."""
    title_words = titles.selectExpr("uid", "explode(words) AS word")
    hits = salted_join(title_words, lookups, ["word"])
    return hits.join(titles, "uid").filter("array_contains(words, word)")


def _look_up_many_terms(titles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join titles to lookups on ``word``, keeping only the ``words`` needed to verify matches.

    Single-word terms need no verification. The remaining words of multi-word terms go through the
    same join as rows with a null term, which avoids shuffling whole titles.
    """
    remaining_words = lookups.selectExpr("explode(others) AS word").distinct()
    title_words = titles.selectExpr("uid", "modified", "explode(words) AS word")
    hits = write_scratch_table(
        salted_join(title_words, union_by_name(lookups, remaining_words), ["word"]),
        "hits",
    )
    words = (
        hits.filter("term IS NULL")
        .groupBy("uid")
        .agg(F.expr("collect_list(word) AS words"))
    )
    multi_word_hits = hits.filter("size(others) > 0").join(words, "uid")
    return union_by_name(hits.filter("size(others) = 0"), multi_word_hits)


def _search_by_month(matches: DataFrame) -> DataFrame:
    """Return ``found_count`` and descending ``uids`` per search, for months with few matches."""
    run_days = (
        f"array_distinct(flatten(transform(records.modified, modified -> {_RUN_DAYS})))"
    )
    records_in_window = (
        "filter(records, record -> datediff(ds, record.modified) IN (1, 2))"
    )
    return (
        matches.groupBy("term", "month")
        .agg(
            F.expr("sort_array(collect_list(struct(uid, modified)), false) AS records")
        )
        .selectExpr("*", f"explode({run_days}) AS ds")
        .filter("trunc(ds, 'month') = month")
        .selectExpr("term", "ds", f"{records_in_window}.uid AS uids")
        .selectExpr("*", "bigint(size(uids)) AS found_count")
    )


def _search_by_day(matches: DataFrame, cap: int) -> DataFrame:
    """Return ``found_count`` and the ``cap`` highest ``uids`` per search, for months of any size.

    Matches are counted first, so only searches that exceed ``cap`` need to be ranked.
    """
    group_keys = ["term", "ds"]
    daily_matches = (
        matches.selectExpr("*", f"explode({_RUN_DAYS}) AS ds")
        .filter("trunc(ds, 'month') = month")
        .select(*group_keys, "uid")
    )
    hot_keys, n_hot_keys = checkpoint_and_count(
        daily_matches.groupBy(group_keys).count().filter(f"count > {cap}")
    )
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    capped_matches = daily_matches.join(hot_keys, group_keys, "left_anti").selectExpr(
        "*", "0L AS group_rows"
    )
    if n_hot_keys:
        ranked = number_rows(
            daily_matches.join(hot_keys, group_keys, "left_semi"),
            group_keys,
            [F.desc("uid")],
            "place",
        )
        capped_matches = capped_matches.unionByName(
            ranked.filter(f"place < {cap}").drop("place")
        )

    return capped_matches.groupBy(group_keys).agg(
        F.expr("greatest(count(*), max(group_rows)) AS found_count"),
        F.expr("sort_array(collect_list(uid), false) AS uids"),
    )


def _count_by_period(records: DataFrame, period: str) -> DataFrame:
    """Return ``total`` and ``total_before`` per year or quarter number; small, so broadcast."""
    counts = records.groupBy(period).agg(F.expr("count(*) AS n"))
    return F.broadcast(
        counts.selectExpr(
            period, "n AS total", f"{_previous_period_count(period)} AS total_before"
        )
    )


def _previous_period_count(period: str, partition_clause: str = "") -> str:
    """Return a window expression for the previous period's count ``n``, null if it has no row."""
    return f"sum(n) OVER ({partition_clause} ORDER BY {period} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
