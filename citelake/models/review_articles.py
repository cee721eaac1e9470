"""Recognising review articles by their titles, with naive Bayes over the words that occur.

The model is a table of word weights. It is learned in one aggregation, where an iterative learner
would pass over the store dozens of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import has_pubtype
from citelake.functions.text import distinct_words
from citelake.layout import OutputLayout
from citelake.models import IS_HELD_OUT
from citelake.operators.joins import salted_join
from citelake.plans.store import read_citations

# Keep a word only if its review rate is at least this many standard errors from the base rate.
_SIGNIFICANCE_THRESHOLD = 2
# Pseudocount of titles used to smooth each word's review rate toward the base rate.
_PRIOR_TITLES = 30
# The empty string is added to every title as an intercept; its weight is the prior log odds.
_FEATURES = f"""array_append({distinct_words("coalesce(title, '')")}, '')"""


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit a log-odds ``weight`` for each ``word`` from rows with a ``title`` and a ``label``."""
    base_rate = examples.selectExpr("(count_if(label) + 1) / (count(*) + 2)").scalar()
    smoothed_rate = f"(n_reviews + {_PRIOR_TITLES} * overall) / (n + {_PRIOR_TITLES})"
    abs_z_score = "abs(n_reviews - n * overall) / sqrt(n * overall * (1 - overall))"
    intercept = "ln(overall / (1 - overall))"
    return (
        examples.selectExpr("label", f"explode({_FEATURES}) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(label) AS n_reviews"))
        .withColumn("overall", base_rate)
        .filter(f"word = '' OR {abs_z_score} >= {_SIGNIFICANCE_THRESHOLD}")
        .selectExpr("*", f"{smoothed_rate} AS share")
        .selectExpr(
            "word",
            f"IF(word = '', {intercept}, ln(share / (1 - share)) - {intercept}) AS weight",
        )
        # Decimal sums do not depend on row order, so identical titles get identical scores.
        .selectExpr("word", "CAST(weight AS decimal(8, 5)) AS weight")
    )


def score_titles(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``title`` with a ``score`` from 0 to 1. The other columns must form a unique key."""
    key_cols = [name for name in records.columns if name != "title"]
    words = records.selectExpr(*key_cols, f"explode({_FEATURES}) AS word")
    return (
        salted_join(words, weights, ["word"], "left")
        .groupBy(*key_cols)
        .agg(F.expr("1 / (1 + exp(-double(coalesce(sum(weight), 0)))) AS score"))
    )


def classify_review_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the review title classifier, then score every stored record."""
    records = read_citations(spark, data_dir).selectExpr(
        "uid",
        f"IF(size(pubtype) > 0, {has_pubtype('Review Article')}, NULL) AS label",
        f"{IS_HELD_OUT} AS held_out",
        "title",
    )
    weights = fit_weights(records.filter("label IS NOT NULL AND NOT held_out"))
    return score_titles(
        records,
        OutputLayout.at(spark, out_dir).table("models/reviews").replace(weights),
    )
