"""Topic modeling of the stored titles, based on word co-occurrence.

The leading eigenvectors of the word co-occurrence matrix span the topics, and a varimax rotation
turns them into one axis per topic (Rohe and Zeng, "Vintage factor analysis with varimax performs
statistical inference", 2023). The matrix is never materialized: each of a few passes over the
titles multiplies it by a tall-and-skinny matrix (Halko, Martinsson and Tropp, "Finding structure
with randomness", 2011), stored as a table with one row per word. Only square matrices whose size
depends on the number of topics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.sql import sql_literals
from citelake.functions.text import distinct_words
from citelake.layout import OutputLayout
from citelake.operators.dedupe import top_n_per_group
from citelake.operators.joins import salted_join, union_by_name
from citelake.operators.tall_matrix import (
    compute_gram_matrix,
    compute_orthonormalizer,
    times,
)
from citelake.plans.store import read_citations
from citelake.runtime import write_scratch_table, register_pickle_by_value

register_pickle_by_value(__name__)

# Added to each word's document frequency, so that a few rare words cannot form a topic.
_PRIOR_TITLES = 10
_SCALE = f"pow(n_titles + {_PRIOR_TITLES}, -0.5)"
_POWER_ITERATIONS = 4
_VARIMAX_ITERATIONS = 60
_N_TOP_WORDS = 8


def tokenize_titles(citations: DataFrame) -> DataFrame:
    """Return one row per ``uid`` and distinct non-stop ``word``, with the title's ``n_words``."""
    stop_words = sql_literals(StopWordsRemover.loadDefaultStopWords("english"))
    words = f"filter({distinct_words('title')}, word -> word NOT IN ({stop_words}))"
    tokenized = citations.selectExpr("uid", f"{words} AS words")
    exploded = tokenized.selectExpr(
        "uid", "size(words) AS n_words", "explode_outer(words) AS word"
    )
    return exploded.dropna()


def fit_topics(words: DataFrame, n_topics: int, seed: int = 1) -> DataFrame:
    """Fit each word's dominant ``topic`` and ``weight`` from the output of ``tokenize_titles``."""
    vector_cols = [f"x{axis}" for axis in range(2 * n_topics)]
    vectors = write_scratch_table(
        words.groupBy("word")
        .agg(F.expr("count(*) AS n_titles"), F.expr("sum(1 / n_words) AS own_share"))
        .selectExpr(
            "*",
            *(
                f"{_SCALE} * xxhash64(word, {seed}, '{x}') / 1e19 AS {x}"
                for x in vector_cols
            ),
        ),
        "word-vectors",
    )
    for remaining_iterations in reversed(range(_POWER_ITERATIONS)):
        if not remaining_iterations:
            vectors = times(
                vectors,
                vector_cols,
                compute_orthonormalizer(
                    compute_gram_matrix(
                        _unscale_vectors(vectors, vector_cols), vector_cols
                    )
                ),
            )
        vectors = write_scratch_table(
            _multiply_by_cooccurrence(words, vectors, vector_cols), "word-vectors"
        )

    basis = _unscale_vectors(vectors, vector_cols)
    topic_cols = vector_cols[:n_topics]
    projection = compute_orthonormalizer(compute_gram_matrix(basis, vector_cols))[
        :, :n_topics
    ]
    moments = compute_gram_matrix(
        times(basis, vector_cols, projection), topic_cols, _build_quadratic_features
    )
    weights = f"array({', '.join(topic_cols)})"
    return times(
        vectors, vector_cols, projection @ _compute_varimax_rotation(moments, n_topics)
    ).selectExpr(
        "word",
        f"int(array_position({weights}, array_max({weights})) - 1) AS topic",
        f"array_max({weights}) AS weight",
        "n_titles",
    )


def assign_topics(words: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each ``uid`` from ``tokenize_titles`` the ``topic`` with the highest total weight."""
    # Integer sums do not depend on row order, so identical titles always get the same topic.
    word_votes = model.selectExpr(
        "word", "topic", "greatest(bigint(weight * 1e15), 1) AS votes"
    )
    return (
        salted_join(words.select("uid", "word"), word_votes, ["word"])
        .groupBy("uid", "topic")
        .agg(F.expr("sum(votes) AS votes"))
        .groupBy("uid")
        .agg(
            F.expr("max(struct(votes, topic)).topic AS topic"),
            F.expr("max(votes) / sum(votes) AS topic_share"),
        )
    )


def describe_topics(model: DataFrame) -> DataFrame:
    """Return each topic's top words, with the first as the suggested search term."""
    order_by = ["weight * abs(weight) * n_titles DESC", "word"]
    return (
        top_n_per_group(model, ["topic"], order_by, _N_TOP_WORDS, "place")
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS words"))
        .selectExpr(
            "topic",
            "array_join(words, ' ') AS topic_words",
            "words[0] AS suggested_term",
        )
    )


def title_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_topics: int = 24
) -> DataFrame:
    """Fit and save the topic model, then assign a topic to each stored record.

    The topic is null only if the title has no words left after stop word removal.
    """
    citations = read_citations(spark, data_dir)
    words = write_scratch_table(tokenize_titles(citations), "title-words")
    model = (
        OutputLayout.at(spark, out_dir)
        .table("models/topics")
        .replace(fit_topics(words, n_topics))
    )
    topic_descriptions = F.broadcast(describe_topics(model))
    return (
        citations.select("uid")
        .join(assign_topics(words, model), "uid", "left")
        .join(topic_descriptions, "topic", "left")
        .select("uid", "topic", "topic_share", "topic_words", "suggested_term")
    )


def _multiply_by_cooccurrence(
    words: DataFrame, vectors: DataFrame, vector_cols: Sequence[str]
) -> DataFrame:
    """For each word, sum the vectors of the other words in its titles, divided by title length.

    The matrix is scaled on both sides, and vectors are stored with one scale factor pre-applied.
    """
    title_means = (
        salted_join(
            words.select("uid", "word"), vectors.select("word", *vector_cols), ["word"]
        )
        .groupBy("uid")
        .agg(
            F.expr("collect_list(word) AS words"),
            *(F.expr(f"avg({x}) AS {x}") for x in vector_cols),
        )
        .selectExpr("explode(words) AS word", *vector_cols)
    )
    stat_cols = ("n_titles", "own_share")
    diagonal_correction = vectors.selectExpr(
        "word", *stat_cols, *(f"-own_share * {x} AS {x}" for x in vector_cols)
    )
    return (
        union_by_name(title_means, diagonal_correction)
        .groupBy("word")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in (*stat_cols, *vector_cols)))
        .selectExpr(
            "word",
            *stat_cols,
            *(f"{x} / (n_titles + {_PRIOR_TITLES}) AS {x}" for x in vector_cols),
        )
    )


def _unscale_vectors(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    return vectors.selectExpr(*(f"{x} / {_SCALE} AS {x}" for x in vector_cols))


def _build_quadratic_features(loadings: np.ndarray) -> np.ndarray:
    """Build degree-2 polynomial features, whose Gram matrix contains the first four moments."""
    products = (loadings[:, :, None] * loadings[:, None, :]).reshape(len(loadings), -1)
    return np.column_stack([np.ones(len(loadings)), loadings, products])


def _compute_varimax_rotation(moments: np.ndarray, n_axes: int) -> np.ndarray:
    """Compute the rotation that gives each axis a few large positive loadings and many near zero.

    The criterion is a polynomial of degree four in the loadings, so their moments determine it.
    """
    linear = slice(1, 1 + n_axes)
    quadratic = slice(1 + n_axes, None)
    n_words = max(moments[0, 0], 1)
    second_moments = moments[linear, linear]

    def column_outer_products(rotation: np.ndarray) -> np.ndarray:
        return (rotation[:, None] * rotation).reshape(-1, n_axes)

    rotation = np.eye(n_axes)
    for _ in range(_VARIMAX_ITERATIONS):
        weighted_moments = (
            moments[quadratic, quadratic] @ column_outer_products(rotation)
        ).reshape(n_axes, n_axes, n_axes)
        mean_squares = np.diag(rotation.T @ second_moments @ rotation) / n_words
        gradient = (weighted_moments * rotation).sum(
            axis=1
        ) - second_moments @ rotation * mean_squares
        u, _, vt = np.linalg.svd(gradient)
        rotation = u @ vt
    sums_of_cubes = (
        rotation * (moments[linear, quadratic] @ column_outer_products(rotation))
    ).sum(axis=0)
    return rotation * np.where(sums_of_cubes < 0, -1, 1)
