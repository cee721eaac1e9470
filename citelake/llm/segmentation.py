"""Segment concatenated names such as ``cheappillsnow`` into their most probable words."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions.sql import literal
from citelake.llm.corpus import with_arrow_columns

# Maximum length of a vocabulary word. Names and out-of-vocabulary (OOV) segments may be longer.
MAX_WORD_LETTERS = 24
# An OOV segment costs the same as a word seen once, plus this uniform cost per letter.
_LETTER_COST = math.log(26)


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most probable (Viterbi) segmentation of ``name`` under unigram ``counts``."""
    oov_cost = math.log(total + 1)
    best = [(0.0, 0)]  # Per prefix: (minimum cost, start index of the last word)
    best_oov = (math.inf, 0)  # Same, restricted to paths that end in an OOV segment
    for end in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[-1][0] + oov_cost, end - 1))
        best_oov = (cost + _LETTER_COST, start)
        vocab_candidates = (
            (best[start][0] + math.log(total / count), start)
            for start in range(max(0, end - MAX_WORD_LETTERS), end)
            if (count := counts.get(name[start:end]))
        )
        best.append(min([best_oov, *vocab_candidates]))

    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, using the count ``n`` of each ``word``.

    The vocabulary stays distributed, so it can be any size. Each name's substrings are joined
    against it, and only the matching counts are passed to the Viterbi search.
    """
    total = word_counts.agg(F.sum("n")).first()[0] or 0

    def segment_batch(names: pa.Array, counts: pa.Array) -> dict:
        lookups = (
            {row["word"]: row["n"] for row in rows or ()} for rows in counts.to_pylist()
        )
        return {
            "words": list(
                map(partial(segment, total=total), names.to_pylist(), lookups)
            )
        }

    # Use a digest as the join key to avoid shuffling a long name with each of its substrings.
    distinct_names = names.select("name").distinct().withColumn("digest", F.md5("name"))
    lookahead_pattern = literal(f"(?=(.{{1,{MAX_WORD_LETTERS}}}))")
    substrings_sql = f"regexp_extract_all(name, {lookahead_pattern})"
    prefixes_sql = "transform(sequence(1, length(stretch)), n -> left(stretch, n))"
    matched_counts = (
        distinct_names.selectExpr("digest", f"explode({substrings_sql}) AS stretch")
        .selectExpr("digest", f"explode({prefixes_sql}) AS word")
        .join(word_counts, "word")
        .groupBy("digest")
        .agg(F.expr("collect_set(struct(word, n)) AS counts"))
    )
    joined = distinct_names.join(matched_counts, "digest", "left")
    schema = pa.schema({"words": pa.list_(pa.string())})
    return with_arrow_columns(joined, segment_batch, schema, "name", "counts").select(
        "name", "words"
    )
