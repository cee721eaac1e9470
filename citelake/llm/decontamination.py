"""Detect and remove benchmark passages in training documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm.arrays import group_start_mask, expand_ranges, find_true_runs
from citelake.llm.corpus import read_corpus, with_arrow_columns, replace_text
from citelake.llm.scratch import store
from citelake.llm.suffix_automaton import SuffixAutomaton
from citelake.llm.words import ALPHANUMERIC_LOWER_TABLE, SPANS_TYPE, Words, hash_windows

# About 700,000 words, which produce an automaton of roughly 50 MB.
MAX_AUTOMATON_BYTES = 4 << 20

_NO_ITEM = 255

RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": SPANS_TYPE,
        "cleaned_text": pa.string(),
    }
)


def find_overlap(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_words: int = 10,
    min_item_share: float = 1.0,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``items_df`` (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lowercased. A word sequence that also occurs in
    an item is a match if it has at least ``min_words`` words or covers ``min_item_share`` of that
    item. ``spans`` holds the matched word ranges, ``n_hit`` counts their words, and
    ``cleaned_text`` has them removed. ``item_ids`` are sorted as strings, and ``longest_match`` is
    the length of the longest match against a single item.

    Documents are not shuffled. If the items exceed ``max_automaton_bytes`` in total, they are
    sharded across several automata and the documents are scanned once per shard, with the same
    result.

    Every row is processed independently and returned, including duplicates and rows with null ids.
    Null and empty texts have no words in either input, and long texts are never truncated. Items
    that share an id count once, and a null item id is treated as the empty string. An empty
    ``items_df`` produces no matches; an empty ``docs_df`` produces no rows. Input columns that
    share a name with an output column are overwritten.
    """
    if min_words < 1 or not 0 < min_item_share <= 1:
        raise ValueError(
            "a hit needs at least one word, and a share above 0 and up to 1"
        )
    items_df = items_df.selectExpr("coalesce(string(item_id), '') AS item_id", "text")
    items_df = items_df.filter("text <> ''").distinct()
    n_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("item_id", "text")))).first()[0] or 1
    )
    n_shards = math.ceil(n_bytes / max_automaton_bytes)

    prior_matches = F.lit(None).cast("string")
    for shard_id in range(n_shards):
        if shard_id:
            docs_df = store(docs_df.drop("cleaned_text"), "benchmark-hits").rows
            prior_matches = F.when(
                F.col("n_hit") > 0, F.struct("spans", "item_ids", "longest_match")
            )
        shard = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id
        ).collect()
        index = _BenchmarkIndex.of(shard, min_words, Fraction(str(min_item_share)))
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(tuple(index))
        docs_df = with_arrow_columns(
            docs_df,
            partial(_scan_texts, shared=broadcast_index),
            RESULT_SCHEMA,
            "text",
            prior_matches,
        )
    return docs_df


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    max_hit_share: float = 0.2,
    min_words: int = 10,
    min_item_share: float = 1.0,
) -> DataFrame:
    """Remove the spans found by ``find_overlap`` from each document, keeping the input columns.

    A document is dropped if the spans cover more than ``max_hit_share`` of its words.
    """
    wrapped_df = docs_df.select(F.struct("*").alias("doc"), "text")
    cleaned_df = (
        find_overlap(wrapped_df, items_df, min_words, min_item_share)
        .filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
        .select(F.col("doc").withField("text", F.col("cleaned_text")).alias("doc"))
    )
    return replace_text(cleaned_df.select("doc.*"), F.col("text"))


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap statistics and matched spans for each document."""
    overlap_df = find_overlap(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "spans",
    )


class _BenchmarkIndex(NamedTuple):
    """A suffix automaton over benchmark items, with a bigram prefilter that skips most words.

    A match cannot span a bigram that occurs in no item. ``width_by_pair`` maps each bigram hash to
    the smallest window width of any item containing it, or to ``_NO_ITEM`` if there is none.
    """

    automaton: tuple
    item_ids: list[str]
    width_by_pair: np.ndarray
    one_word_windows: np.ndarray

    @classmethod
    def of(
        cls, items: list, min_words: int, min_item_share: Fraction
    ) -> _BenchmarkIndex:
        words = Words.of(
            pa.array([item.text for item in items], pa.string()),
            ALPHANUMERIC_LOWER_TABLE,
        )
        item_words = [
            words.spelled(*bounds) for bounds in zip(words.firsts, words.firsts[1:])
        ]
        widths = [
            min(min_words, math.ceil(min_item_share * len(item))) for item in item_words
        ]

        hashes = words.hashes()
        width_by_word = np.repeat(np.array(widths, np.int64), words.counts)
        bigram_starts, _ = words.windows(2)
        width_by_pair = np.full(
            16 << len(bigram_starts).bit_length(), _NO_ITEM, np.uint8
        )
        buckets = hash_windows(hashes, 2)[bigram_starts] & (len(width_by_pair) - 1)
        min_widths = np.minimum(width_by_word[bigram_starts], _NO_ITEM - 1).astype(
            np.uint8
        )
        np.minimum.at(width_by_pair, buckets, min_widths)
        automaton = tuple(SuffixAutomaton.build(item_words, widths))
        item_ids = [item.item_id for item in items]
        return cls(
            automaton, item_ids, width_by_pair, np.unique(hashes[width_by_word == 1])
        )

    def stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return the document index, start and end of each word span that could contain a match."""
        hashes = words.hashes()
        buckets = hash_windows(hashes, 2) & (len(self.width_by_pair) - 1)
        min_widths = self.width_by_pair[buckets.view(np.int64)]
        starts, ends = find_true_runs(min_widths != _NO_ITEM)
        n_words = ends - starts + 1
        long_enough = n_words >= np.minimum.reduceat(min_widths, starts)
        is_candidate = np.isin(hashes, self.one_word_windows)
        is_candidate[expand_ranges(starts[long_enough], n_words[long_enough])] = True

        positions = np.flatnonzero(is_candidate)
        doc_indices = np.searchsorted(words.firsts, positions, "right") - 1
        run_starts = np.flatnonzero(
            group_start_mask(doc_indices, positions - np.arange(len(positions)))
        )
        ends = positions[run_starts] + np.diff(run_starts, append=len(positions))
        return zip(
            doc_indices[run_starts].tolist(),
            positions[run_starts].tolist(),
            ends.tolist(),
        )


@dataclass
class _DocumentMatches:
    """Matches in one document, with word offsets relative to the start of that document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0

    def merged_spans(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


def _scan_texts(texts: pa.Array, earlier: pa.Array, shared: Broadcast) -> dict:
    words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
    matches_by_doc = _find_matches(words, _BenchmarkIndex(*shared.value))
    for doc_idx, prior_matches in enumerate(earlier.to_pylist()):
        if prior_matches:
            matches = matches_by_doc[doc_idx]
            matches.spans += [tuple(span.values()) for span in prior_matches["spans"]]
            matches.item_ids.update(prior_matches["item_ids"])
            matches.longest_match = max(
                matches.longest_match, prior_matches["longest_match"]
            )

    doc_matches = [matches_by_doc[doc_idx] for doc_idx in range(len(texts))]
    doc_spans = [matches.merged_spans() for matches in doc_matches]
    cleaned = [
        words.text_without(i, spans) for i, spans in enumerate(doc_spans) if spans
    ]
    has_match = pa.array(map(bool, doc_spans), pa.bool_())
    return {
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in spans) for spans in doc_spans],
        "longest_match": [matches.longest_match for matches in doc_matches],
        "item_ids": [sorted(matches.item_ids) for matches in doc_matches],
        "spans": doc_spans,
        "cleaned_text": pc.replace_with_mask(
            texts, has_match, pa.array(cleaned, texts.type)
        ),
    }


def _find_matches(
    words: Words, index: _BenchmarkIndex
) -> defaultdict[int, _DocumentMatches]:
    automaton = SuffixAutomaton(*index.automaton)
    matches_by_doc: defaultdict[int, _DocumentMatches] = defaultdict(_DocumentMatches)
    matched_windows = set()
    for doc_idx, start, end in index.stretches(words):
        states = automaton.stream(words.spelled(start, end))
        for match_end, (state, length) in enumerate(
            states, start - int(words.firsts[doc_idx]) + 1
        ):
            for window in automaton.windows_ending(state, length):
                matches = matches_by_doc[doc_idx]
                matches.spans.append(
                    (match_end - automaton.window_widths[window], match_end)
                )
                matches.longest_match = max(matches.longest_match, length)
                matched_windows.add((doc_idx, window))
    for doc_idx, window in matched_windows:
        matches_by_doc[doc_idx].item_ids.update(
            index.item_ids[item] for item in automaton.items_of(window)
        )
    return matches_by_doc
