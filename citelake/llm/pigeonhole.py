"""Generate candidates for a Jaccard similarity join by partitioning the shingle universe.

Each set's shingles are hash-partitioned into *segments*. Two similar sets differ in at most ``H``
shingles. If a set allocates ``H + 1`` probe *steps* across its segments, at most two per segment,
then by the pigeonhole principle some segment differs from the other set's in fewer shingles than it
has steps: it matches exactly or up to one deletion. Segments and their single-deletion variants are
therefore stored in an inverted index, and each set allocates its steps to the shortest posting
lists (Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins",
2015).

The number of segments depends on the size *band*. A pair is matched in the band of its smaller set:
every set is indexed in its own band, and also probes the band below (``visiting``) if that band
could contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    expand_ranges,
    iter_text_chunks,
    to_lists,
)
from citelake.llm.scratch import Workspace
from citelake.llm.shingles import hash_shingles
from citelake.llm.words import CHUNK_BYTES

_BAND_RATIO = Fraction(3, 2)
# Segments beyond the minimum let a set skip those that are empty or contain only boilerplate.
_SEGMENT_SURPLUS_FACTOR = 1.1

_SEGMENTED_SCHEMA = (
    "doc_id bigint, visiting boolean, n_shingles bigint, set_a bigint, set_b bigint, "
    "max_differing bigint, keys array<bigint>"
)
_INDEX_ENTRY_SCHEMA = "doc_id bigint, visiting boolean, spare_steps int, segment int, cut boolean, key bigint"


class JaccardSimilarity:
    """Similarity criterion: Jaccard index of ``width``-word shingles is at least ``threshold``."""

    def __init__(self, width: int, threshold: float) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold lies above 0 and up to 1"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10_000)
        self.width = width
        self.common, self.union = threshold_ratio.as_integer_ratio()
        starts = [0, 1]
        while starts[-1] < 1 << 32:
            starts.append(math.ceil(starts[-1] * max(_BAND_RATIO, 1 / threshold_ratio)))
        self.band_starts = np.array(starts)

    def min_common(self, total_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size of two similar sets with this combined size."""
        return -(-total_size * self.common // (self.common + self.union))

    def max_differing(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        return total_size * (self.union - self.common) // (self.common + self.union)


def segment_documents(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute segment ``keys`` per document and band, plus set hashes ``set_a`` and ``set_b``."""
    return texts.mapInArrow(
        partial(_segment_batches, similarity=similarity), _SEGMENTED_SCHEMA
    )


def filter_candidate_documents(segmented: DataFrame) -> DataFrame:
    """Keep the rows of documents that could be similar to another document.

    The others have enough unique segments to allocate all their probe steps at zero cost. This
    prunes most of a corpus before the much larger deletion-variant index is built.
    """
    unique_segment_counts = (
        segmented.selectExpr("doc_id", "visiting", "explode(keys) AS key")
        .groupBy("key")
        .agg(
            F.expr("count(*) n"),
            F.expr("max(doc_id) doc_id"),
            F.expr("max(visiting) visiting"),
        )
        .filter("n = 1")
        .groupBy("doc_id", "visiting")
        .agg(F.expr("count(*) AS n_own"))
    )
    docs_with_counts = segmented.drop("keys").join(
        unique_segment_counts, ["doc_id", "visiting"], "left"
    )
    return docs_with_counts.filter("zeroifnull(n_own) <= max_differing")


def build_candidate_cells(
    texts: DataFrame, similarity: JaccardSimilarity, workspace: Workspace
) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``cost`` rows such that every similar pair shares a cell.

    One document of the pair probes that cell, indicated by a positive ``cost``. A cell groups
    posting lists with the documents that probe them. Near-duplicates co-occur in many lists, so
    lists that lead to the same earliest document are merged. The near-duplicates are then verified
    once, without materializing pairs.
    """
    segments = segment_documents(texts, similarity).selectExpr("explode(keys) AS key")
    segment_keys = workspace.store(segments.distinct(), "segment-keys").rows
    # A deletion variant only matters if it matches a full segment, which few do.
    all_entries = texts.mapInArrow(
        partial(_as_entries, similarity=similarity), _INDEX_ENTRY_SCHEMA
    )
    entries = workspace.store(
        all_entries.join(segment_keys, "key", "left_semi"), "segment-index"
    ).rows
    posting_stats = (
        entries.groupBy("key")
        .agg(
            F.expr("count_if(NOT visiting AND NOT cut) AS n_whole"),
            F.expr("count_if(NOT visiting AND cut) AS n_cut"),
            F.expr("min(doc_id) AS earliest"),
            F.expr("count(*) > 1 AS is_shared"),
        )
        .filter("is_shared")
    )
    posting_stats = workspace.store(posting_stats, "segment-lists").rows
    matched_entries = workspace.store(
        entries.join(posting_stats, "key"), "matching-segments"
    ).rows
    probes = workspace.store(_select_cheapest_probes(matched_entries), "probes").rows
    cells = workspace.store(
        probes.groupBy("key", "cut").agg(F.expr("min(home) AS cell")), "cells"
    )
    postings = matched_entries.filter("NOT visiting").selectExpr(
        "doc_id", "key", "cut", "0L AS cost"
    )
    return (
        postings.unionByName(probes.drop("home"))
        .join(cells.rows, ["key", "cut"])
        .groupBy("cell", "doc_id")
        .agg(F.expr("sum(cost) AS cost"))
    )


def _select_cheapest_probes(matched_entries: DataFrame) -> DataFrame:
    """Select each document's posting lists (``key``, ``cut``), skipping its costliest steps.

    A segment's first step looks up identical segments. Its second looks up deletion variants that
    match it, and segments that match one of its own variants. The cost of a step is the total
    length of those posting lists.
    """
    lookups_expr = """IF(cut,
        array(struct(2 AS step, key, earliest, false AS cut, n_whole AS cost)),
        array(struct(1 AS step, key, earliest, false AS cut, n_whole - int(NOT visiting) AS cost),
              struct(2 AS step, key, earliest, true AS cut, n_cut AS cost)))"""
    cost_desc_window = (
        "PARTITION BY doc_id, visiting ORDER BY price DESC, step DESC, segment"
    )
    return (
        matched_entries.selectExpr("*", f"explode({lookups_expr}) AS lookup")
        .filter("lookup.cost > 0")
        .repartition("doc_id")
        .groupBy("doc_id", "visiting", "spare_steps", "segment")
        .agg(
            F.expr("sum(IF(lookup.step = 1, lookup.cost, 0)) AS first"),
            F.expr("sum(IF(lookup.step = 2, lookup.cost, 0)) AS second"),
            F.expr("collect_list(lookup) AS lookups"),
        )
        # Step 2 requires step 1, so it must never rank as cheaper.
        .selectExpr(
            "*", "stack(2, 1, first, 2, greatest(first, second)) AS (step, price)"
        )
        .filter("price > 0")
        .withColumn("place", F.expr(f"row_number() OVER ({cost_desc_window})"))
        .filter("place > spare_steps")
        .selectExpr("doc_id", "inline(filter(lookups, lookup -> lookup.step = step))")
        .selectExpr(
            "doc_id",
            "key",
            "cut",
            "cost",
            "min(earliest) OVER (PARTITION BY doc_id) home",
        )
    )


class _Segments(NamedTuple):
    """Segments of one chunk's shingle sets, in either their own band or the band below."""

    visiting: bool
    # Per set: its size, the maximum size in the band, and its offsets into the segment array.
    sizes: np.ndarray
    band_tops: np.ndarray
    cuts: np.ndarray
    # Per segment: the sum of its shingle hashes plus a hash of its band and index.
    keys: np.ndarray
    # Per shingle: its segment index and its hash.
    slots: np.ndarray
    hashes: np.ndarray


def _compute_segments(
    texts: pa.Array, similarity: JaccardSimilarity
) -> Iterator[_Segments]:
    all_doc_indices, all_hashes = hash_shingles(texts, similarity.width)
    sizes = np.bincount(all_doc_indices, minlength=len(texts))
    own_bands = np.searchsorted(similarity.band_starts, sizes, "right") - 1
    min_match_size = -(-sizes * similarity.common // similarity.union)

    for is_lower_band in (False, True):
        is_eligible = (
            min_match_size < similarity.band_starts[own_bands]
            if is_lower_band
            else sizes > 0
        )
        bands = own_bands - is_lower_band
        max_sizes = similarity.band_starts[bands + 1] - 1
        min_segments = (
            similarity.max_differing(
                max_sizes + max_sizes * similarity.union // similarity.common
            )
            + 1
        )
        n_segments = (
            np.ceil(_SEGMENT_SURPLUS_FACTOR * min_segments).astype(np.int64)
            * is_eligible
        )
        offsets = lengths_to_offsets(n_segments)

        shingle_mask = is_eligible[all_doc_indices]
        doc_indices = all_doc_indices[shingle_mask]
        hashes = all_hashes[shingle_mask]
        segment_indices = offsets[doc_indices] + (
            (hashes >> 34).view(np.int64) * n_segments[doc_indices] >> 30
        )
        keys = splitmix64(expand_ranges(bands << 40, n_segments))
        np.add.at(keys, segment_indices, hashes)
        yield _Segments(
            is_lower_band, sizes, max_sizes, offsets, keys, segment_indices, hashes
        )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches, CHUNK_BYTES):
        for segments in _compute_segments(docs["text"], similarity):
            max_match_size = segments.sizes * similarity.union // similarity.common
            total_size = segments.sizes + (
                segments.band_tops if segments.visiting else max_match_size
            )
            is_eligible = np.diff(segments.cuts) > 0
            set_offsets = lengths_to_offsets(segments.sizes * is_eligible)
            set_a, set_b = (
                np.diff(lengths_to_offsets(hashes.view(np.int64))[set_offsets])
                for hashes in (segments.hashes, splitmix64(segments.hashes))
            )
            batch = pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "visiting": np.full(len(docs), segments.visiting),
                    "n_shingles": segments.sizes,
                    "set_a": set_a,
                    "set_b": set_b,
                    "max_differing": np.where(
                        is_eligible, similarity.max_differing(total_size), -1
                    ),
                    "keys": to_lists(segments.keys.view(np.int64), segments.cuts),
                }
            )
            yield batch.filter(is_eligible) if segments.visiting else batch


def _as_entries(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield index entries for each segment and its single-deletion variants (flagged ``cut``)."""
    for docs in iter_text_chunks(batches, CHUNK_BYTES):
        for segments in _compute_segments(docs["text"], similarity):
            n_segments = np.diff(segments.cuts)
            # A set only probes for matches up to its own size; larger sets will probe for it.
            total_size = segments.sizes + np.minimum(segments.sizes, segments.band_tops)
            spare_steps = 2 * n_segments - similarity.max_differing(total_size) - 1
            segment_indices = np.concatenate(
                [np.arange(len(segments.keys)), segments.slots]
            )
            doc_indices = np.repeat(np.arange(len(docs)), n_segments)[segment_indices]
            keys = np.concatenate(
                [segments.keys, segments.keys[segments.slots] - segments.hashes]
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "visiting": np.full(len(segment_indices), segments.visiting),
                    "spare_steps": spare_steps.astype(np.int32)[doc_indices],
                    "segment": (segment_indices - segments.cuts[doc_indices]).astype(
                        np.int32
                    ),
                    "cut": np.arange(len(segment_indices)) >= len(segments.keys),
                    "key": keys.view(np.int64),
                }
            )
