"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

A sketch of all windows grows with the corpus, so it is sharded by hash and never collected or
broadcast. In the first pass, each block of documents sends each shard the relevant part of its
local sketch in sparse form. The shard merges these and reports the windows with an estimated count
of at least two. A count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so there
are no false negatives. The second pass groups only these candidates, by 128-bit fingerprint.

Each block deduplicates its windows locally before the shuffle, so a window that appears in every
document costs a shard only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    group_start_mask,
    splitmix64,
    expand_ranges,
    find_true_runs,
    iter_text_chunks,
    to_binary,
    expand_window_mask,
)
from citelake.llm.corpus import (
    deduplicate_by_key,
    read_corpus,
    get_temp_column_name,
    with_arrow_columns,
)
from citelake.llm.scratch import Workspace, store
from citelake.llm.words import (
    CHUNK_BYTES,
    WHITESPACE_TABLE,
    SPANS_TYPE,
    Words,
    hash_windows,
)
from citelake.runtime import PARTITIONS_SETTING

# Target bytes of input text per block and per shard.
BLOCK_BYTES = 8 << 20

# One odd multiplier per sketch row. Eight cells per window give about 0.2% false positives.
_SKETCH_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_CELLS_PER_WINDOW = 8
_SHARDS_PER_PARTITION = 4

_FINGERPRINT_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
# A shard request holds window keys and their positions. A message with a negative shard carries
# block metadata: its documents, its local marks, and pairs of positions that share the same mark.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "places": pa.binary(),
        "marks": pa.binary(),
    }
)
_MESSAGE_DDL = "shard bigint, block bigint, keys binary, places binary, marks binary"

RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "cleaned_text": pa.string(),
    }
)


def deduplicate_substrings(
    docs: DataFrame,
    width: int = 13,
    single_spaces: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from each text, adding the results as ``RESULT_SCHEMA`` columns.

    A window is ``width`` consecutive words, split on ASCII whitespace. A word is removed if it is
    in a window that also appears in the original text of a document with a smaller ``doc_id``.
    Repeats within a single document are kept. ``spans`` lists the removed word ranges.
    ``cleaned_text`` preserves whitespace unless ``single_spaces`` is set, in which case the
    remaining words are joined with single spaces.

    Null and empty texts have no words and are unchanged, and long texts are never truncated. Null
    and duplicate IDs are handled by ``deduplicate_by_key``, so documents never tie. Empty input
    returns no rows. Existing columns with the same name as a result column are replaced.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_key(docs)
    texts = docs.selectExpr("bigint(doc_id)", "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get(PARTITIONS_SETTING))
    n_shards = max(n_bytes // block_bytes, _SHARDS_PER_PARTITION * n_partitions)
    run_pass = partial(
        _mark_windows, width=width, n_shards=n_shards, block_bytes=block_bytes
    )

    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.store(run_pass(texts, _SKETCH_PASS), "suspected-windows")
        duplicates = store(
            run_pass(texts.join(candidates.for_join(), "doc_id"), _EXACT_PASS),
            "repeats",
        )

    marks_col = get_temp_column_name(docs)
    joined = docs.join(
        duplicates.for_join().withColumnRenamed("marks", marks_col), "doc_id", "left"
    )
    remove_spans = partial(
        _remove_marked_spans, width=width, single_spaces=single_spaces
    )
    return with_arrow_columns(
        joined.select(docs["*"], marks_col),
        remove_spans,
        RESULT_SCHEMA,
        "text",
        marks_col,
    ).drop(marks_col)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document."""
    cleaned = deduplicate_substrings(read_corpus(spark, data_dir), single_spaces=True)
    digest_sql = "sha2(coalesce(cleaned_text, ''), 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", digest_sql, "spans")


def counted_twice(addresses: np.ndarray) -> np.ndarray:
    """Merge sparse sketches and return a mask of entries with an estimated count of at least two.

    Each entry is one occurrence, and its 32-bit address determines its cell in every sketch row.
    """
    n_bits = min((_CELLS_PER_WINDOW * len(addresses)).bit_length(), 31)
    is_candidate = np.ones(len(addresses), bool)
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        cells = addresses * np.uint32(multiplier) >> 32 - n_bits
        sorted_cells = np.sort(cells)
        # The counters saturate at two.
        counters = np.zeros(1 << n_bits, np.uint8)
        counters[sorted_cells] = 1
        counters[sorted_cells[~group_start_mask(sorted_cells)]] = 2
        is_candidate &= counters[cells] == 2
    return is_candidate


def _seen_in_earlier_document(windows: np.ndarray) -> np.ndarray:
    order = np.lexsort((windows["low"], windows["high"]))
    sorted_windows = windows[order]
    is_group_start = group_start_mask(sorted_windows["high"], sorted_windows["low"])
    min_doc_ids = np.minimum.reduceat(
        sorted_windows["doc_id"], np.flatnonzero(is_group_start)
    )
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = (
        sorted_windows["doc_id"] > min_doc_ids[np.cumsum(is_group_start) - 1]
    )
    return is_duplicate


class _DedupPass(NamedTuple):
    """Settings for one pass: the window key type and the predicate a shard applies to its keys."""

    is_exact: bool
    key_type: np.dtype
    judge: Callable[[np.ndarray], np.ndarray]


_SKETCH_PASS = _DedupPass(False, np.dtype("<u4"), counted_twice)
_EXACT_PASS = _DedupPass(True, _FINGERPRINT_DTYPE, _seen_in_earlier_document)


def _mark_windows(
    texts: DataFrame, step: _DedupPass, width: int, n_shards: int, block_bytes: int
) -> DataFrame:
    """Run one pass and return a ``marks`` bitmap for each document with a marked window.

    The bitmap has one bit per word, set where a marked window starts.
    """
    build_requests = partial(
        _build_shard_requests,
        step=step,
        width=width,
        n_shards=n_shards,
        block_bytes=block_bytes,
    )

    def build_responses(messages: pa.Table) -> pa.Table:
        return _build_shard_responses(messages, step)

    # Sort so that task retries produce the same blocks and positions in a block follow ID order.
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(build_requests, _MESSAGE_DDL)
        .groupBy("shard")
        .applyInArrow(build_responses, _MESSAGE_DDL)
        .groupBy("block")
        .applyInArrow(_merge_marks_by_document, "doc_id bigint, marks binary")
    )


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch],
    step: _DedupPass,
    width: int,
    n_shards: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_chunks(batches, block_bytes):
        doc_ids = block["doc_id"].to_numpy()
        n_mark_bytes, positions, *hashes = _sort_windows_by_hash(block, step, width)
        byte_to_doc = np.repeat(np.arange(len(block), dtype=np.int32), n_mark_bytes)
        group_starts = np.flatnonzero(group_start_mask(*hashes))
        min_positions = np.minimum.reduceat(positions, group_starts)
        canonical_positions = np.repeat(
            min_positions, np.diff(group_starts, append=len(positions))
        )

        in_later_doc = (
            byte_to_doc[positions >> 3] != byte_to_doc[canonical_positions >> 3]
        )
        is_marked = np.zeros(8 * len(byte_to_doc), bool)
        is_marked[positions[in_later_doc]] = True
        if not step.is_exact:
            is_marked[canonical_positions[in_later_doc]] = True
        is_self_repeat = ~in_later_doc & (positions != canonical_positions)
        metadata = {
            "shard": -1 - int(splitmix64(doc_ids[:1])[0] % n_shards),
            "block": doc_ids[0],
            "keys": np.stack([doc_ids, n_mark_bytes]).tobytes(),
            "places": np.stack(
                [positions[is_self_repeat], canonical_positions[is_self_repeat]]
            ).tobytes(),
            "marks": np.packbits(is_marked).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([metadata], _MESSAGE_SCHEMA)

        high, *low = (part[group_starts] for part in hashes)
        if step.is_exact:
            keys = np.rec.fromarrays(
                [high, *low, doc_ids[byte_to_doc[min_positions >> 3]]], step.key_type
            )
        else:
            keys = high.astype(step.key_type)
        shards = ((high >> 32) * n_shards >> 32).view(np.int64)
        offsets = np.append(np.flatnonzero(group_start_mask(shards)), len(shards))
        yield _build_message_batch(
            shards[offsets[:-1]],
            doc_ids[0],
            to_binary(min_positions, offsets),
            to_binary(keys, offsets),
        )


def _sort_windows_by_hash(
    block: pa.RecordBatch, step: _DedupPass, width: int
) -> list[np.ndarray]:
    """Return each document's bitmap size in bytes, then window positions and hashes in hash order.

    A position is a bit index into the block's bitmap, in which every document is byte-aligned.
    """
    chunks, byte_offset = [], 0
    for chunk in iter_text_chunks([block], CHUNK_BYTES):
        words = Words.of(chunk["text"], WHITESPACE_TABLE)
        starts, text_indices = words.windows(width)
        word_hashes = [words.hashes()]
        if step.is_exact:
            is_candidate = _unpack_word_marks(words, chunk["marks"])[starts]
            starts, text_indices = starts[is_candidate], text_indices[is_candidate]
            word_hashes.append(words.hashes(seed=1))
        n_mark_bytes = -(-words.counts // 8)
        shifts = 8 * (byte_offset + lengths_to_offsets(n_mark_bytes)) - words.firsts
        hashes = (hash_windows(part, width)[starts] for part in word_hashes)
        chunks.append(
            (n_mark_bytes, (starts + shifts[text_indices]).astype("<u4"), *hashes)
        )
        byte_offset += n_mark_bytes.sum()

    n_mark_bytes, positions, *hashes = map(np.concatenate, zip(*chunks))
    order = np.argsort(hashes[0])
    return [n_mark_bytes, *(values[order] for values in (positions, *hashes))]


def _build_shard_responses(messages: pa.Table, step: _DedupPass) -> pa.Table:
    shard = messages["shard"][0].as_py()
    if shard < 0:
        return messages
    keys, offsets = from_binary(messages["keys"].combine_chunks(), step.key_type)
    positions, _ = from_binary(messages["places"].combine_chunks(), "<u4")
    is_marked = step.judge(keys)
    offsets = lengths_to_offsets(is_marked)[offsets]
    responses = _build_message_batch(
        shard, messages["block"].to_numpy(), to_binary(positions[is_marked], offsets)
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _build_message_batch(
    shard: np.ndarray | int,
    block: np.ndarray | int,
    positions: pa.Array,
    keys: pa.Array | None = None,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(positions), pa.binary())
    routing_columns = (
        np.full(len(positions), value, np.int64) for value in (shard, block)
    )
    return pa.record_batch(
        [*routing_columns, keys or nulls, positions, nulls], _MESSAGE_SCHEMA
    )


def _merge_marks_by_document(messages: pa.Table) -> pa.Table:
    is_metadata = messages["shard"].to_numpy() < 0
    (metadata,) = messages.filter(is_metadata).to_pylist()
    doc_ids, n_mark_bytes = np.frombuffer(metadata["keys"], np.int64).reshape(2, -1)
    repeat_positions, canonical_positions = np.split(
        np.frombuffer(metadata["places"], "<u4"), 2
    )

    mark_bits = np.unpackbits(np.frombuffer(metadata["marks"], np.uint8))
    mark_bits[
        from_binary(messages["places"].filter(~is_metadata).combine_chunks(), "<u4")[0]
    ] = 1
    mark_bits[repeat_positions] = mark_bits[canonical_positions]
    marks = np.packbits(mark_bits)
    offsets = lengths_to_offsets(n_mark_bytes)
    has_marks = np.diff(lengths_to_offsets(marks > 0)[offsets]) > 0
    return pa.table({"doc_id": doc_ids, "marks": to_binary(marks, offsets)}).filter(
        has_marks
    )


def _unpack_word_marks(words: Words, marks: pa.Array) -> np.ndarray:
    packed, offsets = from_binary(marks, np.uint8)
    n_bits = np.where(np.diff(offsets) > 0, words.counts, 0)
    is_marked = np.zeros(len(words), bool)
    is_marked[expand_ranges(words.firsts[:-1], n_bits)] = np.unpackbits(packed)[
        expand_ranges(8 * offsets[:-1], n_bits)
    ]
    return is_marked


def _remove_marked_spans(
    texts: pa.Array, marks: pa.Array, width: int, single_spaces: bool
) -> dict:
    words = Words.of(texts, WHITESPACE_TABLE)
    is_removed = expand_window_mask(_unpack_word_marks(words, marks), width)
    n_removed = words.count_per_text(is_removed)
    spans = [
        list(zip(*find_true_runs(is_removed[start:end]))) if n else []
        for start, end, n in zip(words.firsts, words.firsts[1:], n_removed)
    ]
    cleaned = (
        words.text_without(index, text_spans) for index, text_spans in enumerate(spans)
    )
    if single_spaces:
        cleaned = (b" ".join(text.split()) for text in cleaned)
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": spans,
        "cleaned_text": pa.array(list(cleaned), pa.string(), mask=is_null),
    }
