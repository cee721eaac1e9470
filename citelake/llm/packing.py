"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelake.llm.arrays import from_binary, expand_ranges, to_binary
from citelake.llm.bin_slack import PieceGroup, Placement, plan_placements
from citelake.llm.corpus import deduplicate_by_key, read_corpus, with_arrow_columns
from citelake.llm.scratch import store
from citelake.llm.tokenizing import BYTE_BPE, Tokenizer

# Rank equal-length pieces in hash buckets so that a common length does not cause partition skew.
_PIECES_PER_BUCKET = 64
_MAX_BUCKETS = 4096
_PIECE_SCHEMA = "doc_id bigint, cut bigint, piece_length bigint, doc_tokens bigint, token_ids binary"
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys([*PieceGroup._fields, *Placement._fields[1:]], pa.int64())
)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_slack: int = 16,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` and ``token_ids``.

    Each document is tokenized, terminated with ``end_id``, and split into pieces of ``capacity``
    tokens plus a remainder. Pieces are packed across the whole corpus using minimum bin slack. A
    piece is split again only to fill a gap larger than ``max_slack``. Every token is assigned to
    exactly one sequence.

    Sequence IDs start at 0 and do not depend on input partitioning. ``pieces`` lists contiguous
    pieces with their ``offset``, ``doc_id``, ``start`` (in the document), ``length`` and
    ``doc_tokens``. ``token_ids`` holds raw integers of the NumPy type ``dtype``. Sequences are
    padded to ``capacity`` unless their length is a power of two, which is its own batch shape.

    A null or empty text yields only ``end_id``, and there is no limit on text length. Null and
    duplicate document IDs are resolved by ``deduplicate_by_key``. Other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_batches = partial(
        _split_into_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    pieces = store(texts.mapInArrow(split_batches, _PIECE_SCHEMA), "pieces").rows
    placements = store(_assign_placements(pieces, capacity, max_slack), "piece-places")

    bytes_per_token = tokenizer.dtype.itemsize
    pad_hex = np.array(pad_id, tokenizer.dtype).tobytes().hex()
    token_slice_expr = f"substring(token_ids, int(skip * {bytes_per_token} + 1), int(length * {bytes_per_token})) AS token_ids"
    piece_expr = (
        "struct(offset, doc_id, cut + skip AS start, length, doc_tokens) AS piece"
    )
    concat_tokens_expr = (
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids))"
    )
    padded_length_expr = f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity})"

    def join_placements(condition: str) -> DataFrame:
        joined = pieces.filter(condition).join(placements.for_join(), ["doc_id", "cut"])
        return joined.selectExpr(
            "sequence_id", f"struct({piece_expr}, {token_slice_expr}) AS part"
        )

    # A full-length piece is already a complete sequence, so it skips the shuffle on sequence_id.
    full_sequences = join_placements(f"piece_length = {capacity}").selectExpr(
        "sequence_id", "array(part) AS parts"
    )
    return (
        join_placements(f"piece_length < {capacity}")
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(part)) AS parts"))
        .union(full_sequences)
        .withColumn(
            "n_tokens", F.expr("aggregate(parts.piece.length, 0L, (sum, n) -> sum + n)")
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.piece AS pieces",
            f"'{tokenizer.dtype.str}' AS dtype",
            f"rpad({concat_tokens_expr}, int({padded_length_expr} * {bytes_per_token}), X'{pad_hex}') AS token_ids",
        )
    )


def list_pieces(sequences: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its token IDs as 32-bit integers."""

    def compute_checksums(token_ids: pa.Array, lengths: pa.Array) -> dict:
        ids, offsets = from_binary(token_ids, dtype)
        ids = ids.astype("<u4")
        pieces_per_sequence = (
            np.split(ids[start:], np.cumsum(piece_lengths))[:-1]
            for start, piece_lengths in zip(offsets, lengths.to_pylist())
        )
        return {
            "ids_crc32": [
                list(map(zlib.crc32, pieces)) for pieces in pieces_per_sequence
            ]
        }

    schema = pa.schema({"ids_crc32": pa.list_(pa.int64())})
    return (
        with_arrow_columns(
            sequences, compute_checksums, schema, "token_ids", "pieces.length"
        )
        .selectExpr("sequence_id", "inline(arrays_zip(pieces, ids_crc32))")
        .select("sequence_id", "pieces.*", "ids_crc32")
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_BPE
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's placement."""
    tokenizer = Tokenizer(spark, tokenizer_file)
    return list_pieces(pack(read_corpus(spark, data_dir), tokenizer), tokenizer.dtype)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs, ids, doc_offsets in tokenizer.encode_batches(batches, end_id):
        doc_tokens = np.diff(doc_offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        starts = expand_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()).take(doc_indices),
                "cut": starts,
                "piece_length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": to_binary(ids, piece_offsets),
            }
        )


def _assign_placements(pieces: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    """Assign pieces to sequences and offsets.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver.
    """
    histogram = dict(pieces.groupBy("piece_length").count().collect())
    plan = [
        (*placement.lot, *placement[1:])
        for placement in plan_placements(histogram, capacity, max_slack)
    ]
    placements = pa.Table.from_struct_array(
        pa.array(plan, pa.struct(_PLACEMENT_SCHEMA))
    )
    slot_index_expr = "(first_seat + rank - first_rank)"
    return (
        _rank_within_length(pieces, histogram)
        .join(
            F.broadcast(pieces.sparkSession.createDataFrame(placements)), "piece_length"
        )
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "doc_id",
            "cut",
            "skip",
            "length",
            f"first_sequence + {slot_index_expr} DIV per_sequence AS sequence_id",
            f"offset + {slot_index_expr} % per_sequence * length AS offset",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Hash bucketing also mixes the document order."""
    bucket_cols = ["piece_length", "lane"]
    counts = ", ".join(
        str(histogram.get(n, 0)) for n in range(max(histogram, default=0) + 1)
    )
    n_buckets_expr = f"least(ceil(array({counts})[int(piece_length)] / {_PIECES_PER_BUCKET}), {_MAX_BUCKETS})"
    bucketed = pieces.selectExpr(
        "doc_id",
        "cut",
        "piece_length",
        f"pmod(xxhash64(doc_id, cut), {n_buckets_expr}) AS lane",
    )
    bucket_offset_expr = (
        "sum(count) OVER (PARTITION BY piece_length ORDER BY lane) - count"
    )
    bucket_offsets = (
        bucketed.groupBy(bucket_cols)
        .count()
        .selectExpr(*bucket_cols, f"{bucket_offset_expr} AS lane_start")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_cols).orderBy("doc_id", "cut"))
        - 1
    )
    return bucketed.join(bucket_offsets, bucket_cols).withColumn(
        "rank", F.col("lane_start") + rank_in_bucket
    )
