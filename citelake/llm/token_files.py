"""Read and write a tokenised corpus as compact binary files.

Token IDs are remapped to their corpus frequency rank, so the 256 most frequent take one data byte.
The output folder contains ``manifest.json``, which lists token IDs by rank and is written last, and
``tokens-<start>.bin`` files. Reading the files in name order yields documents in ascending ID
order. All integers are little-endian. File layout (sizes in bytes):

    header: "SVB1", CRC-32 of the body (4), token count of all earlier files (8), document count (8)
    body: document IDs (8 each), per-document token counts (4 each), control bytes, data bytes
    trailer: a line feed
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.folders import Folder
from citelake.layout import OutputLayout
from citelake.llm import stream_vbyte
from citelake.llm.arrays import lengths_to_offsets, slice_by_size, to_binary
from citelake.llm.corpus import deduplicate_by_key, read_corpus
from citelake.llm.scratch import Workspace
from citelake.llm.tokenizing import WORD_BPE, Tokenizer

MANIFEST = "manifest.json"

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sIQQ"
_BATCH_BYTES = 4 << 20
_BLOCK_SCHEMA = (
    "shard bigint, before bigint, n_tokens bigint, doc_ids binary, lengths binary, ids binary, "
    "distinct_ids array<bigint>, counts array<bigint>"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    end_id: int = 1,
    tokens_per_file: int = 8_000_000,
) -> None:
    """Write each document's token IDs, followed by ``end_id``, to a new or empty ``folder``.

    Texts are shuffled once, into ``doc_id`` order, and tokenised once. ``tokens_per_file`` is a
    soft limit, and documents are never split across files. Writes go through Spark's output
    committer, so failed tasks leave no partial files. The folder is unreadable without a manifest.

    Null and empty texts produce only ``end_id``, and there is no length limit. Null and duplicate
    document IDs are handled by ``deduplicate_by_key``. Other columns are ignored, and empty input
    produces only a manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    partitioned = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id)", "text")
    ).repartitionByRange("doc_id")
    tokenize = partial(
        _tokenize_into_blocks, tokenizer=tokenizer, end_id=end_id, limit=tokens_per_file
    )

    with Workspace(spark) as workspace:
        tokenized = partitioned.sortWithinPartitions("doc_id").mapInArrow(
            tokenize, _BLOCK_SCHEMA
        )
        blocks = workspace.store(tokenized, "token-blocks").rows
        ids_by_rank = _rank_ids_by_frequency(blocks)
        ranks = np.zeros(max([0, *ids_by_rank]) + 1, tokenizer.dtype)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        shard_sizes = dict(sorted(blocks.groupBy("shard").sum("n_tokens").collect()))
        shard_starts = dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        )

        encode_files = partial(
            _encode_file_batches, ranks=ranks, shard_starts=shard_starts
        )
        contents = blocks.select("shard", "before", "doc_ids", "lengths", "ids")
        target.write_files(
            contents.mapInArrow(encode_files, "name string, content binary")
        )

    manifest = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "n_tokens": sum(shard_sizes.values()),
        "ids_by_rank": ids_by_rank,
    }
    target.create_text(MANIFEST, json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` holds the original
    tokenizer IDs as raw little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(Folder(spark, folder).read_text(MANIFEST))
    decode_files = partial(
        _decode_file_batches, ids_by_rank=np.array(manifest["ids_by_rank"], "<u4")
    )
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="tokens-*.bin").select(
        "content"
    )
    docs = files.mapInArrow(
        decode_files, "doc_id bigint, start bigint, token_ids binary"
    )
    return docs.selectExpr(
        "doc_id", "start", "length(token_ids) DIV 4 AS n_tokens", "token_ids"
    )


def decode_file(content: bytes, ids_by_rank: np.ndarray) -> pa.RecordBatch:
    """Decode one token file into a batch of documents. Data loaders can also call this directly.

    Raises ``ValueError`` if the content is corrupt or is not a token file.
    """
    body = np.frombuffer(content, np.uint8)[struct.calcsize(_HEADER_FORMAT) : -1]
    if not len(body) or struct.unpack_from(_HEADER_FORMAT, content)[:2] != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise ValueError("this is no token file, or it is damaged")
    start, n_docs = struct.unpack_from(_HEADER_FORMAT, content)[2:]
    doc_ids, lengths, encoded = np.split(body, [8 * n_docs, 12 * n_docs])
    offsets = lengths_to_offsets(lengths.view("<u4"))
    controls, data = np.split(encoded, [-(-offsets[-1] // 4)])
    token_ids = stream_vbyte.decode(controls, data, offsets[-1], ids_by_rank)
    return pa.record_batch(
        {
            "doc_id": doc_ids.view("<i8").copy(),
            "start": start + offsets[:-1],
            "token_ids": to_binary(token_ids, offsets),
        }
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str = WORD_BPE,
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    folder = OutputLayout.at(spark, out_dir).folder("tokens")
    write_token_files(
        read_corpus(spark, data_dir), Tokenizer(spark, tokenizer_file), folder
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def _rank_ids_by_frequency(blocks: DataFrame) -> list[int]:
    """Return the observed token IDs, most frequent first.

    The number of rows collected to the driver is bounded by the vocabulary size.
    """
    totals = (
        blocks.selectExpr("inline(arrays_zip(distinct_ids, counts)) AS (id, n)")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return [
        row.id for row in sorted(totals.collect(), key=lambda row: (-row.n, row.id))
    ]


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per output file, containing its token IDs and their frequencies."""
    chunks, token_offset, n_tokens = [], 0, 0
    for docs, token_ids, offsets in tokenizer.encode_batches(batches, end_id):
        chunks.append(
            (
                docs["doc_id"].to_numpy().astype("<i8"),
                np.diff(offsets).astype("<u4"),
                token_ids,
            )
        )
        n_tokens += len(token_ids)
        if n_tokens >= limit:
            yield _build_block(chunks, token_offset)
            chunks = []
            token_offset = token_offset + n_tokens
            n_tokens = 0
    if chunks:
        yield _build_block(chunks, token_offset)


def _build_block(
    chunks: list[tuple[np.ndarray, ...]], token_offset: int
) -> pa.RecordBatch:
    doc_ids, lengths, token_ids = zip(*chunks)
    n_ids = max(int(chunk.max()) for chunk in token_ids) + 1
    counts = sum(np.bincount(chunk, minlength=n_ids) for chunk in token_ids)
    block = {
        "shard": TaskContext.get().partitionId(),
        "before": token_offset,
        "n_tokens": sum(map(len, token_ids)),
        "doc_ids": b"".join(doc_ids),
        "lengths": b"".join(lengths),
        "ids": b"".join(token_ids),
        "distinct_ids": np.flatnonzero(counts),
        "counts": counts[counts > 0],
    }
    return pa.RecordBatch.from_pylist([block])


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray, shard_starts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, token_offset, doc_ids, lengths, token_ids in zip(*batch.columns):
            encoded = stream_vbyte.encode(
                ranks[np.frombuffer(token_ids.as_buffer(), ranks.dtype)]
            )
            body = b"".join([doc_ids.as_py(), lengths.as_py(), *encoded])
            start = shard_starts[shard.as_py()] + token_offset.as_py()
            n_docs = doc_ids.as_buffer().size // 8
            header = struct.pack(
                _HEADER_FORMAT, _MAGIC, zlib.crc32(body), start, n_docs
            )
            yield pa.record_batch(
                {"name": [f"tokens-{start:018d}.bin"], "content": [header + body]}
            )


def _decode_file_batches(
    batches: Iterator[pa.RecordBatch], ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            docs = decode_file(content.as_buffer(), ids_by_rank)
            yield from (
                docs[rows] for rows in slice_by_size(docs["token_ids"], _BATCH_BYTES)
            )
