"""Tests for token files and their Stream VByte encoding. File corruption is simulated."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import stream_vbyte
from citelake.llm.token_files import (
    MANIFEST,
    decode_file,
    export_token_files,
    read_token_files,
    write_token_files,
)
from citelake.llm.tokenizing import WORD_BPE
from tests.llm.texts import (
    dedupe_docs_by_id,
    create_documents_df,
    make_edge_case_docs,
    read_sample_rows,
)
from tests.rows import fail_first_task_attempts, values


def test_encodes_lengths_in_separate_control_bytes():
    numbers = np.array([1, 0x0302, 0x060504, 0x0A090807, 11])
    assert stream_vbyte.encode(numbers) == (
        bytes([0b11100100, 0]),
        bytes([*range(1, 12), 0, 0, 0]),
    )


@given(st.lists(st.integers(0, 70_000), max_size=40), st.sampled_from([1, 9000]))
@settings(deadline=None, max_examples=40)
def test_stream_vbyte_round_trip(numbers, repeats):
    ranks = np.array(numbers * repeats, "<u4")
    lookup_table = np.arange(70_001)[::-1]
    streams = (np.frombuffer(stream, np.uint8) for stream in stream_vbyte.encode(ranks))
    assert np.array_equal(
        stream_vbyte.decode(*streams, len(ranks), lookup_table), lookup_table[ranks]
    )


def test_edge_cases_round_trip_with_task_retries(
    spark, tokenizer, library_ids, out_dir
):
    docs = make_edge_case_docs() + [(n, "the the cat " * n) for n in range(30)]
    ids_by_doc = {
        doc_id: [*library_ids(text), 1]
        for doc_id, text in dedupe_docs_by_id(docs).items()
    }

    write_token_files(
        fail_first_task_attempts(create_documents_df(spark, docs)),
        tokenizer,
        out_dir,
        tokens_per_file=100,
    )

    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert values(read_token_files(spark, out_dir)) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    frequency = Counter(n for token_ids in ids_by_doc.values() for n in token_ids)
    ids_by_rank = json.loads(Path(out_dir, MANIFEST).read_text())["ids_by_rank"]
    assert ids_by_rank == sorted(frequency, key=lambda n: (-frequency[n], n))

    contents = [file.read_bytes() for file in sorted(Path(out_dir).glob("*.bin"))]
    decoded_files = [
        decode_file(content, np.array(ids_by_rank, "<u4")) for content in contents
    ]
    assert [
        doc_id for file in decoded_files for doc_id in file["doc_id"].to_pylist()
    ] == list(ids_by_doc)
    assert sum(map(len, contents)) < 2 * frequency.total()
    with pytest.raises(ValueError, match="damaged"):
        decode_file(contents[0][:-9], np.array(ids_by_rank))
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, docs), tokenizer, out_dir)


def test_empty_input_writes_only_manifest(spark, tokenizer, out_dir):
    write_token_files(create_documents_df(spark, []), tokenizer, out_dir)
    assert [file.name for file in Path(out_dir).glob("[!.]*")] == [MANIFEST]
    assert read_token_files(spark, out_dir).collect() == []


def test_sample_data_matches_reference_tokenizer(
    spark, sample_dir, library_ids, out_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*library_ids(text, WORD_BPE), 1], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert values(export_token_files(spark, sample_dir, out_dir)) == expected
    assert len(list(Path(out_dir, "tokens").glob("*.bin"))) > 1
