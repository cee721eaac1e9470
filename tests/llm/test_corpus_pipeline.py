"""End-to-end tests of all five stages on synthetic documents, each with one injected defect."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from citelake.llm.corpus import TABLE_SCHEMAS
from tests.llm.texts import generate_sentence
from tests.rows import create_df


def write_input_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        create_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, library_ids
):
    rng = random.Random(12)
    clean_text, other_text, clean_prefix, benchmark_text, footer = (
        generate_sentence(rng, n) for n in (2000, 80, 200, 30, 8)
    )
    docs = [
        (1, f"{clean_text}\n{footer}"),
        (2, f"Home | News | Contact\n{other_text}\n{footer[1:]}"),
        (3, f"{clean_text}\n{footer}"),
        (4, f"Two more {clean_text}"),
        (5, f"{clean_prefix} {benchmark_text}"),
        (6, f"{benchmark_text} {generate_sentence(rng, 30)}"),
        (7, generate_sentence(rng, 90).replace(" ", "### ")),
        (8, None),
        (9, ""),
        (None, generate_sentence(rng, 90)),
        (1, f"{clean_text}\n{footer}"),
    ]
    data_dir = write_input_tables(
        spark, tmp_path, documents=docs, benchmark=[(1, benchmark_text)]
    )

    chunks_by_doc = defaultdict(dict)
    for row in corpus_pipeline.run(spark, data_dir).collect():
        token_ids = np.frombuffer(row.token_ids, row.dtype).tolist()
        for chunk in row.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start] = token_ids[
                chunk.offset : chunk.offset + chunk.length
            ]

    tokens_by_doc = {
        doc_id: sum((chunks[start] for start in sorted(chunks)), [])
        for doc_id, chunks in chunks_by_doc.items()
    }
    expected = {1: f"{clean_text}\n{footer}", 2: other_text, 5: f"{clean_prefix} ."}
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, documents=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
