"""Encode text as token IDs in Spark tasks, using a ``tokenizers`` definition file."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from citelake.llm.arrays import iter_text_chunks
from citelake.llm.piece_encoder import PieceEncoder
from citelake.llm.words import CHUNK_BYTES

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


class Tokenizer:
    """A tokenizer for Spark tasks. Its definition (a few MB) is read on the driver and broadcast.

    ``path`` is absolute, or relative to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.n_ids = (
            max(tokenizers.Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text.

        The IDs match the ``tokenizers`` output for the full text with ``add_special_tokens=False``.
        Null texts are treated as empty. If given, ``end_id`` is appended to each text.
        """
        # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"], self.dtype)
        token_ids, offsets = state["encoder"].encode(texts)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch], end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode ``text`` in size-bounded chunks, yielding ``(chunk, token_ids, offsets)``."""
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield chunk, *self.encode(chunk["text"], end_id)
