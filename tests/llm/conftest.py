from __future__ import annotations

import os
from functools import cache

import pytest
import tokenizers

from citelake.llm import scratch
from citelake.llm.tokenizing import BYTE_BPE, TOKENIZER_DIR_ENV_VAR, Tokenizer


@pytest.fixture
def large_data_plans(configure, monkeypatch):
    """Disable broadcast joins to force the query plans used for large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark, BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes a full text directly with ``tokenizers``."""

    @cache
    def load_tokenizer(filename: str) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        )

    def encode(text: str | None, filename: str = BYTE_BPE) -> list[int]:
        return load_tokenizer(filename).encode(text or "", add_special_tokens=False).ids

    return cache(encode)
