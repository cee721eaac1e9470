"""Vectorized tokenization that stores words as offsets into one buffer, not as Python strings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from citelake.llm.arrays import (
    lengths_to_offsets,
    make_byte_reader,
    from_binary,
    splitmix64,
    expand_ranges,
    find_true_runs,
    to_binary,
)

# Text chunk size, chosen so that the derived arrays fit in the CPU caches.
CHUNK_BYTES = 512 << 10

# Word spans, indexed relative to the start of their text.
SPANS_TYPE = pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))

_SPACE_BYTE = 0x20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Longer words are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = re.sub(b"[%s]" % separators, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
WHITESPACE_TABLE = _build_translation_table(rb"\x20\x09-\x0D", fold_case=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(rb"\x20\x09-\x0D", fold_case=True)
# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    rb"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F", fold_case=True
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``raw`` holds the texts as UTF-8, each followed by a line feed, and ``text_starts`` holds their
    offsets. ``normal`` is ``raw`` after applying the translation table. Word ``i`` spans
    ``starts[i]:ends[i]`` in both buffers, and text ``t`` has words ``firsts[t]:firsts[t + 1]``.
    """

    raw: bytes
    normal: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize ``texts``. A null text has no words."""
        data, offsets = from_binary(texts, np.uint8)
        raw = np.insert(data, offsets[1:], ord("\n")).tobytes()
        normalized = raw.translate(translation_table)
        starts, ends = find_true_runs(
            np.frombuffer(normalized, np.uint8) != _SPACE_BYTE
        )
        text_starts = offsets + np.arange(len(offsets))
        return cls(
            raw,
            normalized,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def spelled(self, first: int, end: int) -> list[bytes]:
        """Return the normalized words from index ``first`` to ``end`` (exclusive)."""
        return (
            self.normal[self.starts[first] : self.ends[end - 1]].split()
            if end > first
            else []
        )

    def text_without(self, text_index: int, spans: Sequence[tuple[int, int]]) -> bytes:
        """Return one raw text, removing the bytes from the first to the last word of each span."""
        first_word = self.firsts[text_index]
        text_end = self.text_starts[text_index + 1] - 1
        starts = [
            self.text_starts[text_index],
            *(self.ends[first_word + end - 1] for _, end in spans),
        ]
        stops = [*(self.starts[first_word + first] for first, _ in spans), text_end]
        return b"".join(self.raw[start:stop] for start, stop in zip(starts, stops))

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.firsts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return expand_ranges(self.firsts[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each normalized word, deterministic across tasks."""
        read_bytes = make_byte_reader(self.normal)
        lengths = self.ends - self.starts
        salts = (lengths + (seed << 32)).view(np.uint64) * _HASH_MULTIPLIER
        hashes = splitmix64(salts ^ read_bytes(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending] ^ read_bytes(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self.normal[self.starts[word_index] : self.ends[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the normalized words: codes are equal if and only if the words are."""
        word_bytes = np.frombuffer(self.normal.replace(b" ", b""), np.uint8)
        words = to_binary(word_bytes, lengths_to_offsets(self.ends - self.starts))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + n_windows]
    return splitmix64(hashes)
