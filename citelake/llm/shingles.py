"""Word shingle sets: hashed for candidate generation, exact for verification.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields a single shingle of all its words, and a text with no words yields none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from citelake.llm.arrays import group_start_mask, splitmix64, expand_ranges
from citelake.llm.words import WHITESPACE_LOWER_TABLE, Words, hash_windows

# Shingles in at most this many texts are counted pairwise, the rest by matrix multiplication.
_FEW_TEXTS = 16
_COLUMNS_PER_PRODUCT = 2048


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each shingle, deduplicated within each text."""
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    padded, starts, text_indices = _pad_short_texts(words, words.hashes(), width)
    hashes = hash_windows(padded, width)[starts]
    keys = hashes ^ splitmix64(text_indices)
    order = np.argsort(keys)
    distinct_mask = np.empty(len(keys), bool)
    distinct_mask[order] = group_start_mask(keys[order])
    return text_indices[distinct_mask], hashes[distinct_mask]


def count_shared_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count per text and a matrix of pairwise intersection sizes.

    Entry ``[i, j]`` for ``i < j`` is the number of shingles the two texts share; all other entries
    are zero. Shingles are compared by their words, not by hash.
    """
    text_indices, shingle_ids = _assign_shingle_ids(texts, width)
    keys = np.sort(shingle_ids * len(texts) + text_indices)
    shingle_ids, text_indices = np.divmod(keys[group_start_mask(keys)], len(texts))
    doc_freq = np.bincount(shingle_ids)[shingle_ids]
    shared_counts = np.zeros((len(texts), len(texts)), np.int32)

    is_rare = (doc_freq > 1) & (doc_freq <= _FEW_TEXTS)
    columns = shingle_ids[is_rare]
    rows = text_indices[is_rare]
    for lag in range(1, min(_FEW_TEXTS, len(texts))):
        same_shingle = columns[lag:] == columns[:-lag]
        flat_indices = rows[:-lag][same_shingle] * len(texts) + rows[lag:][same_shingle]
        np.add.at(shared_counts.ravel(), flat_indices, np.int32(1))

    is_frequent = doc_freq > _FEW_TEXTS
    columns = np.cumsum(group_start_mask(shingle_ids[is_frequent])) - 1
    rows = text_indices[is_frequent]
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        shared_counts += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return np.bincount(text_indices, minlength=len(texts)), shared_counts


def _assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and a collision-free ID for its word sequence."""
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    codes, starts, text_indices = _pad_short_texts(words, words.codes() + 1, width)
    base = int(codes.max(initial=0)) + 1
    shingle_ids = codes[starts]
    for offset in range(1, width):
        if shingle_ids.max(initial=0) >= (1 << 62) // base:
            shingle_ids = _dictionary_encode(shingle_ids)
        shingle_ids = shingle_ids * base + codes[starts + offset]
    return text_indices, _dictionary_encode(shingle_ids)


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _pad_short_texts(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``values`` with short texts zero-padded, plus each shingle's start and text index."""
    n_pad = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = (
        np.insert(values, np.repeat(words.firsts[1:], n_pad), 0)
        if n_pad.any()
        else values
    )
    n_shingles = np.maximum(words.counts + n_pad - width + 1, 0)
    starts = words.firsts[:-1] + np.cumsum(n_pad) - n_pad
    return (
        padded,
        expand_ranges(starts, n_shingles),
        np.repeat(np.arange(len(n_shingles)), n_shingles),
    )
