"""Encoding texts with the ``tokenizers`` library, without encoding any common word twice.

Most of a corpus is the same words over and over. Texts are cut at places where the tokenizer would
cut them too, and only the pieces that a worker does not remember go to the library.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import tokenizers

from citelake.llm.arrays import make_byte_reader, from_binary, splitmix64, to_binary

# The remembered pieces take at most about 100 MB per worker.
_SLOT_BITS = 21
_MAX_POOLED_IDS = 12_000_000
_KEY_BYTES = 24

# Bytes that start a character that is no white space, ASCII letters, and signs that end a word.
_VISIBLE, _LETTER, _WORD_END = (
    bytes(bool(re.match(pattern, bytes([code]))) for code in range(256))
    for pattern in (
        rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]",
        rb"[A-Za-z]",
        rb"[.,;:!?#$%&*)\n]",
    )
)
# A word of Latin-1 letters reaches the model whole, and is only respelled letter by letter before.
_PLAIN_WORD = re.compile(" ?(?:[A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ]+|[A-ZÀ-ÖØ-Þ]+)")
_PROBE_TEXT = "It's  one, two.\n\n Three:\t4,5 e.g. Été ; a\nb   (c)? 'd'!  12 中 文 groß ALL## of the  "


class PieceEncoder:
    """Gives the ids that the library gives for whole texts with ``add_special_tokens=False``."""

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._dtype = dtype
        letters = (
            chr(code) for code in range(256) if _PLAIN_WORD.fullmatch(f"{chr(code)}a")
        )
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }
        self._forget()

        # A tokenizer that joins words, or marks the start of a text, gets whole texts.
        added = (
            token.content for token in self._library.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f" a  {token}  b" for token in added)
        self._may_cut = self._by_pieces(pa.array([probe]))[0].tolist() == self._whole(
            probe
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds among them. Null is empty."""
        if self._may_cut:
            return self._by_pieces(texts)
        ids = [self._whole(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain(*ids), self._dtype), np.cumsum([0, *map(len, ids)])

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) + len(self._pool_bounds) > _MAX_POOLED_IDS:
            self._forget()
        data, text_cuts = from_binary(texts, np.uint8)
        cuts = _find_piece_offsets(data, text_cuts)
        entries = self._entries(data, cuts)
        buffers = [None, pa.py_buffer(self._pool_bounds), pa.py_buffer(self._pool)]
        pooled = pa.Array.from_buffers(pa.binary(), len(self._pool_bounds) - 1, buffers)
        ids, id_cuts = from_binary(pooled.take(entries), self._dtype)
        return ids, id_cuts[np.searchsorted(cuts, text_cuts)]

    def _forget(self) -> None:
        """Start with an empty pool of encoded pieces, and an empty table to find them in it.

        A slot holds the last piece that hashed to it: its bytes, and then its length and entry.
        """
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)
        self._pool, self._pool_bounds = array(self._dtype.char), array("i", [0])

    def _entries(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Each piece's entry in the pool, after the missing ones are added."""
        read = make_byte_reader(data.tobytes())
        lengths = np.diff(cuts)
        keys = np.zeros((_KEY_BYTES // 8, len(lengths)), np.uint64)
        keys[0] = read(cuts[:-1], lengths)
        hashes = splitmix64(keys[0])
        for part, done in zip(keys[1:], range(8, _KEY_BYTES, 8)):
            longer = np.flatnonzero(lengths > done)
            part[longer] = read(cuts[longer] + done, lengths[longer] - done)
            hashes[longer] = splitmix64(hashes[longer] ^ part[longer])
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)

        *held, tags = self._slots.take(slots, axis=0).T
        lengths = lengths.view(np.uint64)
        entries = tags & 0xFFFFFFFF
        differs = [
            *map(np.not_equal, held, keys),
            tags >> 32 != lengths,
            lengths > _KEY_BYTES,
        ]
        missing = np.flatnonzero(np.logical_or.reduce(differs))

        new = to_binary(data, cuts).view(pa.string()).take(missing).dictionary_encode()
        entries[missing] = len(self._pool_bounds) - 1 + new.indices.to_numpy()
        self._add_to_pool(new.dictionary.to_numpy(zero_copy_only=False))
        tags = lengths[missing] << 32 | entries[missing]
        self._slots[slots[missing]] = np.column_stack([*keys[:, missing], tags])
        return entries

    def _add_to_pool(self, pieces: np.ndarray) -> None:
        tokenize = self._library.model.tokenize
        encoded = [
            (
                [token.id for token in tokenize(piece.translate(self._spelling))]
                if _PLAIN_WORD.fullmatch(piece)
                else self._whole(piece)
            )
            for piece in pieces
        ]
        self._pool.extend(chain.from_iterable(encoded))
        n_bytes = (len(ids) * self._pool.itemsize for ids in encoded)
        self._pool_bounds.extend(accumulate(n_bytes, initial=self._pool_bounds.pop()))

    def _whole(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._library.normalizer
        splitter = self._library.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        if splitter is None:
            return letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(letter))


def _find_piece_offsets(data: np.ndarray, text_cuts: np.ndarray) -> np.ndarray:
    """Cut at texts, at the space before a word, after a lone line feed, and at a word's end."""
    raw = data.tobytes()
    visible, letter, word_end = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_VISIBLE, _LETTER, _WORD_END)
    )
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == ord(" ")) & visible[1:]
    cut[text_cuts - 1] = False
    cut[2:-1] |= visible[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
    cut[1:-1] |= letter[:-1] & word_end[1:]
    cut[text_cuts] = True
    return np.flatnonzero(cut)
