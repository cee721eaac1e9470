"""Tests for vectorized word splitting, hashing and tokenization."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.arrays import slice_by_size
from citelake.llm.tokenizing import BYTE_BPE, WORD_BPE, Tokenizer
from citelake.llm.words import ALPHANUMERIC_LOWER_TABLE, WHITESPACE_TABLE, Words
from tests.llm.texts import ASCII_LOWER, spaced_words

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000aAsZéÉßÿ×\u0301Σ中😀1.,;:!?'_[\x00",
    "'ll",
    "<|endoftext|>",
]
text_lists = st.lists(
    st.none()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "  ", "long" * 9]), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@given(text_lists)
@settings(deadline=None)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    def split_alphanumeric(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    for byte_table, split in (
        (WHITESPACE_TABLE, spaced_words),
        (ALPHANUMERIC_LOWER_TABLE, split_alphanumeric),
    ):
        words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], byte_table)
        actual = [
            words.spelled(*bounds) for bounds in zip(words.firsts, words.firsts[1:])
        ]
        assert actual == [[word.encode() for word in split(text)] for text in texts]
        all_words = sum(actual, [])
        for keys in (words.hashes(), words.hashes(seed=1), words.codes()):
            assert (
                len(set(keys)) == len(set(all_words)) == len(set(zip(keys, all_words)))
            )


def test_chunks_are_bounded_except_for_a_single_large_text():
    texts = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(slice_by_size(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_cached_tokenization_matches_full_text_tokenization(spark, library_ids, file):
    tokenizer = Tokenizer(spark, file)

    @given(text_lists)
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), end_id=1)
        ids_per_text = [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert ids_per_text == [[*library_ids(text, file), 1] for text in texts]

    assert_matches_reference()


def test_tokenizer_with_multiword_tokens_receives_unsplit_text(spark, tmp_path):
    phrase_model = tokenizers.models.WordLevel(
        {"?": 0, "of the": 70_000}, unk_token="?"
    )
    tokenizers.Tokenizer(phrase_model).save(str(tmp_path / "phrases.json"))
    ids, _ = Tokenizer(spark, str(tmp_path / "phrases.json")).encode(
        pa.array(["of the", "", "of"])
    )
    assert ids.tolist() == [70_000, 0]
