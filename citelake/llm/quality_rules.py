"""Rule-based quality filtering: remove failing lines, then drop documents that lost too much."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm.arrays import (
    lengths_to_offsets,
    group_start_mask,
    splitmix64,
    duplicate_mask,
    to_lists,
    expand_window_mask,
)
from citelake.llm.corpus import read_corpus, with_arrow_columns, replace_text
from citelake.llm.words import WHITESPACE_TABLE, Words, hash_windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Patterns for sentence endings and for separators between menu entries.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]|:\s*$"""
_MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

LINE_RULES = (
    "unpunctuated",
    "punctuation_noise",
    "shouting",
    "navigation",
    "boilerplate",
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("n_removed_lines", pa.int64()),
        ("lost_chars", pa.int64()),
        *((f"n_{rule}", pa.int64()) for rule in LINE_RULES),
        ("cleaned_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Both patterns are case-insensitive RE2 expressions.

    A non-blank line is removed if it violates any of these rules:

    - ``unpunctuated``: it contains no sentence ending;
    - ``punctuation_noise``: it has at least ``min_signs`` ASCII punctuation characters, making up
      more than ``max_sign_share`` of its non-whitespace characters;
    - ``shouting``: the same check for uppercase letters, using ``max_capital_share``;
    - ``navigation``: it is a menu label, or three or more delimited entries averaging at most
      ``max_entry_words`` words;
    - ``boilerplate``: it matches ``stock_phrases`` and has at most ``max_boilerplate_words`` words.
    """

    min_signs: int = 6
    max_sign_share: float = 0.2
    max_capital_share: float = 0.6
    max_entry_words: int = 3
    menu_labels: str = (
        "home|menu|search|next|previous|back to top|read more|share|log ?in|sign (in|up)"
        "|skip to (main )?content"
    )
    stock_phrases: str = (
        "all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)"
        "|uses? (of )?cookies|enable javascript|subscribe to our newsletter|lorem ipsum"
    )
    max_boilerplate_words: int = 40
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``RESULT_SCHEMA`` columns, computed from each row's ``text`` without a shuffle.

    The counts describe the original text: words split on ASCII whitespace, word characters,
    ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words in a repeated trigram.
    ``base_failed`` flags text that is too short or too repetitive. ``cleaned_text`` omits lines
    that violate a rule, and ``n_<rule>`` counts the violations. A document is ``kept`` unless it
    failed the base checks or lost more than ``max_lost_share`` of its word characters.

    Every row is evaluated independently and returned, including duplicates and rows with null IDs.
    Null and empty texts have no words, are not ``kept`` and remain unchanged. Texts are never
    truncated, empty input returns no rows, and existing result columns are overwritten.
    """
    return with_arrow_columns(
        docs, partial(_assess_texts, rules=rules), RESULT_SCHEMA, "text"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with the input columns and cleaned text."""
    passing_docs = assess_quality(
        docs.select(F.struct("*").alias("doc"), "text"), rules
    ).filter("kept")
    cleaned = passing_docs.select(
        F.col("doc").withField("text", F.col("cleaned_text")).alias("doc")
    )
    return replace_text(cleaned.select("doc.*"), F.col("text"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, cleaned text and a pass/fail flag for each document in the corpus."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *RESULT_SCHEMA.names
    )


class _LineFeatures:
    """Per-line features for the quality rules, flattened across a batch of texts."""

    def __init__(self, texts: pa.Array, words: Words) -> None:
        lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
        self.texts = lines_per_text.flatten()
        self.firsts = lines_per_text.offsets.to_numpy()
        self._raw = words.raw
        n_bytes = pc.binary_length(self.texts).to_numpy()
        self._starts = lengths_to_offsets(n_bytes + 1)
        word_offsets = np.searchsorted(words.starts, self._starts)
        self.n_words = np.diff(word_offsets)
        n_spaces = n_bytes - np.diff(
            lengths_to_offsets(words.ends - words.starts)[word_offsets]
        )
        self.word_chars = pc.utf8_length(self.texts).to_numpy() - n_spaces

    def count(self, ascii_characters: str) -> np.ndarray:
        table = bytes(chr(code) in ascii_characters for code in range(256))
        positions = np.flatnonzero(np.frombuffer(self._raw.translate(table), bool))
        return np.diff(np.searchsorted(positions, self._starts))

    def contain(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self.texts, pattern, ignore_case=True)
        return matches.to_numpy(zero_copy_only=False)

    def repeat_an_earlier_one(self) -> np.ndarray:
        doc_indices = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        line_keys = (
            doc_indices << 32 | self.texts.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.ones(len(line_keys), bool)
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        return is_duplicate

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.firsts])

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_lists(
                self.texts.filter(keep_mask), lengths_to_offsets(keep_mask)[self.firsts]
            ),
            "\n",
        )


def _find_rule_violations(
    lines: _LineFeatures, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Return a mask of violating lines for each of ``LINE_RULES``. Blank lines always pass."""

    def exceeds_char_ratio(characters: str, max_ratio: float) -> np.ndarray:
        counts = lines.count(characters)
        return (counts >= rules.min_signs) & (counts > max_ratio * lines.word_chars)

    n_entries = pc.count_substring_regex(lines.texts, _MENU_SEPARATOR).to_numpy() + 1
    is_menu = (n_entries >= 3) & (
        lines.n_words < n_entries * (rules.max_entry_words + 1)
    )
    is_short = lines.n_words <= rules.max_boilerplate_words
    return {
        "unpunctuated": (lines.n_words > 0) & ~lines.contain(_SENTENCE_END),
        "punctuation_noise": exceeds_char_ratio(
            string.punctuation, rules.max_sign_share
        ),
        "shouting": exceeds_char_ratio(string.ascii_uppercase, rules.max_capital_share),
        "navigation": is_menu
        | lines.contain(rf"^[^\pL\pN]*({rules.menu_labels})[^\pL\pN]*$"),
        "boilerplate": is_short & lines.contain(rules.stock_phrases),
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    window_starts, doc_indices = words.windows(REPEAT_WINDOW)
    keys = hash_windows(words.hashes(), REPEAT_WINDOW)[window_starts] ^ splitmix64(
        doc_indices
    )
    order = np.argsort(keys)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[window_starts[order[duplicate_mask(group_start_mask(keys[order]))]]] = (
        True
    )
    return expand_window_mask(is_repeated, REPEAT_WINDOW)


def _assess_texts(texts: pa.Array, rules: QualityRules) -> dict:
    words = Words.of(texts, WHITESPACE_TABLE)
    lines = _LineFeatures(texts, words)
    violations = _find_rule_violations(lines, rules)
    is_removed = np.logical_or.reduce(list(violations.values()))

    n_words = words.counts
    n_repeat_words = words.count_per_text(_repeated_window_mask(words))
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    word_chars = lines.sum_per_text(lines.word_chars)
    lost_chars = lines.sum_per_text(lines.word_chars * is_removed)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.sum_per_text(lines.count(SYMBOLS)),
        "n_dup_lines": lines.sum_per_text(
            lines.repeat_an_earlier_one() & (lines.n_words > 0)
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_chars <= rules.max_lost_share * word_chars),
        "n_removed_lines": lines.sum_per_text(is_removed),
        "lost_chars": lost_chars,
        **{f"n_{rule}": lines.sum_per_text(violations[rule]) for rule in LINE_RULES},
        "cleaned_text": pc.if_else(texts.is_valid(), lines.joined(~is_removed), None),
    }
