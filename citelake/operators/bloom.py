"""A distributed Bloom filter stored as a table, so it does not have to fit on one machine.

Each key hashes to one block of four 64-bit words and sets two bits in each word. The filter is
built by aggregating by block and probed by joining on it. At 16 keys per 40-byte row, it uses
2.5 bytes per key and has a false positive rate of about 1 in 700.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16
SPARE_BLOCKS = 1024
_WORDS = range(4)


def compute_block_count(n_keys: int) -> int:
    """Return the number of blocks to allocate for ``n_keys`` keys."""
    return n_keys // KEYS_PER_BLOCK + SPARE_BLOCKS


def build_filter(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter on ``key`` and return its non-empty blocks."""
    return df.groupBy(F.expr(_block_index_expr(key, n_blocks))).agg(
        *(
            F.expr(f"bit_or({_bit_mask_expr(key, word)}) AS word{word}")
            for word in _WORDS
        )
    )


def probe_filter(
    df: DataFrame, key: str, blocks: DataFrame, n_blocks: int, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only for keys definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"({_bit_mask_expr(key, word)} & ~word{word}) = 0" for word in _WORDS
    )
    return (
        df.selectExpr("*", _block_index_expr(key, n_blocks))
        .join(blocks, "block", "left")
        .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS {output_col}")
    )


def _block_index_expr(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks}) AS block"


def _bit_mask_expr(key: str, word: int) -> str:
    """Return SQL for a mask of two bits, selected by this word's 12-bit slice of a second hash."""
    positions = (
        f"int(shiftright(xxhash64({key}, 1), {12 * word + offset}) & 63)"
        for offset in (0, 6)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
