"""Synthetic test documents, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import create_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_place",
    "doc",
    "count",
    "lines",
    "line",
    "marks",
    "key",
    "n_words",
    "length",
)

Docs = list[tuple[int | None, str | None]]


def generate_sentence(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a sentence of random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words)) + "."


def make_edge_case_docs() -> Docs:
    """Build edge cases: nulls, blanks, duplicate rows and ids, extreme ids, long texts and words."""
    long_text = "\n".join(
        generate_sentence(random.Random(seed), 1000) for seed in range(120)
    )
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (None, "a row without an id."),
        (-4, "a row that comes twice."),
        (-4, "a row that comes twice."),
        (-5, "one id with two texts."),
        (-5, "one id with two texts, the lesser."),
        (-5, None),
        (-6, "Été ÉTÉ été\u00a0nbsp 中文。 😀 nul\x00here\r\n"),
        (-7, "x" * 70_000 + " " + "x" * 69_999 + "y"),
        (-(2**63), long_text),
        (2**63 - 1, long_text + " More."),
    ]


def create_documents_df(spark, docs: Docs) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = create_df(spark, docs, "doc_id bigint, text string")
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def dedupe_docs_by_id(docs: Docs) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    docs_with_id = [doc for doc in docs if doc[0] is not None]
    return dict(
        sorted(docs_with_id, key=lambda doc: (doc[0], doc[1] is not None, doc[1] or ""))
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def spaced_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``width``."""
    return list(zip(*(words[offset:] for offset in range(width))))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.rows.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_extra_columns_preserved(
    rows: list[dict], replaced: tuple[str, ...] = ()
) -> None:
    """Assert that extra columns from ``create_documents_df`` are unchanged, except ``replaced``."""
    preserved_columns = set(CONFLICTING_COLUMNS).difference(replaced)
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in preserved_columns
    )
