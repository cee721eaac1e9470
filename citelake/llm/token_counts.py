"""Incrementally maintain token totals by source, language and tokenizer version.

Changes are recorded as signed journal entries: an insert adds one document and its counts, and a
retraction subtracts them. All measures are additive, so the new totals are the previous totals plus
the batch's entries, and no text outside the batch is reread.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.layout import OutputLayout
from citelake.llm.corpus import deduplicate_by_key, read_corpus, with_arrow_columns
from citelake.llm.scratch import MaterializedTable, Workspace
from citelake.llm.tokenizing import BYTE_BPE, Tokenizer
from citelake.sources.snapshots import Part, SnapshotTable, Version
from citelake.sources.tables import create_literal_table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_JOURNAL_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, "
    "n_docs bigint, n_tokens bigint, n_bytes bigint"
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the tokens and bytes in each document.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes``. Null and
    empty texts have no tokens, and there is no length limit. Null and duplicate IDs are handled by
    ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": np.diff(tokenizer.encode(texts)[1])}

    unique_docs = deduplicate_by_key(docs.select("doc_id", "source", "lang", "text"))
    return with_arrow_columns(
        unique_docs, count_batch, pa.schema({"n_tokens": pa.int64()}), "text"
    ).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        "n_tokens",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
    )


class TokenLedger:
    """Token totals and their journal, stored under ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = SnapshotTable(spark, root)
        self._no_entries = create_literal_table(spark, [], _JOURNAL_SCHEMA)

    def totals(self) -> DataFrame:
        """Return ``MEASURE_COLUMNS`` summed by ``GROUP_COLUMNS``.

        Null keys form their own group, and groups with no remaining documents are omitted.
        """
        return self._totals(self._table.current())

    def report(self) -> DataFrame:
        """Return each tokenizer's totals, with source and language subtotals and a grand total."""
        grouping_sets = [
            GROUP_COLUMNS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        grouped = self.totals().groupingSets(grouping_sets, *GROUP_COLUMNS)
        return grouped.agg(
            F.expr("grouping(source) = 1 AS all_sources"),
            F.expr("grouping(lang) = 1 AS all_langs"),
            *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS),
        )

    def batch_ids(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return _get_batch_ids(self._table.current())

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Skip it and return False if its ID is already committed.

        ``counts`` comes from ``count_tokens`` and is upserted by document and tokenizer, even if
        the source or language has changed. For duplicate keys the highest count is kept, and null
        counts are treated as 0. ``deleted`` lists the ``doc_id`` values to delete for every
        tokenizer before the upserts are applied. Null IDs and unknown or duplicate deletes have no
        effect. Empty batches are also recorded.
        """
        version = self._table.current()
        if str(batch_id) in _get_batch_ids(version):
            return False

        with Workspace(self._table.spark) as workspace:
            upserts = workspace.store(self._as_entries(counts), "counts")
            deletes = (deleted or self._no_entries).selectExpr(
                "doc_id", "string(NULL) AS tokenizer"
            )
            changed_keys = (
                upserts.rows.select("doc_id", "tokenizer").union(deletes).distinct()
            )
            reversals = self._reversals(
                version, workspace.store(changed_keys, "touched")
            )
            part = self._table.write(upserts.rows.unionByName(reversals))

        entries = self._table.read_parts([part], self._no_entries.schema)
        totals = _aggregate_net_counts(
            self._totals(version).unionByName(entries.drop("doc_id")), *GROUP_COLUMNS
        )
        metadata = _build_version_metadata(
            [*_get_batch_ids(version), str(batch_id)],
            [*_get_journal_parts(version), part],
        )
        self._table.publish(
            version, totals.schema, [self._table.write(totals)], metadata
        )
        return True

    def compact(self) -> list[str]:
        """Atomically compact the journal to one entry per active document and tokenizer.

        Entries that cancel out are dropped. The rest are range-partitioned by ``doc_id``, so later
        batches read only the ranges they overlap. Totals and batch IDs are unchanged. Returns the
        obsolete journal folders for a retention job to delete.
        """
        version = self._table.current()
        parts = _get_journal_parts(version)
        if len(parts) < 2:
            return []
        entries = self._table.read_parts(parts, self._no_entries.schema)
        net_entries = _aggregate_net_counts(
            entries.repartitionByRange("doc_id"), "doc_id", *GROUP_COLUMNS
        )
        compacted_part = self._table.write(net_entries.sortWithinPartitions("doc_id"))
        metadata = _build_version_metadata(_get_batch_ids(version), [compacted_part])
        self._table.publish(version, version.schema, version.parts, metadata)
        return [f"{self._table.root}/{part.folder}" for part in parts]

    def _totals(self, version: Version | None) -> DataFrame:
        return self._table.read(version) if version else self._no_entries.drop("doc_id")

    def _as_entries(self, counts: DataFrame | None) -> DataFrame:
        """Return one positive entry per document and tokenizer, sorted by ID for later lookups."""
        measures_sql = ", ".join(
            f"bigint(zeroifnull({c})) AS {c}" for c in ("n_tokens", "n_bytes")
        )
        return (
            (counts or self._no_entries)
            .filter("doc_id IS NOT NULL")
            .groupBy(F.col("doc_id").cast("bigint"), "tokenizer")
            .agg(F.expr(f"max(struct({measures_sql}, source, lang)) AS highest"))
            .selectExpr("doc_id", "tokenizer", "1L AS n_docs", "highest.*")
            .sortWithinPartitions("doc_id")
        )

    def _reversals(
        self, version: Version | None, changed_keys: MaterializedTable
    ) -> DataFrame:
        """Return entries that reverse the journal's net counts for ``changed_keys``."""
        if not version or not changed_keys.n_rows:
            return self._no_entries
        min_id, max_id = changed_keys.rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        join_condition = (
            "old.doc_id = new.doc_id AND coalesce(new.tokenizer = old.tokenizer, true)"
        )
        existing_entries = (
            self._table.read_parts(_get_journal_parts(version), self._no_entries.schema)
            .filter(F.col("doc_id").between(min_id, max_id))
            .alias("old")
            .join(
                changed_keys.for_join().alias("new"),
                F.expr(join_condition),
                "left_semi",
            )
        )
        negated = {measure: -F.col(measure) for measure in MEASURE_COLUMNS}
        return _aggregate_net_counts(
            existing_entries, "doc_id", *GROUP_COLUMNS
        ).withColumns(negated)


def book_token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str | None = None,
    tokenizer_file: str = BYTE_BPE,
) -> DataFrame:
    """Commit the token counts for ``data_dir`` as one batch and return the totals report.

    ``batch_id`` defaults to the directory path followed by the tokenizer version.
    """
    tokenizer = Tokenizer(spark, tokenizer_file)
    ledger = TokenLedger(spark, OutputLayout.at(spark, out_dir).folder("token-counts"))
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer)
    ledger.commit(batch_id or f"{data_dir} {tokenizer.version}", counts)
    return ledger.report()


def _build_version_metadata(batch_ids: list[str], journal_parts: list[Part]) -> dict:
    """Build the snapshot metadata published with the totals."""
    return {"batch_ids": batch_ids, "journal": [asdict(part) for part in journal_parts]}


def _get_batch_ids(version: Version | None) -> list[str]:
    return version.notes["batch_ids"] if version else []


def _get_journal_parts(version: Version | None) -> list[Part]:
    return [Part(**part) for part in version.notes["journal"]] if version else []


def _aggregate_net_counts(entries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS)
    return entries.groupBy(*keys).agg(*sums).filter("n_docs <> 0")
