"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last return the retained documents with their input columns preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.cli import main
from citelake.llm.corpus import read_corpus
from citelake.llm.decontamination import decontaminate
from citelake.llm.jaccard_join import keep_one_per_class
from citelake.llm.line_dedup import deduplicate_lines
from citelake.llm.packing import pack
from citelake.llm.quality_rules import filter_by_quality
from citelake.llm.scratch import Workspace, store
from citelake.llm.tokenizing import BYTE_BPE, Tokenizer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, then drop heavily filtered, too short or repetitive documents."""
    return filter_by_quality(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty."""
    return deduplicate_lines(docs, max_edits=1)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (shingle Jaccard similarity >= 0.8)."""
    return keep_one_per_class(docs, width=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents where they exceed 20% of the words."""
    return decontaminate(
        docs, read_corpus(spark, sf_dir, "benchmark"), max_hit_share=0.2
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; ``doc_ids`` lists each sequence's documents."""
    sequences = pack(docs, Tokenizer(spark, BYTE_BPE), capacity=2048)
    return sequences.selectExpr("*", "pieces.doc_id AS doc_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage. The first stage drops null and empty texts, and the second drops rows with a null or
    duplicate id. There is no limit on text length, extra columns of any name are passed through
    up to the last stage, and an empty input returns no rows.
    """
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name).rows
        return store(last_stage(spark, docs, sf_dir), last_name).rows


if __name__ == "__main__":
    raise SystemExit(main(jobs=[run]))
