"""Table schemas and helpers that the operators share for handling ids and extra columns.

An operator that returns its input columns overwrites any that share a name with one of its output
columns. All other columns pass through unchanged, regardless of name.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citelake.llm.arrays import slice_by_size
from citelake.llm.words import CHUNK_BYTES
from citelake.sources.tables import ensure_parallelism, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return ensure_parallelism(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_work"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators that require a unique key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by``
    value is kept. Keys are checked first, so full rows are shuffled only if there are duplicates.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if not non_null_df.groupBy(key).count().where("count > 1").count():
        return non_null_df
    rank_col = get_temp_column_name(df)
    window = Window.partitionBy(key).orderBy(F.desc(order_by), F.to_json(F.struct("*")))
    return (
        non_null_df.withColumn(rank_col, F.row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: pa.Schema,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the inputs as Arrow arrays.

    The first input must be a text column; ``compute`` receives chunks bounded by its byte size.
    Only the input columns are serialized to the Python workers.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_size(columns[0], CHUNK_BYTES)
        computed = (compute(*(column[chunk] for column in columns)) for chunk in chunks)
        batches = [pa.record_batch(fields, schema=schema) for fields in computed]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its outputs.
    udf = F.arrow_udf(compute_in_chunks, from_arrow_schema(schema)).asNondeterministic()
    result_col = get_temp_column_name(df)
    return (
        df.withColumn(result_col, udf(*inputs))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def replace_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", F.length("text").cast("bigint"))
