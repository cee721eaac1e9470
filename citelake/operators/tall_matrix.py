"""Tall-and-skinny matrices, stored as DataFrames with one double column per dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from citelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def times(df: DataFrame, matrix_cols: Sequence[str], factor: np.ndarray) -> DataFrame:
    """Right-multiply by a small matrix, reusing the first ``matrix_cols`` and dropping the rest."""
    passthrough_schema = df.drop(*matrix_cols).schema
    output_cols = matrix_cols[: factor.shape[1]]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _batch_to_matrix(batch, matrix_cols) @ factor
            columns = [*batch.select(passthrough_schema.names).columns, *product.T]
            yield pa.record_batch(columns, [*passthrough_schema.names, *output_cols])

    output_fields = [StructField(column, DoubleType()) for column in output_cols]
    return df.mapInArrow(
        multiply, StructType([*passthrough_schema, *output_fields]).toNullable()
    )


def compute_gram_matrix(
    df: DataFrame,
    matrix_cols: Sequence[str],
    feature_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Return the small Gram matrix ``X.T @ X``, where ``X`` is the rows mapped by ``feature_fn``."""
    n_features = feature_fn(np.zeros((1, len(matrix_cols)))).shape[1]

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features))
        for batch in batches:
            block = feature_fn(_batch_to_matrix(batch, matrix_cols))
            total += block.T @ block
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total.flat[indices]})

    partial_sums = df.select(*matrix_cols).mapInArrow(
        compute_partial_sum, "cell bigint, value double"
    )
    indices, sums = partial_sums.groupBy("cell").sum("value").toArrow().columns
    result = np.zeros((n_features, n_features))
    result.flat[indices.to_numpy()] = sums.to_numpy()
    return result


def compute_orthonormalizer(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the factor mapping a matrix to its left singular vectors, largest singular value first.

    Columns beyond the matrix's rank are zero.
    """
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram_matrix, hermitian=True)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-13 * eigenvalues[0], eigenvalues, np.inf)
    )


def _batch_to_matrix(batch: pa.RecordBatch, matrix_cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[column].to_numpy() for column in matrix_cols])
