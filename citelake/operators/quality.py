"""Declarative data quality checks that validate batches before a merge."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MEASURES = {
    "null_check": "count_if({column} IS NULL)",
    "unique_check": "count({column}) - count(DISTINCT {column})",
}


class KeyViolation(ValueError):
    """Raised when a unique key is null or duplicated."""


@dataclass(frozen=True)
class Check:
    """A check that a column metric equals ``expected``.

    ``null_check`` counts nulls, and ``unique_check`` counts duplicates after the first occurrence.
    ``tolerance`` is the allowed deviation as a fraction of ``expected``.
    """

    column: str
    kind: str
    expected: int = 0
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.kind not in _MEASURES:
            raise ValueError(
                f"unknown check {self.kind!r}; choose from {sorted(_MEASURES)}"
            )

    def result(self) -> str:
        """Return the aggregate expression that builds this check's report row as a struct."""
        observed = _MEASURES[self.kind].format(column=f"`{self.column}`")
        return f"""named_struct(
            'column_name', '{self.column}', 'check_name', '{self.kind}',
            'observed', {observed}, 'expected', {self.expected}L,
            'passed', abs({observed} - {self.expected}) <= {self.tolerance} * {self.expected})"""


# Checks that a batch must pass before it is merged into the store.
STAGING_CHECKS = (
    Check("uid", "null_check"),
    Check("uid", "unique_check"),
    Check("pubdate", "null_check"),
    Check("epubdate", "null_check"),
    Check("sortpubdate", "null_check"),
)


def evaluate_batch_checks(
    df: DataFrame, batch_col: str = "ds", checks: Sequence[Check] = STAGING_CHECKS
) -> DataFrame:
    """Return one row per batch with ``batch_rows``, the check ``results`` and ``failed_checks``.

    All checks for all batches run in a single scan that reads only the checked columns.
    """
    result_exprs = ", ".join(check.result() for check in checks)
    failure_expr = (
        "IF(result.passed, NULL, concat(result.column_name, ' ', result.check_name))"
    )
    return (
        df.groupBy(batch_col)
        .agg(
            F.expr("count(*) AS batch_rows"),
            F.expr(f"array({result_exprs}) AS results"),
        )
        .selectExpr(
            "*",
            f"array_compact(transform(results, result -> {failure_expr})) AS failed_checks",
        )
    )


def build_check_report(
    df: DataFrame, batch_col: str = "ds", checks: Sequence[Check] = STAGING_CHECKS
) -> DataFrame:
    """Return one row per batch and check, without stopping at the first failure."""
    return evaluate_batch_checks(df, batch_col, checks).selectExpr(
        batch_col, "inline(results)", "size(failed_checks) = 0 AS batch_passed"
    )


def require_checks(df: DataFrame, checks: Sequence[Check] = STAGING_CHECKS) -> None:
    """Raise ``ValueError`` if ``df``, treated as a single batch, fails any check."""
    for batch in evaluate_batch_checks(
        df.withColumn("_batch", F.lit(0)), "_batch", checks
    ).collect():
        if batch.failed_checks:
            raise ValueError(f"failed checks: {', '.join(batch.failed_checks)}")


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolation`` if any key is null or duplicated."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    n_rows, n_null, n_distinct = df.selectExpr(
        "count(*)", f"count_if({has_null_key})", f"count(DISTINCT {', '.join(keys)})"
    ).first()
    if n_distinct != n_rows:
        n_duplicates = n_rows - n_null - n_distinct
        raise KeyViolation(
            f"{', '.join(keys)}: {n_null} null and {n_duplicates} repeated keys"
        )
