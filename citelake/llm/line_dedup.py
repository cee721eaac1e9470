"""Remove near-duplicate lines by edit distance, using only built-in Spark functions.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Each deletion
variant is hashed into a join key, and matching candidates are verified by Levenshtein distance.

A line has one single-deletion variant per character, which is too many to shuffle. For one edit,
candidates are therefore pruned by deleting whole substrings first: a half, then a smaller block
(a cell). If no other line shares the remainder, the substring cannot contain the edit, so its
variants can be skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm.corpus import (
    deduplicate_by_key,
    read_corpus,
    get_temp_column_name,
    replace_text,
)
from citelake.llm.scratch import MaterializedTable, Workspace, store

_LINES = r"split(text, '\n')"
_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
# Line content is identified by two independent 64-bit hashes.
_CONTENT_HASH_COLUMNS = ["content_a", "content_b"]


def find_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id`` and sorted, zero-based ``line_nos`` for documents with duplicate lines.

    A line is a duplicate if an earlier one, ordered by ``doc_id`` and then position, is within
    ``max_edits`` character insertions, deletions or substitutions. Lines are compared against the
    input, so the earlier line may itself be a duplicate. Blank lines are ignored. IDs must be
    unique and non-null.

    For two or more edits, all variants are generated (about ``length ** max_edits`` per distinct
    line), which is only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("the number of edits cannot be negative")
    return _materialize_repeated_lines(
        docs.select("doc_id", "text"), max_edits
    ).for_join()


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` and add a ``removed_lines`` column.

    Null and empty texts are unchanged, and texts and lines are compared without truncation.
    Null and duplicate IDs are resolved by ``deduplicate_by_key``, so identical lines never tie.
    No other documents are dropped. Empty input returns no rows, and an existing ``removed_lines``
    column is overwritten.
    """
    return _remove_repeated_lines(docs, max_edits, "removed_lines")


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Like ``drop_repeated_lines``, but add no column and drop documents that become blank."""
    removed_col = get_temp_column_name(docs)
    keep_condition = f"size({removed_col}) = 0 OR btrim(text, {_WHITE_SPACE}) <> ''"
    return (
        _remove_repeated_lines(docs, max_edits, removed_col)
        .filter(keep_condition)
        .drop(removed_col)
    )


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and remove lines that are within one edit of an earlier line."""
    return drop_repeated_lines(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "removed_lines", "text"
    )


def _remove_repeated_lines(
    docs: DataFrame, max_edits: int, removed_col: str
) -> DataFrame:
    docs = deduplicate_by_key(docs.drop(removed_col))
    duplicates = find_repeated_lines(docs, max_edits).withColumnRenamed(
        "line_nos", removed_col
    )
    annotated = docs.join(duplicates, "doc_id", "left").select(docs["*"], removed_col)
    retained_lines_expr = f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}), n -> lines[n])"
    cleaned_text_expr = rf"array_join(transform(array({_LINES}), lines -> {retained_lines_expr})[0], '\n')"
    cleaned = replace_text(
        annotated, F.expr(f"IF({removed_col} IS NULL, text, {cleaned_text_expr})")
    )
    return cleaned.withColumn(removed_col, F.expr(f"coalesce({removed_col}, array())"))


def _materialize_repeated_lines(docs: DataFrame, max_edits: int) -> MaterializedTable:
    with Workspace(docs.sparkSession) as workspace:
        line_keys = workspace.store(_compute_line_keys(docs), "line-keys").rows
        earliest = line_keys.groupBy(_CONTENT_HASH_COLUMNS).agg(
            F.expr("min(struct(place, halves)) AS first")
        )
        distinct_lines = workspace.store(earliest.select("first.*"), "first-lines").rows
        duplicate_positions = line_keys.select("place").join(
            distinct_lines, "place", "left_anti"
        )
        if max_edits:
            duplicate_positions = duplicate_positions.union(
                _find_near_duplicates(docs, distinct_lines, max_edits, workspace)
            )
        line_nos = F.expr("sort_array(collect_list(line_no)) AS line_nos")
        return store(
            duplicate_positions.select("place.*").groupBy("doc_id").agg(line_nos),
            "repeated-lines",
        )


def _compute_line_keys(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position (``place``), content hashes and ``halves`` hashes.

    A single edit leaves the first or last half of the shorter line unchanged. Any line may be the
    shorter or the longer one of a pair, so its halves are hashed for both cases.
    """
    half_hashes_expr = ", ".join(
        f"xxhash64('{side}', {side}(line, int({length} DIV 2)))"
        for side in ("left", "right")
        for length in ("n", "(n - 1)")
    )
    return (
        docs.selectExpr("doc_id", f"posexplode({_LINES}) AS (line_no, line)")
        .filter(f"btrim(line, {_WHITE_SPACE}) <> ''")
        .withColumn("n", F.length("line"))
        .selectExpr(
            "struct(doc_id, line_no) AS place",
            *(f"xxhash64('{name}', line) AS {name}" for name in _CONTENT_HASH_COLUMNS),
            f"array_distinct(array({half_hashes_expr})) AS halves",
        )
    )


def _find_near_duplicates(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` edits of an earlier line."""
    if max_edits > 1:
        cells = _lookup_line_text(docs, distinct_lines, workspace).selectExpr(
            "place", "0L AS rest", "line AS cell"
        )
        variants = _generate_deletion_variants(cells, max_edits)
    else:
        candidates = _filter_shared_variant_hashes(
            distinct_lines.selectExpr("place", "explode(halves) AS rest"), workspace
        )
        candidate_lines = workspace.store(
            _lookup_line_text(docs, candidates, workspace), "suspect-lines"
        ).rows
        variants = _deduplicate_run_variants(
            _generate_deletion_variants(
                _filter_shared_variant_hashes(
                    _split_into_cells(candidate_lines), workspace
                ),
                1,
            )
        )
    variants = workspace.store(variants, "line-variants").rows

    # Lines that produce a variant through the same deletions are equally close to any other line
    # with that variant. Use the earliest as the representative to avoid an all-pairs join.
    representatives = variants.groupBy("variant", "deleted").agg(
        F.expr("min(struct(place, rest, cell)) AS other")
    )
    within_edit_distance = f"levenshtein(cell, other.cell, {max_edits}) >= 0"
    return (
        variants.join(
            workspace.store(representatives.drop("deleted"), "first-variants").rows,
            "variant",
        )
        .filter(f"other.place < place AND other.rest = rest AND {within_edit_distance}")
        .select("place")
        .distinct()
    )


def _filter_shared_variant_hashes(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep rows whose ``rest`` (the hash of the text left after a deletion) is not unique."""
    shared_hashes = df.groupBy("rest").count().filter("count > 1").select("rest")
    return df.join(
        workspace.store(shared_hashes, "shared-rests").for_join(), "rest", "left_semi"
    )


def _lookup_line_text(
    docs: DataFrame, positions: DataFrame, workspace: Workspace
) -> DataFrame:
    """Look up the ``line`` text for each distinct ``place`` in ``positions``."""
    line_nos = (
        positions.select("place.*")
        .groupBy("doc_id")
        .agg(F.expr("collect_set(line_no) AS nos"))
    )
    line_struct_expr = (
        "struct(struct(doc_id, line_no) AS place, lines[line_no] AS line)"
    )
    selected_lines_expr = f"transform(nos, line_no -> {line_struct_expr})"
    return docs.join(
        workspace.store(line_nos, "wanted-lines").for_join(), "doc_id"
    ).selectExpr(
        f"inline(transform(array({_LINES}), lines -> {selected_lines_expr})[0])"
    )


def _split_into_cells(lines: DataFrame) -> DataFrame:
    """Split each line into cells; ``rest`` hashes the prefix and suffix around the ``cell``.

    Each line is split twice: at its actual length, and as if it were one character shorter, with
    the extra character inside the cell. Two lines one edit apart therefore have the same ``rest``
    for the cell that contains the edit.
    """
    return (
        lines.selectExpr("*", "length(line) AS length")
        .selectExpr("*", "explode(array(length, length - 1)) AS n")
        .selectExpr("*", "int(2 * sqrt(n)) + 1 AS width")
        .selectExpr("*", "explode(sequence(0, greatest(n - 1, 0), width)) AS n_before")
        .selectExpr("*", "greatest(n - n_before - width, 0) AS n_after")
        .selectExpr(
            "place",
            "xxhash64(n, n_before, left(line, n_before), substr(line, length - n_after + 1)) rest",
            "substr(line, n_before + 1, length - n_before - n_after) AS cell",
        )
    )


def _generate_deletion_variants(cells: DataFrame, max_edits: int) -> DataFrame:
    """Generate a whole-line join key for each deletion of up to ``max_edits`` cell characters.

    ``deleted`` lists the deletion offsets relative to the remaining text.
    """
    variants = cells.selectExpr(
        "*", "cell AS kept", "CAST(array() AS array<int>) AS deleted"
    )
    for n_deleted in range(max_edits):
        start_expr = "coalesce(try_element_at(deleted, -1), 0)"
        can_delete = f"size(deleted) = {n_deleted} AND {start_expr} < length(kept)"
        offsets_expr = f"concat(array(-1), IF({can_delete}, sequence({start_expr}, length(kept) - 1), array()))"
        variants = variants.selectExpr(
            "*", f"explode({offsets_expr}) AS gap"
        ).selectExpr(
            *cells.columns,
            "IF(gap < 0, kept, overlay(kept, '', gap + 1, 1)) AS kept",
            "IF(gap < 0, deleted, array_append(deleted, gap)) AS deleted",
        )
    return variants.selectExpr(
        *cells.columns, "xxhash64(rest, kept) AS variant", "deleted"
    )


def _deduplicate_run_variants(variants: DataFrame) -> DataFrame:
    """Keep only the first deletion in a run like ``-----``, since all give the same variant.

    It is flagged ``in_run`` because it represents several deletion offsets, unlike another line's
    single deletion at the same offset.
    """
    offset_expr = "try_element_at(deleted, 1)"
    prev_char, deleted_char, next_char = (
        f"substr(cell, {offset_expr} + {n}, 1)" for n in range(3)
    )
    return variants.filter(
        f"({offset_expr} > 0 AND {prev_char} = {deleted_char}) IS NOT TRUE"
    ).withColumn(
        "deleted",
        F.expr(f"struct({offset_expr} AS gap, {deleted_char} = {next_char} AS in_run)"),
    )
