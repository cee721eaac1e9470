"""Audits that apply each cleaning rule to the raw records in isolation and measure its impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.dates import readable_date
from citelake.functions.records import IS_DATED
from citelake.functions.sql import count_true, regex_full_match, names_where
from citelake.functions.text import uid_number
from citelake.operators.cleaning import clean_records
from citelake.operators.dedupe import (
    deduplicate_by_id,
    keep_last,
    keep_last_copy_per_day,
)
from citelake.operators.joins import salted_join
from citelake.schema import (
    DATE_FIELDS,
    OPTIONAL_DATES,
    RECORD_FIELDS,
    REQUIRED_DATES,
    TEXT_FIELDS,
)
from citelake.sources.tables import read_table


def get_latest_copies(records: DataFrame) -> DataFrame:
    """Return the latest raw copy and the copy count for each run day and exact uid string.

    The count reads only three narrow columns. Both sides are grouped by the same non-null key,
    so joining them does not shuffle the records a second time.
    """
    keyed = records.selectExpr("*", "coalesce(concat('=', uid), '') AS uid_key")
    counts = keyed.groupBy("ds", "uid_key").agg(
        F.expr("count(DISTINCT copy_id) AS n_copies")
    )
    return (
        keep_last(keyed, ["ds", "uid_key"], ["copy_id"])
        .join(counts, ["ds", "uid_key"])
        .selectExpr("copy_id", "ds", "n_copies", *RECORD_FIELDS)
    )


def parse_date_columns(records: DataFrame) -> DataFrame:
    """Parse each copy's five date columns as timestamps (null if invalid) and add ``is_dated``."""
    dates = clean_records(records.selectExpr("copy_id", *DATE_FIELDS)).distinct()
    return dates.selectExpr("*", f"{IS_DATED} AS is_dated")


def count_optional_date_failures(records: DataFrame) -> DataFrame:
    """Count blank, parseable and unparseable values per run day and optional date column.

    The load nulls unparseable values and keeps the record, so these failures are otherwise silent.
    """
    projected = records.selectExpr("copy_id", "ds", "uid", *OPTIONAL_DATES)
    return (
        keep_last(projected, ["ds", "uid"], ["copy_id"])
        .unpivot(["ds", "copy_id"], list(OPTIONAL_DATES), "column_name", "text")
        .selectExpr(
            "*",
            f"""CASE WHEN text IS NULL OR trim(text) = '' THEN 'blank'
                     WHEN {readable_date("text")} IS NULL THEN 'failed' ELSE 'read' END AS state""",
        )
        .groupBy("ds", "column_name")
        .agg(
            F.expr("count_if(state = 'blank') AS n_blank"),
            F.expr("count_if(state = 'read') AS n_readable"),
            F.expr("count_if(state = 'failed') AS n_failed"),
            F.expr("count_if(state = 'failed') = 0 AS converts"),
            F.expr(
                "min_by(text, copy_id) FILTER (WHERE state = 'failed') AS first_failed"
            ),
        )
    )


def find_undated_rejects(records: DataFrame) -> DataFrame:
    """Return the latest copies rejected for a missing or invalid required date.

    Each row lists the failing fields and whether an earlier copy had all required dates.
    """
    bad_fields = names_where({name: f"no_{name}" for name in REQUIRED_DATES})
    return (
        clean_records(
            records.selectExpr("copy_id", "ds", "uid AS uid_text", *REQUIRED_DATES)
        )
        .groupBy("ds", "uid_text")
        .agg(
            F.expr("max(copy_id) AS copy_id"),
            F.expr(f"bool_or({IS_DATED}) AS had_dated_copy"),
            *(
                F.expr(f"max_by({name} IS NULL, copy_id) AS no_{name}")
                for name in REQUIRED_DATES
            ),
        )
        .filter(" OR ".join(f"no_{name}" for name in REQUIRED_DATES))
        .selectExpr(
            "copy_id",
            "ds",
            "uid_text",
            f"array_join({bad_fields}, ',') AS bad_fields",
            "had_dated_copy",
        )
    )


def normalize_text_fields(records: DataFrame) -> DataFrame:
    """Replace missing-value markers in text fields with null and count replacements per copy."""
    n_non_null = count_true(f"{name} IS NOT NULL" for name in TEXT_FIELDS)
    deduplicated = deduplicate_by_id(
        records.selectExpr("copy_id", *TEXT_FIELDS), "copy_id"
    )
    return clean_records(
        deduplicated.selectExpr("*", f"{n_non_null} AS n_before")
    ).selectExpr("* EXCEPT (n_before)", f"n_before - {n_non_null} AS n_nulled")


def validate_uids(records: DataFrame) -> DataFrame:
    """Cast each copy's uid to a number and report primary key violations in ``problem``.

    Different uid strings in one run day collide if they cast to the same number, such as 7 and 07.
    """
    typed = records.selectExpr(
        "copy_id", "ds", "uid AS uid_text", f"{uid_number('uid')} AS uid"
    )
    collisions = (
        typed.filter("uid IS NOT NULL")
        .groupBy("ds", "uid")
        .agg(F.expr("min(uid_text) <> max(uid_text) AS collides"))
        .filter("collides")
    )
    return salted_join(typed.distinct(), collisions, ["ds", "uid"], "left").selectExpr(
        "copy_id",
        "uid_text",
        "uid",
        f"""CASE WHEN collides THEN 'collides' WHEN uid IS NOT NULL THEN 'none'
                 WHEN uid_text IS NULL OR trim(uid_text) = '' THEN 'missing'
                 WHEN {regex_full_match("trim(uid_text)", "[0-9]+")} THEN 'too_long'
                 ELSE 'not_digits' END AS problem""",
    )


def count_rejects_by_journal(records: DataFrame) -> DataFrame:
    """Count, per journal, records rejected by every load and those missing only ``epubdate``."""
    projected = records.selectExpr(
        "copy_id", "ds", "uid", "nlmuniqueid", *REQUIRED_DATES
    )
    return (
        clean_records(keep_last_copy_per_day(projected))
        .groupBy("uid")
        .agg(
            F.expr(
                "max_by(nlmuniqueid, ds) FILTER (WHERE nlmuniqueid IS NOT NULL) AS latest"
            ),
            F.expr(f"NOT bool_or({IS_DATED}) AS lost"),
            F.expr(
                "bool_or(pubdate IS NOT NULL AND sortpubdate IS NOT NULL) AS has_other_dates"
            ),
        )
        .groupBy(F.expr("coalesce(latest, '') AS journal"))
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(lost) AS n_lost"),
            F.expr("count_if(lost AND has_other_dates) AS n_only_epubdate"),
            F.expr("count_if(lost) / count(*) AS lost_share"),
        )
    )


def keep_last_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, keeping the latest copy of each record per run day."""
    return get_latest_copies(read_table(spark, data_dir, "raw_records"))


def parse_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five mixed-format date columns of every copy as timestamps."""
    return parse_date_columns(read_table(spark, data_dir, "raw_records"))


def optional_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run day, whether the two optional date columns parse without failures."""
    return count_optional_date_failures(read_table(spark, data_dir, "raw_records"))


def reject_undated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records each daily load rejects for a missing date, with the failing fields."""
    return find_undated_rejects(read_table(spark, data_dir, "raw_records"))


def normalize_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and missing-value markers in the text fields with null."""
    return normalize_text_fields(read_table(spark, data_dir, "raw_records"))


def cast_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each copy's uid to a number and flag those that would violate the store's primary key."""
    return validate_uids(read_table(spark, data_dir, "raw_records"))


def date_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per journal, the records that the required-date filter excludes from the store."""
    return count_rejects_by_journal(read_table(spark, data_dir, "raw_records"))
