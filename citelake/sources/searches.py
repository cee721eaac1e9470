"""Parse search responses: ``{"esearchresult": {"count": "2", "idlist": ["17", "12"]}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citelake.functions.json_text import parse_json_strict
from citelake.functions.sql import evaluate_once
from citelake.functions.text import number, uid_number

# Maximum ids the service returns per search, and the batch size for summary requests.
MAX_LISTED_IDS = 10_000
IDS_PER_REQUEST = 100

_BODY_SCHEMA = "struct<esearchresult:struct<count:string,idlist:array<string>>>"


def requests_needed(n_ids: str) -> str:
    """Build a SQL expression for the number of summary requests needed to fetch ``n_ids`` ids."""
    return f"int(({n_ids} + {IDS_PER_REQUEST - 1}) DIV {IDS_PER_REQUEST})"


def read_searches(searches_df: DataFrame) -> DataFrame:
    """Replace each search body with parsed ``ids``, ``n_ids``, ``found_count`` and ``truncated``.

    All four are null unless the search is usable: HTTP 200 and one JSON object with an id list.
    A search is truncated if it matched more records than the service returned.
    """
    passthrough_cols = [name for name in searches_df.columns if name != "body"]
    result_expr = (
        parse_json_strict("IF(http_status = 200, body, NULL)", _BODY_SCHEMA)
        + ".esearchresult"
    )
    return (
        searches_df.selectExpr(*passthrough_cols, evaluate_once(result_expr, "answer"))
        .selectExpr(
            *passthrough_cols,
            "array_compact(answer.idlist) AS ids",
            f"IF(answer.idlist IS NULL, NULL, {number('answer.count')}) AS found_count",
        )
        .selectExpr("*", "bigint(array_size(ids)) AS n_ids")
        .selectExpr("*", "coalesce(found_count, 0) > n_ids AS truncated")
    )


def get_usable_searches(searches_df: DataFrame) -> DataFrame:
    """Return the rows of ``read_searches`` with a non-null (possibly empty) id list."""
    return read_searches(searches_df).filter("ids IS NOT NULL")


def extract_listed_uids(searches_df: DataFrame) -> DataFrame:
    """Explode usable searches into one numeric ``uid`` per valid id, with ``feed_id`` and ``ds``."""
    ids_df = read_searches(searches_df).selectExpr(
        "feed_id", "ds", "explode_outer(ids) AS id"
    )
    return ids_df.selectExpr("feed_id", "ds", f"{uid_number('id')} AS uid").filter(
        "uid IS NOT NULL"
    )
