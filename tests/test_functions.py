"""Tests for the column expression helpers. All malformed values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest

from citelake.functions.dates import readable_date
from citelake.functions.json_text import parse_json_strict
from citelake.functions.list_literals import parse_list_literal
from citelake.functions.records import (
    content_digest,
    link_targets,
    earliest_status_date,
)
from citelake.functions.sql import literal
from citelake.functions.text import (
    NULL_MARKERS,
    distinct_words,
    uid_number,
    without_missing_mark,
)
from citelake.schema import LIST_TYPES, TABLE_SCHEMAS
from tests.awkward import INVALID_DATES, INVALID_UIDS, TEXTS
from tests.rows import make_citation, create_df, values


@pytest.fixture
def apply(spark):
    """Return a function that maps each input to the result of a SQL expression over ``text``."""

    def evaluate(expression: str, texts) -> dict:
        df = create_df(spark, [(text,) for text in texts], "text string")
        table = df.selectExpr("text", f"{expression} AS result").toArrow()
        return {row["text"]: row["result"] for row in table.to_pylist()}

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_mixed_date_formats_regardless_of_time_zone(apply, configure, ansi):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": ansi,
        }
    )
    expected = {
        "2031 Mar 13": datetime(2031, 3, 13),
        " 2031 mAR 3 ": datetime(2031, 3, 3),
        "2031 Dec": datetime(2031, 12, 1),
        "2031": datetime(2031, 1, 1),
        "2031/3/4": datetime(2031, 3, 4),
        "2031/03/13 23:22": datetime(2031, 3, 13, 23, 22),
        "2031-03-13": datetime(2031, 3, 13),
        "2031-03-09 02:30:05": datetime(2031, 3, 9, 2, 30, 5),
        "2028 Feb 29": datetime(2028, 2, 29),
        "1753": datetime(1753, 1, 1),
        "2262-04-11 23:59:59": datetime(2262, 4, 11, 23, 59, 59),
        **dict.fromkeys(
            [None, "9999 Jan 1", "0001 Jan 1", "2100 Feb 29", *INVALID_DATES]
        ),
    }
    assert apply(readable_date("text"), expected) == expected


def test_uid_accepts_up_to_eighteen_ascii_digits(apply):
    expected = {
        "7": 7,
        " 007 ": 7,
        "0": 0,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(INVALID_UIDS),
    }
    assert apply(uid_number("text"), expected) == expected


def test_only_exact_null_markers_become_null(apply):
    near_matches = ["none", " NA", "NA ", " ", "Null", "0", "N/A/"]
    expected = dict.fromkeys(NULL_MARKERS) | {text: text for text in near_matches}
    assert len(NULL_MARKERS) == 19
    assert apply(without_missing_mark("text"), expected) == expected


def test_tokenizes_into_distinct_ascii_alphanumeric_words(apply):
    expected = {"IL-10, il naïve": ["il", "10", "na", "ve"], "K?": [], None: None}
    assert apply(distinct_words("text"), expected) == expected


def test_sql_literals_round_trip(spark):
    texts = [*filter(None, TEXTS), "${spark.app.name}", "${env:HOME}", "\\%", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_strict_json_requires_single_complete_value(apply):
    malformed = [
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1,]",
        "['1']",
        "[NaN]",
        "[1.5]",
        "",
        None,
    ]
    expected = {" [1, null]\n": [1, None], **dict.fromkeys(malformed)}
    assert apply(parse_json_strict("text", "array<int>"), expected) == expected


def test_list_literals_round_trip_from_repr_and_json(apply):
    rng = random.Random(1)
    fragments = [
        *filter(None, TEXTS),
        "None",
        "', None, '",
        "\\x41",
        "\x85",
        "N",
        "null",
    ]

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(4)))] * 5]
        )

    def make_author() -> dict | None:
        return rng.choice(
            [
                None,
                *[{"name": make_text(), "authtype": make_text(), "clusterid": ""}] * 5,
            ]
        )

    for column, make_item in (("lang", make_text), ("authors", make_author)):
        lists = [[make_item() for _ in range(rng.randrange(4))] for _ in range(300)]
        lists.append([make_item() for _ in range(3000)])
        expected = {
            serialize(items): items
            for items in lists
            for serialize in (repr, json.dumps)
        }
        assert (
            apply(parse_list_literal("text", LIST_TYPES[column]), expected) == expected
        )


def test_malformed_list_literals_parse_to_null(apply):
    malformed = [
        "['a'",
        "['a'] x",
        "'a'",
        "[1]",
        "[['a']]",
        "[{}]",
        "['a' 'b']",
        "[Nonesuch]",
        "{}",
    ]
    assert apply(
        parse_list_literal("text", LIST_TYPES["lang"]), malformed
    ) == dict.fromkeys(malformed)

    expected = {
        "[{'idtypen': 3, 'more': [1]}]": [
            {"idtype": None, "idtypen": 3, "value": None}
        ],
        **dict.fromkeys(
            ["['doi']", "[{'idtypen': '3'}]", "[{'value': 3}]", "[{'value': []}]"]
        ),
    }
    assert (
        apply(parse_list_literal("text", LIST_TYPES["articleids"]), expected)
        == expected
    )


def test_earliest_status_date_ignores_unparseable_dates(spark):
    date_strings = ["2031 Mar 9", "2031 Spring", "2031/03/02 23:59", None]
    history = [{"pubstatus": "accepted", "date": text} for text in date_strings]
    history += [None, {"pubstatus": "Accepted", "date": "2020"}]
    df = create_df(
        spark,
        [make_citation(1, history=history), make_citation(2)],
        TABLE_SCHEMAS["citations"],
    )
    assert values(df, "uid", earliest_status_date("accepted")) == [
        (1, date(2031, 3, 2)),
        (2, None),
    ]


def test_link_targets_match_exactly_and_exclude_duplicates_and_self_links(spark):
    refs = [
        "cites 2",
        "cites 002",
        "cites 1",
        "cites  3",
        "Cites 4",
        "updates 5",
        None,
        "cites 6",
    ]
    df = create_df(spark, [make_citation(1, refs=refs)], TABLE_SCHEMAS["citations"])
    assert values(df, link_targets("cites")) == [([2, 6],)]


def test_digest_distinguishes_null_from_empty_and_preserves_field_boundaries(spark):
    variants = [
        *(
            {},
            {"volume": ""},
            {"issue": ""},
            {"volume": "12"},
            {"volume": "1", "issue": "2"},
        ),
        *({"lang": lang} for lang in ([], [None], [""], ["a", None], [None, "a"])),
        *({"authors": authors} for authors in ([None], [{}], [{"name": ""}])),
    ]
    df = create_df(
        spark,
        [make_citation(1, **fields) for fields in variants * 2],
        TABLE_SCHEMAS["citations"],
    )
    assert len(set(values(df, content_digest()))) == len(variants)
