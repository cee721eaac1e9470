"""Tests for parsing API responses. All bodies, including the corrupted ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from citelake.functions.list_literals import parse_list_literal
from citelake.layout import OutputLayout
from citelake.plans.landing import (
    flatten,
    flatten_responses,
    parse_responses,
    extract_unreadable,
)
from citelake.plans.requests import plan_summary_requests
from citelake.schema import LIST_TYPES, TABLE_SCHEMAS
from citelake.sources.searches import read_searches
from citelake.sources.summaries import read_copies
from tests.rows import (
    copy,
    feed,
    create_df,
    make_summary_response,
    make_search_response,
    values,
)


@pytest.fixture(params=['"uids": ["1"], MEMBERS', 'MEMBERS, "uids":[ "1" ]', "MEMBERS"])
def copies_in(spark, request):
    """Return a function that parses result members, with ``uids`` first, last or absent."""

    def parse_members(members: str, *columns: str) -> list[tuple]:
        body = '{"result": {' + request.param.replace("MEMBERS", members) + "}}"
        copies_df = read_copies(create_df(spark, [(body,)], "body string"))
        return [row[1:] for row in values(copies_df, "entry_no", *columns)]

    return parse_members


def test_preserves_entry_order_and_duplicate_keys(copies_in):
    members = '"9": {"title": "a"}, "1": null, "2": {}, "9": {"title": "b", "new": [1]}'
    assert copies_in(members, "entry_name", "title") == [
        ("9", "a"),
        ("2", None),
        ("9", "b"),
    ]


def test_skips_non_object_members(copies_in):
    members = r'"1": "{}", "2": "{}", "3": [{}], "4": 5, "5": "", "6": {"title": "{"}'
    assert copies_in(members, "entry_name", "title") == [("6", "{")]


def test_decodes_escapes_and_reads_non_string_values_as_json(copies_in):
    record = r"""{"title": "a\/b 😀", "volume": 12, "issue": true, "source": null,
        "pages": {"uids": ["3"]}, "references": ["cites 1"], "refs": ["no"], "Title": "no"}"""
    assert copies_in(
        f'"1": {record}', "title", "volume", "issue", "source", "pages", "refs"
    ) == [("a/b 😀", "12", "true", None, '{"uids":["3"]}', ["cites 1"])]


def test_preserves_number_formatting_in_string_fields(copies_in):
    record = r"""{"volume": 1.50, "issue" : 0.00001, "pages": 12345678901234567890.25, "medium": -0,
        "title": "\"issue\": 1.50,", "source": {"a": 1.5}, "lang": [1e3, "a,\"", 7, null, 2.0],
        "authors": [{"name": -1.10E+2}]}"""
    columns = (
        "volume",
        "issue",
        "pages",
        "medium",
        "title",
        "source",
        "lang",
        "authors.name",
    )
    assert copies_in(f'"1": {record}', *columns) == [
        (
            *(
                "1.50",
                "0.00001",
                "12345678901234567890.25",
                "-0",
                '"issue": 1.50,',
                '{"a":1.5}',
            ),
            ["1e3", 'a,"', "7", None, "2.0"],
            ["-1.10E+2"],
        )
    ]


def test_list_type_mismatch_does_not_affect_other_fields(copies_in):
    members = '"1": {"authors": [{}, "x"], "lang": "eng", "pubtype": ["a"], "title": "t"}, "2": {}'
    assert copies_in(members, "authors", "lang", "pubtype", "title") == [
        (None, None, ["a"], "t"),
        (None, None, None, None),
    ]


def test_only_strict_json_is_readable(spark):
    invalid_json = [
        '{"result": {"uids": ["1",], "1": {}}}',
        '{"result": {"uids": ["1" "2"]}}',
        '{"result": {"uids": ["\\q"]}}',
        '{"result": {"uids": ["line\nbreak"]}}',
        '{"result": {"uids": [], "1": {"x": NaN}}}',
        '{"result": {"uids": [], "1": {"x": 007}}}',
        '{"result": {"uids": [], "1": {},}}',
        '{"result": {"uids": [], "1": {}}',
        '{"result": {"uids": []}} // done',
        '{"result":{"uids":["3"],"3":{"uid":"3"}}}],"x":[1',
        '{"result":{"3":{}}}],"sealed":true} <html>junk',
        '{"result":{"3":{}}}]},"inside":{"x":[{"result":{"3":{}}}',
        "[]",
        " ",
    ]
    expected = dict.fromkeys(invalid_json, "not_json") | {"": "empty", None: "empty"}
    expected |= dict.fromkeys(['{"result": []}', '{"error": "busy"}'], "no_result")
    responses = [
        make_summary_response(n, 1, body=body)
        for n, body in enumerate([*expected, ' {"result": {}}\n'])
    ]
    responses_df = create_df(spark, responses, TABLE_SCHEMAS["summary_responses"])
    assert (
        dict(
            values(extract_unreadable(parse_responses(responses_df)), "body", "reason")
        )
        == expected
    )
    assert read_copies(responses_df).count() == 0


def test_flatten_counts_unreadable_bodies(spark):
    responses = [
        make_summary_response(1, 1, copy("1"), copy("2")),
        make_summary_response(2, 1),
        make_summary_response(3, 1, body="<p>"),
    ]
    observation = Observation()
    copies = flatten(
        create_df(spark, responses * 2, TABLE_SCHEMAS["summary_responses"]), observation
    ).collect()
    assert len(copies) == 2
    assert observation.get == {"n_responses": 3, "n_unreadable": 1}


def test_flatten_responses_logs_unreadable_count(spark, data_dir_with, caplog):
    flatten_responses(
        spark,
        data_dir_with(
            summary_responses=[
                make_summary_response(1, 1),
                make_summary_response(2, 1, body=""),
            ]
        ),
    )
    assert "1 of 2 responses are unreadable" in caplog.text


def test_rejects_trailing_data_in_search_bodies_and_list_literals(spark):
    malformed_response = make_search_response(1, 1, [1])
    malformed_response["body"] += '],"x":[1'
    assert values(
        read_searches(
            create_df(spark, [malformed_response], TABLE_SCHEMAS["search_responses"])
        ),
        "ids",
    ) == [(None,)]
    literals_df = create_df(spark, [("['a']], 'x': [['b']",)], "text string")
    assert values(literals_df, parse_list_literal("text", LIST_TYPES["lang"])) == [
        (None,)
    ]


def test_search_is_truncated_when_count_exceeds_returned_ids(spark):
    rows = [
        make_search_response(1, 1, range(10_000)),
        make_search_response(2, 1, range(10_000), 10_001),
        make_search_response(3, 1, [], "?"),
    ]
    searches_df = read_searches(
        create_df(spark, rows, TABLE_SCHEMAS["search_responses"])
    )
    assert values(searches_df, "search_id", "truncated") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_requests_ids_in_chunks_of_100_and_reports_unusable_searches(
    spark, data_dir_with, out_dir
):
    searches = [make_search_response(n, 1, range(n)) for n in (0, 1, 100, 101, 250)]
    searches.append(make_search_response(7, 1, [1], http_status=503))
    data_dir = data_dir_with(feeds=[feed(1)], search_responses=searches)

    requests_df = plan_summary_requests(spark, data_dir, out_dir)

    sizes = [
        (search_id, n)
        for search_id, _, n in values(requests_df, "search_id", "chunk_no", "n_ids")
    ]
    assert sizes == [
        (1, 1),
        (100, 100),
        (101, 100),
        (101, 1),
        (250, 100),
        (250, 100),
        (250, 50),
    ]
    report_df = OutputLayout(spark, out_dir).table("unusable-searches").read()
    assert values(report_df, "search_id", "status") == [(7, "http_error")]
