"""Fuzz tests comparing the parsers with pure Python on randomly corrupted synthetic text."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from itertools import product

from citelake.functions.dates import readable_date
from citelake.schema import RECORD_FIELDS
from citelake.sources.daily_csv import parse_well_formed_lines
from citelake.sources.summaries import IS_READABLE, read_copies
from tests.awkward import VALID_DATES, TEXTS
from tests.rows import csv_line, create_df, values

N_TEXTS = 5000


def generate_corrupted_texts(originals: list[str], alphabet: str) -> list[str]:
    """Sample the originals, inserting, deleting or replacing up to two characters in each."""
    rng = random.Random(6)
    texts = []
    for text in rng.choices(originals, k=N_TEXTS):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def test_body_parsing_matches_python_reference(spark):
    def parse_body(body: str) -> list[tuple] | None:
        try:
            root = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            return None
        result = dict(root).get("result") if isinstance(root, tuple) else None
        if not isinstance(result, tuple):
            return None
        return [
            (name, dict(v))
            for name, v in result
            if name != "uids" and isinstance(v, tuple)
        ]

    members = (
        r'"1":{"uid":"1","lang":["a"],"authors":[{"name":"x"}],"title":"{\"\/"}, "2":{}'
    )
    templates = ['"uids": ["1", "2"],MEMBERS', 'MEMBERS,"uids":[]', '"3":"{}",MEMBERS']
    originals = [
        '{"n":[1],"result":{' + t.replace("MEMBERS", members) + "}}" for t in templates
    ]
    bodies = generate_corrupted_texts(originals, "{}[]\",:\\' \n1x\f")
    suffixes = [
        "]",
        "}",
        "]}",
        ',"x":[1',
        ',"x":{"y":[',
        ',"inside":{"z":[',
        ",",
        originals[0],
    ]
    bodies += [
        originals[0] + "".join(parts) for parts in product(["", *suffixes], repeat=3)
    ]
    bodies_df = create_df(spark, list(enumerate(bodies)), "id int, body string")

    expected = list(enumerate(map(parse_body, bodies)))
    assert values(bodies_df, "id", IS_READABLE) == [
        (n, entries is not None) for n, entries in expected
    ]
    assert values(read_copies(bodies_df), "id", "entry_no", "entry_name", "title") == [
        (n, entry_no, name, record.get("title"))
        for n, entries in expected
        for entry_no, (name, record) in enumerate(entries or [])
    ]


def test_csv_parsing_matches_python_reference(spark):
    def parse_line(line: str) -> list[str] | None:
        cells, state = [""], "start"
        for char in line:
            if state == "quoted" and char == '"':
                state = "closed"
            elif state == "quoted" or (state == "closed" and char == '"'):
                cells[-1], state = cells[-1] + char, "quoted"
            elif char == ",":
                cells, state = [*cells, ""], "start"
            elif state == "start" and char == '"':
                state = "quoted"
            elif state == "closed" or char in '"\r\n':
                return None
            else:
                cells[-1], state = cells[-1] + char, "plain"
        return cells if state != "quoted" and len(cells) == len(RECORD_FIELDS) else None

    rng = random.Random(7)
    records = [{name: rng.choice(TEXTS) for name in RECORD_FIELDS} for _ in range(100)]
    lines = list(
        enumerate(
            generate_corrupted_texts(list(map(csv_line, records)), '",\r\n\\ #\0')
        )
    )

    actual = values(
        parse_well_formed_lines(create_df(spark, lines, "id int, line string"))
    )

    expected = [(n, parse_line(line)) for n, line in lines]
    assert actual == [
        (n, *(cell or None for cell in cells)) for n, cells in expected if cells
    ]


def test_date_parsing_matches_python_reference(spark):
    def parse_date(text: str) -> datetime | None:
        text = text.strip(" ")
        if re.search(r"  |[-/] |\b\d:|:\d\b", text):
            return None
        date_formats = ("%Y", "%Y %b", "%Y %b %d", "%Y/%m/%d", "%Y-%m-%d")
        for fmt in (*date_formats, "%Y/%m/%d %H:%M", "%Y-%m-%d %H:%M:%S"):
            try:
                parsed = datetime.strptime(text, fmt)
            except ValueError:
                continue
            return (
                parsed
                if datetime(1753, 1, 1) <= parsed < datetime(2262, 4, 12)
                else None
            )
        return None

    texts = generate_corrupted_texts(VALID_DATES, "01239 -/:TZy.+")
    actual = values(
        create_df(spark, [(t,) for t in texts], "text string"),
        "text",
        readable_date("text"),
    )
    assert dict(actual) == {text: parse_date(text) for text in texts}
