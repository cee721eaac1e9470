"""Generate small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed response bodies and CSV lines.
Values are drawn from small pools so that key collisions and ties are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, time, timedelta

from citelake.functions.text import NULL_MARKERS
from citelake.schema import (
    DATE_FIELDS,
    LIST_TYPES,
    OPTIONAL_DATES,
    RECORD_FIELDS,
    REQUIRED_DATES,
    TEXT_FIELDS,
    wire_name,
)
from tests.rows import day

N_UIDS = 160
VALID_DATES = (
    "2031 Mar 3|2031 mar 03|2030 DEC|2031| 2031/3/3 |2031/03/13 23:22|2031-03-03|2030-1-2 23:22:05"
    "|1753-01-01|2262-04-11 23:59:59|2028 Feb 29|2031/01/20 00:00|2030/11/30|2031-03-30 02:30:00"
).split("|")
INVALID_DATES = (
    "| |NA|2031 Spring|2031 Mar-Apr|2031 Feb 30|1752-12-31|2262-04-12|2031-03|2031  Mar|31 Mar"
    "|2031/03/13 24:00|2031-03-13T23:22:05|2031-03-13 23:22|2031 March|2031 Abc 1|2031\n|\t2031"
    "|٢٠٣١|2031-13-01|2031-03-13 23:22:60|2031/0/1|2031 Mar 0"
).split("|")
INVALID_UIDS = [
    None,
    "",
    " ",
    "x1",
    "-3",
    "+3",
    "3.0",
    "1" * 19,
    "3\n",
    "٣",
    "NA",
    "1e2",
]
TEXTS = [
    *(
        None,
        " ",
        " NA",
        "none",
        "007",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "it's",
        "\\",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\\N",
        "#hash",
        "\ufeffmark",
        "tab\tbell\x07",
        "é中😀",
    ),
    *(
        "{}",
        '{"a":1}',
        "</b>",
        "end\\",
        '\\"',
        "\u2028",
        "a\\,b",
        'error":',
        "\x1f",
        "a\0b",
        "\0",
    ),
]
WORDS = "Fever fever COUGH rash 19 covid-19 naïve K\u212a \u0130s the of trial, (new)".split()
AUTHOR_NAMES = [
    "Abe K",
    " Abe K ",
    "ABE K",
    "Ébé K",
    "D'Or L",
    "Zed",
    "😀 X",
    "\uffee Y",
    "",
    " ",
    None,
]
RECORD_STATUSES = ["publisher copy", "in process", "indexed", "Indexed", "NA", "", None]
HISTORY_STATUSES = [
    "received",
    "accepted",
    "entered",
    "received",
    "accepted",
    "Accepted",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    searches = generator.searches()
    return {
        "feeds": generator.feeds(),
        "search_responses": searches,
        "summary_responses": generator.with_repeats(generator.responses(searches)),
        "raw_records": generator.with_repeats(generator.raw_records()),
        "csv_lines": generator.csv_lines(),
        "staged_citations": generator.staged(),
        "citations": [generator.typed(uid) for uid in range(N_UIDS) if uid % 7 != 3],
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.usual = {uid: self.content(uid) for uid in range(N_UIDS)}

    def rarely(self, default, *edge_cases, chance: float = 0.1):
        return self.choice(edge_cases) if self.random() < chance else default

    def items(self, make_item, max_items: int = 4) -> list | None:
        elements = [
            self.rarely(make_item(), None, chance=0.05)
            for _ in range(self.randint(0, max_items))
        ]
        return self.rarely(elements, None)

    def date_text(self, invalid_chance: float = 0.08) -> str | None:
        return self.rarely(
            self.choice(VALID_DATES), None, *INVALID_DATES, chance=invalid_chance
        )

    def uid_text(self, uid: int) -> str | None:
        return self.rarely(self.rarely(str(uid), f"0{uid}", f" {uid} "), *INVALID_UIDS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def author(self) -> dict:
        return {
            "name": self.rarely(
                f"Name {self.randrange(250)}", *AUTHOR_NAMES, chance=0.25
            ),
            "authtype": self.rarely("Person", "Group", "person", None),
            "clusterid": self.choice(["", "", "c1", "c2", " ", None]),
        }

    def content(self, uid: int) -> dict:
        def make_article_id() -> dict:
            shared_doi = self.choice(["10.1/x{}", " 10.1/X{} ", "10.1/É{}"]).format(
                self.randrange(60)
            )
            return {
                "idtype": self.choice(
                    ["doi", "doi", "pii", "self", "archive", "DOI", None]
                ),
                "idtypen": self.choice([1, 3, -4, None]),
                "value": self.rarely(
                    shared_doi, str(uid), f" 0{uid}", "", " ", None, chance=0.4
                ),
            }

        def make_ref() -> str:
            relation = self.choice(
                ["cites"] * 4 + ["updates", "updates", "retracts", "corrects"]
            )
            target = self.choice([5, uid, abs(uid - 1), self.randrange(N_UIDS + 9)])
            edge_cases = (
                f"{relation}  {target}",
                f"{relation} 0{target}",
                f"Cites {target}",
                "cites 5\n",
            )
            return self.rarely(f"{relation} {target}", *edge_cases)

        def make_history_item() -> dict:
            return {
                "pubstatus": self.choice(HISTORY_STATUSES),
                "date": self.date_text(),
            }

        pub_types = ["Review Article", "Retracted", "Letter", "review article", "", " "]
        return {
            **{name: self.choice([*TEXTS, *NULL_MARKERS]) for name in TEXT_FIELDS},
            **{name: self.items(lambda: self.choice(TEXTS), 2) for name in LIST_TYPES},
            **{name: self.date_text(0.03) for name in REQUIRED_DATES},
            **{
                name: self.rarely("", self.date_text(0.5), chance=0.3)
                for name in OPTIONAL_DATES
            },
            "title": self.rarely(
                " ".join(self.choices(WORDS, k=6)), *TEXTS, "NA", chance=0.2
            ),
            "source": self.choice(["J A", "J a", "J A ", "😀", "\uffee", "", None]),
            "nlmuniqueid": self.choice(["001", "001", "1", "1 ", "b", "NA", "", None]),
            "recordstatus": self.choice(RECORD_STATUSES),
            "lastauthor": self.choice(AUTHOR_NAMES),
            "sortfirstauthor": self.choice(AUTHOR_NAMES),
            "authors": self.items(self.author, self.rarely(3, 60, chance=0.04)),
            "pubtype": self.items(lambda: self.choice(pub_types)),
            "articleids": self.items(make_article_id),
            "history": self.items(make_history_item, 6),
            "refs": self.items(make_ref, 6),
        }

    def raw(self, uid: int, uid_text: str | None) -> dict:
        other_record = self.usual[self.randrange(N_UIDS)]
        changed_fields = self.choice(
            [[], [], ["recordstatus"], self.sample(RECORD_FIELDS[1:], 2)]
        )
        record = {
            **self.usual[uid],
            **{name: other_record[name] for name in changed_fields},
            "uid": uid_text,
        }
        invalid_date_record = {**record, self.choice(REQUIRED_DATES): self.date_text(1)}
        return self.rarely(
            record,
            invalid_date_record,
            invalid_date_record,
            {"uid": uid_text},
            chance=0.15,
        )

    def typed(self, uid: int, null_date_chance: float = 0.05) -> dict:
        start = datetime(2026 + 2 * (uid % 3), 9, 1)
        timestamp = start + timedelta(days=uid * 37 % 250, hours=uid % 2)
        dates = {
            name: self.rarely(timestamp, None, chance=null_date_chance)
            for name in DATE_FIELDS
        }
        return {**self.raw(uid, None), **dates, "uid": uid}

    def feeds(self) -> list[dict]:
        terms = [
            "fever",
            "fever",
            "FEVER",
            "cough rash",
            "rash+cough",
            "covid-19",
            "!!",
            "",
            "k s",
        ]
        return [
            {
                "feed_id": feed_id,
                "db": self.choice(["biblio", " a&b "]),
                "term": term,
                "datetype": "mdat",
                "start_date": day(self.choice([-3, 1, 1, 5, 12, 40])),
                "end_date": self.choice([None, None, day(2), day(8), day(50)]),
            }
            for feed_id, term in enumerate(terms, start=1)
        ]

    def searches(self) -> list[dict]:
        rows = []
        for search_id in range(130):
            n_ids = self.rarely(self.randrange(5), 99, 100, 101, 250)
            ids = [self.uid_text(self.randrange(12 + 3 * n_ids)) for _ in range(n_ids)]
            count = self.rarely(
                str(n_ids), "20000", "0", " 7", "x", None, 900, chance=0.3
            )
            body = json.dumps(
                {"x": [], "esearchresult": {"count": count, "idlist": ids}}
            )
            invalid_bodies = (
                *(
                    None,
                    "",
                    body[:-1],
                    body + "x",
                    body + body,
                    f"[{body}]",
                    "null",
                    "{}",
                ),
                *(
                    '{"esearchresult": {"idlist": "1"}}',
                    '{"esearchresult": [{"idlist": []}]}',
                ),
                body.replace('"', "'"),
            )
            valid_bodies = (
                f" {body}\n",
                '{"esearchresult": {"idlist": [7, true, "7"], "count": [1]}}',
            )
            ds = day(self.randint(1, 12))
            rows.append(
                {
                    "search_id": search_id,
                    "feed_id": self.randrange(6),
                    "ds": ds,
                    "fetched_at": datetime.combine(
                        ds, time(self.choice([0, 6, 23]), 30)
                    ),
                    "http_status": self.rarely(200, 500, 204),
                    "body": self.rarely(
                        self.rarely(body, *valid_bodies), *invalid_bodies, chance=0.15
                    ),
                }
            )
        return rows

    def member(self, allow_invalid_uid: bool) -> str:
        uid = self.randrange(25)
        record = self.raw(uid, self.uid_text(uid) if allow_invalid_uid else str(uid))
        record = {
            wire_name(name): record[name]
            for name in self.sample([*record], len(record))
        }
        edge_case_fields = (
            *(
                {"error": "gone"},
                {"error": None},
                {"Title": "x"},
                {"extra": {"error": 1}},
            ),
            *(
                {"volume": 12},
                {"issue": True},
                {"pages": {"a": [1, "é"]}},
                {"uid": uid},
            ),
            *(
                {"lang": "eng"},
                {"lang": [1, ["x"]]},
                {"authors": ["Abe"]},
                {"authors": ""},
            ),
            *(
                {"history": {"date": "2031"}},
                {"articleids": [{"idtypen": "1"}]},
                {"refs": ["x"]},
            ),
            *({"authors": [{"name": 5, "more": []}, [], {}]}, {"_misfit": "x"}),
        )
        record |= self.rarely({}, *edge_case_fields, chance=0.3)
        text = json.dumps(
            record, ensure_ascii=self.random() < 0.5, indent=self.rarely(None, 1)
        )
        invalid_entries = (
            "null",
            "7",
            "[{}]",
            '"{}"',
            json.dumps(json.dumps({"uid": "1"})),
            "{}",
        )
        text = self.rarely(
            self.rarely(text, text.replace("/", "\\/")), *invalid_entries
        )
        return f'"{self.rarely(uid, "x", "", f"0{uid}")}" : {text}'

    def responses(self, searches: list[dict]) -> list[dict]:
        rows = []
        for response_id in range(150):
            search = self.choice(searches[:90])
            members = [
                self.member(search["ds"] == day(9)) for _ in range(self.randrange(6))
            ]
            members.insert(
                self.randint(0, len(members)), self.rarely('"uids": []', '"uids": {}')
            )
            body = '{"header": {"result": 1}, "result": {' + ",".join(members) + "}}"
            invalid_bodies = (
                *(
                    None,
                    "",
                    " ",
                    "<html>",
                    body[:-1],
                    body[:-9],
                    body + "}",
                    f"{body},{body}",
                ),
                *(
                    f"[{body}]",
                    "{}",
                    '{"result": []}',
                    '{"result": null}',
                    '{"result": "{}"}',
                ),
                *(
                    '{"Result": {}}',
                    '"text"',
                    "null",
                    "{'result': {}}",
                    '{"result": ""}',
                ),
            )
            delay = timedelta(minutes=self.choice([-1, 0, 5, 5, 60, 61, 3000]))
            rows.append(
                {
                    "response_id": response_id,
                    "search_id": self.rarely(search["search_id"], 999),
                    "ds": search["ds"],
                    "chunk_no": self.rarely(0, 1, 1, 2, -1, chance=0.3),
                    "fetched_at": search["fetched_at"] + delay,
                    "body": self.rarely(
                        self.rarely(body, f"\n {body}\t"), *invalid_bodies, chance=0.2
                    ),
                }
            )
        return rows

    def raw_records(self) -> list[dict]:
        rows = []
        for copy_id in range(500):
            uid = self.randrange(self.choice([4, 30, N_UIDS]))
            ds = day(self.choice([-26, -25, -22, -21, -20, -19, -18, -17, -16, -10]))
            fetched_at = datetime.combine(ds, time()) + timedelta(
                self.choice([0, 0, 0.5, 1, 4])
            )
            record = self.raw(uid, self.uid_text(uid))
            rows.append(
                {"copy_id": copy_id, "ds": ds, "fetched_at": fetched_at, **record}
            )
        return rows

    def csv_lines(self) -> list[dict]:
        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            should_quote = any(char in text for char in ',"\r\n') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        rows = []
        for line_id in self.sample(range(120), 120):
            uid = self.randrange(60)
            record = self.raw(uid, self.rarely(self.uid_text(uid), "#7", "\ufeff7"))
            line = ",".join(
                format_csv_field(record.get(name)) for name in RECORD_FIELDS
            )
            malformed_lines = (
                "",
                line + ",",
                line + "\n",
                '"' + line,
                'a"b' + line,
                ' ""' + line,
                "1,2",
            )
            line = self.rarely(line, *malformed_lines, chance=0.2)
            rows.append(
                {"line_id": line_id, "ds": day(self.choice([1, 2, 4, 7])), "line": line}
            )
        return [
            *rows,
            {"line_id": 120, "ds": day(9), "line": "a day without a well-formed line"},
        ]

    def staged(self) -> list[dict]:
        batches = {
            day_number: [self.typed(uid, 0) for uid in self.sample(range(40), 15)]
            for day_number in range(1, 8)
        }
        invalid_days = self.sample([4, 5, 6], 3)
        batches[invalid_days[0]] += [{**self.typed(1), "uid": None}] * 2
        batches[invalid_days[1]] += [
            batches[invalid_days[1]][0],
            self.typed(batches[invalid_days[1]][1]["uid"]),
        ]
        batches[invalid_days[2]] += [self.typed(uid, 0.6) for uid in range(40, 44)]
        return [
            {**row, "ds": day(day_number)}
            for day_number, rows in batches.items()
            for row in rows
        ]
