"""Small test tables with a high proportion of edge-case rows.

All data is synthetic, and much of the text is deliberately malformed. Timestamps are drawn
from a small set of values, so that rows often tie or fall exactly on a boundary.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

NOW = datetime(2024, 2, 1, tzinfo=UTC)
NOW_MS = int(NOW.timestamp() * 1000)

MALFORMED_JSON = [
    None,
    "",
    " ",
    "<html>down</html>",
    '{"a":1',
    '[{"ip":"1"},',
    '{"a":1} x',
    '[{"ip":"1"}]]',
    '{"a":1},{"b":2}',
    "{'ip':'1'}",
    '{"a":NaN}',
    '[{"ip":"1","load":01.50}]',
    '{"a":"\t"}',
    "{1.50:2}",
    '{"a":1},"b":2',
    '{"a":"1"}],"x":[1',
    '[{"ip":"1","status":"red"}]],"x":[1',
    '{"output":"plays","video_id":"v3","pday":"20240130","plays":1,"seconds":1}],"x":[1',
]
NON_OBJECT_JSON = [
    "42",
    "null",
    '"{\\"ip\\":\\"9\\"}"',
    "[]",
    '[{"ip":"8"}]',
    "true",
    '""',
]
EDGE_CASE_NUMBERS = [
    "null",
    '""',
    '"n/a"',
    "5.0",
    "1.50",
    "1e2",
    "-0",
    '"007"',
    '" 7"',
    '"7\\n"',
    "true",
    "-3",
    "0.00001",
    "12345678.5",
    "1234567890123456",
    '"+4"',
    '"٣"',
    "[1]",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    'say "hi"\\',
    "two\nlines\t",
    "é新😀",
    "\uff5e",
    " a  b\r\n",
]
PATHS = [
    "$",
    "$.next",
    "$.list",
    "$.list[1]",
    "$.list[*]",
    "$['list'][*][*]",
    "$.[0].['ip']",
    "$[*].ip",
    "$..ip",
    "$..['heap.pct']",
    "$..load",
    "$..sub",
    "$..name",
    "$.sub.name",
    "$['a,b:c']",
    "$.rows",
    "$.rows[*]",
    "$.rows[0]",
    "$.rows[*].plays",
    "$.no.such[99999999999]",
    "$.sub[*]",
    "$.text",
    "$.list[0:2]",
    "$.rows[?(@.plays>2)]",
    "$..sub.name",
    "$.list[-1]",
    "rows",
    "",
    "$.next ",
]
FULL_PATHS = [
    *PATHS[:25],
    "",
    "sub.name",
    '$["list"][2,0]',
    "$.list[-2:]",
    "$.sub.*",
    "$['next','no','text']",
    "$.rows[*]['plays','date']",
    "$.rows[*].length()",
    "$.list.length()",
    "$.rows[?(@.plays]",
    "$.rows[?(!@.date || @.plays in [1,'2'] && !(@.plays == $.next))]",
    "$.list[?(@ =~ /[0-2]/)]",
]
LOCAL_CURSORS = {
    "yyyy-MM-dd HH:mm:ss": [
        "2023-11-05 01:30:00",
        "2023-03-12 02:30:00",
        "2023-03-12 01:30:00",
    ],
    "yyyy-MM-dd'T'HH:mm": ["2024-01-31T21:45", "2024-01-31 21:45", "2024-01-31T24:00"],
    "yyyyMMddHHmmssSSS": ["20240131214530400", "20240201081530999"],
    "dd.MM.yyyy": ["05.11.2023", "12.03.2023", "30.02.2023", "1.1.2024", "01.01.0000"],
    "'ddMM 'MM/yyyy": ["ddMM 12/2023"],
    "yyyy": ["2023", "2025"],
    "xxxxww": ["202301"],
    "yyyydd": ["202301"],
}
METRIC_NAMES = [
    "key_a",
    "key_ab",
    "key_b",
    "key_records",
    "key_node",
    "Key_a",
    " key_a",
    "é",
    "",
]
PLACEHOLDERS = [
    "",
    "/:key_a",
    "/:key_a",
    "/:key_a/:key_ab",
    "/:key_b/x/:key_b",
    "/:key_nope",
    "?q=:key_a",
    "/:key_records",
    "//:key_a-:key_b/",
]
TEMPLATES = [
    "{syncValue::DATE::86400000::yyyyMMdd}",
    "{syncValue::DATE::86400000_604800000::yyyy-MM-dd}",
    "{syncValue::DATE::3600000_86400000::yyyyMMddHH}",
    "{syncValue::DATE::129600000_3600000::yyyyMMdd}",
    "{syncValue::DATE::25200000_5430000_86400000::yyyyMMddHHmm}",
    "{syncValue::DATE::0_259200000::yyyyMMdd}",
    "{syncValue::DATE::259200000::yyyyMMdd}",
    "{syncValue::DATE::86400000_::yyyyMMdd}",
    "{syncValue::DATE::86400000::xxxxww}",
    "{all}&{syncValue::LONG::1::0}&{syncValue::DATE::86400000::yyyyMMdd}",
    "{syncValue::DATE::86400000::yyyyMMdd}&{x}",
    "{syncValue::LONG::1::0}",
    "{syncValue::LONG::0::5}",
    "{syncValue::PAGE::02::-7}",
    "{syncValue::INT::1_5::0}",
    "{syncValue::LONG::1::999999999999998}",
    "{syncValue::long::1::0}",
]
DATE_CURSORS = {
    "yyyyMMdd}": [
        "20240112",
        "20240131",
        "20240201",
        "20240203",
        "20240230",
        "2024011",
    ],
    "-dd}": ["2023-12-24", "2024-01-31", "2024-1-31"],
    "HH}": ["2024012905", "2024013124", "2024020100"],
    "mm}": ["202401281612", "202401312359", "202402010014"],
}
VIDEO_IDS = [f"v{number}" for number in range(24)]


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Return the rows of each of the library's tables."""
    return _TableBuilder(seed).tables()


class _TableBuilder(Random):
    def tables(self) -> dict[str, list[dict]]:
        endpoints = self.endpoints()
        ids = sorted({row["id"] for row in endpoints})
        parent_deletion = {
            "edit_id": 10**6,
            "edited_at": NOW,
            "op": "delete",
            "id": "doomed",
        }
        for doc_id, id_, parent in (
            (10**6, "doomed", "-"),
            (10**6 + 1, "left", "doomed"),
        ):
            endpoints.append(
                {"doc_id": doc_id, "id": id_, "metaref": parent, "url": None}
            )
        return {
            "endpoints": endpoints,
            "poll_state": self.poll_state(endpoints[:-2]),
            "endpoint_edits": self.with_copies([*self.edits(ids), parent_deletion]),
            "responses": self.responses(),
            "polls": self.with_copies([self.poll(n) for n in range(1500)]),
            "feed_lines": self.with_copies([self.feed_line(n) for n in range(900)]),
            "videos": [
                self.video(video_id) for video_id in [*VIDEO_IDS[2:], "idle1", "idle2"]
            ],
            "albums": [self.album(album_id) for album_id in range(9)],
            "endpoint_docs": self.open_documents(endpoints),
            "service_polls": self.with_copies(
                [
                    self.poll(n) | {"endpoint_id": id_, "body": self.page()}
                    for n, id_ in enumerate(ids)
                ]
            ),
        }

    def open_documents(self, endpoints: list[dict]) -> list[dict]:
        def build_document_json(row: dict) -> str | None:
            specs = [
                f"{self.choice(METRIC_NAMES)}:{self.choice(FULL_PATHS)}"
                for _ in range(5)
            ]
            document = row | {
                "metrics": ",".join(["key_a:$.next", *specs[:2]]),
                "metrics_ext": self.mostly(specs[2], [7, None, ["x:$"]]),
                self.pick(
                    "metrics2", "Metrics", "url2"
                ): f"{specs[3]},no colon,url:$.text",
                "key_nope": self.pick(3, [1, None, "2"], None, {"a": 1.5}),
                "schedule": self.mostly(row.get("schedule"), ["0", "-1", 2**31, 1.5]),
                "executeTime": self.pick(None, NOW_MS - 20_000, str(NOW_MS), "soon"),
                "syncValue": self.pick(None, "-", 3, "20240130"),
            }
            return self.mostly(
                json.dumps(document), [*MALFORMED_JSON, *NON_OBJECT_JSON], 0.04
            )

        docs = [(row["id"], build_document_json(row)) for row in endpoints]
        for pattern, cursors in LOCAL_CURSORS.items():
            for steps, cursor in product(
                ("250_3600000", "86400000", "3600000_"), [*cursors, "-", "x"]
            ):
                url = f"http://h/{{syncValue::DATE::{steps}::{pattern}}}/"
                docs.append(
                    (f"{url}{cursor}", json.dumps({"url": url, "syncValue": cursor}))
                )
        return [
            {"doc_id": n, "id": id_, "doc": doc} for n, (id_, doc) in enumerate(docs)
        ]

    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        hours = self.pick(
            -40, -27, -25, -24, -21, -18, -13, -12, -6, -4, -3, -2, -1.5, 0, 1
        )
        seconds = self.pick(0, 0, 0, 0.000001, 10, 20, 30, 30.001, 45, 60, 90, -1)
        return NOW + timedelta(hours=hours, seconds=seconds)

    def figure(self, low: int, high: int) -> str:
        value = self.randint(low, high)
        return self.mostly(self.pick(str(value), f'"{value}"'), EDGE_CASE_NUMBERS)

    def json_object(self, members: dict[str, str]) -> str:
        present = [
            (name, text) for name, text in members.items() if self.random() > 0.06
        ]
        self.shuffle(present)
        whitespace = self.mostly("", [" ", "\n  "])
        serialized = [
            f"{json.dumps(name)}:{whitespace}{text}" for name, text in present
        ]
        return "{" + f",{whitespace}".join(serialized) + "}"

    def json_array(self, objects: list[str]) -> str:
        return (
            "["
            + ",".join(self.mostly(text, NON_OBJECT_JSON, 0.05) for text in objects)
            + "]"
        )

    def spec(self) -> str | None:
        entries = [
            self.mostly(
                f"{self.choice(METRIC_NAMES)}:{self.choice(PATHS)}", ["", "no colon"]
            )
            for _ in range(self.randint(0, 4))
        ]
        return self.mostly(",".join(entries), [None])

    def form(self) -> dict:
        fields = [
            None,
            "",
            "-",
            '{"z":"é ~*&","a":1.50,"n":null,"o":[true]}',
            "{}",
            '["x"]',
            "a=b",
        ]
        fields += ['{"a":[1.0,2.5],"b":{"p":9.90}}', '{"a":"1"}],"x":[1']
        return {
            "metastat": self.mostly("valid", ["invalid", "invalid", "Invalid", None]),
            "logtype": self.mostly("REST", ["FLUME", "rest", "", None]),
            "appname": self.pick(*TEXTS, "😀" * 80, "x" * 81),
            "apptype": self.mostly("ES", ["YARN", "ES ", None]),
            "method": self.mostly("GET", ["POST", "POST", "post", None], 0.3),
            "schedule": self.mostly(0, [None, -1, -2, 10_000, 15_000, 2**31 - 1], 0.3),
            "output": self.mostly(
                "plays", [None, "", "Plays", "a/é", "007", "y" * 300], 0.4
            ),
            "headers": self.choice(fields),
            "params": self.choice(fields),
            "metrics_ext": self.spec(),
            "ip": self.mostly("10.0.0.1", [None, ""]),
        }

    def endpoints(self) -> list[dict]:
        default_metrics = "key_a:$.next,key_ab:$.list,key_b:$..name,key_records:$.rows"
        links = [(f"e{n}", self.pick("-", None), f"http://h/{n}") for n in range(10)]
        for n in range(10, 70):
            parent = self.mostly(
                f"e{self.randrange(n // 2 + 4)}", ["", "gone", f"e{n}"], 0.1
            )
            url = self.mostly(
                f"http://h{self.choice(PLACEHOLDERS)}", [None, "", ":key_a"], 0.08
            )
            links.append(
                (self.mostly(f"e{n}", ["e1", "e12", "e15", "-"], 0.1), parent, url)
            )
        for n, template in enumerate(TEMPLATES * 4):
            links.append(
                (f"c{n}", self.mostly("-", ["e2"]), f"http://h/page?at={template}&end")
            )
        rows = [
            {
                **self.form(),
                "id": id_,
                "metaref": parent,
                "url": url,
                "metrics": default_metrics,
            }
            for id_, parent, url in links
        ]

        # A deep chain, and cycles of several lengths with trees that lead into them.
        edges = [("hop0", "-"), *((f"hop{n + 1}", f"hop{n}") for n in range(8))]
        for length in (2, 3, 11):
            nodes = [f"ring{length}_{n}" for n in self.sample(range(length), length)]
            edges += zip(nodes, nodes[1:] + nodes[:1])
            for n in range(length):
                edges.append(
                    (f"tail{length}_{n}", self.pick(nodes[-1], self.choice(nodes)))
                )
                nodes.append(edges[-1][0])
        hop_fields = {"url": "http://h/hop", "metrics": "key_a:$.next"}
        rows += [{**hop_fields, "id": id_, "metaref": parent} for id_, parent in edges]
        rows[-1]["metastat"] = rows[-13]["metastat"] = "invalid"

        scan_specs = "key_node:$..['ip'],key_heap:$..['heap.pct'],key_records:$.rows"
        for id_ in ("watch0", "watch0", "watch1", "watch2", "watch3"):
            rows.append(
                {
                    **self.form(),
                    "id": id_,
                    "metrics": f"{self.spec() or ''},{scan_specs}",
                }
            )
        self.shuffle(rows)
        return [{**row, "doc_id": doc_id} for doc_id, row in enumerate(rows, -3)]

    def poll_state(self, endpoints: list[dict]) -> list[dict]:
        state = {}
        for row in [
            *self.sample(endpoints, len(endpoints) * 9 // 10),
            {"id": "old", "url": None},
        ]:
            matches = [
                values
                for suffix, values in DATE_CURSORS.items()
                if suffix in (row.get("url") or "")
            ]
            cursors = matches[0] if matches else ["-", "5", "005", "-3", "30"]
            state[row["id"]] = {
                "id": row["id"],
                "execute_time": self.pick(
                    None, NOW_MS - 10_000, NOW_MS - 10_001, NOW_MS + 5, 0
                ),
                "sync_value": self.mostly(
                    self.choice(cursors), ["-", "-", None, "", "1.5"], 0.25
                ),
            }
        return list(state.values())

    def page(self) -> str:
        def build_record() -> str:
            return self.json_object(
                {
                    self.pick("date", "date", "day"): self.pick(
                        '"20240131"', "20240130", "null", '""'
                    ),
                    "pday": self.pick('"2024/01/29"', '"__HIVE_DEFAULT_PARTITION__"'),
                    "output": '"other"',
                    "plays": self.figure(0, 9),
                    "video_id": json.dumps(self.pick(None, *VIDEO_IDS[:6])),
                    "device": self.pick('{"w":1.50,"date":"x"}', '"[1.0]"', "2.0"),
                }
            )

        page = self.json_object(
            {
                "next": self.mostly(
                    self.pick('"1"', "2", '"3"'), ["null", '"$1\\\\"', '"/:key_ab"']
                ),
                "list": self.pick(
                    "[1,2]", '["1","1",null]', "[]", "[[1.0,2],[3]]", '"[1,2]"', "4"
                ),
                "sub": self.pick(
                    '{"sub":{"name":"2"},"name":1}', '[{"name":null}]', "7"
                ),
                "name": self.pick('"3"', "5.0"),
                "text": self.pick('"\\u00e9\\ud83d\\ude00"', '"{\\"a\\":1}"', "1E3"),
                "a,b:c": "false",
                "rows": self.pick(
                    self.json_array([build_record() for _ in range(3)]),
                    build_record(),
                    '"x"',
                ),
            }
        )
        return self.mostly(page, MALFORMED_JSON + NON_OBJECT_JSON, 0.1)

    def responses(self) -> list[dict]:
        digits = [str(n) for n in range(5)]
        paths = ["", "?q=:key_a", "/:key_nope", "/$1\\", "//:key_ab", "/5.0/x/5.0"]
        paths += [f"/{n}" for n in range(9)]
        paths += [
            f"/{a}{sep}{b}" for a in digits for b in digits for sep in ("/", "/x/")
        ]
        attempts = [
            (
                method,
                f"http://h{path}",
                self.mostly(200, [None, 204, 500], 0.1),
                self.page(),
            )
            for path in paths * 2
            for method in ("GET", "POST")
        ]
        days = [NOW - timedelta(days=days_ago) for days_ago in range(25)]
        date_formats = ("%Y%m%d", "%Y-%m-%d", "%Y%m%d05")
        cursors = [
            f"{day:{date_format}}" for day in days for date_format in date_formats
        ]
        for cursor in [*cursors, *range(-6, 40), *range(41, 45), 10**15 - 1, 10**15]:
            attempts.append(("GET", f"http://h/page?at={cursor}&end", 200, self.page()))
        attempts.append(("GET", "http://h/hop", 200, '{"next":"hop"}'))
        return [
            dict(zip(("method", "url", "status", "body"), attempt))
            | {"response_id": n, "recorded_at": NOW - timedelta(days=self.pick(1, 2))}
            for n, attempt in enumerate(attempts)
        ]

    def edits(self, ids: list[str]) -> list[dict]:
        mid_chain_deletion = {
            "edit_id": -1,
            "edited_at": NOW,
            "op": "delete",
            "id": "hop1",
        }
        return [mid_chain_deletion, *(self.edit(n, ids) for n in range(160))]

    def edit(self, edit_id: int, ids: list[str]) -> dict:
        form = {name: json.dumps(value) for name, value in self.form().items()}
        form["schedule"] = self.mostly(
            self.figure(-2, 2), ["2147483648", '"-2147483648"'], 0.1
        )
        form["editor"] = '"desk"'
        return {
            "edit_id": edit_id,
            "edited_at": self.moment(),
            "op": self.mostly("save", ["delete", "delete", "Save", ""], 0.3),
            "id": self.pick(
                "watch0",
                "watch0",
                "watch1",
                self.choice(ids),
                self.pick(None, "", "E1"),
            ),
            "doc": self.mostly(
                self.json_object(form),
                [*MALFORMED_JSON, *NON_OBJECT_JSON, *["{}"] * 20],
                0.3,
            ),
        }

    def answer(self, kind: str) -> str:
        activity = {"load": 0, "writes.open": 0, "queries.open": 0}
        minimums = {
            "nodes": {"heap.pct": 70, "ram.pct": 40, **activity},
            "disks": {"disk.pct": 75, "shards": 0},
            "pools": {
                "bulk.refused": 0,
                "write.refused": 0,
                "query.refused": 0,
                "load": 50,
            },
        }.get(kind)
        if minimums:
            ips = self.choices(
                ['"1"', "1", '"10"', '"2"', '""', "null"], k=self.randint(0, 5)
            )
            node_metrics = [
                {"ip": ip}
                | {name: self.figure(low, low + 20) for name, low in minimums.items()}
                for ip in ips
            ]
            return self.json_array([self.json_object(node) for node in node_metrics])
        if kind in ("health", "count"):
            status = self.pick(
                '"green"', '"GREEN"', '"green"', '"Yellow"', '"red"', '"blue"', "null"
            )
            first = self.json_object({"status": status, "docs": self.figure(100, 120)})
            return self.mostly(
                self.json_array([first, '{"status":"red","docs":1}']), [first]
            )
        if kind == "quorum":
            latency = self.pick(
                self.json_object({"avg": self.figure(0, 9)}), "3", "[1]"
            )
            server = {
                "role": '"x"',
                "leader": "true",
                "note": "null",
                "peers": "[]",
                "zone": "1E3",
            }
            return self.json_object(
                {"server": self.json_object(server | {"latency": latency})}
            )
        return self.page()

    def poll(self, poll_id: int) -> dict:
        kind = self.pick(
            "nodes",
            "nodes",
            "health",
            "health",
            "disks",
            "pools",
            "count",
            "quorum",
            "top",
        )
        host = self.mostly(
            "http://h", ["https://H.É:80", "h", "http://", "x://a?b://c", "http://a#b"]
        )
        polled_at = self.moment()
        return {
            "poll_id": poll_id,
            "endpoint_id": self.mostly(
                "watch0", ["watch1", "watch2", "watch3", "gone"], 0.5
            ),
            "appname": self.mostly("app", ["App", "", None], 0.3),
            "url": f"{host}/stats/{kind}",
            "polled_at": polled_at,
            "logged_at": polled_at
            + timedelta(seconds=self.mostly(1, [600, 600.000001, 90_000, -5])),
            "status": self.mostly(200, [None, 201, 503]),
            "elapsed_ms": self.mostly(self.randint(1, 900), [None, -1]),
            "body": self.mostly(
                self.answer(kind), MALFORMED_JSON + NON_OBJECT_JSON, 0.08
            ),
        }

    def feed_line(self, line_id: int) -> dict:
        day = (
            f"{NOW - timedelta(days=self.pick(0, 1, 1, 1, 2, 7, 8, 9, 14, 15)):%Y%m%d}"
        )
        outputs = ['"scores"'] * 6 + [
            '"Plays"',
            '""',
            "null",
            '"a/公告"',
            "12",
            f'"{"z" * 300}"',
        ]
        record = {
            "output": self.mostly('"plays"', outputs, 0.35),
            "pday": self.mostly(
                f'"{day}"', [day, '"20240230"', '"2024-01-30"', '"00000101"', "null"]
            ),
            "video_id": self.mostly(
                json.dumps(self.choice(VIDEO_IDS)), ["null", '""', "7", "7.0"]
            ),
            "platform": self.pick('"web"', '"Web"', '"tv"', "null", '""'),
            "plays": self.figure(0, 3),
            "seconds": self.figure(0, 900),
            "score": self.figure(0, 9),
            "votes": self.figure(0, 99),
            "ads": self.pick(
                self.json_object({"shown": self.figure(0, 5)}),
                "null",
                '"{\\"shown\\":1}"',
            ),
            "Plays": self.pick("1", "9223372036854775808", "null"),
            "labels": self.pick(
                "[]", '[{"on":true,"at":[1,2.5]},null]', '[{"on":null}]', "null"
            ),
            "never": self.pick("null", "null"),
            "big": self.pick("-9223372036854775808", "-0"),
        }
        line = self.mostly(
            self.json_object(record), MALFORMED_JSON + NON_OBJECT_JSON, 0.06
        )
        return {"line_id": line_id, "received_at": self.moment(), "line": line}

    def video(self, video_id: str) -> dict:
        renditions = [
            self.json_object(
                {"kbps": self.figure(1, 9), "quality": self.pick('"low"', "1", "null")}
            )
            for _ in range(3)
        ]
        attrs = self.json_object(
            {"renditions": self.mostly(self.json_array(renditions), renditions)}
        )
        updated_at = NOW - timedelta(
            days=self.pick(0, 1, 7, 31, 40), microseconds=self.pick(0, 1)
        )
        return {
            "video_id": video_id,
            "album_id": self.mostly(self.randrange(8), [None, 99]),
            "title": self.choice(TEXTS),
            "episode": self.pick(None, 1, 1, 2),
            "duration_s": self.pick(None, -1, 0, 59, 60, 3601, 2**31 - 1),
            "state": self.mostly("online", ["Online", "review", None], 0.4),
            "tags": self.pick(None, "", "a, A ,,É", "é,b\t", " a"),
            "attrs": self.mostly(attrs, MALFORMED_JSON),
            "released_on": self.pick(
                None, date(2024, 1, 1), date(2024, 2, 4), date(1969, 12, 31)
            ),
            "updated_at": self.mostly(updated_at, [None]),
        }

    def album(self, album_id: int) -> dict:
        return {
            "album_id": album_id,
            "title": self.choice(TEXTS),
            "category": self.pick(None, "drama", "drama", "Drama"),
            "area": self.pick(None, "north"),
            "price": self.pick(None, Decimal("0.10"), Decimal("999999.99")),
        }
