"""Tests for strict JSON parsing in the JVM, JSONPath evaluation and schema inference.

All documents are synthetic, and many are intentionally malformed.
"""

import json
import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollwright.functions.json_text import is_json, is_plain_json
from pollwright.functions.json_typed import parse_json
from pollwright.operators.extraction import (
    extract_flat_metrics,
    extract_typed_scalars,
    extract_wide_metrics,
    with_spec,
)
from pollwright.operators.records import build_data_records, explode_record_candidates
from pollwright.operators.shapes import infer_paths, infer_schema, detect_schema_drift
from pollwright.queries.reports import sql_inferred_feed_volume
from tests.brute_force import basics, full_paths
from tests.odd_tables import MALFORMED_JSON
from tests.support import append_table_file, assert_same_rows, make_df

NAMES = st.sampled_from(["a", "b", "a.b", "é", ",", 'x"a', ""])
TEXTS = st.text(max_size=4) | st.text('[]{}",:\\ a\x01', max_size=6)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAMES, children, max_size=3),
)
FLOWS = json.dumps(
    {
        "code": 0,
        "note": "ok",
        "flows": [
            {"flow": "a", "workers": 1, "tags": ["x"]},
            {"flow": "b)]", "workers": 3, "paused": True},
            {"flow": "c", "workers": 5.5, "paused": None},
            {"flow": "d", "workers": "9"},
        ],
    }
)
STANDARD_PATHS = [
    "$",
    "$..a",
    "$..['a.b']",
    "$..[',']",
    "$..['']",
    "$..['é']",
    "$[*].a",
    "$.a[*][*]",
    "$.[1].['é']",
    "$['x\"a']",
    "$.a[1].a[1]",
    "$[99999999999999999999]",
]
EXTENDED_PATHS = {
    "$.flows[0:2].flow": '["a","b)]"]',
    "$.flows[-2:].flow": '["c","d"]',
    "$.flows[:-3].flow": '["a"]',
    "$.flows[-1].flow": "d",
    "$.flows[-9].flow": None,
    "$.flows[2, 0, 9].flow": '["c","a"]',
    "$['code','note','absent']": '{"code":0,"note":"ok"}',
    '$["flows"][1]["flow"]': "b)]",
    "flows[0].tags": '["x"]',
    '$.flows[?(@.flow=="c")].workers': "[5.5]",
    "$.flows[?(@.flow =~ /[AC]|b/i)].flow": '["a","c"]',
    "$.flows[?(@.flow =~ /*/)]": "[]",
    "$.flows[?(@.workers in [9, 55e-1])].flow": '["c","d"]',
    "$.flows[?(!(@.paused || @.tags))].flow": '["d"]',
    "$.flows[?(@.workers > $.flows.length())].flow": '["c"]',
    "$.flows[*].length()": "[3,3,3,2]",
    "$.flows[0].*": '["a",1,["x"]]',
    "$..tags[0]": '["x"]',
    "$.flows..paused": "[true,null]",
    "$.flows[?(@.workers>2)].flow": '["b)]","c"]',
    "$.flows[?(@.paused)].flow": '["b)]","c"]',
    "$.flows[?(@.paused == null)].flow": '["c"]',
    "$.flows[?(@['flow'] == 'b)]')].workers": "[3]",
    "$.flows[?(@.flow > 'b)]')].flow": '["c","d"]',
    "$.flows[?(@.flow == '@.flow || @')]": "[]",
    "$.flows[?(@.tags[0] == 'x')].flow": '["a"]',
    "$.flows[?(@.workers == true)]": "[]",
    "$.flows[?(@.flow == 'a' || @.workers >= 3 && @.paused != true)].flow": '["a","c"]',
    "$[?(@.code <= 0)].note": '["ok"]',
    "$.length()": "3",
    "$.flows.length()": "4",
    "$.flows[*].workers.sum()": "9.5",
    "$.flows[:2].workers.avg()": "2",
    "$.flows[:2].workers.stddev()": "1",
    "$..workers.max()": "5.5",
    "$..flow.avg()": None,
    "$.note.min()": None,
}
INVALID_PATHS = [
    "",
    "$[?((@.a)]",
    "$.",
    "$...a",
    "$.a b",
    "$[?(1)]",
    "$[?(@.a &&)]",
    "$.a.median()",
    "$[1:2:3]",
]


def answers(spark, bodies, spec: str):
    rows = ({"n": n, "metrics": spec, "body": body} for n, body in enumerate(bodies))
    return with_spec(make_df(spark, "n int, metrics string, body string", rows))


def read(spark, bodies, paths, extended=False) -> dict:
    """Evaluate every path against every body and return the matches keyed by (body index, path)."""
    spec = ",".join(f"m{n}:{path}" for n, path in enumerate(paths))
    fields = ("path", "json_type", "value", "items")
    matches = extract_flat_metrics(
        answers(spark, bodies, spec), fields, extended
    ).collect()
    assert len(matches) == len(bodies) * len(paths)
    return {(match.n, match.path): match for match in matches}


def extract_records(spark, body: str):
    metrics_df = extract_wide_metrics(
        answers(spark, [body], "key_records:$"), ("json_type", "value")
    )
    return build_data_records(explode_record_candidates(metrics_df))


def texts(spark, documents):
    return make_df(spark, "text string", ({"text": document} for document in documents))


def test_standard_paths_match_reference_implementation(spark):
    bodies = []

    @settings(max_examples=500, database=None, deadline=None)
    @given(VALUES, VALUES, st.integers(0, 4), st.sampled_from([None, 1]), st.booleans())
    def generate_bodies(value, sibling, depth, indent, ensure_ascii):
        for _ in range(depth):
            value = {"b": sibling, "a": [sibling, value]}
        bodies.append(
            json.dumps(value, indent=indent, ensure_ascii=ensure_ascii, separators=",:")
        )

    def normalize_escapes(text):
        return text and re.sub(
            r"\\u00[01][A-F]", lambda escape: escape[0].lower(), text
        )

    generate_bodies()
    for (n, path), actual in read(spark, bodies, STANDARD_PATHS).items():
        expected = basics.read(bodies[n], path)
        assert actual.json_type == basics.json_type(expected), (bodies[n], path)
        assert normalize_escapes(actual.value) == normalize_escapes(
            basics.text(expected)
        ), (bodies[n], path)
        if isinstance(expected, list):
            expected_items = [normalize_escapes(basics.text(item)) for item in expected]
            assert list(map(normalize_escapes, actual.items)) == expected_items, (
                bodies[n],
                path,
            )


def test_recursive_descent_returns_direct_member_before_nested_members(spark):
    body = '{"z":{"k":2,"a":{"k":3}},"k":1,"a":[{"k":{"k":5}}]}'
    assert read(spark, [body], ["$..k"])[0, "$..k"].value == '[1,2,3,{"k":5},5]'


def test_recursive_descent_has_no_depth_limit(spark):
    body = '{"k":' * 1500 + "0" + "}" * 1500
    matches = read(spark, [body], ["$..k"])[0, "$..k"].items
    assert len(matches) == 1500
    assert matches[0] == body[5:-1]


def test_path_evaluation_does_not_truncate_large_documents(spark):
    rows = [{"deep": [[[[[n]]]]], "n": n} for n in range(30_000)]
    body = json.dumps([{"n": 'a"\\' * 100_000}, *rows])
    matches = read(spark, [body], ["$..n", "$[*].n", "$[30000].deep"])
    expected = ['a"\\' * 100_000, *map(str, range(30_000))]
    assert matches[0, "$..n"].items == matches[0, "$[*].n"].items == expected
    assert matches[0, "$[30000].deep"].value == "[[[[[29999]]]]]"


def test_extended_paths(spark):
    matches = read(spark, [FLOWS], EXTENDED_PATHS, extended=True)
    assert {path: match.value for (_, path), match in matches.items()} == EXTENDED_PATHS
    assert "unsupported" not in {match.json_type for match in matches.values()}


def test_invalid_paths_are_marked_unsupported(spark):
    matches = read(spark, [FLOWS], INVALID_PATHS, extended=True)
    assert {(match.json_type, match.value) for match in matches.values()} == {
        ("unsupported", None)
    }


def test_backslash_path_allows_special_characters_in_keys(spark):
    df = texts(spark, ["""{"it's":{"[0]":1e3}}"""]).toDF("body")
    assert_same_rows(
        extract_typed_scalars(df, [r"it's\[0]"]), [(r"it's\[0]", "double", "1e3")]
    )


def test_unpaired_surrogate_does_not_fail_task(spark):
    row = {"metrics": "all:$[*]", "body": r'["\ud800","😀","\\ud800"]'}
    df = with_spec(make_df(spark, "metrics string, body string", [row]))
    assert extract_flat_metrics(df, ["items"]).first()["items"] == [
        "?",
        "😀",
        r"\ud800",
    ]


def test_jvm_parsing_matches_strict_parser_on_mutated_json(spark):
    rng = Random(1)
    valid_json = (
        '[{"a":1.50,"b":"x\\"1.0","c":-0},7,{"a":12345678.25e0,"b":null,"c":0.0001}]'
    )
    documents = {valid_json, *MALFORMED_JSON}
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(["", "", *"[]{}\",:.-+0e9 \\\n'/"])
        documents.add(
            valid_json[:offset]
            + insertion
            + valid_json[offset + rng.choice([0, 1, 2, 99]) :]
        )

    def build_expected_row(document):
        value = basics.parse(document)
        elements = None
        if isinstance(value, list):
            elements = [
                (
                    [basics.get_member_text(item, key) for key in "abc"]
                    if type(item) is dict
                    else None
                )
                for item in value
            ]
        label = None if document is None else f"<{document}>"
        return label, value is not basics.BROKEN, elements

    result_df = texts(spark, documents).select(
        F.expr("'<' || text || '>'"),
        is_json(F.col("text")).alias("whole"),
        parse_json("text", "array<struct<a: string, b: string, c: string>>").alias(
            "read"
        ),
    )
    assert_same_rows(result_df, map(build_expected_row, documents))


def test_is_plain_json_accepts_only_valid_json(spark):
    valid_json = '{"a":[1.5,{"b":[-0,true]},[],"x y"],"":{},"c":null,"d":1e+5}'
    mutations = {
        valid_json[:offset] + insertion + valid_json[offset + delete_count :]
        for offset in range(len(valid_json) + 1)
        for insertion in ["", *'[]{}",:.-0e\\\t']
        for delete_count in (0, 1, 2)
    }
    checked_df = texts(spark, mutations).select(
        "text", is_plain_json(F.col("text")).alias("plain")
    )
    accepted = {row.text for row in checked_df.where("plain").collect()}
    valid_mutations = {
        text for text in mutations if basics.parse(text) is not basics.BROKEN
    }
    assert accepted == {
        text for text in valid_mutations if not {"\\", "\t"} & set(text)
    }


def test_parse_json_preserves_number_formatting(spark):
    rng = Random(2)

    def generate_digits():
        return "".join(
            rng.choices("0001234599", k=rng.choice([1, 1, 2, 3, 6, 7, 8, 19, 45]))
        )

    def generate_number_literal():
        fraction = rng.choice(["", f".{generate_digits()}"])
        exponent = rng.choice(["", "", "", "E+2"])
        return f"{rng.choice(['', '-'])}{int(generate_digits())}{fraction}{exponent}"

    numbers = {generate_number_literal() for _ in range(5000)}
    # In half of the documents, the second element violates the schema to exercise another code path.
    documents = [
        f'[{{"n": {number}}},{other}]' for number in numbers for other in ("{}", "1")
    ]
    number_col = parse_json("text", "array<struct<n: string>>")[0]["n"].alias("n")
    assert_same_rows(
        texts(spark, documents).select(number_col), [(n,) for n in numbers] * 2
    )


def test_nested_containers_preserve_number_formatting(spark):
    body = '[{"n":2.0,"inner":{"n":2.50},"text":"[2.0]"},"x"]'
    [record] = extract_records(spark, body).collect()
    assert dict(record.fields) == {"inner": '{"n":2.50}', "n": "2.0", "text": "[2.0]"}


def test_duplicate_keys_produce_one_field(spark):
    assert_same_rows(
        extract_records(spark, '{"n":1,"n":1}').select("fields"), [([("n", "1")],)]
    )


def test_parse_json_does_not_truncate_large_documents(spark):
    document = json.dumps(
        [{"text": 'a"\\' * 100_000}, *[{"n": 1}] * 100_000, {"n": 1.0}]
    )
    last_value_col = F.element_at(parse_json("text", "array<struct<n: string>>"), -1)[
        "n"
    ]
    assert texts(spark, [document]).select(last_value_col).first()[0] == "1.0"


def test_infer_schema_merges_fields_across_lines(spark):
    lines = [
        '{"n":1,"m":{"a":1},"l":[{"x":true}],"e":[]}',
        '{"n":2.50,"m":"x","o`k":null}',
        "[1]",
        "{",
    ]
    schema = infer_schema(texts(spark, lines), "text")
    assert schema == (
        "struct<`e`: array<string>, `l`: array<struct<`x`: boolean>>, `m`: string, `n`: double, "
        "`o``k`: string>"
    )
    parsed_df = texts(spark, lines).select(parse_json("text", schema).alias("line"))
    expected = [('{"a":1}', 1.0), ("x", 2.5), (None, None), (None, None)]
    assert_same_rows(parsed_df.select("line.m", "line.n"), expected)


def test_parse_json_rejects_trailing_tokens(spark):
    rng = Random(3)
    tokens = [
        *"]}[{,:1",
        '"x":',
        '"item":',
        '"misfit":',
        '{"a":2}',
        '],"x":[',
        ',"b":',
        " ",
    ]
    suffixes = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(8000)}
    documents = ['{"a":1}' + suffix for suffix in suffixes]
    parsed_df = texts(spark, documents).select(
        "text", parse_json("text", "struct<a: string>")["a"]
    )
    assert dict(parsed_df.collect()) == {
        doc: basics.get_member_text(basics.parse(doc), "a") for doc in documents
    }


def test_containers_parsed_as_strings_preserve_number_formatting(spark):
    df = texts(spark, ['{"a":[1.0,2.5],"b":{"p":9.90},"c":1.50}'])
    parsed = df.select(parse_json("text", "map<string, string>")).first()[0]
    assert parsed == {"a": "[1.0,2.5]", "b": '{"p":9.90}', "c": "1.50"}


def test_field_is_parsed_despite_deeply_nested_or_duplicate_siblings(spark):
    siblings = [f'"z":{"[" * depth}{"]" * depth}' for depth in (900, 1100, 12_000)] + [
        '"z":1,"z":2'
    ]
    documents = [
        f'[{{"ip":"a",{sibling}}}{suffix}]'
        for sibling in siblings
        for suffix in ("", ",7")
    ]
    first_ip_col = parse_json("text", "array<struct<ip: string, z: string>>")[0]["ip"]
    assert_same_rows(
        texts(spark, documents).select(first_ip_col), [("a",)] * len(documents)
    )


def test_path_inference_and_schema_drift_have_no_depth_limit(spark):
    deep_json = f'{{"a":{"[" * 12_000}1{"]" * 12_000},"b":true}}'
    paths_df = infer_paths(texts(spark, [deep_json, '{"a":"text"}']), "text")
    assert_same_rows(paths_df.select("path", "filled_lines"), [("a", 2), ("b", 1)])
    polls = [
        {"poll_id": n, "endpoint_id": "e", "status": 200, "body": body}
        for n, body in enumerate([deep_json, "{}"])
    ]
    assert_same_rows(
        detect_schema_drift(make_df(spark, "polls", polls)).select("path"),
        [("$.b",), ("$.a" + "[]" * 12_000,)],
    )


def test_sql_step_handles_wide_and_deep_json_without_dropping_lines(spark, tmp_path):
    wide_json = json.dumps({"output": "w", "all": {f"k{n}": n for n in range(10_001)}})
    deep_json = f'{{"output":"d","video_id":{"[" * 1100}{"]" * 1100}}}'
    flat_json = json.dumps({"output": "f"} | json.loads(wide_json)["all"])
    append_table_file(
        tmp_path,
        "feed_lines",
        [
            {"line_id": n, "line": line}
            for n, line in enumerate([wide_json, deep_json, flat_json])
        ],
    )
    volumes_df = sql_inferred_feed_volume(spark, str(tmp_path)).select(
        "output", "lines", "videos"
    )
    assert_same_rows(volumes_df, [("w", 1, 0), ("d", 1, 1), ("f", 1, 0)])
    assert (
        infer_schema(texts(spark, [wide_json]), "text")
        == "struct<`all`: string, `output`: string>"
    )


def test_random_filters_match_reference_implementation(spark):
    rng = Random(4)
    literals = [
        "100",
        "1e2",
        "-0.0",
        "0",
        "-1.25",
        "-1.2",
        "9007199254740993",
        "9007199254740992",
    ]
    literals += ["0.05", '"100"', '"a|b"', '"é"', "true", "null"]
    rows = ",".join(f'{{"a":{literal},"n":{n}}}' for n, literal in enumerate(literals))
    body = f'{{"top":1e2,"rows":[{rows},{{}},7]}}'

    def generate_predicate(depth: int) -> str:
        if depth:
            template = rng.choice(
                ["{} && {}", "{}||{}", "!({})", "({})", "{} || {} && {}"]
            )
            return template.format(
                *(generate_predicate(rng.randrange(depth)) for _ in range(3))
            )
        left, right = rng.choices(
            [*literals, *["@.a"] * 12, "@.no", "$.top", "@.length()"], k=2
        )
        in_list = f"[{','.join(rng.sample(literals, 2))}]"
        comparisons = [
            f"{left} {op} {right}" for op in ("==", "!=", "<", "<=", ">", ">=")
        ]
        return rng.choice(
            [
                *comparisons,
                f"@.a in {in_list}",
                f"@.a nin {in_list}",
                "!@.a",
                "@.a=~/.{3}/",
            ]
        )

    paths = sorted(
        {f"$.rows[?({generate_predicate(rng.randrange(4))})]" for _ in range(400)}
    )
    actual = {
        path: match.value
        for (_, path), match in read(spark, [body], paths, True).items()
    }
    assert actual == {path: basics.text(full_paths.read(body, path)) for path in paths}
