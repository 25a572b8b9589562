"""Tests for JSON parsing and canonicalization in Spark, against explicit cases and Python's ``json``.

The malformed and adversarial inputs in this file are synthetic test data.
"""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallystick.functions import canonical
from tallystick.functions.canonical import canonical_record, with_canonical_json
from tallystick.functions.json_members import (
    normalize_json_values,
    member,
    with_member_types,
    with_json_members,
)
from tallystick.functions.times import event_time
from tests import brute_force
from tests.support import assert_same_rows, at, create_df, read_input_rows, collect_rows

NAN, INFINITY = float("nan"), float("inf")
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
texts = st.text(max_size=6) | st.text('"\\nul:,{}[] INF+', max_size=8)
values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | texts,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(texts, children, max_size=2),
    max_leaves=3,
)


@st.composite
def documents(draw) -> str:
    """Generate a serialized JSON object, often corrupted by replacing a random substring."""
    members = draw(
        st.dictionaries(
            st.sampled_from(["a", "A", "closed", '"a']) | texts, values, max_size=3
        )
    )
    text = json.dumps(
        members, ensure_ascii=False, indent=draw(st.sampled_from([None, 1]))
    )
    start = draw(st.integers(0, len(text)))
    patch = draw(
        st.sampled_from(
            ["", '"', "\\", "null", ",", "}", "]", "{", ":", "\n", "0", "-"]
        )
    )
    return draw(
        st.sampled_from(
            [text, text[:start] + patch + text[start + draw(st.integers(0, 2)) :]]
        )
    )


def create_text_df(spark, cases):
    return create_df(spark, {"text": "string"}, ({"text": text} for text in cases))


def assert_parsed_values(spark, cases: dict[str, object], data_type: str) -> None:
    messages_df = create_text_df(spark, cases).selectExpr(
        "text", """concat('{"a":', text, '}') AS message"""
    )
    parsed_df = with_json_members(messages_df, "message", ["a"]).select(
        "text", member("a", data_type).alias("value")
    )
    assert_same_rows(
        parsed_df, [{"text": text, "value": value} for text, value in cases.items()]
    )


def test_only_strict_json_objects_are_accepted(spark):
    valid = [
        "{}",
        " {\n} ",
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":"+INF"}',
        '{"a":{"b":1,"b":2}}',
        '{"broken":"x"}',
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"{}"',
            "[]",
            "[{}]",
            "{",
            '{"a":"x',
            '{"a":"x\\',
            "{} x",
            "{}{}",
            "{},{}",
        ),
        *(
            "{'a':1}",
            "{a:1}",
            "{null:1}",
            '{"a":1,}',
            '{"a":01}',
            '{"a":1.}',
            '{"a":+1}',
            '{"a":nullnull}',
        ),
        *(
            '{"a":+INF}',
            '{"a":-INF}',
            '{"a":+Infinity}',
            '{"a":"\\x}',
            '{"b":"\\x"}',
            '{"b":"\t"}',
            "﻿{}",
        ),
        *(
            '{},{"closed":"yes"}]}',
            '{"a":1} // note',
            '{"a":"\\u12"}',
            '{"a":1"}',
            "{1:2}",
            '{"a":1}\n1',
        ),
    ]
    parsed_df = with_json_members(
        create_text_df(spark, valid + invalid), "text", ["a"]
    ).filter("doc IS NOT NULL")
    assert sorted(row["text"] for row in collect_rows(parsed_df)) == sorted(valid)


def test_lenient_integer_coercion(spark):
    accepted = {
        "10": 10,
        "10.0": 10,
        "1E2": 100,
        "true": 1,
        "false": 0,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    accepted |= {
        '"10"': 10,
        '" 10 "': 10,
        '"10.0"': 10,
        '"1_000"': 1000,
        '"-7"': -7,
        '1, "a": "2"': 2,
    }
    rejected = [
        "10.5",
        '"1e2"',
        str(2**63),
        str(-(2**63) - 1),
        "1e19",
        "NaN",
        "null",
        '""',
        '"1__0"',
        '"true"',
        "[1]",
    ]
    assert_parsed_values(spark, accepted | dict.fromkeys(rejected), "bigint")


def test_lenient_double_coercion(spark):
    accepted = {
        "7": 7.0,
        "1.0E7": 1e7,
        "2e23": 2e23,
        "true": 1.0,
        "NaN": NAN,
        "-Infinity": -INFINITY,
    }
    accepted |= {
        '"1.5"': 1.5,
        '" .5e1 "': 5.0,
        '"nAn"': NAN,
        '"INF"': INFINITY,
        '"-inf"': -INFINITY,
    }
    rejected = ['"1d"', '"12,50"', '"0x10"', '""', '"."', "null", '{"amount": 1}']
    assert_parsed_values(spark, accepted | dict.fromkeys(rejected), "double")


def test_string_fields_accept_only_json_strings(spark):
    long_text = "é\\n" * 50_000
    accepted = {
        '"5"': "5",
        '""': "",
        '"null"': "null",
        '"\\u00e9\\""': 'é"',
        f'"{long_text}"': "é\n" * 50_000,
    }
    assert_parsed_values(
        spark,
        accepted
        | dict.fromkeys(["5", "null", "true", "NaN", '["x"]', '"x", "a": null']),
        "string",
    )


def test_event_time_ignores_session_time_zone(stressed):
    cases = {
        "2025-03-05T01:00:00": at(hours=1),
        "2025-03-05T01:00:00.000001Z": at(hours=1, microseconds=1),
        "2025-03-04T19:00:00.5-05:00": at(seconds=0.5),
        **dict.fromkeys(
            [
                "2025",
                "now",
                "",
                "2025-02-30T00:00:00Z",
                "2025-03-05T24:00:00",
                "2025-03-05T01:00:00Z\n",
            ]
        ),
    }
    parsed_df = create_text_df(stressed, cases).select(
        "text", event_time("text").alias("instant")
    )
    assert {row["text"]: row["instant"] for row in collect_rows(parsed_df)} == cases


@pytest.mark.parametrize(
    "first_member", ["", '"z":[' + "[]," * 1000 + "0],"], ids=["usual", "many brackets"]
)
@few_large_examples
@given(st.lists(documents(), min_size=40, unique=True))
def test_parsed_members_match_stdlib_json(spark, first_member, cases):
    cases = [text.replace("{", "{" + first_member, 1) for text in cases]
    df = with_json_members(create_text_df(spark, cases), "text", ["a"]).withColumn(
        "shape", normalize_json_values("text")
    )
    df = with_member_types(df, "shape")
    for row in collect_rows(df.withColumn("a", member("a"))):
        body = brute_force.json_object(row["text"])
        assert (row["doc"] is None) == (row["member_types"] is None) == (body is None)
        assert row["a"] == brute_force.read(body, "a")
        actual_types = sorted(
            (entry["member"], entry["json_type"]) for entry in row["member_types"] or []
        )
        assert actual_types == sorted(
            (name, brute_force.json_type(value)) for name, value in (body or {}).items()
        )


def test_canonical_json_is_correct_and_idempotent(spark):
    cases = {
        '{ "b": 1, "a": {"d": null, "c": [2, 1]}, "b": 3 }': '{"a":{"c":[2,1],"d":null},"b":3}',
        "[100, 100.0, -0, -0.0, 1.0E7, 1.0E-4, 1e16]": "[100,100.0,0,-0.0,10000000.0,0.0001,1e+16]",
        "[2e23, 0.000025, 12345678901234567890123]": "[2e+23,2.5e-05,12345678901234567890123]",
        "[NaN, -Infinity]": "[NaN,-Infinity]",
        '{"💱": "\\/\\u001F\x7f", "ｚ": "é\\n"}': '{"\\uff5a":"\\u00e9\\n","\\ud83d\\udcb1":"/\\u001f\\u007f"}',
        "null": "null",
        "9" * 5000: "9" * 5000,
        '{"b": 1.50, "a": [{}, ' * 20_000
        + "[]"
        + "]}" * 20_000: '{"a":[{},' * 20_000
        + "[]"
        + '],"b":1.5}' * 20_000,
        **dict.fromkeys([None, "", '{"a": 1', "{} {}", "[" * 200_000]),
    }
    canonical_df = with_canonical_json(create_text_df(spark, cases), "text", "once")
    for row in collect_rows(with_canonical_json(canonical_df, "once", "twice")):
        assert row["once"] == row["twice"] == cases[row["text"]]


numerals = st.from_regex(
    r"-?[0-9]{1,17}(\.[0-9]{0,17})?", fullmatch=True
) | st.floats().map(json.dumps)
escaped_strings = st.lists(
    st.sampled_from(
        [
            "a",
            '\\"',
            "\\/",
            "\\n",
            "\\u0041",
            "\\u00e9",
            "\\u00E9",
            "\\ud83d",
            "\x7f",
            ",",
            "$1",
        ]
    )
)
spellings = (
    numerals | escaped_strings.map("".join).map('"{}"'.format) | values.map(json.dumps)
)


@st.composite
def flat_objects(draw) -> str:
    """Generate a compact or spaced JSON object with keys that sort closely and varied value representations."""
    colon, comma = draw(st.sampled_from([(":", ","), (": ", ", ")]))
    pairs = draw(
        st.lists(
            st.tuples(st.text("a !#_B", max_size=2), spellings), min_size=1, max_size=3
        )
    )
    return "{" + comma.join(f'"{name}"{colon}{value}' for name, value in pairs) + "}"


@few_large_examples
@given(st.lists(flat_objects() | flat_objects() | documents(), min_size=80))
def test_canonical_json_matches_stdlib_json(spark, cases):
    for row in collect_rows(
        with_canonical_json(create_text_df(spark, cases), "text", "rewritten")
    ):
        assert row["rewritten"] == brute_force.canonicalize_json(row["text"])


def test_typical_payloads_skip_python_fallback(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(canonical, "_rewritten_by_python", lambda text: lit(None))
    payloads = [row["payload"] for row in read_input_rows(sample_dir, "ledger_events")]
    jvm_rows = collect_rows(
        with_canonical_json(
            create_text_df(spark, payloads), "text", "rewritten"
        ).dropna()
    )
    assert len(jvm_rows) > 0.95 * len(payloads) and {
        row["text"] == row["rewritten"] for row in jvm_rows
    } == {True, False}
    assert all(
        row["rewritten"] == brute_force.canonicalize_json(row["text"])
        for row in jvm_rows
    )


records = st.fixed_dictionaries(
    {},
    optional={
        "name": texts | st.text(st.characters(min_codepoint=0x20, max_codepoint=0x7F)),
        "count": st.integers(-(2**63), 2**63 - 1),
        "price": st.floats() | st.floats(1e-4, 2e7),
    },
)


@few_large_examples
@given(st.lists(records, min_size=60))
def test_canonical_record_matches_canonical_json(spark, cases):
    schema = {"name": "string", "count": "bigint", "price": "double"}
    serialized_df = create_df(spark, schema, cases).select(
        canonical_record(schema).alias("text")
    )
    assert_same_rows(
        serialized_df,
        [{"text": brute_force.canonicalize_json(json.dumps(case))} for case in cases],
    )
