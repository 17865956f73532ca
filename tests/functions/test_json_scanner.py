"""Test the JSON scanner against Python's parser and on input beyond parser depth or size limits."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.json_scanner import scan_object
from tallyhouse.plans.ingest.api import api_box_scores_flatten
from tests.support import assert_same_rows, write_inputs

# All JSON in this file, valid or malformed, is synthetic test data.
FRAGMENTS = [
    *"{}[]:, ",
    '"a"',
    '"a":',
    '"\\x"',
    '"\t"',
    *"1 01 - 1. 2.5e3 null tru".split(),
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join))
def test_accepts_same_inputs_as_stdlib_parser(value):
    text = f'{{"skipped":{value}}}'
    try:
        expected = json.loads(text) and {}
    except ValueError:
        expected = None
    assert scan_object(text, {}) == expected


@pytest.mark.parametrize(
    "text", ["", "[]", "7", "{} {}", "{}x", '{"a":1,}', '{"a":' + "[" * 9999]
)
def test_requires_single_complete_object(text):
    assert scan_object(text, {"a": "int"}) is None


def test_handles_escaped_and_duplicate_keys_and_mixed_type_arrays():
    text = '{"n": 1, "\\u006e": 2, "rows": [{"n": 2.0}, [{"n": 3}], {"n": -4}], "deep": [[{}]]} '
    actual = scan_object(text, {"n": "int", "rows": {"n": "int"}})
    assert actual == {"n": b"2", "rows": [{"n": None}, {}, {"n": b"-4"}]}


def test_ignores_unknown_fields_of_any_depth_or_size(spark, tmp_path):
    unknown_values = ["0", "9" * 1200, "[" * 200_000 + "]" * 200_000]
    unknown_values.append('{"a":' * 12_000 + "1" + "}" * 12_000)
    expected_by_line = {
        '"player_name": "\\u017ded", "min": null': ("Žed", None),
        '"player_name": {"n": 7}, "min": 31.50': ('{"n": 7}', "31.50"),
        '"player_name": true, "min": 1e2': ("true", "1e2"),
    }
    cases = [
        (line, unknown_value)
        for line in expected_by_line
        for unknown_value in unknown_values
    ]
    responses = [
        {
            "response_id": response_id,
            "fetched_at": datetime(2023, 1, 1),
            "http_status": 200,
            "body": f'{{"games": [{{"lines": [{{"x": {unknown_value}, {line}, "pts": 7}}]}}]}}',
        }
        for response_id, (line, unknown_value) in enumerate(cases)
    ]
    actual_df = api_box_scores_flatten(
        spark, write_inputs(tmp_path, api_responses=responses)
    )
    expected = [
        (response_id, *expected_by_line[line], 7)
        for response_id, (line, _) in enumerate(cases)
    ]
    assert_same_rows(
        actual_df.select("response_id", "player_name", "min", "pts"), expected
    )
