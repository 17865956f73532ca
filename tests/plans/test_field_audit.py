"""Test the audit of fields read or lost when parsing API responses. All JSON is synthetic."""

from datetime import datetime

import pytest

from tallyhouse.functions.json import (
    parse_json_unbounded,
    parse_json_strict,
    variant_to_struct,
    with_member_metadata,
)
from tallyhouse.operators.payloads import field_profile
from tallyhouse.plans.ingest.api import api_field_audit
from tests.support import assert_same_rows, write_inputs

PAYLOAD_SCHEMA = {"day": "date", "rows": {"n": "int"}}
PAYLOADS = [
    (1, '{"day": "2023-01-02", "rows": [{"n": 1}, {"n": null}]}'),
    (
        2,
        '{"day": "2023-02-30", "rows": [{"n": 2}, {"n": "n/a"}, {"n": 1e999}, 7, null]}',
    ),
    (3, '{"rows": [{"N": true, "_members": {"n": 1}}], "é.*": [], "": -0.5}'),
    (4, '{"rows": {"n": 1}}'),
    (5, '{"rows": ['),
    (6, None),
]


@pytest.mark.parametrize("parser", ["variant", "scanner"])
def test_field_profile_reports_expected_outcomes(spark, parser):
    df = spark.createDataFrame(PAYLOADS, "value int, time string")
    schema = with_member_metadata(PAYLOAD_SCHEMA)
    if parser == "variant":
        df = df.filter(parse_json_strict(df.time).isNotNull())
        parsed_df = df.withColumn(
            "parent", variant_to_struct(parse_json_strict(df.time), schema)
        )
    else:
        parsed_df = df.withColumn("parent", parse_json_unbounded(df.time, schema))

    assert_same_rows(
        field_profile(parsed_df, "parent", PAYLOAD_SCHEMA, "value"),
        [
            ("$", "day", "string", "read", 1, 1, 1),
            ("$", "day", "string", "lost", 1, 2, 2),
            ("$", "day", None, "missing", 2, 3, 4),
            ("$", "rows", "array", "read", 3, 1, 3),
            ("$", "rows", "object", "lost", 1, 4, 4),
            ("$", "é.*", "array", "ignored", 1, 3, 3),
            ("$", "", "number", "ignored", 1, 3, 3),
            ("$.rows[*]", "n", "number", "read", 2, 1, 2),
            ("$.rows[*]", "n", "null", "read", 1, 1, 1),
            ("$.rows[*]", "n", "string", "lost", 1, 2, 2),
            ("$.rows[*]", "n", "number", "lost", 1, 2, 2),
            ("$.rows[*]", "n", None, "missing", 3, 2, 3),
            ("$.rows[*]", "N", "boolean", "ignored", 1, 3, 3),
            ("$.rows[*]", "_members", "object", "ignored", 1, 3, 3),
        ],
    )


def test_unknown_key_counts_once_regardless_of_nesting_or_duplicates(spark, tmp_path):
    unknown_values = ["[" * depth + "]" * depth for depth in (1, 990, 50_000)] + [
        '1, "x": []'
    ]
    responses = [
        {
            "response_id": day,
            "fetched_at": datetime(2023, 1, day),
            "http_status": 200,
            "body": f'{{"games": [{{"lines": [{{"x": {value}}}]}}]}}',
        }
        for day, value in enumerate(unknown_values, 1)
    ]
    audit_df = api_field_audit(spark, write_inputs(tmp_path, api_responses=responses))
    seen_range = (datetime(2023, 1, 1), datetime(2023, 1, 4))
    expected = [("$.games[*].lines[*]", "x", "array", "ignored", 4, *seen_range)]
    assert_same_rows(audit_df.filter("outcome IN ('ignored', 'lost')"), expected)
