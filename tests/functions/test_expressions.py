from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import arrays, bitmaps, dates, json, numbers, text
from tallyhouse.functions.measures import PythonMeasure
from tests.support import assert_same_rows, evaluate


def assert_expression_results(spark, expression, input_type, cases):
    inputs, expected = zip(*cases)
    assert evaluate(spark, expression, input_type, inputs) == list(expected)


def test_concat_arrays_treats_null_as_empty(spark):
    cases = [([1], [1, 9]), ([], [9]), (None, [9])]
    assert_expression_results(
        spark,
        lambda array: arrays.concat_arrays(array, F.array(F.lit(9))),
        "array<int>",
        cases,
    )


def test_element_returns_null_when_out_of_bounds(spark):
    cases = [(1, "a"), (2, "b"), (0, None), (-1, None), (3, None), (None, None)]
    assert_expression_results(
        spark,
        lambda position: arrays.element(F.lit(["a", "b"]), position),
        "int",
        cases,
    )


def test_array_membership_never_returns_null(spark):
    cases = [([1, None], True), ([2, None], False), (None, False)]
    assert_expression_results(
        spark, lambda array: arrays.holds(array, F.lit(1)), "array<int>", cases
    )


def test_inclusive_sequence_never_descends(spark):
    cases = [(4, [2, 3, 4]), (2, [2]), (1, []), (None, [])]
    assert_expression_results(
        spark, lambda end: arrays.inclusive_sequence(F.lit(2), end), "int", cases
    )


def test_distinct_values_keeps_one_null(spark):
    assert evaluate(spark, arrays.distinct_values, "int", [3, None, 1, 3, None]) == [
        [1, 3, None]
    ]


def test_tier_thresholds_are_exclusive(spark):
    cases = [(20.1, "top"), (20.0, "middle"), (10.0, "low"), (None, "low")]
    thresholds = {"top": 20, "middle": 10}
    assert_expression_results(
        spark,
        lambda value: numbers.classify_tiers(value, thresholds, "low"),
        "double",
        cases,
    )


@pytest.mark.parametrize("without_text", [False, None])
def test_markers_are_case_sensitive(spark, without_text):
    cases = [("a DNP b", True), ("dnp", False), ("", False), (None, without_text)]
    assert_expression_results(
        spark,
        lambda comment: text.contains_marker(comment, "DNP", without_text),
        "string",
        cases,
    )


def test_clock_minutes(spark):
    valid = [("30:30", 30.5), ("12", 12.0), ("31.0:15", 31.25), ("0:90", 1.5)]
    invalid = [
        (value, None)
        for value in (None, "", ":30", "12:", "1:2:3", " 5", "5\n", "1e2", "-5")
    ]
    assert_expression_results(spark, text.clock_minutes, "string", valid + invalid)


def test_whole_number_preserves_38_digit_precision(spark):
    cases = [
        ("9" * 38, Decimal("9" * 38)),
        ("007", 7),
        ("9" * 39, None),
        ("1.0", None),
        ("", None),
    ]
    assert_expression_results(spark, text.whole_number, "string", cases)


def test_csv_fields(spark):
    valid = [
        ("a, b ", ["a", " b "]),
        ('"a,""b""",', ['a,"b"', None]),
        ('"",""""', [None, '"']),
    ]
    invalid = [
        (value, None) for value in ("a", "a,b,c", 'a"b,c', '"a"b,c', 'a,"b', None)
    ]
    assert_expression_results(
        spark, lambda line: text.csv_fields(line, 2), "string", valid + invalid
    )


def test_strict_timestamp_parses_time_in_dst_gap(spark):
    cases = [
        ("2023-09-24 02:30:00.25", datetime(2023, 9, 24, 2, 30, 0, 250_000)),
        ("today", None),
    ]
    assert_expression_results(spark, dates.strict_timestamp, "string", cases)


def test_utc_midnight_ignores_session_time_zone(spark):
    cases = [(date(1970, 1, 2), 86_400)]
    assert_expression_results(
        spark, lambda day: F.unix_seconds(dates.utc_midnight(day)), "date", cases
    )


def test_leading_mask():
    assert [bitmaps.leading_mask(days) for days in (1, 7, 32)] == [
        2**31,
        0xFE000000,
        2**32 - 1,
    ]
    with pytest.raises(ValueError):
        bitmaps.leading_mask(33)


def test_bit_string_keeps_low_32_bits(spark):
    assert_expression_results(
        spark,
        bitmaps.bit_string,
        "long",
        [(2**32 + 5, "0" * 29 + "101"), (-1, "1" * 32)],
    )


def test_json_object_preserves_key_order_nulls_and_unicode(spark):
    def build_json(value):
        return json.json_object(value.alias("z"), F.lit([1]).alias("a"))

    assert_expression_results(
        spark,
        build_json,
        "string",
        [('Ž"', '{"z":"Ž\\"","a":[1]}'), (None, '{"z":null,"a":[1]}')],
    )
    round_trip_cases = [("é", "é"), (None, None)]
    assert_expression_results(
        spark,
        lambda value: json.json_text(build_json(value), "z"),
        "string",
        round_trip_cases,
    )


def test_parse_json_strict_rejects_trailing_content(spark):
    valid = [(' {"a": 1} ', '{"a":1}')]
    invalid = [
        ('{"a":1}' + suffix, None) for suffix in ("x", "}", "]", ",1", ",1]", '{"a":1}')
    ]
    assert_expression_results(
        spark,
        lambda body: F.to_json(json.parse_json_strict(body)),
        "string",
        valid + invalid,
    )


def test_int_field_accepts_only_in_range_json_integers(spark):
    values = [("7", 7), ("-0", 0)]
    values += [(value, None) for value in ('"7"', "7.0", "7e0", "true", "2147483648")]
    cases = [(f'{{"n": {value}}}', expected) for value, expected in values] + [
        ("[7]", None)
    ]
    assert_expression_results(
        spark,
        lambda body: json.extract_typed_field(F.parse_json(body), "n", "int"),
        "string",
        cases,
    )


def test_python_measure_preserves_bigint_precision_with_nulls(spark):
    measure = PythonMeasure(lambda batch: batch["value"] + 1, ["value"], "bigint")
    df = spark.createDataFrame([(2**62,), (None,)], "value long").coalesce(1)
    assert_same_rows(df.select(measure.column()), [(2**62 + 1,), (None,)])
