"""Tests for date lists, activity bitmaps and metric arrays."""

from datetime import date, timedelta

import pytest

from tallyhouse.operators import datelist, metric_arrays
from tests.support import assert_same_rows, get_physical_plan

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DATELIST_SCHEMA = "device string, dates_active array<date>, date date"
ARRAY_METRICS_SCHEMA = (
    "device string, month_start date, metric_name string, metric_array array<double>"
)


def day(number):
    return JANUARY + timedelta(days=number - 1)


@pytest.fixture(scope="module")
def pings(spark):
    device_days = [
        ("a", 1),
        ("a", 1),
        ("a", 4),
        ("b", 3),
        ("b", 3),
        ("b", 3),
        ("a", 33),
    ]
    rows = [(device, day(day_number), 1) for device, day_number in device_days]
    return spark.createDataFrame(
        rows, "device string, date date, value int"
    ).checkpoint()


def test_incremental_datelist_matches_backfill(pings):
    backfill = datelist.datelist_backfill(pings, "device", day(1), day(5))
    backfill_rows = backfill.collect()
    incremental = backfill.limit(0)

    for day_number in range(1, 6):
        incremental = datelist.datelist_step(
            incremental, pings, "device", day(day_number)
        ).checkpoint()
        assert_same_rows(
            incremental, [row for row in backfill_rows if row.date == day(day_number)]
        )

    assert_same_rows(
        incremental, [("a", [day(4), day(1)], day(5)), ("b", [day(3)], day(5))]
    )


@pytest.mark.parametrize(
    ("include_today", "expected"),
    [
        (
            True,
            [
                (2**31, 1, 1, 1),
                (2**30, 1, 1, 0),
                (2**24, 1, 0, 0),
                (0xC0000002, 3, 2, 1),
            ],
        ),
        (
            False,
            [(0, 0, 0, 0), (2**31, 1, 1, 1), (2**25, 1, 1, 0), (0x80000004, 2, 1, 1)],
        ),
    ],
)
def test_activity_bitmaps_and_active_day_counts(spark, include_today, expected):
    days_ago = [[0], [1], [7], [0, 1, 30], [-1, 31, 32, 64]]
    rows = [
        (str(i), [day(90 - offset) for offset in offsets], day(90))
        for i, offsets in enumerate(days_ago)
    ]

    flags = datelist.activity_flags(
        spark.createDataFrame(rows, DATELIST_SCHEMA), "device", include_today
    )

    count_cols = [f"days_active_{period}" for period in ("month", "week", "day")]
    assert flags.select("activity_bitmap", *count_cols).collect() == [
        *expected,
        (0, 0, 0, 0),
    ]
    assert "Exchange" not in get_physical_plan(flags)


@pytest.mark.parametrize("loads", [[1, 2, 3, 4], [1, 3, 4, 4], [4, 1, 3]])
def test_metric_array_updates_are_idempotent_and_order_independent(spark, pings, loads):
    arrays = spark.createDataFrame([], ARRAY_METRICS_SCHEMA)
    for day_number in loads:
        arrays = metric_arrays.update_metric_arrays(
            arrays, pings, "device", "n", day(day_number)
        )
        arrays = arrays.checkpoint()

    expected = [("a", JANUARY, "n", [2, 0, 0, 1]), ("b", JANUARY, "n", [0, 0, 3, 0])]
    assert_same_rows(arrays, expected)
    assert_same_rows(
        metric_arrays.monthly_arrays(pings, "device", "n", day(4)), expected
    )


def test_full_month_array_length_matches_days_in_month(pings):
    arrays = metric_arrays.monthly_arrays(pings, "device", "n")
    lengths = metric_arrays.array_lengths(arrays, ["month_start"])
    assert get_physical_plan(arrays).count("Exchange") == 1
    assert_same_rows(lengths, [(JANUARY, 31, 2), (FEBRUARY, 29, 1)])


def test_arrays_of_unequal_length_are_summed_and_reported(spark):
    rows = [
        (str(len(values)), JANUARY, "n", values)
        for values in ([1.0, 2.0], [1.0] * 40, [])
    ]
    arrays = spark.createDataFrame(rows, ARRAY_METRICS_SCHEMA)

    assert_same_rows(metric_arrays.sum_arrays(arrays, []), [([2.0, 3.0] + [1.0] * 38,)])
    assert_same_rows(metric_arrays.array_lengths(arrays, []), [(0, 1), (2, 1), (40, 1)])
