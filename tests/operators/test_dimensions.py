"""Tests for cumulative snapshots and SCD Type 2, using synthetic data with a composite key."""

from dataclasses import replace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators import cumulative, scd
from tests.support import assert_same_rows, get_physical_plan

SHOP_CUMULATION = cumulative.CumulativeSpec(
    ("town", "shop"), "year", measures=("sales",), attributes=("owner",)
)
OWNER_VERSIONING = scd.Scd2Spec(keys=("shop",), tracked=("owner",))

SALES_SCHEMA = "town string, shop string, year int, sales double, owner string"
SNAPSHOT_SCHEMA = "shop string, owner string, as_of int"
SCD_SCHEMA = "shop string, owner string, start_period int, end_period int, as_of int"

few_examples = settings(
    max_examples=3, deadline=None, database=None, phases=[Phase.generate]
)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("x", "a", 1, 21.0, "ann"),
        ("x", "a", 2, 20.0, "ben"),
        ("x", "a", 2, 20.0, "ben"),
        ("x", "a", 4, 10.5, None),
        ("y", "a", 1, 10.0, None),
        ("x", "c", 2, 15.0, None),
        ("x", "c", 3, 12.0, ""),
        ("x", "c", 4, 0.0, "cat"),
        ("x", "d", 4, None, None),
        ("x", "e", 5, 1.0, "eve"),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA).checkpoint()


@pytest.mark.parametrize("newest_wins", [False, True])
def test_incremental_load_matches_snapshot_and_backfill(spark, sales, newest_wins):
    spec = replace(SHOP_CUMULATION, newest_wins=newest_wins)
    backfill = cumulative.cumulate_backfill(sales, spec, 4)
    backfill_rows = backfill.collect()
    incremental = backfill.limit(0)

    for year in range(1, 5):
        incremental = cumulative.cumulate_step(
            incremental, sales, spec, year
        ).checkpoint()
        assert_same_rows(
            incremental, [row for row in backfill_rows if row.as_of == year]
        )

    assert_same_rows(incremental, cumulative.cumulate_snapshot(sales, spec, 4))
    assert_same_rows(
        incremental.select(
            "town", "shop", "owner", "history.year", "is_active", "idle_periods"
        ),
        [
            ("x", "a", "ben" if newest_wins else "ann", [1, 2, 4], True, 0),
            ("y", "a", None, [1], False, 3),
            ("x", "c", "cat" if newest_wins else "", [2, 3, 4], True, 0),
            ("x", "d", None, [4], True, 0),
        ],
    )


def test_unnest_history_returns_distinct_input_rows(sales):
    unnested = cumulative.unnest_history(
        cumulative.cumulate_snapshot(sales, SHOP_CUMULATION, 5), SHOP_CUMULATION
    )
    assert_same_rows(unnested, sales.drop("owner").distinct())


def test_ratio_is_null_for_zero_or_null_denominator(sales):
    snapshot = cumulative.cumulate_snapshot(sales, SHOP_CUMULATION, 4)
    ratios = cumulative.first_last_ratio(snapshot, SHOP_CUMULATION, "sales").select(
        "town", "shop", "ratio"
    )
    assert_same_rows(
        ratios, [("x", "a", 2.0), ("y", "a", 1.0), ("x", "c", None), ("x", "d", None)]
    )


def test_chained_cumulative_and_scd2_backfills_use_one_shuffle(sales):
    snapshots = cumulative.cumulate_backfill(sales, SHOP_CUMULATION, 4)
    versions = scd.scd2_backfill(
        snapshots, replace(OWNER_VERSIONING, keys=SHOP_CUMULATION.keys), 4
    )
    assert get_physical_plan(versions).count("Exchange") == 1


def test_change_to_or_from_null_starts_new_version(spark):
    owners = ["ann", None, None, "ann"]
    snapshots = spark.createDataFrame(
        [("a", owner, year) for year, owner in enumerate(owners)], SNAPSHOT_SCHEMA
    )
    assert_same_rows(
        scd.scd2_backfill(snapshots, OWNER_VERSIONING, 3),
        [("a", "ann", 0, 0, 3), ("a", None, 1, 2, 3), ("a", "ann", 3, 3, 3)],
    )


def test_scd2_step_handles_all_change_types(spark):
    existing = spark.createDataFrame(
        [
            ("a", "x", 0, 0, 2),
            ("a", None, 1, 2, 2),
            ("b", "x", 0, 2, 2),
            ("gone", "x", 2, 2, 2),
        ],
        SCD_SCHEMA,
    )
    snapshot = spark.createDataFrame(
        [("a", None, 3), ("b", None, 3), ("c", "x", 3)], SNAPSHOT_SCHEMA
    )
    merged = scd.scd2_step(existing, snapshot, OWNER_VERSIONING, 3)
    assert_same_rows(
        merged,
        [
            ("a", "x", 0, 0, 3, "historical"),
            ("a", None, 1, 3, 3, "unchanged"),
            ("b", "x", 0, 2, 3, "closed"),
            ("b", None, 3, 3, 3, "changed"),
            ("gone", "x", 2, 2, 3, "closed"),
            ("c", "x", 3, 3, 3, "new"),
        ],
    )


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from([None, "", "x"]), max_size=4), min_size=20, max_size=40
    )
)
def test_incremental_scd2_matches_backfill(spark, owner_histories):
    rows = [
        (str(shop), owner, 3 - years_ago)
        for shop, owners in enumerate(owner_histories)
        for years_ago, owner in enumerate(owners)
    ]
    snapshots = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).checkpoint()
    incremental = scd.scd2_backfill(snapshots, OWNER_VERSIONING, 1)
    for year in (2, 3):
        incremental = scd.scd2_step(
            incremental,
            snapshots.filter(F.col("as_of") == year),
            OWNER_VERSIONING,
            year,
        )

    assert_same_rows(
        incremental.drop("branch"), scd.scd2_backfill(snapshots, OWNER_VERSIONING, 3)
    )


def test_detects_invalid_ranges(spark):
    valid_rows = [("a", "x", 0, 1, 5), ("a", "y", 2, 5, 5), ("b", "x", 0, 3, 5)]
    invalid_rows = [("b", "y", 3, 5, 5), ("c", "x", 4, 3, 5), ("d", "x", 1, None, 5)]
    actual = scd.invalid_ranges(
        spark.createDataFrame(valid_rows + invalid_rows, SCD_SCHEMA), OWNER_VERSIONING
    )
    assert_same_rows(
        actual.select("shop", "start_period"), [("b", 3), ("c", 4), ("d", 1)]
    )
