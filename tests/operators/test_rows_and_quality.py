import pytest

from tallyhouse.operators.facts import shared_view
from tallyhouse.operators.quality import DataQualityError, key_report, summarise_copies
from tallyhouse.operators.rows import dedup_by_key, upsert
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "id int, a int, b int"


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_is_independent_of_partitioning(spark, partitions):
    rows = [
        (1, 9, None),
        (1, None, 2),
        (1, 1, 2),
        (1, 1, 2),
        (2, None, None),
        (None, 1, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(partitions)
    assert_same_rows(
        dedup_by_key(df, ["id"], ["b"]), [(1, 1, 2), (2, None, None), (None, 1, 1)]
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(
        dedup_by_key(spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"])
    )
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_upsert_updates_only_specified_columns_including_nulls(spark):
    target_df = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (4, None, None)], SCHEMA)
    updates_df = spark.createDataFrame([(2, None, 9), (3, 3, 3), (4, 4, 4)], SCHEMA)
    updated_rows = [(2, None, 2, "updated"), (4, 4, None, "updated")]
    assert_same_rows(
        upsert(target_df, updates_df, ["id"], ["a"]),
        [(1, 1, 1, "kept"), (3, 3, 3, "inserted"), *updated_rows],
    )


def test_null_keys_do_not_count_as_duplicates(spark):
    df = spark.createDataFrame(
        [(1, 1, 0)] * 3 + [(1, None, 0)] * 2 + [(2, 1, 0)], SCHEMA
    )
    assert_same_rows(key_report(df, ["id", "a"]), [(6, 2, 1, 2, False)])


@pytest.mark.parametrize(
    "copy",
    [
        [(1, 5, None), (2, 0, 0)],
        [(1, 5, None), (2, 0, 0), (2, 0, 0)],
        [(1, 5, None), (1, None, 5), (2, 0, 0)],
        [],
    ],
    ids=["lost repeat", "other repeat", "shifted value", "empty"],
)
def test_mismatched_copy_is_rejected(spark, copy):
    original_df = spark.createDataFrame([(1, 5, None), (1, 5, None), (2, 0, 0)], SCHEMA)
    copies = {"true": original_df, "faulty": spark.createDataFrame(copy, SCHEMA)}
    with pytest.raises(DataQualityError, match="a copy differs"):
        summarise_copies(original_df, copies, "id")


def test_shared_view_is_unpersisted_and_dropped_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), shared_view(df, "three"):
        assert "InMemoryTableScan" in get_physical_plan(
            spark.sql("SELECT * FROM three")
        )
        raise ZeroDivisionError

    assert not df.is_cached and not spark.catalog.tableExists("three")
