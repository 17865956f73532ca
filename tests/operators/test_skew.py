"""Test that skew-aware operators match standard Spark results and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import running, skew
from tests.support import assert_same_rows, get_physical_plan

ROW_COUNT = 900


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with a third of the rows on key 0 and a sixth on key 1."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 50 + 2 END AS key"
    )
    return spark.range(ROW_COUNT).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 7), 3) AS value"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(40).selectExpr("id AS key", "nullif(id % 5, 4) AS rank")


def test_lookup_is_broadcast_only_within_size_threshold(rows, lookup):
    broadcast_df = rows.join(skew.as_lookup(lookup), "key", "left")
    shuffled_df = rows.join(skew.as_lookup(lookup, max_bytes=100), "key", "left")

    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


@pytest.mark.parametrize("is_outlier", ["rank = 0", "true", "false"])
def test_outlier_split_join_matches_standard_join(rows, lookup, is_outlier):
    joined_df = skew.outlier_split_join(rows, lookup, ["key"], F.expr(is_outlier))
    assert_same_rows(joined_df, rows.join(lookup, "key"))


def test_salted_join_supports_duplicate_lookup_keys(rows, lookup):
    duplicated_lookup_df = lookup.union(lookup)
    joined_df = skew.salted_join(
        rows, duplicated_lookup_df, ["key"], ["id"], max_rows=20
    )
    assert_same_rows(joined_df, rows.join(duplicated_lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [100, 100_000])
def test_lookup_join_matches_standard_join_at_any_size(rows, lookup, how, max_bytes):
    nullable_key_df = rows.withColumn("key", F.expr("nullif(key, 1)"))
    duplicated_lookup_df = lookup.union(lookup)
    joined_df = skew.lookup_join(
        nullable_key_df, duplicated_lookup_df, ["key"], how, max_bytes, max_rows=20
    )
    expected_df = nullable_key_df.join(duplicated_lookup_df, "key", how)

    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(ROW_COUNT).selectExpr("id", "nullif(id % 3, 2) AS key")
    lookup_df = session.range(40).toDF("key")

    joined_df = skew.lookup_join(
        skewed_df, lookup_df, ["key"], "left", max_bytes=100, max_rows=20
    )

    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(
        len({row.task for row in joined_rows if row.key == key}) >= 4
        for key in (0, 1, None)
    )


def test_stored_lookup_uses_session_thresholds(spark, salting_spark):
    def join_stored_lookup(session):
        skewed_df = session.range(90).selectExpr("id % 3 AS key", "id AS pieces")
        stored_lookup = skew.Lookup.stored(
            session.range(2).selectExpr("id", "id * id AS square")
        )
        return stored_lookup.named("key", "value").join_to(skewed_df, ["key"], "left")

    broadcast_df = join_stored_lookup(spark)
    salted_df = join_stored_lookup(salting_spark)

    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        broadcast_df
    )
    assert salted_df.columns == broadcast_df.columns == ["key", "pieces", "value"]
    assert_same_rows(salted_df, broadcast_df)


def test_repeated_join_spreads_hot_key_across_partitions(rows, lookup):
    with skew.repeated_join(rows, ["key"], ["id"], max_rows=20) as join:
        joined_rows = join(lookup).withColumn("task", F.spark_partition_id()).collect()

    assert_same_rows([row[:-1] for row in joined_rows], rows.join(lookup, "key"))
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


@pytest.mark.parametrize("max_rows", [20, ROW_COUNT])
def test_repeated_join_does_not_reshuffle_cached_side(rows, lookup, max_rows):
    with skew.repeated_join(rows, ["key"], ["id"], max_rows) as join:
        plan_above_cache, cache_scan, _ = get_physical_plan(join(lookup)).partition(
            "InMemoryTableScan"
        )

    assert cache_scan and "Exchange" not in plan_above_cache


def test_distinct_counts_are_additive_when_salted_by_counted_column(rows):
    distinct_count = F.count_distinct("value")
    min_id = F.min("id")
    aggregates = {"values": (distinct_count, F.sum), "lowest": (min_id, F.min)}
    salted_df = skew.salted_aggregate(rows, ["key"], F.hash("value") % 3, aggregates)
    assert_same_rows(salted_df, rows.groupBy("key").agg(distinct_count, min_id))


@pytest.mark.parametrize(("max_rows", "recent"), [(ROW_COUNT, 3), (200, 3), (100, 70)])
def test_running_totals_match_standard_window(rows, max_rows, recent):
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    recent_values = F.collect_list(F.struct("value")).over(
        window.rowsBetween(1 - recent, 0)
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.reverse(recent_values["value"]),
    )

    actual_df = running.running_totals(
        rows, ["key"], [F.desc("id")], F.col("value"), recent, max_rows
    )

    assert_same_rows(
        actual_df.select(*rows.columns, "position", "running_total", "recent"),
        expected_df,
    )


def test_first_rows_supports_limit_above_max_rows_per_task(rows):
    order_by = [F.desc_nulls_last("value"), "id"]
    actual_df = running.first_rows(rows, order_by, 333, max_rows=10)
    assert_same_rows(actual_df, rows.orderBy(*order_by).limit(333))
