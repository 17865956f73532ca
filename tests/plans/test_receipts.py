"""Late-arriving hits update every stored metric and snapshot, and only affected data is rewritten."""

from functools import partial
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import DataQualityError
from tallyhouse.plans.activity import receipts
from tallyhouse.plans.activity.journeys import HIT_FACT, hit_fact_load
from tallyhouse.plans.activity.late import late_events_restatement
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.activity.model import ARRAY_METRICS
from tallyhouse.plans.activity.receipts import load_receipts, received_hits
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import LoadOrderError, Warehouse
from tests.plans.test_load_order import (
    DAYS,
    assert_daily_loads_match_backfill,
    make_hit,
)
from tests.support import assert_same_rows, data_files, get_physical_plan, write_inputs

# User ID, event day, URL and received day. Covers a hit delivered three times, an early hit and late hits.
RECEIPTS = [
    (1, 0, "a", 0),
    (2, 0, "a", 0),
    (3, 1, "a", 0),
    (1, 0, "a", 1),
    (1, 0, "a", 1),
    (1, 0, "b", 1),
    (1, 1, "a", 1),
    (4, 0, "a", 3),
    (2, 2, "a", 3),
    (1, 3, "a", 3),
]
BOTH_METRICS = ("site_hits", "distinct_urls")


def received(base_dir, *day_indices):
    rows = [
        make_hit(user_id, DAYS[day], url, DAYS[received_day])
        for user_id, day, url, received_day in RECEIPTS
        if received_day in day_indices
    ]
    return write_inputs(
        base_dir / f"received{''.join(map(str, day_indices))}", web_events=rows
    )


def test_receipt_loads_match_backfill_in_any_order(spark, tmp_path):
    def check_order(order):
        case_dir = tmp_path / "-".join(map(str, order))
        for day in (0, *order):
            source = (
                received(case_dir, day)
                if (case_dir / "dw").exists()
                else received(case_dir)
            )
            load_receipts(spark, source, str(case_dir / "dw"), DAYS[day], BOTH_METRICS)
        assert_daily_loads_match_backfill(
            spark, case_dir / "dw", received(case_dir, 0, 1, 3), BOTH_METRICS
        )

    run_concurrently(
        spark, *[partial(check_order, order) for order in permutations([0, 1, 3])]
    )


def test_interrupted_load_resumes_and_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    load_receipts(spark, received(tmp_path, 0), warehouse, DAYS[0], BOTH_METRICS)
    load = partial(load_receipts, spark, received(tmp_path, 1, 3), warehouse, DAYS[3])

    def simulate_failure(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(receipts, "restate_datelists", simulate_failure)
        load()
    assert_same_rows(load(), [(metric, DAYS[3]) for metric in BOTH_METRICS])
    assert_daily_loads_match_backfill(
        spark, warehouse, received(tmp_path, 0, 1, 3), BOTH_METRICS
    )
    metrics_df = Warehouse(spark, warehouse).stored(ARRAY_METRICS).read()
    user_january_df = metrics_df.filter("user_id = 1 AND month(month_start) = 1")
    assert_same_rows(
        user_january_df.selectExpr("metric_name", "metric_array[28]"),
        zip(BOTH_METRICS, (4.0, 2.0)),
    )

    table_dirs = [
        f"{warehouse}/{table}" for table in ("array_metrics", "users_cumulated")
    ]
    files_before = list(map(data_files, table_dirs))
    load()
    assert list(map(data_files, table_dirs)) == files_before


def test_load_fails_when_fact_table_is_missing_aggregated_hits(
    spark, tmp_path, warehouse
):
    load_days(spark, received(tmp_path, 0), warehouse, DAYS[1], DAYS[1], bootstrap=True)
    files_before = data_files(f"{warehouse}/array_metrics")
    load = partial(load_receipts, spark, received(tmp_path, 1, 3), warehouse, DAYS[3])
    with pytest.raises(LoadOrderError, match="fct_hits"):
        load()
    hit_fact_load(spark, received(tmp_path, 3), warehouse=warehouse)
    with pytest.raises(DataQualityError, match="lacks stored hits"):
        load()
    assert data_files(f"{warehouse}/array_metrics") == files_before

    hit_fact_load(spark, received(tmp_path, 0), warehouse=warehouse)
    load()
    assert_daily_loads_match_backfill(spark, warehouse, received(tmp_path, 0, 1, 3))


def test_received_hits_prunes_partitions_and_restores_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    hit_fact_load(spark, received(tmp_path, 0, 1), warehouse=warehouse)
    monkeypatch.setattr(receipts, "BLOCK_COPIES", 2)
    hits_df = received_hits(Warehouse(spark, warehouse).stored(HIT_FACT))
    day_df = hits_df.filter(F.col("date") == DAYS[0])
    assert_same_rows(
        day_df.groupBy("user_id", "url").count(),
        [(1, "a", 3), (1, "b", 1), (2, "a", 1)],
    )
    assert "PartitionFilters: [isnotnull(dim_event_date" in get_physical_plan(day_df)


def test_restatement_rewrites_only_affected_snapshots_and_is_idempotent(
    spark, tmp_path, warehouse
):
    on_time_hits = [make_hit(1, day) for day in DAYS]
    late_hits = [make_hit(2, DAYS[1], received=DAYS[3])]
    on_time_source = write_inputs(tmp_path / "on_time", web_events=on_time_hits)
    full_source = write_inputs(tmp_path / "all", web_events=on_time_hits + late_hits)
    load_days(spark, on_time_source, warehouse, DAYS[1], DAYS[3], bootstrap=True)
    unaffected_files = data_files(f"{warehouse}/users_cumulated/date={DAYS[0]}")

    late_events_restatement(spark, full_source, DAYS[3], warehouse=warehouse)
    assert_daily_loads_match_backfill(spark, warehouse, full_source)
    files_before = data_files(warehouse)
    assert late_events_restatement(
        spark, full_source, DAYS[3], warehouse=warehouse
    ).isEmpty()
    assert (
        data_files(warehouse) == files_before
        and unaffected_files.items() < files_before.items()
    )
