"""Tests for the handover of date lists from daily batch loads to streaming."""

from tallyhouse.plans.activity.gaps import repair_days
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.streaming.datelist_handover import (
    adopt_datelists,
    user_datelist_stream_handover,
)
from tests.plans.test_load_order import DAYS, make_hit
from tests.support import assert_same_rows, data_files, write_inputs


def test_stream_processes_only_late_hits_gaps_and_new_days(spark, tmp_path, warehouse):
    loaded = [make_hit(1, DAYS[0]), make_hit(2, DAYS[0]), make_hit(1, DAYS[2])]
    pending = [
        make_hit(3, DAYS[0], received=DAYS[1]),
        make_hit(1, DAYS[1]),
        make_hit(1, DAYS[3]),
    ]
    initial_source = write_inputs(tmp_path / "first", web_events=loaded)
    full_source = write_inputs(tmp_path / "all", web_events=loaded + pending)
    load_days(spark, initial_source, warehouse, DAYS[1], DAYS[0], bootstrap=True)
    repair_days(spark, initial_source, warehouse, DAYS[2], DAYS[2])

    expected = [
        ("1", DAYS[::-1], DAYS[3]),
        ("2", DAYS[:1], DAYS[0]),
        ("3", DAYS[:1], DAYS[0]),
    ]
    result_df = user_datelist_stream_handover(
        spark, full_source, deliveries=1, warehouse=warehouse
    )
    assert_same_rows(result_df, expected)
    inbox_dir = f"{warehouse}/streams/user_datelists/inbox"
    assert spark.read.parquet(inbox_dir, recursiveFileLookup=True).count() == len(
        pending
    )

    files_before = data_files(warehouse)
    assert_same_rows(adopt_datelists(spark, warehouse), expected)
    assert data_files(warehouse) == files_before
