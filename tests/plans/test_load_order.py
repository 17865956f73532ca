"""Tables match a full backfill regardless of the order periods are loaded in or the loader used."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import permutations

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.operators.cumulative import cumulate_backfill
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity.gaps import repair_days
from tallyhouse.plans.activity.journeys import HIT_FACT, load_hits
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    USERS_CUMULATED,
    read_hits,
    user_arrays,
)
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.players.model import (
    CAREER,
    PLAYER_SCD,
    PLAYERS,
    RECENT_CAREER,
    with_scoring_class,
    player_versions,
    read_seasons,
)
from tallyhouse.plans.warehouse.upkeep import list_gaps
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tests.support import assert_same_rows, data_files, write_inputs

JOBS = all_jobs()
# Name, season, points and country. Ada's country changes and changes back, and Cy plays only once.
CAREERS = [
    ("ada", 2019, 5, "A"),
    ("ada", 2020, 25, "B"),
    ("ada", 2021, 5, "A"),
    ("bo", 2019, 12, None),
    ("bo", 2020, 12, "B"),
    ("bo", 2022, 12, None),
    ("cy", 2020, 16, "C"),
    ("di", 2021, 21, "D"),
    ("di", 2022, 21, "E"),
]
DAYS = [date(2023, 1, 29), date(2023, 1, 30), date(2023, 1, 31), date(2023, 2, 1)]
# User ID, index into DAYS and URL.
VISITS = [
    (1, 0, "a"),
    (1, 1, "a"),
    (1, 1, "b"),
    (2, 1, "a"),
    (2, 2, "a"),
    (1, 3, "a"),
    (3, 3, "a"),
]


def seasons(base_dir, *years, careers=CAREERS):
    columns = ("player_name", "season", "pts", "country")
    rows = [dict(zip(columns, row)) for row in careers if not years or row[1] in years]
    dir_name = "-".join(map(str, ["seasons", len(careers), *years]))
    return write_inputs(base_dir / dir_name, player_seasons=rows)


def make_hit(user_id, event_date, url="/", received=None):
    event_time, received_at = (
        datetime.fromordinal(day.toordinal())
        for day in (event_date, received or event_date)
    )
    return {
        "user_id": Decimal(user_id),
        "event_time": event_time,
        "received_at": received_at,
        "url": url,
    }


def visits(base_dir, *day_indices):
    rows = [
        make_hit(user_id, DAYS[day], url)
        for user_id, day, url in VISITS
        if not day_indices or day in day_indices
    ]
    return write_inputs(
        base_dir / f"days{''.join(map(str, day_indices))}", web_events=rows
    )


def assert_snapshots_match_backfill(spark, warehouse, source, career_spec=CAREER):
    expected_df = with_scoring_class(
        cumulate_backfill(read_seasons(spark, source), career_spec, 2022)
    )
    actual_df = Warehouse(spark, warehouse).stored(PLAYERS).read()
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def assert_scd_matches_backfill(spark, warehouse, source):
    version_dfs = [
        player_versions(read_seasons(spark, source), year) for year in range(2019, 2023)
    ]
    assert_same_rows(
        Warehouse(spark, warehouse).stored(PLAYER_SCD).read(), union_all(version_dfs)
    )


def test_season_loads_match_backfill_in_any_order_with_mixed_loaders(spark, tmp_path):
    def check_order(case_id, order):
        case_dir = tmp_path / str(case_id)
        warehouse = str(case_dir / "warehouse")
        load_seasons(
            spark, seasons(case_dir, 2019), warehouse, 2020, 2019, bootstrap=True
        )
        for step, season in enumerate(order, case_id):
            if step % 2:
                JOBS["player_scd_incremental"](
                    spark, seasons(case_dir, season), season, warehouse
                )
            else:
                season_source = seasons(case_dir, season)
                load_seasons(
                    spark, season_source, warehouse, season, season, allow_gaps=True
                )
        assert_snapshots_match_backfill(spark, warehouse, seasons(case_dir))
        assert_scd_matches_backfill(spark, warehouse, seasons(case_dir))

    cases = enumerate(permutations([2020, 2021, 2022]))
    run_concurrently(spark, *[partial(check_order, *case) for case in cases])


def test_latest_attributes_are_kept_in_any_load_order(spark, tmp_path):
    def check_order(order):
        case_dir = tmp_path / "-".join(map(str, order))
        for season in (2019, *order):
            season_source = seasons(case_dir, season)
            JOBS["players_cumulate_recency"](
                spark, season_source, season, case_dir / "warehouse"
            )
        assert_snapshots_match_backfill(
            spark, case_dir / "warehouse", seasons(case_dir), RECENT_CAREER
        )

    run_concurrently(
        spark,
        *[partial(check_order, order) for order in permutations([2020, 2021, 2022])],
    )


def test_skipped_season_is_detected_and_replayed_despite_interruption(
    spark, tmp_path, warehouse
):
    full_source = seasons(tmp_path)
    load = partial(load_seasons, spark, full_source, warehouse)
    load_seasons(spark, seasons(tmp_path, 2019), warehouse, 2020, 2019, bootstrap=True)
    pre_gap_files = data_files(warehouse)
    with pytest.raises(LoadOrderError, match="2021"):
        load(2022, 2022)
    load_seasons(
        spark, seasons(tmp_path, 2021, 2022), warehouse, 2021, 2022, allow_gaps=True
    )
    expected_gaps = [
        (table, None, "2020", "2020") for table in ("players", "player_scd")
    ]
    assert_same_rows(list_gaps(spark, warehouse), expected_gaps)

    assert load(2020, 2022, stop_after=("players", 2020)) == [("players", 2020)]
    assert load(2020, 2022) == [("player_scd", 2020)]
    assert_snapshots_match_backfill(spark, warehouse, full_source)
    assert_scd_matches_backfill(spark, warehouse, full_source)

    files_before = data_files(warehouse)
    rerun = partial(JOBS["players_cumulate_active"], spark)
    assert load(2020, 2022) == [] and list_gaps(spark, warehouse).isEmpty()
    rerun(full_source, 2020, warehouse)
    rerun(seasons(tmp_path, 2019), 2020, warehouse)
    with pytest.raises(DataQualityError, match="2020 differs"):
        rerun(seasons(tmp_path, careers=CAREERS[:2]), 2020, warehouse)
    assert (
        data_files(warehouse) == files_before
        and pre_gap_files.items() < files_before.items()
    )

    Warehouse(spark, warehouse).table(PLAYERS).drop_partition(2021)
    assert load(2020, 2022) == [("players", 2021)]
    assert_snapshots_match_backfill(spark, warehouse, full_source)


def test_warehouse_can_bootstrap_from_latest_season(spark, tmp_path, warehouse):
    for season in (2022, 2020, 2021, 2019):
        JOBS["player_scd_incremental"](
            spark, seasons(tmp_path, season), season, warehouse
        )
    assert_snapshots_match_backfill(spark, warehouse, seasons(tmp_path))
    assert_scd_matches_backfill(spark, warehouse, seasons(tmp_path))


def assert_daily_loads_match_backfill(spark, warehouse, source, metrics=("site_hits",)):
    tables = Warehouse(spark, warehouse)
    date_lists_df = JOBS["users_cumulated_backfill"](spark, source, DAYS[0], DAYS[-1])
    assert_same_rows(tables.stored(USERS_CUMULATED).read(), date_lists_df)
    metric_dfs = [
        user_arrays(read_hits(spark, source), metric, DAYS[-1]) for metric in metrics
    ]
    assert_same_rows(tables.stored(ARRAY_METRICS).read(), union_all(metric_dfs))


def test_daily_loads_match_backfill_in_any_order_with_mixed_loaders(spark, tmp_path):
    def check_order(order):
        case_dir = tmp_path / "-".join(map(str, order))
        warehouse = str(case_dir / "warehouse")
        load_days(
            spark, visits(case_dir, 0), warehouse, DAYS[1], DAYS[0], bootstrap=True
        )
        for day in order:
            try:
                load_days(spark, visits(case_dir, day), warehouse, DAYS[day], DAYS[day])
            except LoadOrderError:
                for name in (
                    "users_cumulated_daily_load",
                    "array_metrics_daily_upsert",
                ):
                    JOBS[name](spark, visits(case_dir, day), DAYS[day], warehouse)
        assert_daily_loads_match_backfill(spark, warehouse, visits(case_dir))

    run_concurrently(
        spark, *[partial(check_order, order) for order in permutations([1, 2, 3])]
    )


def test_interrupted_repair_resumes_for_all_metrics(
    spark, tmp_path, warehouse, monkeypatch
):
    load_days(spark, visits(tmp_path, 0), warehouse, DAYS[1], DAYS[0], bootstrap=True)
    add_metric = JOBS["array_metrics_add_metric"]
    add_metric(spark, visits(tmp_path, 0), "distinct_urls", DAYS[0], warehouse)
    repair_days(spark, visits(tmp_path, 3), warehouse, DAYS[3], DAYS[3])
    gaps_df = list_gaps(spark, warehouse).select("first", "last")
    assert_same_rows(gaps_df, [("2023-01-30", "2023-01-31")] * 3)
    unaffected_files = data_files(f"{warehouse}/users_cumulated/date={DAYS[0]}")
    unaffected_files |= data_files(f"{warehouse}/array_metrics/month_start={DAYS[3]}")

    def stage_or_fail(table, *args, original_stage=Table.stage):
        if table.spec is USERS_CUMULATED:
            raise RuntimeError("power cut")
        return original_stage(table, *args)

    gap_source = visits(tmp_path, 1, 2)
    repair = partial(
        repair_days, spark, gap_source, warehouse, date(2023, 1, 1), DAYS[3]
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "stage", stage_or_fail)
        repair()
    assert repair() == [("users_cumulated", day) for day in DAYS[1:3]]

    assert_daily_loads_match_backfill(
        spark, warehouse, visits(tmp_path), ["site_hits", "distinct_urls"]
    )
    files_before = data_files(warehouse)
    assert (
        repair() == []
        and data_files(warehouse) == files_before
        and unaffected_files.items() < files_before.items()
    )


def test_empty_day_is_not_a_gap_and_accepts_late_hits(spark, tmp_path, warehouse):
    load_days(
        spark, visits(tmp_path, 0, 1, 3), warehouse, DAYS[1], DAYS[3], bootstrap=True
    )
    assert list_gaps(spark, warehouse).isEmpty()

    written = load_days(spark, visits(tmp_path), warehouse, DAYS[1], DAYS[3])
    assert written == [("users_cumulated", DAYS[2]), ("array_metrics", DAYS[2])]
    assert_daily_loads_match_backfill(spark, warehouse, visits(tmp_path))


@pytest.mark.parametrize("users", [1, 2])
def test_restatement_updates_all_metrics_and_rejects_late_only_source(
    spark, tmp_path, warehouse, users
):
    on_time_hits = [make_hit(1, DAYS[0]), make_hit(2, DAYS[0])][:users]
    late_hits = [make_hit(1, DAYS[0], url, DAYS[2]) for url in ("/a", "/b")]
    on_time_source, late_source, full_source = (
        write_inputs(tmp_path / str(index), web_events=rows)
        for index, rows in enumerate(
            [on_time_hits, late_hits, on_time_hits + late_hits]
        )
    )
    JOBS["users_cumulated_daily_load"](spark, on_time_source, DAYS[1], warehouse)
    JOBS["array_metrics_add_metric"](
        spark, on_time_source, "distinct_urls", DAYS[1], warehouse
    )
    files_before = data_files(warehouse)
    with pytest.raises(DataQualityError, match="lacks stored hits"):
        JOBS["late_events_restatement"](
            spark, late_source, DAYS[1], warehouse=warehouse
        )
    assert data_files(warehouse) == files_before

    JOBS["late_events_restatement"](spark, full_source, DAYS[1], warehouse=warehouse)
    hits_df = read_hits(spark, full_source)
    metric_dfs = [
        user_arrays(hits_df, metric, DAYS[1])
        for metric in ("site_hits", "distinct_urls")
    ]
    assert_same_rows(
        Warehouse(spark, warehouse).stored(ARRAY_METRICS).read(), union_all(metric_dfs)
    )


def test_hit_deliveries_are_counted_once_in_any_load_order(spark, tmp_path):
    def check_order(case_id, order):
        tables = Warehouse(spark, tmp_path / str(case_id))
        for step, days in enumerate(order):
            rows = [make_hit(1, DAYS[0], received=DAYS[day]) for day in days]
            source = write_inputs(tmp_path / f"{case_id}-{step}", web_events=rows)
            load_hits(read_source(spark, source, "web_events"), tables)
        assert [
            row.m_deliveries for row in tables.stored(HIT_FACT).read().collect()
        ] == [3]

    orders = [*permutations([[0], [1], [2]]), ([0, 2], [0, 1, 2])]
    run_concurrently(
        spark, *[partial(check_order, *case) for case in enumerate(orders)]
    )
