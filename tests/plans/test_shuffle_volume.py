"""Tests that loads minimize shuffles of wide rows, even when lookups cannot be broadcast."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.operators import quality, skew
from tallyhouse.operators.graph import pairs
from tallyhouse.operators.skew import BROADCAST_BYTES_SETTING
from tallyhouse.plans.activity.journeys import HIT_FACT, load_hits
from tallyhouse.plans.graph.model import EDGES, player_edges
from tallyhouse.plans.graph.revisions import update_player_edges
from tallyhouse.session import SORTED_SPLIT_BYTES
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, TableSpec, Warehouse
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.sinks import batch_writer
from tests.support import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

JOBS = all_jobs()
SCORES = TableSpec("scores", {"id": "bigint", "pts": "int"}, key=("id",))


@pytest.fixture(scope="module")
def merging_spark(spark):
    """Return a session with broadcast joins disabled and no keys treated as skewed."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    """Partition small inputs like large ones, since a single partition gets a different plan."""
    for module in (skew, pairs):
        monkeypatch.setattr(module, "tasks_for", lambda *_: 2, raising=False)


@pytest.fixture
def staged(monkeypatch):
    """Capture the formatted query plan of each staged write, keyed by table name."""
    original_stage = Table.stage
    plans = defaultdict(list)

    def capture_plan(table, df, *args, **kwargs):
        plans[table.spec.name].append(get_formatted_plan(df))
        return original_stage(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", capture_plan)
    return plans


def get_formatted_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffles_with_column(column, plans):
    """Count the shuffles in each plan whose input has a column name ending in `column`."""
    return [len(re.findall(rf"\) Exchange\nInput .*{column}#", plan)) for plan in plans]


def run_checked(job_name, spark, source, **options):
    result_df = JOBS[job_name](spark, source, **options)
    assert_same_rows(result_df, run_sql(source, get_reference_sql(JOBS[job_name]))[1])
    return result_df


def test_full_build_shuffles_lines_once_and_no_histories(
    merging_spark, awkward_source, staged
):
    run_checked("warehouse_full_build", merging_spark, awkward_source)
    assert count_shuffles_with_column("seasons", staged["players"]) == [0]
    assert count_shuffles_with_column("fgm", staged["fct_game_details"]) == [1]


def test_prefilter_detects_all_duplicate_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(quality, "SCREENED_KEYS", 10)
    invalid_df = spark.sql("VALUES (7L), (7L), (4999L), (NULL), (NULL)")
    df = spark.range(5000).union(invalid_df)
    assert_same_rows(
        quality.prefiltered_key_report(df, ["id"]), [(5005, 2, 2, 3, False)]
    )
    with pytest.raises(
        quality.DataQualityError, match='"id":4999,"problem":"repeated_key"'
    ):
        quality.require_constraints(df, "ids", ["id"], {}, {})


def test_skewed_vertex_edges_are_partitioned_by_src_and_dst(spark, salting_spark):
    exprs = [
        "id DIV 3 AS game_id",
        "if(id % 3 = 0, 99, id % 7) AS player_id",
        "id % 2 AS team_id",
    ]
    exprs += ["string(id % 2) AS team_abbreviation", "nullif(id % 4, 0) AS pts"]
    base_df, skew_df = (
        player_edges(session.range(60).selectExpr(*exprs))
        for session in (spark, salting_spark)
    )
    pattern = re.compile(r"hashpartitioning\(src#\w+, dst#")
    assert pattern.search(get_physical_plan(skew_df)) and not pattern.search(
        get_physical_plan(base_df)
    )
    assert_same_rows(skew_df, base_df)


def test_updated_edges_are_shuffled_once(
    merging_spark, awkward_source, warehouse, staged
):
    details_df = read_source(merging_spark, awkward_source, "game_details")
    edges_table = Warehouse(merging_spark, warehouse).table(EDGES)
    update_player_edges(edges_table, details_df.filter("game_id % 2 = 0"))
    update_player_edges(edges_table, details_df)
    assert count_shuffles_with_column("src_measured", staged["edges"][1:]) == [1]
    assert_same_rows(
        edges_table.read(), player_edges(details_df).select(*EDGES.columns)
    )


def test_backfill_does_not_shuffle_histories(
    spark, salting_spark, awkward_source, staged
):
    for session in (spark, salting_spark):
        run_checked("players_snapshot_backfill", session, awkward_source)
    assert count_shuffles_with_column("seasons", staged["players"]) == [0, 0]


def test_stream_handover_avoids_global_sort_of_fact_table(
    merging_spark, awkward_source, staged
):
    run_checked(
        "game_fact_stream_handover", merging_spark, awkward_source, deliveries=2
    )
    assert not any("rangepartitioning" in plan for plan in staged["fct_game_details"])


def test_large_vertex_join_does_not_recompute_player_pairs(
    merging_spark, awkward_source
):
    report_df = run_checked("graph_neighbour_report", merging_spark, awkward_source)
    assert "collect_list" not in get_physical_plan(report_df)


def test_edge_diff_does_not_shuffle_string_identifiers(merging_spark, awkward_source):
    actions_df = run_checked(
        "graph_edges_incremental_load", merging_spark, awkward_source
    )
    assert count_shuffles_with_column(
        "identifier", [get_formatted_plan(actions_df)]
    ) == [0]


@pytest.mark.parametrize("session", ["spark", "merging_spark"])
def test_restatement_does_not_shuffle_unchanged_histories(
    request, session, awkward_source, staged
):
    run_checked(
        "players_history_restatement", request.getfixturevalue(session), awkward_source
    )
    downstream_plan, union_node, _ = staged["players"][1].partition("Union")
    assert union_node and "Exchange" not in downstream_plan


@pytest.fixture
def split_sizes(spark, monkeypatch):
    """Capture the maximum input split size in effect for each staged write."""
    original_stage = Table.stage
    sizes = []
    conf_key = "spark.sql.files.maxPartitionBytes"

    def capture_split_size(table, *args, **kwargs):
        sizes.append(spark.conf.get(conf_key))
        return original_stage(table, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", capture_split_size)
    yield sizes
    assert spark.conf.get(conf_key, None) is None


def test_rebucketing_sorts_in_small_splits(spark, awkward_source, staged, split_sizes):
    run_checked("snapshots_rebucket", spark, awkward_source)
    assert count_shuffles_with_column("seasons", staged["players"]) == [0, 0, 0]
    assert split_sizes.count(str(SORTED_SPLIT_BYTES)) == 1


def test_skewed_duplicate_hits_are_aggregated_before_shuffle(
    salting_spark, warehouse, staged
):
    events_df = salting_spark.range(40).selectExpr(
        "CAST(7 AS decimal(38,0)) AS user_id",
        "make_timestamp_ntz(2023, 1, 1, 0, 0, int(id = 0)) AS event_time",
        "make_timestamp_ntz(2023, 1, 1, 1, id % 20, 0) AS received_at",
        *[f"'x' AS {name}" for name in ("host", "url", "referrer")],
    )
    tables = Warehouse(salting_spark, warehouse)
    load_hits(events_df.filter("minute(received_at) < 10"), tables)
    load_hits(events_df, tables)
    assert_same_rows(
        tables.table(HIT_FACT).read().select("m_deliveries"), [(1,), (39,)]
    )
    assert count_shuffles_with_column("dim_path", staged["fct_hits"]) == [0, 0]
    assert all(
        "partial_sum" in plan.partition("rangepart")[0] for plan in staged["fct_hits"]
    )


def test_hit_fact_load_shuffles_hits_once(merging_spark, awkward_source, staged):
    run_checked("hit_fact_load", merging_spark, awkward_source)
    assert count_shuffles_with_column("referrer", staged["fct_hits"])[0] == 1
    assert not any(count_shuffles_with_column("dim_path", staged["fct_hits"]))


def test_edge_files_are_clustered_and_sorted_by_subject(
    spark, awkward_source, warehouse
):
    run_checked("graph_player_edges_load", spark, awkward_source, warehouse=warehouse)
    paths = data_files(f"{warehouse}/edges/edge_type=plays_against")
    ids_by_file = [
        pq.read_table(path)["subject_identifier"].to_pylist() for path in paths
    ]
    assert ids_by_file and all(ids == sorted(ids) for ids in ids_by_file)
    assert sum(len(set(ids)) for ids in ids_by_file) == len(set().union(*ids_by_file))


def test_report_refresh_shuffles_fact_table_once(merging_spark, awkward_source, staged):
    run_checked("fact_reports_refresh", merging_spark, awkward_source)
    assert count_shuffles_with_column("fgm", staged["fct_game_details"]) == [1]


def test_stream_upsert_copies_unchanged_lines_without_shuffle(
    spark, awkward_source, staged
):
    run_checked("stream_game_fact_upsert", spark, awkward_source)
    downstream, join, _ = staged["fct_game_details"][-1].partition(
        "BroadcastHashJoin LeftAnti"
    )
    assert join and "Exchange" not in downstream


def test_sorted_write_uses_small_splits(spark, awkward_source, split_sizes):
    JOBS["auto_sorted_write"](spark, awkward_source, ("teams",))
    assert split_sizes == [str(SORTED_SPLIT_BYTES)] * 2


def test_incremental_load_selects_new_lines_in_one_shuffle(
    merging_spark, awkward_source, staged
):
    run_checked("game_fact_incremental_load", merging_spark, awkward_source)
    assert max(count_shuffles_with_column("fgm", staged["fct_game_details"])) == 1


def test_game_fact_load_shuffles_lines_once(merging_spark, awkward_source, staged):
    run_checked("game_fact_load", merging_spark, awkward_source)
    assert count_shuffles_with_column("fgm", staged["fct_game_details"]) == [1]


@pytest.fixture
def packing_spark(spark, monkeypatch):
    """Return a session whose default split holds all files, while a sort split holds only one."""
    monkeypatch.setattr("tallyhouse.session.SORTED_SPLIT_BYTES", 1024**2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1024**2)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.fixture
def scores(packing_spark, warehouse):
    """Create a table of four files with ten rows each."""
    table = Warehouse(packing_spark, warehouse).table(SCORES)
    table.overwrite(
        packing_spark.range(40, numPartitions=4).selectExpr("id", "0 AS pts")
    )
    return table


def rows_per_file(directory):
    return [pq.read_metadata(path).num_rows for path in data_files(directory)]


def test_patch_copies_unchanged_rows_in_small_splits(packing_spark, scores):
    updates_df = packing_spark.range(0, 40, 10).selectExpr("id", "1 AS pts")
    scores.patch(updates_df, lambda _, changes_df: changes_df)
    assert_same_rows(scores.read(), [(key, int(key % 10 == 0)) for key in range(40)])
    assert max(rows_per_file(scores.folder.path)) == 9


def test_replay_writes_input_batches_in_small_splits(packing_spark, scores, tmp_path):
    def create_writer(stream_df, tables):
        return batch_writer(
            stream_df, tables, "copy", lambda df: df, tables.table(SCORES).append
        )

    scores_df = scores.read()
    target = Warehouse(packing_spark, str(tmp_path / "target"))
    replay(scores_df, scores_df["id"] % 2, target, "copy", create_writer)
    assert_same_rows(target.stored(SCORES).read(), scores_df)
    assert rows_per_file(f"{target.folder}/streams/copy/inbox") == [5] * 8
