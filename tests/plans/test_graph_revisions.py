"""Test that a graph loaded incrementally from new and revised games matches a full load."""

import json
import random

import pytest

from tallyhouse.plans.graph import sql
from tallyhouse.plans.graph.loads import (
    graph_incremental_load,
    graph_vertices_load,
    load_graph,
)
from tallyhouse.plans.graph.model import EDGES, VERTICES
from tallyhouse.plans.graph.reports import graph_neighbour_report
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tests.support import assert_same_rows, data_files, run_sql, write_inputs


@pytest.fixture
def source(tmp_path_factory):
    def write_source(*records):
        columns = ("game_id", "player_id", "team_id", "player_name", "pts")
        details = [
            dict(zip(columns, record), team_abbreviation=f"T{record[2]}")
            for record in records
        ]
        games = {
            game_id: {"game_id": game_id, "pts_home": pts}
            for game_id, *_, pts in records
        }
        input_dir = tmp_path_factory.mktemp("games")
        return write_inputs(input_dir, game_details=details, games=list(games.values()))

    return write_source


def assert_matches_full_load(spark, warehouse, source):
    tables = Warehouse(spark, warehouse)
    assert_same_rows(
        tables.stored(VERTICES).read(), run_sql(source, sql.GRAPH_VERTICES_LOAD)[1]
    )
    edge_queries = (sql.GRAPH_PLAYER_EDGES_LOAD, sql.GRAPH_MEMBERSHIP_EDGES_LOAD)
    expected_edges = [
        edge for query in edge_queries for edge in run_sql(source, query)[1]
    ]
    assert_same_rows(tables.stored(EDGES).read(), expected_edges)


def test_revision_updates_graph_and_rewrites_only_changed_partitions(
    spark, source, warehouse
):
    unchanged_rows = [
        (1, 10, 1, "Ann", None),
        (1, 10, 1, "Ann", None),
        (1, 9, 1, "Bo", 2),
    ]
    revised_rows = [(2, 10, 3, "Al", None), (2, 11, 3, "Di", 4)]
    load_graph(
        spark,
        source(*unchanged_rows, (2, 10, 2, "Zoe", 5), (2, 8, 2, "Cy", 1)),
        warehouse,
    )

    players = (
        load_graph(spark, source(*revised_rows), warehouse)
        .filter("type = 'player'")
        .collect()
    )
    assert_same_rows(
        [
            (player.identifier, *json.loads(player.properties).values())
            for player in players
        ],
        [
            ("10", "Ann", 3, None, [1, 3]),
            ("9", "Bo", 1, 2, [1]),
            ("11", "Di", 1, 4, [3]),
        ],
    )
    full_source = source(*unchanged_rows, *revised_rows)
    files_before = data_files(warehouse)
    assert_matches_full_load(spark, warehouse, full_source)
    report_df = graph_neighbour_report(spark, full_source, warehouse)
    assert_same_rows(report_df, run_sql(full_source, sql.GRAPH_NEIGHBOUR_REPORT)[1])
    load_graph(spark, source(*revised_rows), warehouse)
    assert data_files(warehouse) == files_before

    load_graph(spark, source((2, 10, 3, "Al", 1), revised_rows[1]), warehouse)
    rewritten_partitions = {
        file.parent.name for file in files_before.keys() - data_files(warehouse).keys()
    }
    assert rewritten_partitions == {"type=player", "edge_type=shares_team"}


def test_next_load_recovers_stale_table_after_partial_failure(
    salting_spark, source, warehouse, monkeypatch
):
    spark = salting_spark
    rng = random.Random(4)
    games = {}
    original_merge = Table.merge

    def revise_games(*game_ids):
        choices = (range(8, 14), [1, 2, 3], ["A", "B", None], [None, None, 0, 3])
        games.update(
            {
                game_id: [(game_id, *map(rng.choice, choices)) for _ in range(7)]
                for game_id in game_ids
            }
        )
        return source(*[row for game_id in game_ids for row in games[game_id]])

    def failing_merge(table, changes, combine, progress=None):
        if table.spec is VERTICES and progress:
            raise RuntimeError("power cut")
        original_merge(table, changes, combine, progress)

    load_graph(spark, revise_games(1, 2, 3), warehouse)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "merge", failing_merge)
        load_graph(spark, revise_games(1, 4), warehouse)
    load_graph(spark, revise_games(2), warehouse)
    assert_matches_full_load(spark, warehouse, source(*sum(games.values(), [])))


def test_full_reload_is_required_after_standalone_vertices_load(
    spark, source, warehouse
):
    first_game = [(1, 10, 1, "Ann", 4), (1, 9, 1, "Bo", 6)]
    second_game = [(2, 10, 2, "Ann", 1)]
    load_graph(spark, source(*first_game), warehouse)
    graph_vertices_load(spark, source(*second_game), warehouse=warehouse)
    files_before = data_files(warehouse)
    for load in (load_graph, graph_incremental_load):
        with pytest.raises(LoadOrderError, match="unknown"):
            load(spark, source(*second_game), warehouse=warehouse)
    assert data_files(warehouse) == files_before

    load_graph(spark, source(*second_game), warehouse, all_games=True)
    assert_matches_full_load(spark, warehouse, source(*second_game))
