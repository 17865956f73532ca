"""Test that player edges loaded incrementally from revised games match a full load."""

import json
import random

import pytest

from tallyhouse.operators.graph.pairs import GroupingSpec, cooccurrence_deltas
from tallyhouse.plans.graph.loads import (
    graph_membership_edges_load,
    graph_player_edges_load,
    load_edges,
)
from tallyhouse.plans.graph.model import EDGES, player_edges
from tallyhouse.plans.graph.sql import GRAPH_PLAYER_EDGES_LOAD
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tests.support import assert_same_rows, data_files, run_sql, write_inputs


@pytest.fixture
def source(tmp_path_factory):
    def write_source(*records):
        columns = ("game_id", "player_id", "team_abbreviation", "pts")
        rows = [dict(zip(columns, record), team_id=1) for record in records]
        return write_inputs(tmp_path_factory.mktemp("lines"), game_details=rows)

    return write_source


def test_revision_updates_edges_idempotently(spark, source, warehouse):
    first_game = [(1, 10, "A", 4), (1, 9, "A", 6), (1, 8, "B", 0)]
    initial_source = source(*first_game, (2, 10, "A", None), (2, 9, "A", 1))
    graph_membership_edges_load(spark, initial_source, warehouse)
    membership_files = data_files(warehouse)
    load_edges(spark, initial_source, warehouse)

    revised_source = source((1, 10, "A", None), (1, 9, "A", 7), (1, 8, "A", 0))
    edges = load_edges(spark, revised_source, warehouse).collect()
    actual = [
        (edge[0], edge[2], edge[4], *json.loads(edge.properties).values())
        for edge in edges
    ]
    assert_same_rows(
        actual,
        [
            ("10", "9", "shares_team", 2, None, 8),
            ("10", "8", "shares_team", 1, None, 0),
            ("9", "8", "shares_team", 1, 7, 0),
        ],
    )
    files_before = data_files(warehouse)
    load_edges(spark, revised_source, warehouse)
    assert (
        data_files(warehouse) == files_before
        and membership_files.items() < files_before.items()
    )


def test_random_revisions_match_full_load_after_failure_and_game_deletion(
    spark, source, warehouse, monkeypatch
):
    rng, games = random.Random(3), {}

    def revise_games(*game_ids):
        for game_id in game_ids:
            players = rng.choices(range(5, 14), k=7)
            teams, points = ["A", "B", None], [None, None, 0, -2, 2]
            games[game_id] = [
                (game_id, player_id, rng.choice(teams), rng.choice(points))
                for player_id in players
            ]
        return source(*[row for game_id in game_ids for row in games[game_id]])

    def write_all_games():
        return source(*sum(games.values(), []))

    def assert_matches_full_load(edges_df):
        assert_same_rows(
            edges_df, run_sql(write_all_games(), GRAPH_PLAYER_EDGES_LOAD)[1]
        )

    def failing_merge(*_):
        raise RuntimeError("power cut")

    graph_player_edges_load(spark, revise_games(1, 2, 3, 4), warehouse)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "merge", failing_merge)
        load_edges(spark, source((1, 5, "A", 1), (1, 99, "A", 1)), warehouse)
    for game_ids in [(1, 5), (2, 1, 3)]:
        assert_matches_full_load(load_edges(spark, revise_games(*game_ids), warehouse))
    del games[2]
    assert_matches_full_load(
        graph_player_edges_load(spark, write_all_games(), warehouse)
    )


@pytest.mark.parametrize("block_size", [4, 512])
def test_only_changed_row_of_large_game_is_paired(spark, block_size):
    rows = [(1, n, "A", 1, 0) for n in range(40) if n != 20]
    rows += [(1, 20, "A", 1, -1), (1, 20, "A", 4, 1)]
    df = spark.createDataFrame(
        rows, "game long, player long, side string, pts int, sign int"
    )
    deltas_df = cooccurrence_deltas(
        df, GroupingSpec("player", "game", "side", block_size), "pts"
    )

    expected = [(20, n, 0, 3, 0) for n in range(20)] + [
        (n, 20, 0, 0, 3) for n in range(21, 40)
    ]
    assert_same_rows(
        deltas_df.select("src", "dst", "groups", "src_total", "dst_total"), expected
    )


def test_revision_is_rejected_for_edges_from_untracked_games(spark, source, warehouse):
    source_dir = source((1, 10, "A", 4), (1, 9, "A", 6))
    edges_df = player_edges(read_source(spark, source_dir, "game_details"))
    Warehouse(spark, warehouse).table(EDGES).overwrite(edges_df)
    with pytest.raises(LoadOrderError, match="unknown"):
        load_edges(spark, source_dir, warehouse)
