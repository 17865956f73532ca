"""Models must beat a naive baseline on held-out data, without target leakage."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.plans.predictions.churn import user_churn_model
from tallyhouse.plans.predictions.results import home_win_model
from tallyhouse.plans.predictions.scoring import next_season_points_model
from tallyhouse.plans.predictions.styles import (
    STYLE_STAT_COLUMNS,
    player_style_clusters,
)
from tests.support import assert_same_rows, write_inputs


def _rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def test_churn_model_beats_best_constant_baseline(spark, large_source, warehouse):
    users = user_churn_model(spark, large_source, warehouse=warehouse).toPandas()
    brier_score = ((users.churn_probability - users.churned) ** 2).mean()

    assert users.churn_probability.between(0, 1).all()
    assert brier_score <= 0.7 * users.churned.var(ddof=0)
    assert list(Path(warehouse).glob("models/user_churn/*/metadata"))


def test_churn_model_has_no_leakage_from_next_week(spark, small_source, tmp_path):
    hits = _rows(small_source, "web_events")
    past_hits = [
        hit
        for hit in hits
        if hit["event_time"] and hit["event_time"] < datetime(2023, 2, 1)
    ]
    assert_same_rows(
        user_churn_model(spark, write_inputs(tmp_path, web_events=past_hits)).drop(
            "churned"
        ),
        user_churn_model(spark, small_source).drop("churned"),
    )


def test_points_model_beats_last_season_baseline(spark, large_source):
    players = next_season_points_model(spark, large_source).toPandas()
    labeled = players.dropna()

    def compute_mse(predictions):
        return ((predictions - labeled.actual_pts) ** 2).mean()

    assert (players.predicted_pts >= 0).all()
    assert compute_mse(labeled.predicted_pts) < compute_mse(labeled.last_pts)


def test_points_model_has_no_leakage_from_next_season(spark, small_source, tmp_path):
    past_seasons = [
        row for row in _rows(small_source, "player_seasons") if row["season"] <= 2021
    ]
    history_only_df = next_season_points_model(
        spark, write_inputs(tmp_path, player_seasons=past_seasons)
    )
    assert_same_rows(
        history_only_df.drop("actual_pts"),
        next_season_points_model(spark, small_source).drop("actual_pts"),
    )


def test_predicted_points_are_finite_for_non_finite_inputs(spark, tmp_path):
    careers = {
        "a": [math.nan, 5.0],
        "b": [5.0, math.inf],
        "c": [30.0, -9.0],
        "d": [None, 0.0],
    }
    seasons = [
        {"player_name": name, "season": season, "pts": points}
        for name, career in careers.items()
        for season, points in enumerate(career, start=2020)
    ]
    predictions_df = next_season_points_model(
        spark, write_inputs(tmp_path, player_seasons=seasons)
    )
    assert [0 <= row.predicted_pts < math.inf for row in predictions_df.collect()] == [
        True
    ] * 4


def test_home_win_model_auc_beats_random_baseline(spark, large_source):
    games = home_win_model(spark, large_source).toPandas()
    is_win = games.home_team_wins == 1
    u_statistic = (
        games.win_probability.rank()[is_win].sum()
        - is_win.sum() * (is_win.sum() + 1) / 2
    )

    assert games.win_probability.between(0, 1).all()
    assert u_statistic / (is_win.sum() * (~is_win).sum()) >= 0.55


def test_home_win_model_has_no_leakage_from_same_day_or_later(
    spark, small_source, tmp_path
):
    games = _rows(small_source, "games")
    cutoff_date = min(
        game["game_date_est"]
        for game in games
        if game["game_date_est"] > date(2023, 1, 1)
    )
    unaffected_ids = {
        game["game_id"] for game in games if game["game_date_est"] <= cutoff_date
    }
    for game in games:
        if game["game_date_est"] >= cutoff_date and game["home_team_wins"] is not None:
            game.update(home_team_wins=1 - game["home_team_wins"], pts_home=0)

    def predict_probabilities(source):
        return [
            row[:2]
            for row in home_win_model(spark, source).collect()
            if row[0] in unaffected_ids
        ]

    flipped_source = write_inputs(tmp_path, games=games)
    assert_same_rows(
        predict_probabilities(flipped_source), predict_probabilities(small_source)
    )


def test_clusters_explain_at_least_half_of_variance(spark, large_source, warehouse):
    players = player_style_clusters(spark, large_source, warehouse=warehouse).toPandas()
    averages = players.filter(like="avg_")
    scaled = (averages - averages.mean()) / averages.std()
    residuals = scaled - scaled.groupby(players.cluster_id).transform("mean")

    assert set(players.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= (scaled**2).sum().sum() / 2
    assert len(list(Path(warehouse).glob("models/player_styles/*/stages/*"))) == 2


def test_single_player_forms_one_cluster(spark, tmp_path):
    line = dict.fromkeys(["game_id", "team_id", "player_id", *STYLE_STAT_COLUMNS], 1)
    clusters_df = player_style_clusters(
        spark, write_inputs(tmp_path, game_details=[line])
    )
    assert_same_rows(clusters_df, [(1, 1, 1, 1, 1, 1, 0)])
