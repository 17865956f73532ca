"""Test player identity resolution against hand-computed results. All names are fictional."""

from tallyhouse.plans.players.identity import player_identity_load
from tests.support import assert_same_rows, write_inputs


def test_links_name_variants_and_flags_shared_names_as_ambiguous(spark, tmp_path):
    appearances_by_player = {
        1: [(1, " ÉVA  Stone"), (2, "éva stone"), (3, "Bo"), (3, "Bo"), (3, "Bo")],
        2: [(1, "Sam Lee")],
        3: [(1, "sam lee"), (2, "Zed"), (3, None), (4, None)],
        4: [(1, "  "), (2, None)],
        5: [(1, "Eva Stone")],
    }
    season_rows = [
        ("Éva Stone", 2001),
        ("éva stone ", 2001),
        ("Éva Stone", 2004),
        ("Sam Lee", 2000),
    ]
    season_rows += [("BO", 1999), ("BO", 1999), (" ", 2000)]
    source = write_inputs(
        tmp_path,
        game_details=[
            {
                "game_id": game_id,
                "team_id": 1,
                "player_id": player_id,
                "player_name": name,
            }
            for player_id, appearances in appearances_by_player.items()
            for game_id, name in appearances
        ],
        player_seasons=[
            {"player_name": name, "season": season} for name, season in season_rows
        ],
    )
    null_season_fields = [None] * 4
    assert_same_rows(
        player_identity_load(spark, source),
        [
            (1, "éva stone", "linked", ["Éva Stone", "éva stone "], 2001, 2004, 2),
            (2, "sam lee", "ambiguous", *null_season_fields),
            (3, "sam lee", "ambiguous", *null_season_fields),
            (4, None, "box_only", *null_season_fields),
            (5, "eva stone", "box_only", *null_season_fields),
            (None, "bo", "seasons_only", ["BO"], 1999, 1999, 1),
        ],
    )
