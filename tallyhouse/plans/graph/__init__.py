"""Property graph of players, teams and games, with teammate network analyses."""
