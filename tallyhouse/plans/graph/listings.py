"""Incremental updates of vertices and membership edges from new and revised games.

A player's name and teams are not additive, so they cannot be updated with deltas. Instead, a ledger
aggregates box-score lines by player, game and team as insertions (``sign`` 1) and retractions (-1),
and only players with changed rows are recomputed from it. The ledger is written first, and each
table bookmarks its last applied batch. After an interrupted load, a table catches up on the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import upsert
from tallyhouse.operators.skew import Lookup
from tallyhouse.plans.graph.model import (
    EDGES,
    MEMBERSHIP_EDGE_TYPES,
    VERTICES,
    game_vertices,
    membership_edges,
    player_vertices,
)
from tallyhouse.plans.graph.revisions import filter_ledger_by_games, update_player_edges
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changelog import COMMIT_SEQ_COLUMN, next_commit_seq
from tallyhouse.sources.tables import LoadOrderError, Table, TableSpec, Warehouse

LISTING_COLUMNS = {
    "game_id": "bigint",
    "player_id": "bigint",
    "team_id": "bigint",
    "player_name": "string",
    "lines": "bigint",
    "pts": "bigint",
}
LISTINGS = TableSpec(
    "player_listings",
    LISTING_COLUMNS | {"sign": "int", COMMIT_SEQ_COLUMN: "bigint"},
    partition_by=(COMMIT_SEQ_COLUMN,),
)
# Bookmark key for the last ledger batch applied to a table. Loads that bypass the ledger clear it.
LISTINGS_BATCH = "listed_turn"


def _net_changes(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*LISTING_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _record_changes(ledger: Table, details: DataFrame, all_games: bool) -> None:
    """Append the net changes for these games to the ledger as a new batch, if there are any."""
    agg_exprs = (
        "max(player_name) AS player_name",
        "count(*) AS lines",
        "sum(pts) AS pts",
    )
    new = details.groupBy("game_id", "player_id", "team_id").agg(
        *map(F.expr, agg_exprs)
    )
    deltas = new.withColumn("sign", F.lit(1))
    if ledger.exists:
        deltas = materialize(deltas)
        old = (
            ledger.read()
            if all_games
            else filter_ledger_by_games(ledger.read(), deltas)
        )
        deltas = _net_changes(
            old.selectExpr(*LISTING_COLUMNS, "-sign AS sign").unionByName(deltas)
        )
    changes, change_count = materialize_and_count(deltas)
    if change_count:
        batch_id = next_commit_seq(ledger)
        batch = changes.sortWithinPartitions("game_id").withColumn(
            COMMIT_SEQ_COLUMN, F.lit(batch_id)
        )
        ledger.append(batch, {COMMIT_SEQ_COLUMN: batch_id})


@dataclass(frozen=True)
class _DerivedTable:
    """The ``types`` partitions of ``table``, computed from player listings by ``derive``."""

    table: Table
    types: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]

    def enrol(self, ledger: Table) -> None:
        """Initialize a missing bookmark, or raise if the ledger or derived rows already exist."""
        if self.table.progress.get(LISTINGS_BATCH) is None:
            if ledger.exists or not self.table.read(zip(self.types)).isEmpty():
                name = self.table.spec.name
                raise LoadOrderError(
                    f"the games behind {name} are unknown; load them all once"
                )
            self.table.note({LISTINGS_BATCH: 0})

    def catch_up(self, ledger: Table) -> None:
        """Apply pending ledger batches, rewriting only the files that contain changed rows."""
        table = self.table
        key = list(self.table.spec.key)
        latest_batch = next_commit_seq(ledger) - 1
        last_applied = table.progress.get(LISTINGS_BATCH)
        progress = {LISTINGS_BATCH: latest_batch}
        if last_applied == latest_batch:
            return
        if not last_applied:
            # The first batch has no retractions to net out.
            listings = (
                _net_changes(ledger.read()) if latest_batch > 1 else ledger.read()
            )
            table.replace_partitions(self.derive(listings), zip(self.types), progress)
            return
        changed_players = (
            ledger.read(zip(range(last_applied + 1, latest_batch + 1)))
            .select("player_id")
            .distinct()
        )
        history = Lookup.stored(changed_players).join_to(
            ledger.read(), ["player_id"], "left_semi"
        )
        state_exprs = (
            f"sum(if({COMMIT_SEQ_COLUMN} <= {last_applied}, sign, 0)) <> 0 AS old",
            "sum(sign) <> 0 AS new",
        )
        listings = materialize(
            history.groupBy(*LISTING_COLUMNS).agg(*map(F.expr, state_exprs))
        )
        old, new = (self.derive(listings.filter(state)) for state in ("old", "new"))
        old_values, new_values = (df.select(*table.spec.columns) for df in (old, new))
        row_counts = old_values.union(new_values).groupBy(*table.spec.columns).count()

        def replace_changed_rows(
            stored: DataFrame, changed_keys: DataFrame
        ) -> DataFrame:
            return stored.join(changed_keys, key, "left_anti").unionByName(
                new.join(changed_keys, key, "left_semi")
            )

        table.merge(
            materialize(row_counts.filter("count = 1").select(key)),
            replace_changed_rows,
            progress,
        )


def _upsert_game_vertices(vertices: Table, games: DataFrame, all_games: bool) -> None:
    incoming = game_vertices(games)
    if all_games or not vertices.has_partition("game"):
        vertices.replace_partitions(incoming, [["game"]])
    else:
        changed = incoming.join(
            vertices.read([["game"]]), incoming.columns, "left_anti"
        )
        vertices.merge(materialize(changed), partial(upsert, keys=VERTICES.key))


def update_graph(
    warehouse: Warehouse, games: DataFrame, details: DataFrame, all_games: bool = False
) -> None:
    """Incrementally update all edges and the player and game vertices to match a full load.

    ``games`` holds new and revised results. ``details`` must include every line of each game it
    covers. With ``all_games``, games missing from the input are retracted. A graph loaded without
    the ledger needs one such run first. Reloading the same games rewrites no edges or players.
    """
    vertices, edges, ledger = map(warehouse.table, (VERTICES, EDGES, LISTINGS))
    players = _DerivedTable(
        vertices, ["player"], partial(player_vertices, lines=F.col("lines"))
    )
    memberships = _DerivedTable(edges, list(MEMBERSHIP_EDGE_TYPES), membership_edges)
    if not all_games:
        players.enrol(ledger)
        memberships.enrol(ledger)
    update_player_edges(edges, details, all_games)
    run_concurrently(
        warehouse.spark,
        partial(_record_changes, ledger, details, all_games),
        partial(_upsert_game_vertices, vertices, games, all_games),
    )
    run_concurrently(
        warehouse.spark,
        partial(players.catch_up, ledger),
        partial(memberships.catch_up, ledger),
    )
