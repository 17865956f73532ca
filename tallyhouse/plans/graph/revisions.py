"""Incremental updates of player edges, without regenerating pairs for unchanged games.

A ledger records player appearances as insertions (``sign`` 1) and retractions (-1). Each load diffs
its games against the ledger, generates pairs only for changed lines, and adds the deltas to the
stored edges. The ledger is written first, one partition per batch, and the edge table's bookmarks
determine which batches are committed, so a load interrupted between the two writes has no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json import json_text
from tallyhouse.operators.graph.pairs import cooccurrence_deltas
from tallyhouse.operators.skew import Lookup, colocate_by_keys
from tallyhouse.plans.graph.model import (
    EDGES,
    GAME_GROUPING,
    PLAYER_EDGE_TYPES,
    game_appearances,
    sort_edges_for_write,
    cooccurrence_edges,
    player_edges,
)
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changelog import COMMIT_SEQ_COLUMN, next_commit_seq
from tallyhouse.sources.raw import SOURCE_COLUMNS
from tallyhouse.sources.tables import (
    PrepartitionedCombiner,
    LoadOrderError,
    Progress,
    Table,
    TableSpec,
)

APPEARANCE_COLUMNS = {
    name: SOURCE_COLUMNS["game_details"][name]
    for name in ("game_id", "player_id", "team_abbreviation", "pts")
}
LEDGER = TableSpec(
    "paired_appearances",
    APPEARANCE_COLUMNS | {"sign": "int", COMMIT_SEQ_COLUMN: "bigint"},
    partition_by=(COMMIT_SEQ_COLUMN,),
)
# Bookmark key for the batch written by the most recent full load.
FULL_LOAD_BATCH = "full_turn"


def _applied_batches(edges: Table) -> range:
    progress = edges.progress
    return range(
        progress.get(FULL_LOAD_BATCH, 1), progress.get(COMMIT_SEQ_COLUMN, 0) + 1
    )


def has_ledger(edges: Table) -> bool:
    """Return whether the ledger records the games that the stored player edges were built from."""
    batch_ids = _applied_batches(edges)
    return bool(batch_ids) and edges.warehouse.table(LEDGER).has_partition(batch_ids[0])


def _record_changes(edges: Table, changes: DataFrame) -> int:
    batch_id = next_commit_seq(edges)
    batch = changes.sortWithinPartitions("game_id").withColumn(
        COMMIT_SEQ_COLUMN, F.lit(batch_id)
    )
    ledger = edges.warehouse.table(LEDGER)
    first_applied = _applied_batches(edges).start
    superseded = [
        partition
        for partition in ledger.partitions
        if int(partition[0]) < first_applied
    ]
    ledger.replace_partitions(batch, [[batch_id]], dropped=superseded)
    return batch_id


def open_ledger(edges: Table, details: DataFrame) -> Progress:
    """Write a full-load batch to the ledger and return the bookmarks to commit with its edges."""
    batch_id = _record_changes(
        edges, game_appearances(details).withColumn("sign", F.lit(1))
    )
    return {FULL_LOAD_BATCH: batch_id, COMMIT_SEQ_COLUMN: batch_id}


def filter_ledger_by_games(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter the ledger to the games in ``lines``, which must be materialized.

    A range predicate on ``game_id`` lets the scan skip files outside that range.
    """
    games = Lookup.stored(lines.select("game_id").distinct())
    in_range = F.col("game_id").between(
        *lines.agg(F.min("game_id"), F.max("game_id")).first()
    )
    return games.join_to(ledger.filter(in_range), ["game_id"], "left_semi")


def _diff_appearances(edges: Table, details: DataFrame, all_games: bool) -> DataFrame:
    """Diff appearances against the ledger: ``sign`` is 1 if new, -1 if retracted, otherwise 0."""
    new = materialize(game_appearances(details))
    old = edges.warehouse.table(LEDGER).read(zip(_applied_batches(edges)))
    if not all_games:
        old = filter_ledger_by_games(old, new)
    before = old.selectExpr(*APPEARANCE_COLUMNS, "sign AS before", "0 AS after")
    return (
        before.unionByName(
            new.selectExpr(*APPEARANCE_COLUMNS, "0 AS before", "1 AS after")
        )
        .groupBy(*APPEARANCE_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .filter("before + after > 0")
        .selectExpr(*APPEARANCE_COLUMNS, "after - before AS sign")
    )


def _apply_edge_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply signed deltas to the stored edges.

    Edges with no remaining games are dropped, and totals with no non-null values become null.
    """

    def parse_metric(name: str) -> Column:
        return json_text(F.col("properties"), name).cast("long")

    cooccurrences = stored.select(
        F.col("subject_identifier").cast("long").alias("src"),
        F.col("object_identifier").cast("long").alias("dst"),
        (F.col("edge_type") == "shares_team").alias("same_side"),
        parse_metric("num_games").alias("groups"),
        parse_metric("subject_points").alias("src_total"),
        parse_metric("object_points").alias("dst_total"),
        *EDGES.bookkeeping,
    )
    key = cooccurrences.columns[:3]
    metrics = cooccurrences.columns[3:]
    combined = colocate_by_keys(
        cooccurrences.unionByName(changes.select(cooccurrences.columns)), ["src"]
    )
    aggregated = combined.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    totals = {
        f"{endpoint}_total": F.expr(
            f"if({endpoint}_measured > 0, {endpoint}_total, NULL)"
        )
        for endpoint in key[:2]
    }
    return sort_edges_for_write(
        cooccurrence_edges(aggregated.filter("groups > 0").withColumns(totals))
    )


def update_player_edges(
    edges: Table, details: DataFrame, all_games: bool = False
) -> None:
    """Update the stored player edges to match a full load with the given versions of these games.

    ``details`` must include every line of each game it covers. Unchanged games generate no pairs.
    With ``all_games``, games missing from ``details`` are retracted. If no player edges are stored
    yet, this runs a full load.
    """
    partitions = list(zip(PLAYER_EDGE_TYPES))
    if not has_ledger(edges):
        if not all_games and not edges.read(partitions).isEmpty():
            raise LoadOrderError(
                f"the games behind {EDGES.name} are unknown; load them all once"
            )
        sorted_edges = sort_edges_for_write(player_edges(details))
        edges.replace_partitions(
            sorted_edges, partitions, lambda: open_ledger(edges, details)
        )
        return
    appearance_diff = materialize(_diff_appearances(edges, details, all_games))
    changes, change_count = materialize_and_count(appearance_diff.filter("sign <> 0"))
    if not change_count:
        return

    def compute_edge_deltas() -> DataFrame:
        changed_games = Lookup.stored(changes.select("game_id").distinct())
        affected_lines = changed_games.join_to(
            appearance_diff, ["game_id"], "left_semi"
        )
        pair_deltas = cooccurrence_deltas(affected_lines, GAME_GROUPING, "pts")
        return materialize(
            cooccurrence_edges(pair_deltas, pair_deltas.columns).drop("properties")
        )

    batch_id, edge_deltas = run_concurrently(
        edges.spark, lambda: _record_changes(edges, changes), compute_edge_deltas
    )
    combiner = PrepartitionedCombiner(
        _apply_edge_deltas, together=("subject_identifier", "edge_type")
    )
    edges.merge(edge_deltas, combiner, {COMMIT_SEQ_COLUMN: batch_id})
