"""Streaming jobs for box-score lines, which may be duplicated, revised or out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.catalog import load_job
from tallyhouse.operators.graph.pairs import find_large_sides, same_side_edges
from tallyhouse.operators.rows import dedup_by_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.games.model import (
    GAME_FACT,
    LINE_KEY,
    LINE_RANKING,
    fact_of_details,
)
from tallyhouse.plans.graph.model import ROSTER_GROUPING
from tallyhouse.scratch import cached
from tallyhouse.sources.changelog import (
    COMMIT_SEQ_COLUMN,
    ChangeLog,
    ChangelogSpec,
    next_commit_seq,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.replay import DELIVERY_COUNT, assign_delivery_by_hash, replay
from tallyhouse.streaming.sinks import batch_writer

# Each team's players per game, with the commit that first recorded each entry.
ROSTER_ENTRIES = TableSpec(
    name="roster_entries",
    columns=dict.fromkeys([*LINE_KEY, COMMIT_SEQ_COLUMN], "bigint"),
    partition_by=(COMMIT_SEQ_COLUMN,),
)

TEAMMATE_EDGES = ChangelogSpec(
    name="teammate_edges",
    columns=dict.fromkeys(["subject_id", "object_id", "num_games"], "bigint"),
    key=("subject_id", "object_id"),
    combined={"num_games": "sum(num_games)"},
)


def _resolve_stored_column(raw: str) -> str:
    candidates = (f"dim_{raw}", f"m_{raw}", raw)
    return next(name for name in candidates if name in GAME_FACT.stored_columns)


def game_fact_writer(
    details: DataFrame,
    warehouse: Warehouse,
    games: DataFrame,
    load_no: int | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into the game fact table.

    The highest-ranked row per key is kept, regardless of arrival order or which load wrote it, so
    reprocessing a batch is idempotent. Existing rows keep their load number. New rows get
    ``load_no``, which defaults to the last batch load's number plus one.
    """
    fact_table = warehouse.table(GAME_FACT)
    key_columns = list(GAME_FACT.key)
    ranking_columns = list(map(_resolve_stored_column, LINE_RANKING))

    def merge_rows(
        existing_df: DataFrame, updates_df: DataFrame, stream_load_no: int
    ) -> DataFrame:
        deduped_df = dedup_by_key(
            existing_df.unionByName(updates_df).drop("load_no"),
            key_columns,
            ranking_columns,
        )
        return deduped_df.join(
            existing_df.select(*key_columns, "load_no"), key_columns, "left"
        ).fillna({"load_no": stream_load_no})

    def upsert_batch(updates_df: DataFrame) -> None:
        max_load_no = fact_table.progress.get("load_no", 0)
        stream_load_no = load_no or max_load_no + (
            fact_table.progress.get("stream_load_no") != max_load_no
        )
        progress = {
            "load_no": max(stream_load_no, max_load_no),
            "stream_load_no": stream_load_no,
        }
        numbered_df = updates_df.withColumn("load_no", F.lit(stream_load_no))
        fact_table.patch(
            numbered_df, partial(merge_rows, stream_load_no=stream_load_no), progress
        )

    prepare = partial(fact_of_details, games=games)
    return batch_writer(details, warehouse, GAME_FACT.name, prepare, upsert_batch)


def teammate_edges_writer(details: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that records new roster entries and increments teammates' shared game counts.

    Each new entry is paired with the rest of its roster; existing pairs are not counted again.
    """
    roster_table = warehouse.table(ROSTER_ENTRIES)
    edge_changelog = ChangeLog.open(warehouse, TEAMMATE_EDGES)

    def write_batch(entries_df: DataFrame) -> None:
        commit_seq = next_commit_seq(edge_changelog.table)
        game_id_range = entries_df.agg(F.min("game_id"), F.max("game_id")).first()
        is_committed = F.col(COMMIT_SEQ_COLUMN) < commit_seq
        in_range_df = roster_table.read().filter(
            is_committed & F.col("game_id").between(*game_id_range)
        )
        game_ids_df = entries_df.select("game_id").distinct()
        existing_df = lookup_join(in_range_df, game_ids_df, ["game_id"], "left_semi")
        combined_df = existing_df.unionByName(
            entries_df.withColumn(COMMIT_SEQ_COLUMN, F.lit(commit_seq))
        )
        with cached(
            combined_df.groupBy(*LINE_KEY).agg(
                F.min(COMMIT_SEQ_COLUMN).alias(COMMIT_SEQ_COLUMN)
            )
        ) as affected_df:
            roster_table.replace_partitions(
                affected_df.filter(~is_committed).orderBy(COMMIT_SEQ_COLUMN, "game_id"),
                [[commit_seq]],
            )
            pairs_df = same_side_edges(
                affected_df,
                ROSTER_GROUPING,
                find_large_sides(affected_df, ROSTER_GROUPING),
                is_committed,
            )
            edge_changelog.append(pairs_df.toDF(*TEAMMATE_EDGES.columns))

    return batch_writer(
        details,
        warehouse,
        TEAMMATE_EDGES.name,
        prepare=lambda batch_df: batch_df.select(*LINE_KEY).distinct(),
        store=write_batch,
    )


@load_job
def stream_game_fact_upsert(
    spark: SparkSession,
    source: str,
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert streamed box-score lines into the game fact, handling duplicates and revisions."""
    details_df = read_source(spark, source, "game_details")
    tables = Warehouse(spark, warehouse)
    writer_factory = partial(
        game_fact_writer, games=read_source(spark, source, "games")
    )
    replay(
        details_df,
        assign_delivery_by_hash(details_df, deliveries),
        tables,
        GAME_FACT.name,
        writer_factory,
    )
    return tables.table(GAME_FACT).read().drop("load_no")


@load_job
def stream_teammate_edges(
    spark: SparkSession,
    source: str,
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally update teammate edges and their game counts from streamed box-score lines."""
    entries_df = read_source(spark, source, "game_details").select(*LINE_KEY)
    delivery = assign_delivery_by_hash(entries_df, deliveries)
    tables = Warehouse(spark, warehouse)
    replay(entries_df, delivery, tables, TEAMMATE_EDGES.name, teammate_edges_writer)
    return ChangeLog.stored(tables, TEAMMATE_EDGES).read()
