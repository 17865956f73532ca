"""Migrate the published game fact table from batch loads to a stream."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import colocate_by_keys, lookup_join
from tallyhouse.plans.games.loads import append_games
from tallyhouse.plans.games.model import GAME_FACT, LINE_KEY, LINE_RANKING
from tallyhouse.plans.warehouse.views import PLAYER_TOTALS_VIEW, register_tables
from tallyhouse.scratch import materialize, create_scratch_dir
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.games import game_fact_writer
from tallyhouse.streaming.replay import DELIVERY_COUNT, assign_delivery_by_hash, replay


def _query_reader_stats(spark: SparkSession, database: str, load_no: int) -> DataFrame:
    """Query the table and view by catalog name for current stats per player and inserting load."""
    stats_df = spark.sql(f"""
        SELECT {load_no} AS after_load, lines.*, totals.total_points AS view_points
        FROM (
            SELECT dim_player_id AS player_id, load_no, count(*) AS line_count,
                   sum(m_pts) AS total_points, sum(m_ast) AS total_assists
            FROM {database}.{GAME_FACT.name} GROUP BY ALL
        ) AS lines
        LEFT JOIN {database}.{PLAYER_TOTALS_VIEW} AS totals ON lines.player_id = totals.player_id
        """)
    return materialize(stats_df)


def _assign_load_numbers(details_df: DataFrame, game_loads_df: DataFrame) -> DataFrame:
    """Assign each row a ``load_no`` based on its game's load number in ``game_loads_df``.

    For each line key, load 1 gets the highest-ranked row and load 2 the lowest-ranked, both
    deduplicated. Load 3 gets the remaining rows.
    """
    ranking_struct = F.struct(*LINE_RANKING)
    version_window = Window.partitionBy(*LINE_KEY).orderBy(*LINE_RANKING)
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = colocate_by_keys(details_df, ["game_id"]).select(
        "*",
        (ranking_struct == F.last(ranking_struct).over(unbounded_window)).alias(
            "is_greatest"
        ),
        (F.rank().over(version_window) == 1).alias("is_least"),
        (F.rank().over(version_window) < F.row_number().over(version_window)).alias(
            "is_copy"
        ),
    )
    is_batch_loaded = "load_no = 1 AND is_greatest OR load_no = 2 AND is_least"
    return (
        lookup_join(ranked_df, game_loads_df, ["game_id"], "left", keys_from=details_df)
        .withColumn("load_no", F.expr(f"if({is_batch_loaded}, load_no, 3)"))
        .filter("load_no = 3 OR NOT is_copy")
        .select(*details_df.columns, "load_no")
    )


@contextmanager
def _temp_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database. It owns no files, so only metadata is dropped on exit."""
    name = f"handover_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION ?", [create_scratch_dir(spark, "database")]
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@load_job
def game_fact_stream_handover(
    spark: SparkSession,
    source: str,
    final_before: date = date(2021, 10, 1),
    provisional_before: date = date(2023, 1, 1),
    deliveries: int = DELIVERY_COUNT,
    database: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the fact table with two batches and then a stream, returning reader stats after each.

    The first load contains the final lines of older games, and the second the lowest-ranked version
    of each line of newer games. The stream delivers all remaining rows. The table and its view are
    registered once, after the first load, in ``database`` or, if none is given, in a temporary
    database that is dropped when the job ends.
    """
    details_df = read_source(spark, source, "game_details")
    games_df = read_source(spark, source, "games")
    tables = Warehouse(spark, warehouse)
    game_date = F.col("game_date_est")
    is_final = game_date < final_before
    games_by_load = {
        1: games_df.filter(is_final),
        2: games_df.filter(~is_final & (game_date < provisional_before)),
    }
    game_loads_df = union_all(
        df.selectExpr("game_id", f"{n} AS load_no") for n, df in games_by_load.items()
    )
    assigned_df = materialize(_assign_load_numbers(details_df, game_loads_df))

    def get_load_rows(load_no: int) -> DataFrame:
        return assigned_df.filter(F.col("load_no") == load_no).drop("load_no")

    with nullcontext(database) if database else _temp_database(spark) as database_name:
        append_games(tables.table(GAME_FACT), get_load_rows(1), games_by_load[1], 1)
        register_tables(spark, tables.folder, database_name, [GAME_FACT])
        stats_dfs = [_query_reader_stats(spark, database_name, 1)]
        append_games(tables.table(GAME_FACT), get_load_rows(2), games_by_load[2], 2)
        stats_dfs.append(_query_reader_stats(spark, database_name, 2))

        remaining_df = get_load_rows(3)
        writer_factory = partial(game_fact_writer, games=games_df, load_no=3)
        replay(
            remaining_df,
            assign_delivery_by_hash(remaining_df, deliveries),
            tables,
            GAME_FACT.name,
            writer_factory,
        )
        return union_all([*stats_dfs, _query_reader_stats(spark, database_name, 3)])
