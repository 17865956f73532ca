"""Loading the game fact, and the reports that are kept beside it."""

import logging
import uuid
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import Job, load_job
from tallyhouse.operators.quality import key_report
from tallyhouse.operators.rows import dedup_by_key, top_rows_per_key
from tallyhouse.operators.skew import Lookup, colocate_by_keys
from tallyhouse.plans.games import reports
from tallyhouse.plans.games.model import (
    GAME_FACT,
    LINE_KEY,
    LINE_RANKING,
    build_game_fact,
    sort_fact_for_write,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import check_sources, read_source
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)


@load_job
def game_fact_load(
    spark: SparkSession,
    source: str,
    null_flags: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Deduplicate box-score lines, add their game, derive flags and minutes, and store the fact."""
    details = read_source(spark, source, "game_details")
    games = read_source(spark, source, "games")
    fact = Warehouse(spark, warehouse).table(GAME_FACT)
    by_game = colocate_by_keys(details, ["game_id"])
    # A key repeats if it has a runner-up, so these are counted as the duplicates are left out.
    ranked = top_rows_per_key(by_game, LINE_KEY, [*map(F.desc, LINE_RANKING)], 2)
    seen, place = Observation(), F.col("position")
    lines = ranked.observe(seen, F.count_if(place == 2).alias("repeated_keys")).filter(
        place == 1
    )
    load = fact.stage(
        sort_fact_for_write(build_game_fact(lines, games, 1, null_flags, details))
    )
    # Spark drops the counting along with the rest of a plan that turns out to give no rows.
    keys = seen.get if load.files else key_report(details, LINE_KEY).first()
    log.info(
        "%d keys of game_details repeat; each keeps its greatest row",
        keys["repeated_keys"],
    )
    fact.publish(load, {"load_no": 1})
    return fact.read().drop("load_no")


def append_games(
    fact: Table, details: DataFrame, games: DataFrame, load_no: int | None
) -> None:
    """Append the lines of ``games`` that the fact lacks, as its next load or as ``load_no``."""
    highest = fact.progress.get("load_no", 0)
    number = highest + 1 if load_no is None else load_no
    ids = F.col("game_id").between(
        *games.agg(F.min("game_id"), F.max("game_id")).first()
    )
    offered = details.select(*LINE_KEY, *LINE_RANKING).filter(ids)
    # Beyond a broadcast this would take a shuffle, and the join to the games drops the same rows.
    if (wanted := Lookup.measured(games.select("game_id"))).is_small:
        offered = wanted.join_to(offered, ["game_id"], "left_semi")
    # A game may have moved to another season since it was stored, so keys are sought by id.
    stored = (
        fact.read().select(*GAME_FACT.key, F.lit(True)).toDF(*LINE_KEY, "is_stored")
    )
    rivals = offered.unionByName(stored.filter(ids), allowMissingColumns=True)
    # A stored key outranks all rows of its line, so one shuffle both chooses and skips lines.
    best = dedup_by_key(
        colocate_by_keys(rivals, ["game_id"]), LINE_KEY, ["is_stored", *LINE_RANKING]
    )
    rows = sort_fact_for_write(
        build_game_fact(
            best.filter("is_stored IS NULL"), games, number, details=offered
        )
    )
    fact.append(rows, {"load_no": max(number, highest)})


def load_games(
    spark: SparkSession,
    source: str,
    warehouse: str,
    first: date | None = None,
    last: date | None = None,
    season: int | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Add the games of a range of dates or of a season to the stored fact, and return the fact.

    Lines that are stored already are skipped, and no stored file is rewritten. New ones are marked
    with ``load_no``, by default the number after the highest so far.
    """
    check_sources(spark, source, ["games", "game_details"])
    fact = Warehouse(spark, warehouse).table(GAME_FACT)
    games = read_source(spark, source, "games")
    if first is not None:
        games = games.filter(F.col("game_date_est") >= first)
    if last is not None:
        games = games.filter(F.col("game_date_est") <= last)
    if season is not None:
        games = games.filter(F.col("season") == season)
    append_games(fact, read_source(spark, source, "game_details"), games, load_no)
    return fact.read()


@load_job
def game_fact_incremental_load(
    spark: SparkSession,
    source: str,
    day: date = date(2023, 1, 15),
    since: date = date(2023, 1, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Fill the fact in three loads: the games before a day, that day's, and all since a date."""
    folder = Warehouse(spark, warehouse).folder
    load_games(spark, source, folder, last=day - timedelta(days=1), load_no=1)
    load_games(spark, source, folder, first=day, last=day, load_no=2)
    return load_games(spark, source, folder, first=since, load_no=3)


def refresh_reports(spark: SparkSession, warehouse: str, top: int = 20) -> DataFrame:
    """Store all reports on the stored fact anew, and summarise each player from them.

    Each report becomes a table of its own name. No raw input is read.
    """
    tables = Warehouse(spark, warehouse)
    tables.stored(GAME_FACT)

    def refreshed(report: Job, **options: object) -> DataFrame:
        rows = report(spark, None, warehouse=warehouse, **options)
        table = tables.table(TableSpec(report.__name__, dict(rows.dtypes)))
        table.overwrite(rows)
        return table.read()

    rollups, shooting, form, best, *_ = run_concurrently(
        spark,
        partial(
            refreshed,
            reports.shared_fact_rollups,
            view=f"game_lines_{uuid.uuid4().hex}",
        ),
        partial(refreshed, reports.player_season_shooting),
        partial(refreshed, reports.player_rolling_form),
        partial(refreshed, reports.top_scoring_lines_preview, limit=top),
        partial(refreshed, reports.player_absence_report),
        partial(refreshed, reports.player_efficiency_ratings),
    )
    seasons = shooting.groupBy("player_id").agg(
        F.count("*").alias("season_count"),
        F.max("pts_per_game").alias("best_pts_per_game"),
    )
    latest = form.groupBy("player_id").agg(
        F.max_by("form_5", "game_no").alias("latest_form")
    )
    return (
        rollups.filter("level = 'player'")
        .withColumnRenamed("group_id", "player_id")
        .join(seasons, "player_id")
        .join(latest, "player_id", "left")
        .join(best.groupBy("player_id").count(), "player_id", "left")
        .selectExpr(
            "player_id",
            "line_count",
            "game_count",
            "season_count",
            "total_points",
            "best_pts_per_game",
            "latest_form",
            "coalesce(count, 0) AS top_lines",
        )
    )


@load_job
def fact_reports_refresh(
    spark: SparkSession, source: str, top: int = 20, warehouse: str | None = None
) -> DataFrame:
    """Refresh the stored game reports and summarise each player, first loading an absent fact."""
    tables = Warehouse(spark, warehouse)
    if not tables.table(GAME_FACT).exists:
        game_fact_load(spark, source, warehouse=tables.folder)
    return refresh_reports(spark, tables.folder, top)
