"""Schema and transformations for box-score lines and the game fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import clock_minutes, contains_marker
from tallyhouse.operators.facts import build_fact
from tallyhouse.operators.rows import dedup_by_key
from tallyhouse.operators.skew import colocate_by_keys
from tallyhouse.sources.raw import BOX_SCORE_COUNTS, SOURCE_COLUMNS, read_source
from tallyhouse.sources.tables import TableSpec

LINE_KEY = ("game_id", "team_id", "player_id")
# Deduplication order, descending: points first, then the other non-key columns in schema order.
LINE_RANKING = (
    "pts",
    *(
        name
        for name in SOURCE_COLUMNS["game_details"]
        if name not in {*LINE_KEY, "pts"}
    ),
)

# Game-level columns joined onto each line.
GAME_HEADER = ("game_id", "game_date_est", "season", "home_team_id")

# Absence reason codes that appear in the comment column.
ABSENCE_MARKERS = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}

GAME_FACT = TableSpec(
    name="fct_game_details",
    columns={
        "dim_game_id": "bigint",
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        **{f"dim_{reason}": "boolean" for reason in ABSENCE_MARKERS},
        "m_minutes": "double",
        **{f"m_{stat}": "int" for stat in BOX_SCORE_COUNTS},
        # The load that first inserted this line. Later updates do not change it.
        "load_no": "int",
    },
    # The date cannot replace the game ID in the key, as a team sometimes plays twice in a day.
    key=("dim_game_id", "dim_team_id", "dim_player_id"),
    partition_by=("dim_season",),
    # Raw columns used to break ties between revisions that are not otherwise stored in the table.
    bookkeeping=dict.fromkeys(["team_abbreviation", "comment", "min"], "string"),
)


def dedup_lines(details: DataFrame, columns: Sequence[str] = LINE_RANKING) -> DataFrame:
    """Keep the top row per line key by ``LINE_RANKING``, with at least the requested ``columns``.

    Ranking columns after the last requested one are pruned from the scan and shuffle, since they
    could only break ties between rows that are identical in every requested column.
    """
    column_indices = [
        LINE_RANKING.index(name) for name in columns if name not in LINE_KEY
    ]
    order_cols = LINE_RANKING[: max(column_indices, default=0) + 1]
    return dedup_by_key(details.select(*LINE_KEY, *order_cols), LINE_KEY, order_cols)


def read_line_points(spark: SparkSession, source: str) -> DataFrame:
    """Read each line's key and ``pts``. Matches ``dedup_lines`` for points but avoids a sort."""
    details = read_source(spark, source, "game_details")
    return details.groupBy(*LINE_KEY).agg(F.max("pts").alias("pts"))


def read_game_headers(spark: SparkSession, source: str) -> DataFrame:
    """Read the game-level columns that are joined onto box-score lines."""
    return read_source(spark, source, "games").select(*GAME_HEADER)


def read_teams(spark: SparkSession, source: str) -> DataFrame:
    """Read teams and deduplicate by ``team_id``, keeping the row that sorts highest."""
    return dedup_by_key(read_source(spark, source, "teams"), ["team_id"])


def game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per ``side``, with ``team_id``, points and a win flag."""

    def build_side(
        side: str,
        team_col: str,
        points_col: str,
        opponent_points_col: str,
        winning_result: int,
    ) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(team_col).alias("team_id"),
            F.col(points_col).alias("points_for"),
            F.col(opponent_points_col).alias("points_against"),
            (F.col("home_team_wins") == winning_result).alias("won"),
        )

    home = build_side("home", "home_team_id", "pts_home", "pts_away", 1)
    away = build_side("away", "visitor_team_id", "pts_away", "pts_home", 0)
    return games.select("*", F.inline(F.array(home, away)))


def fact_dimensions(null_flags: bool = False) -> dict[str, Column]:
    """Return the fact table's dimension expressions over lines joined to games.

    When a line has no comment, its absence flags are false, or null if ``null_flags`` is set.
    """
    comment = F.col("comment")
    default_flag = None if null_flags else False
    return {
        "game_id": F.col("game_id"),
        "game_date": F.col("game_date_est"),
        "season": F.col("season"),
        "team_id": F.col("team_id"),
        "player_id": F.col("player_id"),
        "player_name": F.col("player_name"),
        "start_position": F.col("start_position"),
        "is_playing_at_home": F.col("team_id") == F.col("home_team_id"),
        **{
            name: contains_marker(comment, code, default_flag)
            for name, code in ABSENCE_MARKERS.items()
        },
    }


def fact_as_lines(fact: DataFrame) -> DataFrame:
    """Rename the fact columns to match those of lines joined to games."""
    lines = fact.drop("load_no")
    unprefixed_df = lines.toDF(*[name.partition("_")[2] for name in lines.columns])
    return unprefixed_df.withColumnRenamed("game_date", "game_date_est")


def build_game_fact(
    lines: DataFrame,
    games: DataFrame,
    load_no: int = 1,
    null_flags: bool = False,
    details: DataFrame | None = None,
) -> DataFrame:
    """Build a fact row for each line with a matching game, in the schema all writers use.

    Pass the raw ``details`` that ``lines`` came from to avoid recomputing the deduplication.
    """
    measures = {"minutes": clock_minutes(F.col("min"))}
    measures |= {stat: F.col(stat) for stat in BOX_SCORE_COUNTS}
    game_headers = games.select(*GAME_HEADER)
    dimensions = fact_dimensions(null_flags)
    passthrough_cols = list(GAME_FACT.bookkeeping)
    fact = build_fact(
        lines, game_headers, "game_id", dimensions, measures, passthrough_cols, details
    )
    return fact.withColumn("load_no", F.lit(load_no))


def sort_fact_for_write(fact: DataFrame) -> DataFrame:
    """Sort within partitions so each task writes one file per season, ordered by key."""
    return fact.sortWithinPartitions(*GAME_FACT.partition_by, *GAME_FACT.key)


def fact_of_details(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build the fact from raw rows, using one shuffle by game to deduplicate, join and write."""
    lines = dedup_lines(colocate_by_keys(details, ["game_id"]))
    return sort_fact_for_write(build_game_fact(lines, games, details=details))
