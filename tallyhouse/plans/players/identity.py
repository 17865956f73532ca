"""Player entity resolution across the box-score feed (with ids) and the season feed (names only)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.quality import duplicate_keys
from tallyhouse.operators.rows import top_rows_per_key
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec, Warehouse

PLAYER_IDENTITIES = TableSpec(
    name="player_identities",
    columns={
        "player_id": "bigint",
        "match_key": "string",
        "status": "string",
        "season_names": "array<string>",
        **dict.fromkeys(["first_season", "last_season", "seasons_played"], "int"),
    },
    enums={"status": ("seasons_only", "box_only", "ambiguous", "linked")},
    # Either key column may be null, so enforce uniqueness with a check instead of a declared key.
    checks={"repeated_key": lambda df: duplicate_keys(df, ["player_id", "match_key"])},
)


def match_key(name: Column) -> Column:
    """Normalize a name: lowercase, trim and collapse repeated spaces. Return null if empty."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(name), " +", " ")), F.lit(""))


def most_frequent_match_keys(game_details: DataFrame) -> DataFrame:
    """Return the ``match_key`` used in the most games per ``player_id``; ties go to the smallest."""
    keyed_details = game_details.withColumn(
        "match_key", match_key(F.col("player_name"))
    )
    game_counts = keyed_details.groupBy("player_id", "match_key").agg(
        F.count_distinct("game_id").alias("games")
    )
    order = [F.isnull("match_key"), F.desc("games"), "match_key"]
    return top_rows_per_key(game_counts, ["player_id"], order, 1).select(
        "player_id", "match_key"
    )


def player_identities(game_details: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return one row per box-score player id and one per unmatched key in the season feed.

    An id is ``linked`` to a career only if no other id shares its match key. Otherwise it is left
    ``ambiguous`` with no career, since a false match is worse than a missed one. All remaining
    players appear in only one feed.
    """
    player_keys = materialize(most_frequent_match_keys(game_details))
    keyed_seasons = seasons.withColumn("match_key", match_key(F.col("player_name")))
    career = F.struct(
        F.sort_array(F.collect_set("player_name")).alias("season_names"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.size(F.collect_set("season")).alias("seasons_played"),
    )
    careers = Lookup.stored(
        keyed_seasons.dropna(subset="match_key")
        .groupBy("match_key")
        .agg(career.alias("career"))
        .join(
            player_keys.groupBy("match_key").agg(F.count("*").alias("takers")),
            "match_key",
            "left",
        )
    )
    status = (
        F.when(F.isnull("player_id"), "seasons_only")
        .when(F.isnull("career"), "box_only")
        .when(F.col("takers") > 1, "ambiguous")
        .otherwise("linked")
    )
    return (
        careers.join_to(player_keys, ["match_key"], "left")
        .unionByName(careers.rows.filter("takers IS NULL"), allowMissingColumns=True)
        .withColumn("status", status)
        .withColumn("career", F.when(F.col("status") != "ambiguous", F.col("career")))
        .select("player_id", "match_key", "status", "career.*")
    )


@load_job
def player_identity_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Link box-score ids to the season feed by normalized name, leaving ambiguous ones unlinked."""
    game_details = read_source(spark, source, "game_details")
    table = Warehouse(spark, warehouse).table(PLAYER_IDENTITIES)
    table.overwrite(
        player_identities(game_details, read_source(spark, source, "player_seasons"))
    )
    return table.read()
