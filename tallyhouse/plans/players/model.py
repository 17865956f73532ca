"""Player table specs and the transformations that derive the tables from season averages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import classify_tiers
from tallyhouse.operators.cumulative import CumulativeSpec, cumulate_backfill
from tallyhouse.operators.rows import dedup_by_key, upsert
from tallyhouse.operators.scd import Scd2Spec, invalid_ranges, scd2_backfill
from tallyhouse.sources.raw import PLAYER_ATTRIBUTES, read_source
from tallyhouse.sources.tables import Progress, TableSpec

LAST_SEASON = 2022

# Scoring classes from worst to best, and their exclusive lower bounds in points per game.
SCORING_CLASSES = ("bad", "average", "good", "star")
SCORING_THRESHOLDS = {"average": 10, "good": 15, "star": 20}

CAREER = CumulativeSpec(
    keys=("player_name",),
    period="season",
    measures=("pts", "ast", "reb", "weight"),
    attributes=PLAYER_ATTRIBUTES,
    history="seasons",
    idle="years_since_last_active",
    as_of="current_season",
)
RECENT_CAREER = replace(CAREER, newest_wins=True)
# Narrower specs that let jobs avoid shuffling unused columns.
SEASON_HISTORY = replace(CAREER, attributes=())
SCORING_CAREER = replace(SEASON_HISTORY, measures=("pts",))

PLAYER_SCD2_SPEC = Scd2Spec(
    keys=("player_name",),
    tracked=("scoring_class", "is_active"),
    as_of="current_season",
    start="start_season",
    end="end_season",
)

PLAYERS = TableSpec(
    name="players",
    columns={
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "seasons": "array<struct<season:int,pts:double,ast:double,reb:double,weight:int>>",
        "scoring_class": "string",
        "is_active": "boolean",
        "years_since_last_active": "int",
        "current_season": "int",
    },
    key=("player_name", "current_season"),
    partition_by=("current_season",),
    enums={"scoring_class": SCORING_CLASSES},
    bucket_by="player_name",
)

PLAYER_SCD = TableSpec(
    name="player_scd",
    columns={
        "player_name": "string",
        "scoring_class": "string",
        "is_active": "boolean",
        "start_season": "int",
        "end_season": "int",
        "current_season": "int",
    },
    key=("player_name", "start_season", "current_season"),
    partition_by=("current_season",),
    enums={"scoring_class": SCORING_CLASSES},
    checks={
        "invalid_range": lambda versions: invalid_ranges(versions, PLAYER_SCD2_SPEC)
    },
)

# With ``newest_wins``, a snapshot does not record which season its attributes came from. While a
# season is missing, keep later seasons' attributes so precedence can be resolved when it arrives.
REPORTED_ATTRIBUTES = TableSpec(
    name="player_attributes",
    columns={"player_name": "string", "season": "int"}
    | dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
    key=("player_name", "season"),
    partition_by=("season",),
)


def attribute_progress(spec: CumulativeSpec) -> Progress:
    """Return progress metadata recording whether snapshots keep earliest or latest attributes."""
    return {"attributes": "newest" if spec.newest_wins else "first"}


def _cast_averages_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast("double") for name in ("pts", "reb", "ast")}
    )


def read_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Read season averages as doubles. The result may contain exact duplicate rows."""
    return _cast_averages_to_double(read_source(spark, source, "player_seasons"))


def read_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest correction for each player and season."""
    corrections = _cast_averages_to_double(
        read_source(spark, source, "season_corrections")
    )
    latest = dedup_by_key(
        corrections, ["player_name", "season"], order=["correction_id"]
    )
    return latest.drop("correction_id")


def corrected(seasons: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deduplicate seasons and upsert corrections, which may update averages or add a season."""
    updates = seasons.limit(0).unionByName(corrections, allowMissingColumns=True)
    merged = upsert(
        seasons.distinct(), updates, ["player_name", "season"], corrections.columns
    )
    return merged.drop("action")


def with_scoring_class(snapshots: DataFrame) -> DataFrame:
    """Add ``scoring_class`` based on points per game in the last season played."""
    tier = classify_tiers(
        F.col("latest.pts"), SCORING_THRESHOLDS, lowest=SCORING_CLASSES[0]
    )
    return snapshots.withColumn("scoring_class", tier)


def yearly_states(seasons: DataFrame, through: int) -> DataFrame:
    """Return each player's scoring class and active flag per season, from debut to ``through``."""
    snapshots = with_scoring_class(cumulate_backfill(seasons, SCORING_CAREER, through))
    return snapshots.select("player_name", "current_season", *PLAYER_SCD2_SPEC.tracked)


def player_versions(seasons: DataFrame, as_of: int) -> DataFrame:
    """Build the SCD Type 2 dimension as of a season directly from the season averages."""
    return scd2_backfill(yearly_states(seasons, as_of), PLAYER_SCD2_SPEC, as_of)
