"""The warehouse's raw sources, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quoted

PLAYER_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

# Box score counting statistics, in table column order.
BOX_SCORE_COUNTS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "player_seasons": {
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season": "int",
        "gp": "int",
        "pts": "float",
        "reb": "float",
        "ast": "float",
        "weight": "int",
    },
    "season_corrections": {
        "correction_id": "bigint",
        "player_name": "string",
        "season": "int",
        "gp": "int",
        "pts": "float",
        "reb": "float",
        "ast": "float",
    },
    "teams": {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "yearfounded": "int",
    },
    "games": {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "pts_home": "int",
        "pts_away": "int",
        "home_team_wins": "int",
    },
    "game_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment": "string",
        "min": "string",
        **dict.fromkeys(BOX_SCORE_COUNTS, "int"),
    },
    "api_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "api_requests": {"request_id": "bigint", "url": "string"},
    "api_replies": {
        "reply_id": "bigint",
        "url": "string",
        "http_status": "int",
        "body": "string",
    },
    "web_events": {
        "user_id": "decimal(38,0)",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "host": "string",
        "url": "string",
        "referrer": "string",
    },
    "event_log_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
}


class SourceError(ValueError):
    """Raised when a raw source is missing or does not match its declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw source with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(to_ddl(SOURCE_COLUMNS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def check_sources(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Validate sources against their declared schemas and report all mismatches in one error."""
    problems = []
    for name in names:
        try:
            actual_types = dict(spark.read.parquet(f"{folder}/{name}.parquet").dtypes)
        except AnalysisException as error:
            problems.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        problems += [
            f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in SOURCE_COLUMNS[name].items()
            if actual_types.get(column) != dtype
        ]
    if problems:
        raise SourceError(f"unusable input in {folder}: {'; '.join(problems)}")
