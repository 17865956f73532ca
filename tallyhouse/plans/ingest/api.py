"""Fetch and parse responses from the box-score API.

A response is a JSON object with a ``games`` array. Each element has the games table's columns and
a ``lines`` array. Raw responses are stored first so they can be reprocessed without refetching.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job, load_job
from tallyhouse.functions.json import (
    has_valid_string_fields,
    parse_json_unbounded,
    parse_json_strict,
    variant_to_struct,
    with_member_metadata,
)
from tallyhouse.functions.json_scanner import JsonSchema
from tallyhouse.operators.payloads import field_profile
from tallyhouse.operators.rows import dedup_by_key, upsert
from tallyhouse.scratch import materialize, materialize_and_measure
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changelog import (
    ChangeLog,
    ChangelogSpec,
    first_value_aggregates,
)
from tallyhouse.sources.raw import SOURCE_COLUMNS, read_source
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.sources.web import Client, fetch_all, url_client

GAME_FIELDS = SOURCE_COLUMNS["games"]
LINE_FIELDS = {
    "team_id": "bigint",
    "player_id": "bigint",
    "player_name": "string",
    "min": "string",
    "pts": "int",
}
RESPONSE_LINES_SCHEMA = {
    "games": {"game_id": GAME_FIELDS["game_id"], "lines": LINE_FIELDS}
}
RESPONSE_GAMES_SCHEMA = {"games": GAME_FIELDS}
FULL_RESPONSE_SCHEMA = {
    "games": {**GAME_FIELDS, "lines": LINE_FIELDS},
    "next": "string",
}
# Fields the API may update on an existing game.
RESULT_FIELDS = ("pts_home", "pts_away", "home_team_wins")

RESPONSES = TableSpec(
    "api_responses", SOURCE_COLUMNS["api_responses"], key=("response_id",)
)

REJECTED_RESPONSES = TableSpec(
    name="rejected_responses",
    columns={**RESPONSES.columns, "reject_reason": "string"},
    key=("response_id",),
)

BOX_SCORES = TableSpec(
    name="api_box_scores",
    columns={
        "response_id": "bigint",
        "game_no": "int",
        "line_no": "int",
        "game_id": "bigint",
    }
    | LINE_FIELDS,
    key=("response_id", "game_no", "line_no"),
)

GAMES = ChangelogSpec(
    name="games",
    columns=GAME_FIELDS,
    key=("game_id",),
    combined=first_value_aggregates(*GAME_FIELDS.keys() - {"game_id", *RESULT_FIELDS}),
)


def fetch_and_store_responses(
    requests: DataFrame,
    client: Client,
    warehouse: str | None = None,
    **fetch_options: float,
) -> DataFrame:
    """Fetch and upsert pages with no successful response yet, then return all stored responses.

    A rerun only retries failed requests. ``fetch_options`` are passed to ``fetch_all``.
    """
    responses = Warehouse(requests.sparkSession, warehouse).table(RESPONSES)
    pending = requests.join(
        responses.read().filter("http_status = 200"), "response_id", "left_anti"
    )
    fetched = materialize(fetch_all(pending, client, **fetch_options))
    responses.merge(fetched, partial(upsert, keys=RESPONSES.key))
    return responses.read()


def fetch_pages(
    spark: SparkSession,
    url: str,
    pages: int,
    warehouse: str,
    tasks: int = 8,
    threads: int = 4,
) -> DataFrame:
    """Fetch pages 1 to ``pages`` of an API in parallel and store the raw responses.

    ``url`` is a template with a ``{page}`` placeholder. Pages fetched successfully before are skipped.
    """
    page_url = F.replace(F.lit(url), F.lit("{page}"), F.col("id").cast("string"))
    requests = (
        spark.range(1, pages + 1).select("id", page_url).toDF("response_id", "url")
    )
    return fetch_and_store_responses(
        requests, url_client(), warehouse, tasks=tasks, threads=threads
    )


def parse_responses(responses: DataFrame, schema: JsonSchema) -> DataFrame:
    """Add a parsed ``document`` or a ``reject_reason`` to each response. Only rejects keep ``body``.

    Bodies go through Spark's native parser first. Brace-enclosed bodies that it rejects are reparsed
    without size or depth limits, so no valid response is lost. Non-string values in string fields
    are always handled by this fallback, which keeps them verbatim, so a field's parsed value never
    depends on the rest of the response. The result is materialized.
    """
    status, body = F.col("http_status"), F.col("body")
    is_candidate = (status == 200) & F.btrim(body, F.lit(" \t\r\n")).like("{%}")
    reject_reason = (
        F.when(status.isNull(), "no_reply")
        .when(status != 200, "bad_status")
        .when(F.isnull("document"), "bad_body")
    )

    def with_parse_result(df: DataFrame, document: Column) -> DataFrame:
        return (
            df.select(*responses.columns, document.alias("document"))
            .withColumn("reject_reason", reject_reason)
            .withColumn("body", F.when(F.isnotnull("reject_reason"), body))
        )

    variant = F.col("_value")
    needs_reparse = is_candidate.eqNullSafe(True)
    variants = responses.withColumn(
        "_value", F.when(is_candidate, parse_json_strict(body))
    )
    document = F.when(
        variant.isNotNull() & has_valid_string_fields(variant, schema),
        variant_to_struct(variant, schema),
    )
    parsed, reparse_count = materialize_and_measure(
        with_parse_result(variants, document), F.count_if(needs_reparse)
    )
    if not reparse_count:
        return parsed
    reparsed = materialize(
        with_parse_result(
            parsed.filter(needs_reparse), parse_json_unbounded(body, schema)
        )
    )
    return parsed.filter(~needs_reparse).unionByName(reparsed)


def _explode_with_position(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """Explode ``array_col`` into ``alias``, with each element's 1-based position in ``<alias>_no``."""
    exploded = df.select("*", F.posexplode(array_col).alias(f"{alias}_no", alias))
    return exploded.withColumn(f"{alias}_no", F.col(f"{alias}_no") + 1)


def box_score_lines(parsed: DataFrame) -> DataFrame:
    """Flatten parsed responses into one typed row per box-score line."""
    lines = _explode_with_position(
        _explode_with_position(parsed, "document.games", "game"), "game.lines", "line"
    )
    return lines.select("response_id", "game_no", "line_no", "game.game_id", "line.*")


def latest_games(parsed: DataFrame) -> DataFrame:
    """Return the latest fetched record for each game, ignoring records missing an id or date."""
    order_cols = ["fetched_at", "response_id", "game_no"]
    games = _explode_with_position(parsed, "document.games", "game").select(
        *order_cols, "game.*"
    )
    valid_games = games.dropna(subset=["game_id", "game_date_est"])
    return dedup_by_key(valid_games, ["game_id"], order_cols).select(*GAME_FIELDS)


@load_job
def api_box_scores_flatten(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten stored responses into typed box-score lines and quarantine invalid responses."""
    tables = Warehouse(spark, warehouse)
    parsed = parse_responses(
        read_source(spark, source, "api_responses"), RESPONSE_LINES_SCHEMA
    )
    lines = tables.table(BOX_SCORES)
    quarantine = tables.table(REJECTED_RESPONSES)
    run_concurrently(
        spark,
        lambda: lines.overwrite(box_score_lines(parsed)),
        lambda: quarantine.overwrite(parsed.filter("reject_reason IS NOT NULL")),
    )
    return lines.read()


@job
def api_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report which fields in valid responses are read, lost, missing or ignored, and since when."""
    parsed = parse_responses(
        read_source(spark, source, "api_responses"),
        with_member_metadata(FULL_RESPONSE_SCHEMA),
    )
    return field_profile(parsed, "document", FULL_RESPONSE_SCHEMA, "fetched_at")


@load_job
def games_upsert_from_api(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each game's latest fetched result into the games table and report the action taken.

    Only new games and changed results are written. Invalid responses are quarantined.
    """
    tables = Warehouse(spark, warehouse)
    games = ChangeLog.open(tables, GAMES)
    quarantine = tables.table(REJECTED_RESPONSES)
    if not games.table.exists:
        games.append(read_source(spark, source, "games"))
    parsed = parse_responses(
        read_source(spark, source, "api_responses"), RESPONSE_GAMES_SCHEMA
    )
    result = F.struct(*RESULT_FIELDS)
    stored_result = F.col("stored")
    existing = games.read().select("game_id", result.alias("stored"))
    action = F.when(stored_result.isNull(), "inserted").otherwise("updated")
    joined = latest_games(parsed).join(existing, "game_id", "left")
    updates = materialize(joined.withColumn("action", action))
    rejected = parsed.filter("reject_reason IS NOT NULL")
    run_concurrently(
        spark,
        lambda: games.append(updates.filter(~result.eqNullSafe(stored_result))),
        lambda: quarantine.merge(
            rejected, partial(upsert, keys=REJECTED_RESPONSES.key)
        ),
    )
    actions = updates.select("game_id", "action")
    return games.read().join(actions, "game_id", "left").fillna({"action": "kept"})
