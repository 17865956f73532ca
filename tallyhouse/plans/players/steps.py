"""Load steps for the player snapshots and their SCD Type 2 dimension.

Both tables track which seasons they actually contain. After any step, every stored snapshot and
dimension partition matches a backfill from those seasons, regardless of arrival order.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cumulative import (
    CumulativeSpec,
    cumulate_backfill,
    cumulate_snapshot,
    cumulate_step,
    merge_late_period,
    unnest_history,
)
from tallyhouse.operators.quality import require_same_rows
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.scd import scd2_restate, scd2_step
from tallyhouse.operators.skew import JoinKind, Lookup, count_and_skew
from tallyhouse.plans.players.model import (
    CAREER,
    PLAYERS,
    REPORTED_ATTRIBUTES,
    SEASON_HISTORY,
    PLAYER_SCD2_SPEC,
    attribute_progress,
    with_scoring_class,
    corrected,
    player_versions,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently, limit_split_size
from tallyhouse.sources.bucketed import BucketSpec, bucket_count_for_size
from tallyhouse.sources.coverage import (
    Coverage,
    backfill_progress,
    get_coverage,
    find_periods_with_data,
    require_loaded,
    list_snapshot_periods,
)
from tallyhouse.sources.raw import PLAYER_ATTRIBUTES
from tallyhouse.sources.tables import LoadOrderError, Progress, Table
from tallyhouse.spans import Spans

# Season rows per task, sized so their snapshots (each with full history) sort without spilling.
SEASONS_PER_TASK = 150_000


def _skipped_seasons(table: Table, season: int) -> range:
    """Return the seasons strictly between the latest earlier snapshot and ``season``."""
    earlier_seasons = [
        period for period in list_snapshot_periods(table) if period < season
    ]
    return range(max(earlier_seasons, default=season) + 1, season)


def _resolve_attribute_precedence(players: Table, career: CumulativeSpec) -> Progress:
    """Return the attribute precedence bookmark. Raise if the table already uses the other rule."""
    requested = attribute_progress(career)
    if (stored := (requested | players.progress)["attributes"]) != requested[
        "attributes"
    ]:
        raise LoadOrderError(
            f"{players.spec.name} keeps the {stored} attributes of each player"
        )
    return requested


def _write_history(
    table: Table,
    df: DataFrame,
    seasons: DataFrame,
    rebuilt_seasons: Spans,
    precedence: Progress,
    in_buckets: bool = False,
) -> None:
    def build_progress() -> Progress:
        return {
            **precedence,
            **backfill_progress(table, seasons, "season", rebuilt_seasons),
        }

    table.replace_partitions(df, [[rebuilt_seasons.last]], build_progress, in_buckets)


def start_snapshots(
    players: Table, seasons: DataFrame, career: CumulativeSpec, season: int
) -> None:
    """Build the initial snapshot for ``season`` from full history if the table has none."""
    if not players.partitions:
        df = with_scoring_class(cumulate_snapshot(seasons, career, season))
        _write_history(
            players,
            df,
            seasons,
            Spans.of(season),
            _resolve_attribute_precedence(players, career),
        )


def build_bucketed_snapshots(
    seasons: DataFrame, through: int, bucket_spec: BucketSpec | None
) -> DataFrame:
    """Build all snapshots up to ``through``, partitioned for a write with ``bucket_spec``.

    Snapshots repeat each history many times, so the input seasons are shuffled instead. Task and
    bucket counts are powers of two and use the same hash, so each task maps to a single bucket.
    """
    row_count, is_skewed = count_and_skew(seasons, CAREER.keys)
    num_tasks = max(
        bucket_count_for_size(row_count, SEASONS_PER_TASK),
        bucket_spec.count if bucket_spec else 1,
    )
    repartitioned = (seasons.distinct() if is_skewed else seasons).repartition(
        num_tasks, *CAREER.keys
    )
    snapshots = with_scoring_class(cumulate_backfill(repartitioned, CAREER, through))
    if bucket_spec and bucket_spec.key not in CAREER.keys:
        return bucket_spec.gathered(snapshots, PLAYERS.partition_by)
    return snapshots


def backfill_snapshots(players: Table, seasons: DataFrame, through: int) -> None:
    """Backfill all snapshots up to ``through`` from full history."""
    precedence = _resolve_attribute_precedence(players, CAREER)
    snapshots = build_bucketed_snapshots(
        seasons, through, players.buckets_for(whole=False)
    )
    _write_history(
        players, snapshots, seasons, Spans.through(through), precedence, in_buckets=True
    )


def backfill_versions(scd: Table, seasons: DataFrame, season: int) -> None:
    """Backfill the dimension as of ``season`` from full history."""
    _write_history(scd, player_versions(seasons, season), seasons, Spans.of(season), {})


def bootstrap_tables(
    players: Table,
    scd: Table,
    seasons: DataFrame,
    snapshot_season: int,
    scd_season: int,
) -> None:
    """Load the initial season into each of the two tables that is still empty.

    The source may no longer retain full history. An empty dimension is therefore built from stored
    snapshots if any exist, and snapshots are built only if the source covers the stored dimension.
    """
    init_snapshots = partial(start_snapshots, players, seasons, CAREER, snapshot_season)
    if not players.partitions and not scd.partitions:
        init_scd = partial(backfill_versions, scd, seasons, scd_season)
        run_concurrently(scd.spark, init_snapshots, init_scd)
    elif not players.partitions:
        active_versions = scd.partition(list_snapshot_periods(scd)[-1]).filter(
            "is_active"
        )
        expected_seasons = active_versions.withColumnRenamed(
            PLAYER_SCD2_SPEC.start, "season"
        )
        if not expected_seasons.join(
            seasons, ["player_name", "season"], "left_anti"
        ).isEmpty():
            raise LoadOrderError(
                f"{players.spec.name} is empty, and the source lacks old seasons"
            )
        init_snapshots()
    elif not scd.partitions:
        catch_up_snapshots(players, seasons, CAREER, scd_season + 1)
        backfill_scd_from_snapshot(scd, players, scd_season)


def backfill_scd_from_snapshot(scd: Table, players: Table, season: int) -> None:
    """Write a dimension partition older than all existing ones, using only the latest snapshot."""
    careers = unnest_history(
        players.partition(max(*list_snapshot_periods(players), season)), CAREER
    )
    progress = (
        None if scd.partitions else get_coverage(players).through(season).as_progress()
    )
    scd.replace_partitions(player_versions(careers, season), [[season]], progress)


def _get_overriding_attributes(
    players: Table, previous_snapshot: DataFrame, career: CumulativeSpec, season: int
) -> DataFrame:
    """Return the per-season attributes that take precedence over a late-arriving ``season``."""
    if not career.newest_wins:
        return previous_snapshot.withColumnRenamed(career.as_of, "season")
    attributes_table = players.warehouse.table(REPORTED_ATTRIBUTES)
    later_seasons = get_coverage(players).filled - Spans.through(season)
    if not all(map(attributes_table.has_partition, later_seasons)):
        raise LoadOrderError(
            f"{players.spec.name} has to be built anew to take {season} in"
        )
    return attributes_table.read(zip(later_seasons))


def advance_snapshot(
    players: Table,
    seasons: DataFrame,
    career: CumulativeSpec,
    season: int,
    asked: bool = True,
) -> None:
    """Write a season's snapshot incrementally from the previous snapshot and that season's rows.

    A late-arriving season is merged into all later snapshots in the same write. Once they include
    it, reloading it with different rows is rejected. If the source has no rows for the season,
    existing data is preserved, and a gap is marked as loaded only if ``asked`` is true.
    """
    precedence = _resolve_attribute_precedence(players, career)
    coverage = get_coverage(players)
    stored_seasons = Spans.of(*list_snapshot_periods(players))
    target_span = Spans.of(season)
    earlier_seasons = Spans.through(season - 1)
    later_seasons = stored_seasons - Spans.through(season)

    def build_progress() -> Progress:
        filled = find_periods_with_data(seasons, "season", target_span)
        return {
            **precedence,
            **coverage.adding(target_span if asked else filled, filled).as_progress(),
        }

    if season in stored_seasons and not find_periods_with_data(
        seasons, "season", target_span
    ):
        players.note(build_progress())
        return
    is_first_season = (
        season in coverage.loaded and not coverage.filled & earlier_seasons
    )
    previous_snapshot = (
        players.read([]) if is_first_season else players.partition(season - 1)
    )
    new_snapshot = cumulate_step(previous_snapshot, seasons, career, season)
    stale_seasons = (
        Spans() if season in coverage.filled else stored_seasons - earlier_seasons
    )
    if season in stored_seasons and later_seasons and not stale_seasons:
        error_message = (
            f"{season} differs from what later snapshots hold; restate it or backfill"
        )
        recomputed = with_scoring_class(new_snapshot).select(*PLAYERS.columns)
        require_same_rows(players.partition(season), recomputed, error_message)
        return
    snapshots = [] if season in stale_seasons else [new_snapshot]
    if stale_seasons:
        overrides = _get_overriding_attributes(
            players, previous_snapshot, career, season
        )
        snapshots += [
            merge_late_period(
                players.partition(as_of), seasons, overrides, career, season, as_of
            )
            for as_of in stale_seasons
        ]
    if career.newest_wins and (stored_seasons & earlier_seasons) - coverage.filled:
        attributes = seasons.filter(F.col("season") == season).select(
            *REPORTED_ATTRIBUTES.columns
        )
        players.warehouse.table(REPORTED_ATTRIBUTES).replace_partitions(
            attributes.distinct()
        )
    output_df = with_scoring_class(union_all(snapshots))
    players.replace_partitions(output_df, [[season]], build_progress, in_buckets=True)


def catch_up_snapshots(
    players: Table, seasons: DataFrame, career: CumulativeSpec, season: int
) -> None:
    """Advance snapshots through ``season - 1``. Seasons with no source rows remain gaps."""
    for skipped_season in _skipped_seasons(players, season):
        advance_snapshot(players, seasons, career, skipped_season, asked=False)


def merge_scd_versions(scd: Table, players: Table, season: int) -> DataFrame:
    """Return a season's snapshot merged into the previous dimension, with each row's ``branch``."""
    return scd2_step(
        scd.partition(season - 1), players.partition(season), PLAYER_SCD2_SPEC, season
    )


def write_scd_versions(
    scd: Table, players: Table, versions: DataFrame, season: int
) -> None:
    """Write the output of ``merge_scd_versions``, which covers only seasons in both its inputs."""
    target_span = Spans.of(season)
    snapshot_coverage = get_coverage(players)
    scd_coverage = get_coverage(scd).adding(target_span, target_span)
    seasons_to_date = Spans.through(season)
    shared_coverage = Coverage(
        scd_coverage.loaded - (seasons_to_date - snapshot_coverage.loaded),
        scd_coverage.filled - (seasons_to_date - snapshot_coverage.filled),
    )
    scd.replace_partitions(versions, [[season]], shared_coverage.as_progress())


def _restate_scd_versions(
    scd: Table, careers: DataFrame, since: int, progress: Progress | None = None
) -> None:
    """Rebuild the versions for ``careers`` in every dimension partition from ``since`` onward."""
    if affected_seasons := [
        as_of for as_of in list_snapshot_periods(scd) if as_of >= since
    ]:
        restated = union_all(
            scd2_restate(
                scd.partition(as_of), player_versions(careers, as_of), PLAYER_SCD2_SPEC
            )
            for as_of in affected_seasons
        )
        scd.replace_partitions(restated, progress=progress)


def advance_scd(scd: Table, players: Table, season: int) -> bool:
    """Advance the dimension to ``season`` from stored snapshots. Return whether rows were written.

    Versions are first restated for all players in seasons that arrived late in the snapshots.
    """
    if not scd.partitions:
        require_loaded(scd, season - 1)
    last_scd_season = list_snapshot_periods(scd)[-1]
    scd_coverage = get_coverage(scd)
    snapshot_coverage = get_coverage(players).through(last_scd_season)
    if late_seasons := snapshot_coverage.filled - scd_coverage.filled:
        latest_snapshot = players.partition(
            max(*list_snapshot_periods(players), last_scd_season)
        )
        affected_players = latest_snapshot.filter(
            F.exists("seasons", lambda entry: late_seasons.holds(entry.season))
        )
        careers = materialize(unnest_history(affected_players, CAREER))
        _restate_scd_versions(
            scd, careers, late_seasons.first, snapshot_coverage.as_progress()
        )
    elif snapshot_coverage.loaded - scd_coverage.loaded:
        scd.note(scd_coverage.adding(snapshot_coverage.loaded, Spans()).as_progress())
    pending_seasons = _skipped_seasons(scd, season + 1)
    for as_of in pending_seasons:
        write_scd_versions(scd, players, merge_scd_versions(scd, players, as_of), as_of)
    return bool(late_seasons or pending_seasons)


def needs_season_load(players: Table, seasons: DataFrame, season: int) -> bool:
    """Return whether ``season`` still needs loading from ``seasons`` or its snapshot is missing."""
    stored_seasons = list_snapshot_periods(players)
    if season not in stored_seasons and season > min(stored_seasons, default=season):
        return True
    return bool(get_coverage(players).due(Spans.of(season), seasons, "season"))


def load_season(
    players: Table,
    scd: Table,
    seasons: DataFrame,
    season: int,
    allow_gaps: bool = False,
) -> Iterator[Table]:
    """Load a season into both tables as needed, yielding each table after it is written."""
    if needs_season_load(players, seasons, season):
        if allow_gaps:
            catch_up_snapshots(players, seasons, CAREER, season)
        else:
            require_loaded(players, season - 1)
        advance_snapshot(players, seasons, CAREER, season)
        yield players
    if advance_scd(scd, players, season):
        yield scd


def _join_snapshots_by_name(
    players: Table, since: int, lookup: Lookup, how: JoinKind
) -> DataFrame:
    """Join snapshots from ``since`` onward to ``lookup`` on player name, preserving bucketing."""
    affected_seasons = [
        season for season in list_snapshot_periods(players) if season >= since
    ]
    if lookup.is_small or not affected_seasons:
        return players.read(zip(affected_seasons)).join(
            lookup.hinted, "player_name", how
        )
    build_side = lookup.rows.hint("shuffle_hash")
    return union_all(
        players.partition(as_of).join(build_side, "player_name", how)
        for as_of in affected_seasons
    )


def restate_careers(players: Table, scd: Table, corrections: DataFrame) -> None:
    """Apply corrections to the snapshots and dimension from the earliest corrected season onward.

    Only corrected players are recomputed. Their seasons come from the latest snapshot, so the
    source is not read, and the next season's load builds on the result. If the table has snapshots
    from the very first season, snapshots are also created for any earlier season that a correction
    adds. This operation is idempotent.
    """
    (since,) = corrections.agg(F.min("season")).first()
    if since is None:
        return
    stored_seasons = list_snapshot_periods(players)
    as_of = F.col("current_season")
    latest_snapshot = players.partition(
        max(stored_seasons + list_snapshot_periods(scd))
    )
    name_lookup = Lookup.stored(corrections.select("player_name").distinct())
    careers = unnest_history(
        latest_snapshot.join(name_lookup.hinted, "player_name", "left_semi"), CAREER
    )
    seasons = materialize(corrected(careers, corrections))

    def restate_snapshots() -> None:
        season_filter = as_of.isin(stored_seasons)
        if latest_snapshot.filter(
            F.col("seasons")[0]["season"] < stored_seasons[0]
        ).isEmpty():
            season_filter |= as_of < stored_seasons[0]
        rebuilt = with_scoring_class(
            cumulate_backfill(seasons, SEASON_HISTORY, stored_seasons[-1])
        )
        attributes = _join_snapshots_by_name(players, since, name_lookup, "left_semi")
        restated = rebuilt.filter(season_filter & (as_of >= since)).join(
            attributes.select(*PLAYERS.key, *PLAYER_ATTRIBUTES),
            list(PLAYERS.key),
            "left",
        )
        restated = restated.select(*PLAYERS.columns)
        if bucket_spec := players.buckets:
            restated = bucket_spec.gathered(restated, PLAYERS.partition_by)
        unchanged = _join_snapshots_by_name(players, since, name_lookup, "left_anti")
        with limit_split_size(players.spark):
            players.replace_partitions(unchanged.unionByName(restated), in_buckets=True)

    run_concurrently(
        players.spark,
        restate_snapshots,
        partial(_restate_scd_versions, scd, seasons, since),
    )
