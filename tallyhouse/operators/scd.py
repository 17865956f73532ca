"""Type-2 slowly changing dimensions.

A version is a range of periods in which an entity's tracked columns do not change. Both bounds are
inclusive, and the current version ends at the dimension's as-of period rather than at a sentinel.
Comparisons are null-safe, so a change to or from null also starts a new version.

Snapshots have one row per entity and period, so window sizes are bounded by the number of periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scd2Spec:
    """Column names of an SCD2 dimension. ``as_of`` holds the period of a snapshot or dimension."""

    keys: Sequence[str]
    tracked: Sequence[str]
    as_of: str = "as_of"
    start: str = "start_period"
    end: str = "end_period"

    @property
    def columns(self) -> list[str]:
        """The dimension's columns, in order."""
        return [*self.keys, *self.tracked, self.start, self.end, self.as_of]

    def timeline(self) -> WindowSpec:
        """Return a window over each entity's snapshots, oldest first."""
        return Window.partitionBy(*self.keys).orderBy(self.as_of)


def with_change_flags(snapshots_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add ``previous_<column>`` for each tracked column, and a 0/1 ``change_indicator``.

    An entity's first row has null previous values and is not flagged as a change.
    """
    window = spec.timeline()
    state = F.struct(*spec.tracked)
    previous_state = F.lag(state).over(window)
    previous_cols = {f"previous_{name}": previous_state[name] for name in spec.tracked}
    change_flag = F.when(previous_state != state, 1).otherwise(0)
    return snapshots_df.withColumns({**previous_cols, "change_indicator": change_flag})


def with_streak_ids(snapshots_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add the change flags and ``streak_identifier``, which numbers an entity's versions from 0."""
    streak_id = F.sum("change_indicator").over(spec.timeline())
    return with_change_flags(snapshots_df, spec).withColumn(
        "streak_identifier", streak_id
    )


def scd2_backfill(
    snapshots_df: DataFrame, spec: Scd2Spec, as_of: int | date
) -> DataFrame:
    """Build the full dimension as of a period in one shuffle. Period gaps do not close versions."""
    window = spec.timeline()
    period = F.col(spec.as_of)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*spec.tracked)
    window_cols = {
        "_before": F.lag(F.struct(state.alias("state"), period.alias("period"))).over(
            window
        ),
        "_last": F.max(period).over(full_window),
    }
    history_df = snapshots_df.filter(period <= as_of).withColumns(window_cols)
    version_starts_df = history_df.filter(~state.eqNullSafe(F.col("_before.state")))
    end = F.coalesce(F.lead("_before.period").over(window), "_last")
    versions_df = version_starts_df.select(
        *spec.keys, *spec.tracked, period, end, F.lit(as_of)
    )
    return versions_df.toDF(*spec.columns)


def scd2_step(
    dim_df: DataFrame, snapshot_df: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """Incrementally update the dimension with the next period's snapshot.

    Only open versions are shuffled. The added ``branch`` column classifies each row as
    ``historical`` (already closed), ``closed`` (its entity changed or is missing from the
    snapshot), ``unchanged`` (extended), ``changed`` (supersedes a closed version) or ``new``.
    """
    is_open = F.col(spec.end) == period - 1
    state = F.struct(*spec.tracked)
    open_df = dim_df.filter(is_open).select(*spec.keys, state.alias("_old"), spec.start)
    incoming_df = snapshot_df.select(*spec.keys, state.alias("_new"))
    old = F.col("_old")
    new = F.col("_new")
    start = F.col(spec.start)

    def build_version(
        values: Column, valid_from: Column, valid_to: int, branch: str
    ) -> Column:
        return F.struct(
            *[values[name].alias(name) for name in spec.tracked],
            valid_from.alias(spec.start),
            F.lit(valid_to).alias(spec.end),
            F.lit(branch).alias("branch"),
        )

    closed_version = build_version(old, start, period - 1, "closed")
    versions = (
        F.when(old.isNull(), F.array(build_version(new, F.lit(period), period, "new")))
        .when(new.isNull(), F.array(closed_version))
        .when(old == new, F.array(build_version(old, start, period, "unchanged")))
        .otherwise(
            F.array(
                closed_version, build_version(new, F.lit(period), period, "changed")
            )
        )
    )
    joined_df = open_df.join(incoming_df, list(spec.keys), "full")
    updated_df = joined_df.select(*spec.keys, F.inline(versions))
    historical_df = dim_df.filter(~is_open).withColumn("branch", F.lit("historical"))
    return (
        updated_df.unionByName(historical_df.select(*updated_df.columns))
        .withColumn(spec.as_of, F.lit(period))
        .select(*spec.columns, "branch")
    )


def scd2_restate(dim_df: DataFrame, rebuilt_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Replace all versions of the entities in ``rebuilt_df``, leaving other entities unchanged."""
    affected_keys_df = rebuilt_df.select(*spec.keys).distinct()
    return dim_df.join(affected_keys_df, list(spec.keys), "left_anti").unionByName(
        rebuilt_df
    )


def point_in_time_join(
    df: DataFrame, dim_df: DataFrame, spec: Scd2Spec, period_col: str
) -> DataFrame:
    """Add the tracked values valid at each row's ``period_col``, or nulls if no version matches."""
    facts_df = df.alias("fact")
    versions_df = dim_df.alias("version")
    key_conditions = [
        F.col(f"fact.{key}") == F.col(f"version.{key}") for key in spec.keys
    ]
    in_valid_range = F.col(f"fact.{period_col}").between(
        F.col(f"version.{spec.start}"), F.col(f"version.{spec.end}")
    )
    joined_df = facts_df.join(versions_df, [*key_conditions, in_valid_range], "left")
    return joined_df.select("fact.*", *[f"version.{name}" for name in spec.tracked])


def invalid_ranges(dim_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return versions whose range has a null bound, is reversed or overlaps the previous one."""
    partition_cols = [*spec.keys, spec.as_of]
    start, end = F.col(spec.start), F.col(spec.end)
    previous_end = F.lag(end).over(
        Window.partitionBy(*partition_cols).orderBy(start, end)
    )
    ranges_df = dim_df.select(
        *partition_cols, start, end, previous_end.alias("previous_end")
    )
    is_invalid = (
        start.isNull() | end.isNull() | (start > end) | (start <= F.col("previous_end"))
    )
    return ranges_df.filter(is_invalid)
