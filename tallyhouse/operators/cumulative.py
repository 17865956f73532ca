"""Cumulative dimensions: one snapshot per period, each holding every entity's full history.

A snapshot row has the keys, the attributes, a history array (one struct per period with a row,
oldest first), its ``latest`` entry, ``is_active``, the number of idle periods and the snapshot's
period. Periods are consecutive integers. All builders produce consistent results:

- ``cumulate_step`` builds the next snapshot from the previous one, without reading older input;
- ``cumulate_snapshot`` builds one snapshot from the full input;
- ``cumulate_backfill`` builds all snapshots from the full input;
- ``merge_late_period`` merges a late-arriving period into a later snapshot.

Rows with the same keys and period must be exact duplicates. They are deduplicated before the
shuffle, so an entity never has more rows than there are periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import concat_arrays, element, last_element


@dataclass(frozen=True)
class CumulativeSpec:
    """Column configuration for a cumulative dimension.

    ``measures`` are stored in the history. Each of the ``attributes`` keeps its earliest non-null
    value, or its latest if ``newest_wins``. The last three fields name output columns.
    """

    keys: Sequence[str]
    period: str
    measures: Sequence[str]
    attributes: Sequence[str] = ()
    newest_wins: bool = False
    history: str = "history"
    idle: str = "idle_periods"
    as_of: str = "as_of"

    def entry(self) -> Column:
        """Return the history entry struct for an input row."""
        return F.struct(self.period, *self.measures)

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by entity and ordered by period, oldest first."""
        return Window.partitionBy(*self.keys).orderBy(self.period)


def deduplicate_periods(df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Return one row per entity and period, partitioned by entity to avoid another shuffle."""
    row = F.struct(spec.period, *spec.measures, *spec.attributes)
    entities = df.groupBy(*spec.keys).agg(F.collect_set(row).alias("_rows"))
    return entities.select(*spec.keys, F.inline("_rows"))


def _as_snapshot(
    entities: DataFrame,
    spec: CumulativeSpec,
    as_of: Column,
    latest: Column | None = None,
) -> DataFrame:
    if latest is None:
        latest = last_element(F.col(spec.history))
    idle_periods = as_of - latest[spec.period]
    return entities.select(
        *spec.keys,
        *spec.attributes,
        spec.history,
        latest.alias("latest"),
        (idle_periods == 0).alias("is_active"),
        idle_periods.alias(spec.idle),
        as_of.alias(spec.as_of),
    )


def cumulate_step(
    previous: DataFrame, df: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from the ``previous`` one and that period's rows."""
    update = F.struct(spec.entry().alias("_entry"), *spec.attributes).alias("_new")
    updates = (
        df.filter(F.col(spec.period) == period).select(*spec.keys, update).distinct()
    )
    new = F.col("_new")
    merged_cols = {
        name: (
            F.coalesce(new[name], name)
            if spec.newest_wins
            else F.coalesce(name, new[name])
        )
        for name in spec.attributes
    }
    merged_cols[spec.history] = concat_arrays(
        F.col(spec.history), F.when(new.isNotNull(), F.array(new["_entry"]))
    )
    entities = previous.join(updates, list(spec.keys), "full").withColumns(merged_cols)
    return _as_snapshot(entities, spec, F.lit(period))


def _attribute_aggregates(spec: CumulativeSpec) -> list[Column]:
    """Return aggregate expressions for each attribute's earliest or latest non-null value."""
    agg_func = F.max_by if spec.newest_wins else F.min_by
    return [
        agg_func(name, F.when(F.isnotnull(name), F.col(spec.period))).alias(name)
        for name in spec.attributes
    ]


def cumulate_snapshot(df: DataFrame, spec: CumulativeSpec, as_of: int) -> DataFrame:
    """Build only the snapshot for ``as_of``, in one shuffle."""
    history = F.sort_array(F.collect_set(spec.entry())).alias(spec.history)
    rows_to_date = df.filter(F.col(spec.period) <= as_of)
    entities = rows_to_date.groupBy(*spec.keys).agg(
        history, *_attribute_aggregates(spec)
    )
    return _as_snapshot(entities, spec, F.lit(as_of))


def merge_late_period(
    snapshot: DataFrame,
    df: DataFrame,
    overrides: DataFrame,
    spec: CumulativeSpec,
    period: int,
    as_of: int,
) -> DataFrame:
    """Merge a late ``period`` from ``df`` into the ``as_of`` snapshot, as if it arrived on time.

    ``overrides`` holds the keys, periods and attribute values that take precedence over the late
    period's: earlier ones, or later ones if ``newest_wins``. The snapshot itself is only joined.
    """
    period_col = F.col(spec.period)
    new = F.col("_new")
    cols = [*spec.keys, spec.period, *spec.attributes]
    late = df.filter(period_col == period).select(*cols, spec.entry().alias("_entry"))
    updates = (
        late.unionByName(
            overrides.select(cols).filter(period_col <= as_of), allowMissingColumns=True
        )
        .groupBy(*spec.keys)
        .agg(
            F.struct(
                F.max("_entry").alias("_entry"), *_attribute_aggregates(spec)
            ).alias("_new")
        )
        .filter(new["_entry"].isNotNull())
    )
    history = concat_arrays(F.col(spec.history))
    is_missing = new.isNotNull() & ~F.exists(
        history, lambda entry: entry[spec.period] == period
    )
    merged_cols = {name: F.coalesce(new[name], name) for name in spec.attributes}
    entry = F.when(is_missing, F.array(new["_entry"]))
    merged_cols[spec.history] = F.sort_array(concat_arrays(history, entry))
    entities = snapshot.join(updates, list(spec.keys), "full").withColumns(merged_cols)
    return _as_snapshot(entities, spec, F.lit(as_of))


def cumulate_backfill(
    df: DataFrame, spec: CumulativeSpec, end_period: int
) -> DataFrame:
    """Build every snapshot from each entity's first period through ``end_period``, in one shuffle.

    State is computed only for periods with a row, then forward-filled over the idle periods.
    If the caller selects ``latest`` but not the history, the history array is never built.
    """
    window = spec.timeline()
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_func = F.last if spec.newest_wins else F.first
    states = deduplicate_periods(
        df.filter(F.col(spec.period) <= end_period), spec
    ).select(
        *spec.keys,
        spec.period,
        *spec.measures,
        *[
            agg_func(name, ignorenulls=True).over(running).alias(name)
            for name in spec.attributes
        ],
        F.collect_list(spec.entry()).over(running).alias(spec.history),
        (F.lead(spec.period, default=end_period + 1).over(window) - 1).alias("_until"),
    )
    filled = states.withColumn("_as_of", F.explode(F.sequence(spec.period, "_until")))
    return _as_snapshot(filled, spec, F.col("_as_of"), latest=spec.entry())


def unnest_history(snapshot: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Explode the history into one row per entry, with its fields as columns."""
    return snapshot.select(*spec.keys, F.inline(spec.history))


def first_last_ratio(
    snapshot: DataFrame, spec: CumulativeSpec, measure: str
) -> DataFrame:
    """Return each entity's ``first_<measure>``, ``last_<measure>`` and their ``ratio``.

    The ratio is null when the last value is 0.
    """
    history = F.col(spec.history)
    first = element(history, 1)[measure]
    last = last_element(history)[measure]
    return snapshot.select(
        *spec.keys,
        first.alias(f"first_{measure}"),
        last.alias(f"last_{measure}"),
        F.try_divide(first, last).alias("ratio"),
    )


def find_reactivations(df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Return one row per gap in an entity's periods, with the entries ``before`` and ``after``."""
    transitions = deduplicate_periods(df, spec).select(
        *spec.keys,
        F.lag(spec.entry()).over(spec.timeline()).alias("before"),
        spec.entry().alias("after"),
    )
    return transitions.filter(
        F.col("after")[spec.period] - F.col("before")[spec.period] > 1
    )
