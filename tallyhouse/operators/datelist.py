"""Date lists: a ``dates_active`` array per key and snapshot ``date``, sorted newest first.

Activity rows have a key and a ``date``, and may contain duplicates. They are deduplicated before
grouping by key, so even a hot key has at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import concat_arrays, element, last_element
from tallyhouse.functions.bitmaps import bit_string, date_bitmap, count_active_days
from tallyhouse.operators.calendar import date_spine

MONTH_DAYS = 31
WEEK_DAYS = 7


def active_days(activity: DataFrame, key: str) -> DataFrame:
    """Return the distinct pairs of key and ``date``."""
    return activity.select(key, "date").distinct()


def build_datelists(activity: DataFrame, key: str) -> DataFrame:
    """Collect each key's distinct dates into ``dates_active``, newest first."""
    newest_first = F.sort_array(F.collect_list("date"), asc=False)
    return (
        active_days(activity, key).groupBy(key).agg(newest_first.alias("dates_active"))
    )


def datelist_snapshot(activity: DataFrame, key: str, as_of: date) -> DataFrame:
    """Build the snapshot for ``as_of`` from all activity on or before that date."""
    return build_datelists(activity.filter(F.col("date") <= as_of), key).withColumn(
        "date", F.lit(as_of)
    )


def datelist_step(
    previous: DataFrame, activity: DataFrame, key: str, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the ``previous`` one and only that day's activity."""
    active_keys = activity.filter(F.col("date") == day).select(key).distinct()
    updates = active_keys.withColumn("_new", F.lit([day]))
    return (
        previous.select(key, "dates_active")
        .join(updates, key, "full")
        .select(
            key,
            concat_arrays(F.col("_new"), F.col("dates_active")).alias("dates_active"),
            F.lit(day).alias("date"),
        )
    )


def datelist_backfill(
    activity: DataFrame, key: str, start: date, end: date
) -> DataFrame:
    """Build all snapshots from ``start`` through ``end`` by filtering the final date lists."""
    dates = F.col("dates_active")
    first_snapshot_date = F.greatest(last_element(dates), F.lit(start))
    spine = date_spine(
        datelist_snapshot(activity, key, end), first_snapshot_date, F.lit(end)
    )
    return spine.withColumn(
        "dates_active", F.filter(dates, lambda day: day <= F.col("date"))
    )


def merge_datelists(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Union two date lists per key. Late dates are sorted into place and duplicates are dropped."""
    new_dates = updates.select(key, F.col("dates_active").alias("_new"))
    distinct_dates = F.array_distinct(
        concat_arrays(F.col("dates_active"), F.col("_new"))
    )
    merged = F.sort_array(distinct_dates, asc=False).alias("dates_active")
    return existing.join(new_dates, key, "full").select(key, merged)


def replace_days(
    snapshot: DataFrame,
    activity: DataFrame,
    key: str,
    days: Sequence[date],
    as_of: date,
) -> DataFrame:
    """Build the ``as_of`` snapshot, overwriting ``days`` from ``activity`` and keeping the rest.

    ``snapshot`` may be from ``as_of`` or any later date, since it contains all earlier dates.
    """
    other_dates = F.array_except("dates_active", F.lit(list(days)).cast("array<date>"))
    retained = snapshot.withColumn(
        "dates_active", F.filter(other_dates, lambda day: day <= as_of)
    )
    updates = activity.filter(F.col("date").isin([day for day in days if day <= as_of]))
    merged = merge_datelists(retained, build_datelists(updates, key), key)
    return merged.filter(F.size("dates_active") > 0).withColumn("date", F.lit(as_of))


def activity_flags(
    snapshot: DataFrame, key: str, include_today: bool = True
) -> DataFrame:
    """Pack the last 31 days into a bitmap and derive monthly, weekly and daily activity from it.

    If ``include_today`` is false, the snapshot date is treated as incomplete: the bitmap starts the
    day before and covers the remaining 30 days. No join or shuffle is needed.
    """
    offset = 0 if include_today else 1
    packed = date_bitmap(
        F.col("dates_active"), F.date_sub("date", offset), MONTH_DAYS - offset
    )
    bitmap = F.col("activity_bitmap")
    month, week, day = (
        count_active_days(bitmap, span) for span in (MONTH_DAYS, WEEK_DAYS, 1)
    )
    return snapshot.select(key, packed.alias("activity_bitmap")).withColumns(
        {
            "activity_bits": bit_string(bitmap),
            "days_active_month": month,
            "days_active_week": week,
            "days_active_day": day,
            "dim_is_monthly_active": month > 0,
            "dim_is_weekly_active": week > 0,
            "dim_is_daily_active": day > 0,
        }
    )


def activity_streaks(snapshot: DataFrame, key: str) -> DataFrame:
    """Return each key's longest streak of active days (earliest on ties) and current streak."""

    def make_state(
        start: Column, length: Column, best_start: Column, best: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            best_start.alias("best_start"),
            best.alias("best"),
        )

    def update(acc: Column, day: Column) -> Column:
        is_consecutive = F.datediff(day, acc["start"]) == acc["length"]
        start = F.when(is_consecutive, acc["start"]).otherwise(day)
        length = F.datediff(day, start) + 1
        best_start = F.when(length > acc["best"], start).otherwise(acc["best_start"])
        return make_state(start, length, best_start, F.greatest(length, acc["best"]))

    dates = F.col("dates_active")
    no_date = F.lit(None).cast("date")
    state = F.aggregate(
        F.reverse(dates), make_state(no_date, F.lit(0), no_date, F.lit(0)), update
    )
    idle_days = F.datediff("date", element(dates, 1))
    return snapshot.withColumn("_runs", state).select(
        key,
        F.array_size(dates).alias("active_days"),
        F.col("_runs.best").alias("longest_streak"),
        F.col("_runs.best_start").alias("longest_streak_start"),
        F.when(idle_days == 0, F.col("_runs.length"))
        .otherwise(0)
        .alias("current_streak"),
        idle_days.alias("days_since_last_active"),
    )
