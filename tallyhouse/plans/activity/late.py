"""Restate activity tables for late-arriving hits whose event date has already been loaded."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.arrays import array_sum, concat_arrays
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.datelist import build_datelists, merge_datelists
from tallyhouse.operators.metric_arrays import (
    arrays_to_daily,
    effective_patches,
    monthly_arrays,
    overlay_slots,
)
from tallyhouse.operators.quality import require_no_violations
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    AS_OF,
    METRICS,
    SITE_HITS,
    USERS_CUMULATED,
    loaded_metrics,
    metric_amounts,
    read_hits,
    with_string_ids,
)
from tallyhouse.plans.activity.steps import require_measures, bootstrap_tables
from tallyhouse.scratch import materialize, materialize_and_measure
from tallyhouse.session import run_concurrently
from tallyhouse.sources.coverage import find_periods_with_data, list_snapshot_periods
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tallyhouse.spans import Spans

USER_DAY = ["user_id", "date"]


def require_complete_days(
    arrays: Table, counts: DataFrame, days: Spans, growing: Spans
) -> None:
    """Raise unless the source ``counts`` reconcile with the stored hit counts for ``days``.

    A user's daily count must never be below the stored one, and may exceed it only on the days
    in ``growing``.
    """
    monthly_hits = arrays.read([day.replace(day=1), SITE_HITS] for day in days)
    stored_counts = arrays_to_daily(monthly_hits, ["user_id"]).withColumnRenamed(
        "value", "stored"
    )
    joined = stored_counts.filter(
        days.holds(F.col("date")) & (F.col("stored") > 0)
    ).join(counts.select(*USER_DAY, F.col("value").alias("offered")), USER_DAY, "left")
    delta = F.zeroifnull("offered") - F.col("stored")
    violations = joined.filter(
        (delta < 0) | ((delta > 0) & ~growing.holds(F.col("date")))
    )
    require_no_violations(
        violations, "the source lacks stored hits of the days that it would count anew"
    )


def restate_slots(
    arrays: Table, hits: DataFrame, recounts: DataFrame, measures: Mapping[str, str]
) -> None:
    """Recompute each stored metric for the user-days in ``recounts``, up to its high-water mark.

    Only files containing a changed array slot are rewritten.
    """

    def build_patch(metric: str, high_water_mark: date) -> DataFrame:
        amounts = recounts
        if metric != SITE_HITS:
            amounts = metric_amounts(hits, metric, measures).join(
                recounts, USER_DAY, "left_semi"
            )
        return monthly_arrays(amounts, "user_id", metric, high_water_mark, idle=None)

    patches = materialize(
        union_all(starmap(build_patch, loaded_metrics(arrays).items()))
    )
    changes = effective_patches(
        arrays.read(arrays.partitions_of(patches)), patches, "user_id"
    )
    arrays.merge(materialize(changes), partial(overlay_slots, key="user_id"))


def restate_datelists(users: Table, activity: DataFrame) -> None:
    """Add each missing active date to all stored snapshots on or after it, in a single write.

    Snapshots before the earliest missing date are untouched, and stored lists are not shuffled.
    """
    snapshot_dates = list_snapshot_periods(users)
    dates = F.col("dates_active")
    incoming = build_datelists(
        with_string_ids(activity.filter(F.col("date") <= snapshot_dates[-1])), "user_id"
    )
    existing = users.partition(snapshot_dates[-1]).select(
        "user_id", dates.alias("listed")
    )
    missing_dates = F.array_except(dates, concat_arrays(F.col("listed"))).alias(
        "dates_active"
    )
    diff = incoming.join(existing, "user_id", "left").select("user_id", missing_dates)
    additions, max_age_days = materialize_and_measure(
        diff.filter(F.size(dates) > 0),
        F.max(F.datediff(F.lit(snapshot_dates[-1]), F.array_min(dates))),
    )
    if max_age_days is None:
        return

    def build_snapshot(day: date) -> DataFrame:
        updates = additions.withColumn(
            "dates_active", F.filter(dates, lambda d: d <= day)
        )
        merged = merge_datelists(
            users.partition(day), updates.filter(F.size(dates) > 0), "user_id"
        )
        return merged.withColumn("date", F.lit(day))

    stale_dates = [
        day for day in snapshot_dates if (snapshot_dates[-1] - day).days <= max_age_days
    ]
    users.replace_partitions(
        union_all(map(build_snapshot, stale_dates)), zip(stale_dates), in_buckets=True
    )


def restate_late_hits(
    arrays: Table,
    users: Table,
    hits: DataFrame,
    counts: DataFrame,
    as_of: date,
    measures: Mapping[str, str] = METRICS,
) -> None:
    """Restate all stored metrics and the date lists for every user-day with a late hit.

    ``counts`` holds the total (``value``) and ``late`` number of ``hits`` per user and day. Slots
    are overwritten rather than incremented, so the merge is idempotent. This requires all hits for
    the affected days, so a source that does not reconcile with the stored counts is rejected.
    ``as_of`` must be the last loaded day, because the next snapshot is built from that day's.
    """
    metrics = loaded_metrics(arrays)
    high_water_marks = [
        metrics.get(SITE_HITS, date.min),
        *list_snapshot_periods(users)[-1:],
    ]
    if max(high_water_marks) > as_of:
        raise LoadOrderError(
            f"late hits cannot be merged as of {as_of}: later days are loaded"
        )
    if min(high_water_marks) < as_of:
        raise LoadOrderError(
            f"late hits cannot be merged before {as_of} has been loaded"
        )
    require_measures(metrics, measures)
    recounts = counts.filter((F.col("late") > 0) & (F.col("date") <= as_of))
    days = find_periods_with_data(recounts, "date", Spans.through(as_of))
    require_complete_days(
        arrays,
        counts,
        days,
        find_periods_with_data(counts.filter("value > late"), "date", days),
    )
    run_concurrently(
        recounts.sparkSession,
        partial(
            restate_slots,
            arrays,
            hits.filter(days.holds(F.col("date"))),
            recounts,
            measures,
        ),
        partial(restate_datelists, users, recounts),
    )


def _read_user_state(
    arrays: Table, users: Table, as_of: date, prefix: str
) -> DataFrame:
    """Read each user's stored monthly hit arrays, joined with their date list."""
    hits = arrays.read().filter(F.col("metric_name") == SITE_HITS)
    datelists = users.partition(as_of).selectExpr(
        "user_id AS id", f"dates_active AS {prefix}_dates"
    )
    return (
        hits.selectExpr("user_id", "month_start", f"metric_array AS {prefix}_array")
        .join(datelists, F.col("user_id").cast("string") == F.col("id"), "left")
        .drop("id")
    )


@load_job
def late_events_restatement(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    measures: Mapping[str, str] = METRICS,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge late-arriving hits into the stored arrays and date lists, and return the changes.

    A hit is late if its received date is after its event date. Missing tables are first
    bootstrapped from the on-time hits, reproducing the result of the daily loads. Days with a
    late hit are recomputed, so a source that is incomplete for any of them is rejected.
    """
    tables = Warehouse(spark, warehouse)
    arrays = tables.table(ARRAY_METRICS)
    users = tables.table(USERS_CUMULATED)
    hits = read_hits(spark, source)
    is_late = F.to_date("received_at") > F.col("date")
    daily_counts = materialize(
        hits.filter(F.col("date") <= as_of)
        .groupBy(USER_DAY)
        .agg(F.count("*").alias("value"), F.count_if(is_late).alias("late"))
    )
    on_time_counts = daily_counts.filter("value > late").withColumn(
        "value", F.expr("value - late")
    )
    bootstrap_tables(users, arrays, on_time_counts, as_of)

    before = materialize(_read_user_state(arrays, users, as_of, "old"))
    restate_late_hits(arrays, users, hits, daily_counts, as_of, measures)
    after = _read_user_state(arrays, users, as_of, "new")

    added_hits = array_sum(F.col("new_array")) - array_sum(
        concat_arrays(F.col("old_array"))
    )
    added_dates = F.array_except("new_dates", concat_arrays(F.col("old_dates")))
    added_this_month = F.filter(
        added_dates, lambda day: month_start(day) == F.col("month_start")
    )
    return (
        after.join(before, ["user_id", "month_start"], "left")
        .filter("new_array IS DISTINCT FROM old_array")
        .select(
            "user_id",
            "month_start",
            "old_array",
            "new_array",
            added_hits.cast("long").alias("late_hits"),
            added_this_month.alias("dates_added"),
        )
    )
