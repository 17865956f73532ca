"""Backfill and incremental load steps for the date lists and monthly metric arrays.

The date lists and each metric track the dates they actually cover. After any step, the stored data
equals a backfill of those dates, regardless of load order. A source must contain all hits for a
date or none. A date with no source rows never deletes data, and a skipped date remains a gap.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.datelist import (
    active_days,
    datelist_snapshot,
    datelist_step,
    replace_days,
)
from tallyhouse.operators.metric_arrays import (
    array_lengths,
    update_metric_arrays,
    monthly_arrays,
)
from tallyhouse.operators.quality import require_no_violations
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity.model import (
    METRICS,
    SITE_HITS,
    loaded_metrics,
    metric_amounts,
    metric_coverage,
    metric_progress,
    with_string_ids,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.coverage import (
    Coverage,
    backfill_progress,
    get_coverage,
    find_periods_with_data,
    list_snapshot_periods,
)
from tallyhouse.sources.tables import LoadOrderError, Progress, Table
from tallyhouse.spans import Spans

ONE_DAY = timedelta(days=1)


def bootstrap_datelists(users: Table, hits: DataFrame, day: date) -> None:
    """Backfill the date list snapshot for ``day`` from full history if the table has none."""
    if not users.partitions:
        snapshot_df = datelist_snapshot(with_string_ids(hits), "user_id", day)
        users.replace_partitions(
            snapshot_df,
            [[day]],
            lambda: backfill_progress(users, hits, "date", Spans.of(day)),
        )


def advance_datelists(users: Table, hits: DataFrame, days: Spans) -> None:
    """Write the date list snapshots for ``days`` and update all later snapshots in one write.

    Earlier snapshots are unchanged, and the stored date lists are not shuffled.
    """
    snapshot_dates, coverage, activity = (
        list_snapshot_periods(users),
        get_coverage(users),
        with_string_ids(hits),
    )
    latest_date = max(snapshot_dates, default=days.first - ONE_DAY)
    latest_df = users.partition(latest_date)
    if days == Spans.of(latest_date + ONE_DAY):
        users.replace_partitions(
            datelist_step(latest_df, activity, "user_id", days.last),
            zip(days),
            lambda: coverage.adding(
                days, find_periods_with_data(hits, "date", days)
            ).as_progress(),
            in_buckets=True,
        )
        return

    source_dates = find_periods_with_data(
        hits, "date", days | Spans.between(latest_date + ONE_DAY, days.last)
    )
    progress = coverage.adding(days, source_dates).as_progress()
    target_dates = [
        day for day in days if day > snapshot_dates[0] and day not in snapshot_dates
    ]
    target_dates += [
        day for day in snapshot_dates if source_dates and day >= source_dates.first
    ]
    if not target_dates:
        users.note(progress)
        return
    activity = materialize(
        active_days(activity.filter(source_dates.holds(F.col("date"))), "user_id")
    )

    def build_snapshot(day: date) -> DataFrame:
        base_df = (
            latest_df
            if day >= latest_date
            else users.partition(min(d for d in snapshot_dates if d >= day))
        )
        return replace_days(base_df, activity, "user_id", list(source_dates), day)

    users.replace_partitions(
        union_all(map(build_snapshot, target_dates)), zip(target_dates), progress, True
    )


def _metric_partitions(arrays: Table, metric: str) -> list[tuple[str, str]]:
    return [(month, name) for month, name in arrays.partitions if name == metric]


def rebuild_metric(
    arrays: Table, amounts: DataFrame, metric: str, end_date: date
) -> None:
    """Rebuild one metric from all ``amounts`` through ``end_date``, leaving others unchanged."""

    def build_progress() -> Progress:
        coverage = Coverage.of_history(amounts, "date", end_date)
        return metric_progress(metric_coverage(arrays) | {metric: coverage})

    arrays_df = monthly_arrays(amounts, "user_id", metric, end_date)
    arrays.replace_partitions(
        arrays_df, _metric_partitions(arrays, metric), build_progress
    )


def bootstrap_metric(
    arrays: Table, amounts: DataFrame, metric: str, end_date: date
) -> None:
    """Backfill a metric from full history if it has never been loaded."""
    if metric not in loaded_metrics(arrays) and not _metric_partitions(arrays, metric):
        rebuild_metric(arrays, amounts, metric, end_date)


def bootstrap_tables(
    users: Table, arrays: Table, hit_counts: DataFrame, day: date
) -> None:
    """Backfill the date lists and hit arrays through ``day``, skipping any that already exist."""
    run_concurrently(
        users.spark,
        lambda: bootstrap_datelists(users, hit_counts, day),
        lambda: bootstrap_metric(arrays, hit_counts, SITE_HITS, day),
    )


def advance_metric(arrays: Table, amounts: DataFrame, metric: str, days: Spans) -> None:
    """Update an existing metric's arrays for ``days`` and any dates skipped since its last load.

    Only the affected monthly partitions are read and rewritten.
    """
    coverage = metric_coverage(arrays)
    if metric not in coverage:
        raise LoadOrderError(f"no batch load has stored {metric} in {arrays.spec.name}")
    high_watermark = coverage[metric].loaded.last
    new_dates = Spans.between(high_watermark + ONE_DAY, days.last)
    backfill_dates = find_periods_with_data(amounts, "date", days - new_dates)

    def build_progress() -> Progress:
        source_dates = backfill_dates | find_periods_with_data(
            amounts, "date", new_dates
        )
        return metric_progress(
            coverage | {metric: coverage[metric].adding(days, source_dates)}
        )

    partitions, updated_dfs = [], []
    for month, month_dates in groupby(
        backfill_dates | new_dates, lambda day: day.replace(day=1)
    ):
        partitions.append([month, metric])
        end_date = min(
            (month + 31 * ONE_DAY).replace(day=1) - ONE_DAY,
            max(high_watermark, days.last),
        )
        existing_df = arrays.read(partitions[-1:])
        updated_dfs.append(
            update_metric_arrays(
                existing_df, amounts, "user_id", metric, end_date, list(month_dates)
            )
        )
    if updated_dfs:
        arrays.replace_partitions(union_all(updated_dfs), partitions, build_progress)
    else:
        arrays.note(build_progress())


def require_measures(
    metrics: Mapping[str, object], measures: Mapping[str, str]
) -> None:
    """Raise ``LoadOrderError`` if any of the stored ``metrics`` is missing from ``measures``."""
    if undefined_metrics := [metric for metric in metrics if metric not in measures]:
        raise LoadOrderError(
            f"no measure is given for the stored {', '.join(undefined_metrics)}"
        )


def advance_metrics(
    arrays: Table, hits: DataFrame, days: Spans, measures: Mapping[str, str] = METRICS
) -> Spans:
    """Load the ``days`` missing from each stored metric and return the dates loaded."""
    coverage_by_metric = metric_coverage(arrays)
    loaded_dates = Spans()
    if not coverage_by_metric:
        raise LoadOrderError(f"no batch load has stored a metric in {arrays.spec.name}")
    pending = {
        metric: coverage.due(days, hits, "date")
        for metric, coverage in coverage_by_metric.items()
    }
    pending = {metric: dates for metric, dates in pending.items() if dates}
    require_measures(pending, measures)
    for metric, dates in pending.items():
        advance_metric(arrays, metric_amounts(hits, metric, measures), metric, dates)
        loaded_dates |= dates
    return loaded_dates


def require_full_arrays(arrays: Table, since: date) -> None:
    """Raise unless every array from the month of ``since`` on has one element per loaded day."""
    watermark_entries = [
        F.lit(part) for entry in loaded_metrics(arrays).items() for part in entry
    ]
    end_date = F.least(
        F.last_day("month_start"),
        F.create_map(*watermark_entries)[F.col("metric_name")],
    )
    recent_df = arrays.read().filter(F.col("month_start") >= since.replace(day=1))
    lengths = array_lengths(recent_df, ["metric_name", "month_start"])
    require_no_violations(
        lengths.filter(F.col("array_length") != F.day(end_date)),
        "arrays have wrong lengths",
    )
