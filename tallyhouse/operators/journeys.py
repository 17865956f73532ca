"""Sessionization and funnel analysis of user events. Timestamps are timezone-naive.

Window functions never run over a user's raw events, because a crawler may have billions of them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_epoch_micros
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize

MICROSECOND = timedelta(microseconds=1)


def sessionize(
    events: DataFrame, key: str, time_col: str, page_col: str, max_gap: timedelta
) -> DataFrame:
    """Split each key's events into sessions wherever the inactivity gap exceeds ``max_gap``.

    Each session has a 1-based ``session_no``, a ``hits`` count, and its ``first`` and ``last``
    event as (time, page) structs. Events are pre-aggregated into time buckets of width ``max_gap``.
    A session boundary cannot fall inside a bucket, and the time range bounds the buckets per key.
    """
    gap_micros = max_gap // MICROSECOND
    visit = F.struct(time_col, page_col)
    bucket_start = to_epoch_micros(F.col(time_col)) - F.pmod(
        to_epoch_micros(F.col(time_col)), F.lit(gap_micros + 1)
    )
    buckets = events.groupBy(key, bucket_start.alias("_span")).agg(
        F.min(visit).alias("first"),
        F.max(visit).alias("last"),
        F.count("*").alias("hits"),
    )
    window = Window.partitionBy(key).orderBy("_span")
    start, end = (to_epoch_micros(F.col(name)[time_col]) for name in ("first", "last"))
    session_no = F.sum(
        F.when(start - F.lag(end).over(window) <= gap_micros, 0).otherwise(1)
    )
    session_aggs = {"first": F.min, "last": F.max, "hits": F.sum}
    return (
        buckets.withColumn("session_no", session_no.over(window))
        .groupBy(key, "session_no")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in session_aggs.items()])
    )


def funnel(
    events: DataFrame,
    key: str,
    time_col: str,
    page_col: str,
    steps: Sequence[str],
    conversion_window: timedelta,
) -> DataFrame:
    """Compute ``users``, conversion rate and mean elapsed time per ``entry_date`` and ``step_no``.

    Each key enters the funnel once, at its earliest event for the first step. It reaches each later
    step at the earliest matching event that is strictly after the previous step and within
    ``conversion_window`` of entry.
    """
    funnel_events = events.filter(F.col(page_col).isin(list(steps))).select(
        key, time_col, page_col
    )
    visits = materialize(funnel_events.toDF("key", "time", "page").distinct())
    entries_by_key = visits.filter(F.col("page") == steps[0]).groupBy("key")
    reached_at = F.min("time").alias("reached")
    step_lookups = [
        Lookup.stored(entries_by_key.agg(F.min("time").alias("entry"), reached_at))
    ]
    for step in steps[1:]:
        elapsed_micros = to_epoch_micros(F.col("time")) - to_epoch_micros(
            F.col("entry")
        )
        in_window = (F.col("time") > F.col("reached")) & (
            elapsed_micros <= conversion_window // MICROSECOND
        )
        conversions = (
            step_lookups[-1]
            .join_to(visits.filter(F.col("page") == step), ["key"])
            .filter(in_window)
        )
        step_lookups.append(
            Lookup.stored(conversions.groupBy("key", "entry").agg(reached_at))
        )

    elapsed_seconds = (
        to_epoch_micros(F.col("reached")) - to_epoch_micros(F.col("entry"))
    ) / 1e6
    step_stats = [
        lookup.rows.groupBy(F.to_date("entry").alias("entry_date"))
        .agg(F.count("*").alias("users"), F.avg(elapsed_seconds).alias("mean_seconds"))
        .withColumn("step_no", F.lit(step_no))
        for step_no, lookup in enumerate(step_lookups, 1)
    ]
    all_steps = step_stats[0].select(
        "entry_date", F.col("users").alias("entered"), F.posexplode(F.lit(list(steps)))
    )
    user_count = F.coalesce("users", F.lit(0))
    return (
        all_steps.withColumn("step_no", F.col("pos") + 1)
        .join(union_all(step_stats), ["entry_date", "step_no"], "left")
        .select(
            "entry_date",
            "step_no",
            F.col("col").alias(f"step_{page_col}"),
            user_count.alias("users"),
            (user_count / F.col("entered")).alias("conversion"),
            "mean_seconds",
        )
    )
