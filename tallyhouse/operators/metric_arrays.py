"""Reduced fact tables with one ``metric_array`` per key, ``month_start`` and ``metric_name``.

Slot *i* holds the value for day *i* of the month, or 0 if there was no activity. Slots are indexed
by date rather than appended, so reloading or skipping a day cannot shift the days after it.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_sum, concat_arrays, element
from tallyhouse.functions.dates import month_start

MAX_DAYS_IN_MONTH = 31


def daily_metric(activity: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate activity to one ``value`` per key and ``date``."""
    return activity.groupBy(key, "date").agg(agg_expr.alias("value"))


def monthly_arrays(
    facts: DataFrame,
    key: str,
    metric_name: str,
    end_date: date | None = None,
    idle: float | None = 0.0,
) -> DataFrame:
    """Sum each row's ``value`` into the slot for its ``date``, in a single shuffle.

    Arrays end at ``end_date`` (inclusive) or at month end, whichever is earlier. Missing days are
    filled with ``idle``; pass None to build a patch for ``overlay_slots``.
    """
    if end_date is not None:
        facts = facts.filter(F.col("date") <= end_date)
    # One fixed sum per day keeps this a code-generated hash aggregate, unlike collect_list.
    daily_sums = [
        F.expr(f"sum(if(day = {day}, value, NULL))")
        for day in range(1, MAX_DAYS_IN_MONTH + 1)
    ]
    fill_value = F.lit(idle)
    slots = F.array(*[F.coalesce(total, fill_value) for total in daily_sums])
    length = F.dayofmonth(F.least(F.last_day("month_start"), F.lit(end_date)))
    return (
        facts.withColumns(
            {"day": F.dayofmonth("date"), "value": F.col("value").cast("double")}
        )
        .groupBy(key, month_start(F.col("date")).alias("month_start"))
        .agg(
            F.lit(metric_name).alias("metric_name"),
            F.slice(slots, 1, length).alias("metric_array"),
        )
    )


def update_metric_arrays(
    stored: DataFrame,
    facts: DataFrame,
    key: str,
    metric_name: str,
    load_date: date,
    update_dates: Sequence[date] = (),
) -> DataFrame:
    """Return one month of a metric, with the ``load_date`` slot set to that day's total ``value``.

    If ``update_dates`` in the same month are given, their slots are set instead, and ``load_date``
    only determines the minimum array length. All output arrays have the same length. Reloading an
    earlier day preserves the later slots.
    """
    update_dates, month = list(update_dates or [load_date]), F.lit(
        load_date.replace(day=1)
    )
    existing = stored.filter(
        (F.col("month_start") == month) & (F.col("metric_name") == metric_name)
    )
    stored_length = existing.agg(F.max(F.array_size("metric_array"))).scalar()
    slots = F.sequence(F.lit(1), F.greatest(stored_length, F.lit(load_date.day)))

    def get_slot_value(slot: Column) -> Column:
        position = F.array_position(F.lit([dt.day for dt in update_dates]), slot).cast(
            "int"
        )
        new_value = F.when(position > 0, element(F.col("_new"), position))
        return F.coalesce(
            new_value.otherwise(element(F.col("metric_array"), slot)), F.lit(0.0)
        )

    daily_sums = [f"sum(if(day(date) = {dt.day}, value, NULL))" for dt in update_dates]
    date_filter = F.col("date").between(min(update_dates), max(update_dates)) & F.col(
        "date"
    ).isin(update_dates)
    facts_by_key = facts.filter(date_filter).groupBy(key)
    joined = existing.join(
        facts_by_key.agg(F.array(*map(F.expr, daily_sums)).alias("_new")), key, "full"
    )
    return joined.withColumn("_slots", slots).select(
        key,
        month.alias("month_start"),
        F.lit(metric_name).alias("metric_name"),
        F.transform("_slots", get_slot_value).alias("metric_array"),
    )


def _merge_slots(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    join_keys = [key, "month_start", "metric_name"]
    incoming = updates.select(*join_keys, F.col("metric_array").alias("_new"))
    merged = F.zip_with(
        concat_arrays(F.col("metric_array")), concat_arrays(F.col("_new")), merge_fn
    )
    return stored.join(incoming, join_keys, "full").select(
        *join_keys, merged.alias("metric_array")
    )


def overlay_slots(stored: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Upsert patches, overwriting only the slots where the patch is non-null. Idempotent."""
    return _merge_slots(
        stored, patches, key, lambda old, new: F.coalesce(new, old, F.lit(0.0))
    )


def effective_patches(stored: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Return the patches for which ``overlay_slots`` would update or insert a row."""
    join_keys = [key, "month_start", "metric_name"]
    existing = stored.select(*join_keys, F.col("metric_array").alias("_old"))
    change_flags = F.zip_with(
        "metric_array",
        concat_arrays(F.col("_old")),
        lambda new, old: new.isNotNull() & ~new.eqNullSafe(old),
    )
    return (
        patches.join(existing, join_keys, "left")
        .filter(F.array_max(change_flags))
        .drop("_old")
    )


def add_slots(stored: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Add ``increments`` element-wise to the stored arrays, inserting new keys."""
    return _merge_slots(
        stored, increments, key, lambda old, new: F.coalesce(old + new, old, new)
    )


def array_lengths(arrays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``array_length``. A month should have only one length."""
    length = F.array_size("metric_array").alias("array_length")
    return arrays.groupBy(*group_cols, length).agg(F.count("*").alias("row_count"))


def sum_arrays(arrays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum arrays of any length element-wise. The result is as long as the longest input."""
    slots = arrays.select(
        *group_cols, F.posexplode("metric_array").alias("slot", "value")
    )
    slot_sums = slots.groupBy(*group_cols, "slot").agg(F.sum("value").alias("value"))
    sorted_slots = F.sort_array(F.collect_list(F.struct("slot", "value")))
    return slot_sums.groupBy(*group_cols).agg(
        sorted_slots["value"].alias("metric_array")
    )


def arrays_to_daily(arrays: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode the arrays into one row per slot, with its ``date`` and ``value``."""
    slots = arrays.select(
        *id_cols, "month_start", F.posexplode("metric_array").alias("slot", "value")
    )
    return slots.select(
        *id_cols, F.date_add("month_start", "slot").alias("date"), "value"
    )


def month_over_month(arrays: DataFrame, key: str) -> DataFrame:
    """Return each array's ``total``, earliest ``peak`` and the previous calendar month's total."""
    values = F.col("metric_array")
    peak_slot = F.array_position(values, F.array_max(values)).cast("int")
    monthly_stats = arrays.select(
        key,
        "month_start",
        "metric_name",
        array_sum(values).alias("total"),
        F.date_add("month_start", peak_slot - 1).alias("peak_date"),
        F.array_max(values).alias("peak"),
    )
    window = Window.partitionBy(key, "metric_name").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_total = F.when(is_consecutive, F.lag("total").over(window)).otherwise(0.0)
    return monthly_stats.withColumn("previous_total", previous_total)
