"""Hit deduplication, sessionization and funnel analysis."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job, load_job
from tallyhouse.functions.dates import to_epoch_micros
from tallyhouse.functions.json import json_object
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.journeys import funnel, sessionize
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import count_and_skew, tasks_for
from tallyhouse.plans.activity.model import read_hits
from tallyhouse.scratch import materialize_and_count
from tallyhouse.sources.raw import SOURCE_COLUMNS, read_source
from tallyhouse.sources.tables import PrepartitionedCombiner, TableSpec, Warehouse
from tallyhouse.spans import Spans

# Deduplication key: rows that match on all of these columns are deliveries of the same hit.
HIT_FIELDS = ("user_id", "event_time", "host", "url", "referrer")

HIT_FACT = TableSpec(
    name="fct_hits",
    columns={
        "hit_id": "binary",
        **{name: SOURCE_COLUMNS["web_events"][name] for name in HIT_FIELDS},
        "dim_event_date": "date",
        "dim_host": "string",
        "dim_path": "string",
        "first_received_at": "timestamp_ntz",
        "last_received_at": "timestamp_ntz",
        "m_deliveries": "bigint",
    },
    key=("event_time", "hit_id"),
    partition_by=("dim_event_date",),
)

REJECTED_HITS = TableSpec(
    name="rejected_hits",
    columns=SOURCE_COLUMNS["web_events"] | {"reject_reason": "string"},
)

USER_SESSIONS = TableSpec(
    name="user_sessions",
    columns={
        "user_id": "decimal(38,0)",
        "session_no": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "entry_url": "string",
        "exit_url": "string",
        "hits": "bigint",
    },
    key=("user_id", "session_no"),
)


def _with_derived_columns(hits_df: DataFrame) -> DataFrame:
    """Add the fact table columns derived from ``HIT_FIELDS``."""
    hash_cols = [
        to_epoch_micros(F.col(name)) if name == "event_time" else name
        for name in HIT_FIELDS
    ]
    derived_cols = {
        "hit_id": F.unhex(F.sha2(json_object(*hash_cols), 256).substr(1, 32)),
        "dim_event_date": F.to_date("event_time"),
        "dim_host": ascii_lower(F.col("host")),
        "dim_path": F.regexp_extract("url", "^[^?#]*", 0),
    }
    return hits_df.withColumns(derived_cols)


def _to_fact_rows(events_df: DataFrame) -> DataFrame:
    """Map each event to a fact row. There is no shuffle, so the result is cheap to recompute."""
    received_exprs = [
        f"received_at AS {bound}_received_at" for bound in ("first", "last")
    ]
    return _with_derived_columns(
        events_df.selectExpr(*HIT_FIELDS, *received_exprs, "1L AS m_deliveries")
    )


def _receipt_spans(events_df: DataFrame) -> Spans:
    """Return the min-to-max ``received_at`` range of each ingestion date, in epoch microseconds."""
    micros = to_epoch_micros(F.col("received_at"))
    daily_bounds_df = events_df.groupBy(F.to_date("received_at")).agg(
        F.min(micros), F.max(micros)
    )
    return Spans.covering(span for _, *span in daily_bounds_df.collect())


def _merge_deliveries(
    stored: DataFrame, deliveries: DataFrame, loaded: Spans
) -> DataFrame:
    """Merge deliveries into stored hits, skipping those already counted in a ``loaded`` span.

    A single range shuffle on event time serves both the aggregation and the write. Derived columns
    are added after the shuffle.
    """
    counted_df = stored.selectExpr(
        "hit_id AS counted_id",
        "first_received_at AS since",
        "last_received_at AS until",
    )
    received_at = F.col("first_received_at")
    in_loaded_span = loaded.holds(to_epoch_micros(received_at)).eqNullSafe(True)
    is_counted = F.expr(
        "hit_id = counted_id AND first_received_at BETWEEN since AND until"
    )
    uncounted_df = deliveries.filter(in_loaded_span).join(
        counted_df, is_counted, "left_anti"
    )
    agg_funcs = {
        "first_received_at": F.min,
        "last_received_at": F.max,
        "m_deliveries": F.sum,
    }
    combined_df = union_all(
        [stored, uncounted_df, deliveries.filter(~in_loaded_span)]
    ).select(*HIT_FIELDS, *agg_funcs)

    def aggregate_hits(df: DataFrame) -> DataFrame:
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        return df.groupBy(*HIT_FIELDS).agg(*agg_exprs)

    # A hit too large for one task shows up in the per-minute counts and triggers pre-aggregation.
    minute = F.floor(to_epoch_micros(F.col("event_time")) / 60_000_000)
    row_count, is_skewed = count_and_skew(stored.unionByName(deliveries), [minute])
    num_partitions = tasks_for(combined_df.sparkSession, row_count)
    range_cols = dict.fromkeys(["event_time", *HIT_FIELDS])
    hits_df = aggregate_hits(
        (aggregate_hits(combined_df) if is_skewed else combined_df).repartitionByRange(
            num_partitions, *range_cols
        )
    )
    return _with_derived_columns(hits_df).sortWithinPartitions(
        *HIT_FACT.partition_by, *HIT_FACT.key
    )


def load_hits(events_df: DataFrame, warehouse: Warehouse) -> None:
    """Merge incoming events into the hit fact table, quarantining those with no event time.

    For each ingestion date, a batch must contain all rows between its earliest and latest
    ``received_at``. The fact table records these spans, so batches can arrive in any order and
    overlap without double counting.
    """
    has_event_time = F.isnotnull("event_time")
    rejects_table = warehouse.table(REJECTED_HITS)
    invalid_df = events_df.filter(~has_event_time).withColumn(
        "reject_reason", F.lit("no_event_time")
    )
    new_rejects_df, reject_count = materialize_and_count(
        invalid_df.exceptAll(rejects_table.read())
    )
    if reject_count:
        rejects_table.append(new_rejects_df)
    fact_table = warehouse.table(HIT_FACT)
    incoming_spans = _receipt_spans(events_df)
    loaded_spans = Spans.from_text(fact_table.progress.get("received", []), int)
    fact_table.merge(
        _to_fact_rows(events_df.filter(has_event_time)),
        PrepartitionedCombiner(
            partial(_merge_deliveries, loaded=incoming_spans & loaded_spans)
        ),
        {"received": (loaded_spans | incoming_spans).as_text()},
    )


@load_job
def hit_fact_load(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2023, 2, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Load one row per hit, deduplicating across batches and quarantining invalid rows.

    Rows received before ``cutoff`` are loaded in one batch, and the rest in a second.
    """
    events_df = read_source(spark, source, "web_events")
    tables = Warehouse(spark, warehouse)
    is_before_cutoff = F.to_date("received_at") < cutoff
    load_hits(events_df.filter(is_before_cutoff), tables)
    load_hits(events_df.filter(~is_before_cutoff), tables)
    return tables.table(HIT_FACT).read().drop("hit_id", "last_received_at")


@load_job
def user_sessions_load(
    spark: SparkSession,
    source: str,
    pause_minutes: int = 30,
    warehouse: str | None = None,
) -> DataFrame:
    """Sessionize each user's hits by inactivity timeout and store one row per session."""
    timeout = timedelta(minutes=pause_minutes)
    table = Warehouse(spark, warehouse).table(USER_SESSIONS)
    table.overwrite(
        sessionize(
            read_hits(spark, source), "user_id", "event_time", "url", timeout
        ).selectExpr(
            "*",
            "first.event_time AS session_start",
            "last.event_time AS session_end",
            "first.url AS entry_url",
            "last.url AS exit_url",
        )
    )
    return table.read()


@job
def signup_funnel(
    spark: SparkSession,
    source: str,
    steps: tuple[str, ...] = ("/", "/signup", "/login"),
    hours: int = 168,
) -> DataFrame:
    """Compute conversion and time to convert through the page ``steps`` for each daily cohort."""
    hits_df = read_hits(spark, source)
    return funnel(
        hits_df, "user_id", "event_time", "url", steps, timedelta(hours=hours)
    )
