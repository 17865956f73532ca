"""Parse and ingest raw web event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.dates import strict_timestamp
from tallyhouse.functions.text import csv_fields, whole_number
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import SOURCE_COLUMNS, read_source
from tallyhouse.sources.tables import TableSpec, Warehouse

# The fields of a log line, in order. Every log file starts with these names as a header.
LOG_FIELDS = ("user_id", "event_time", "host", "url", "referrer")

LOGGED_EVENTS = TableSpec(
    name="logged_events",
    columns={
        "line_id": "bigint",
        **{name: SOURCE_COLUMNS["web_events"][name] for name in LOG_FIELDS},
    },
    key=("line_id",),
)

REJECTED_LINES = TableSpec(
    name="rejected_log_lines",
    columns=SOURCE_COLUMNS["event_log_lines"] | {"reject_reason": "string"},
    key=("line_id",),
)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add the first applicable ``reject_reason``.

    Empty lines and headers are dropped. Malformed input never raises an error.
    """
    data_lines = lines.filter(~F.col("raw_line").isin("", ",".join(LOG_FIELDS)))
    fields = F.col("_fields")
    raw_columns = {name: F.get(fields, index) for index, name in enumerate(LOG_FIELDS)}
    typed_columns = raw_columns | {
        "user_id": whole_number(raw_columns["user_id"]),
        "event_time": strict_timestamp(raw_columns["event_time"]),
    }
    reject_reason = (
        F.when(fields.isNull(), "bad_fields")
        .when(raw_columns["user_id"].isNotNull() & F.isnull("user_id"), "bad_user_id")
        .when(F.isnull("event_time"), "bad_event_time")
    )
    return (
        data_lines.withColumn("_fields", csv_fields(F.col("raw_line"), len(LOG_FIELDS)))
        .withColumns(typed_columns)
        .withColumn("reject_reason", reject_reason)
        .drop("_fields")
    )


@load_job
def event_log_ingest(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load CSV web logs as typed events and quarantine invalid lines with a reject reason."""
    tables = Warehouse(spark, warehouse)
    events = tables.table(LOGGED_EVENTS)
    quarantine = tables.table(REJECTED_LINES)
    is_rejected = F.isnotnull("reject_reason")
    lines = parse_log_lines(read_source(spark, source, "event_log_lines"))
    parsed = materialize(
        lines.withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
    )
    run_concurrently(
        spark,
        lambda: events.overwrite(parsed.filter(~is_rejected)),
        lambda: quarantine.overwrite(parsed.filter(is_rejected)),
    )
    reject_reasons = quarantine.read().select("line_id", "reject_reason")
    return events.read().unionByName(reject_reasons, allowMissingColumns=True)
