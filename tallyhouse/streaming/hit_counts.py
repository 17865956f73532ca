"""Add streamed hit counts to the monthly arrays exactly once.

An upsert rewrites every file that contains an affected user, and even a few users can span all
files of a month. A stream of small batches can therefore buffer its counts in a staging table
until there are enough to justify an upsert.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.metric_arrays import add_slots, monthly_arrays
from tallyhouse.plans.activity.model import ARRAY_METRICS, SITE_HITS, loaded_metrics
from tallyhouse.scratch import cached
from tallyhouse.sources.changelog import (
    MAX_UNCOMPACTED_COMMITS,
    COMMIT_SEQ_COLUMN,
    next_commit_seq,
)
from tallyhouse.sources.tables import LoadOrderError, Table, TableSpec, Warehouse
from tallyhouse.streaming.sinks import ORIGIN_COLUMN

# The source files (or micro-batches, for non-file sources) counted by each commit.
COUNTED_ORIGINS = TableSpec(
    name="array_metrics_origins",
    columns={ORIGIN_COLUMN: "string", COMMIT_SEQ_COLUMN: "bigint"},
    partition_by=(COMMIT_SEQ_COLUMN,),
)

PENDING_HITS = TableSpec(
    name="array_metrics_held_back",
    columns={
        "user_id": "decimal(38,0)",
        "date": "date",
        "value": "bigint",
        COMMIT_SEQ_COLUMN: "bigint",
    },
    partition_by=(COMMIT_SEQ_COLUMN,),
)


def _read_unmerged_hits(arrays_table: Table, pending_table: Table) -> DataFrame:
    return (
        pending_table.read()
        .filter(F.col(COMMIT_SEQ_COLUMN) >= next_commit_seq(arrays_table))
        .drop(COMMIT_SEQ_COLUMN)
    )


class HitCounter:
    """Accumulates batches of hit counts with a ``value`` per ``origin``, ``user_id`` and ``date``.

    Counts are buffered while they would update less than the ``hold_back`` fraction of the arrays
    in the affected months, up to a fixed number of commits.
    """

    def __init__(self, warehouse: Warehouse, hold_back: float = 0.0):
        self._arrays, self._origins, self._held_back = map(
            warehouse.table, (ARRAY_METRICS, COUNTED_ORIGINS, PENDING_HITS)
        )
        self._share = hold_back
        self._require_own_counts()

    def add(self, counts_df: DataFrame) -> None:
        """Add a batch of counts, skipping origins already processed by an earlier commit."""
        self._require_own_counts()
        arrays_table = self._arrays
        pending_table = self._held_back
        commit_seq = max(next_commit_seq(arrays_table), next_commit_seq(pending_table))
        new_df = counts_df.join(
            self._origins.read().filter(F.col(COMMIT_SEQ_COLUMN) < commit_seq),
            ORIGIN_COLUMN,
            "left_anti",
        )
        new_df = new_df.withColumn(COMMIT_SEQ_COLUMN, F.lit(commit_seq))
        self._origins.replace_partitions(
            new_df.select(ORIGIN_COLUMN, COMMIT_SEQ_COLUMN).distinct(), [[commit_seq]]
        )

        unmerged_df = _read_unmerged_hits(arrays_table, pending_table).unionByName(
            new_df.drop(ORIGIN_COLUMN, COMMIT_SEQ_COLUMN)
        )
        with cached(monthly_arrays(unmerged_df, "user_id", SITE_HITS)) as increments_df:
            if (
                self._share
                and commit_seq < next_commit_seq(arrays_table) + MAX_UNCOMPACTED_COMMITS
                and self._are_few(increments_df)
            ):
                pending_table.append(
                    new_df.hint("rebalance"), {COMMIT_SEQ_COLUMN: commit_seq}
                )
                return
            arrays_table.merge(
                increments_df,
                partial(add_slots, key="user_id"),
                {COMMIT_SEQ_COLUMN: commit_seq},
            )
        if pending_table.exists:
            pending_table.drop()

    def _are_few(self, increments_df: DataFrame) -> bool:
        affected_months_df = self._arrays.read(
            self._arrays.partitions_of(increments_df)
        )
        return increments_df.count() < self._share * affected_months_df.count()

    def _require_own_counts(self) -> None:
        if SITE_HITS in loaded_metrics(self._arrays):
            raise LoadOrderError(
                f"batch loads feed {SITE_HITS}, so a stream must not add to it"
            )


def read_current_arrays(warehouse: Warehouse) -> DataFrame:
    """Return the stored monthly arrays merged with any hits still buffered by the stream."""
    arrays_table, pending_table = (
        warehouse.stored(spec, False) for spec in (ARRAY_METRICS, PENDING_HITS)
    )
    if not pending_table.exists or SITE_HITS in loaded_metrics(arrays_table):
        return arrays_table.read()
    pending_df = monthly_arrays(
        _read_unmerged_hits(arrays_table, pending_table), "user_id", SITE_HITS
    )
    return add_slots(arrays_table.read(), pending_df, "user_id")
