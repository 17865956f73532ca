"""Merge-on-read changelogs for keyed tables whose updates are scattered across files.

An upsert rewrites every file containing one of its keys, and a few user ids can touch every file.
Instead, each *commit* appends only its own rows, and a view merges each key's rows into its
current state. Periodic compaction bounds the number of rows per key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Table, TableSpec, Warehouse

COMMIT_SEQ_COLUMN = "turn"
MAX_UNCOMPACTED_COMMITS = 32
# The base (oldest) commit holds most rows; rewrite it only once deltas reach this fraction of them.
COMPACTION_RATIO = 0.25


def next_commit_seq(table: Table) -> int:
    """Return the table's next commit sequence number, starting at 1."""
    return table.progress.get(COMMIT_SEQ_COLUMN, 0) + 1


def first_value_aggregates(*names: str) -> dict[str, str]:
    """Return SQL aggregates that keep each column's value from the key's earliest commit."""
    return {name: f"min_by({name}, {COMMIT_SEQ_COLUMN})" for name in names}


@dataclass(frozen=True)
class ChangelogSpec:
    """Schema and key of a changelog view. Non-key columns take the latest value, as in an upsert.

    ``combined`` overrides this per column with a custom SQL aggregate, such as a sum or union.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    combined: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> TableSpec:
        """The spec of the view's backing table."""
        columns = {**self.columns, COMMIT_SEQ_COLUMN: "bigint"}
        key = (*self.key, COMMIT_SEQ_COLUMN)
        return TableSpec(
            f"{self.name}_log", columns, key, partition_by=(COMMIT_SEQ_COLUMN,)
        )

    @property
    def aggregates(self) -> list[str]:
        """The SQL aggregate expressions for the view's non-key columns."""
        value_columns = [name for name in self.columns if name not in self.key]
        defaults = {
            name: f"max_by({name}, {COMMIT_SEQ_COLUMN})" for name in value_columns
        }
        return [
            f"{expr} AS {name}" for name, expr in {**defaults, **self.combined}.items()
        ]


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read view defined by ``spec`` and backed by ``table``."""

    spec: ChangelogSpec
    table: Table
    max_turns: int = MAX_UNCOMPACTED_COMMITS

    @classmethod
    def open(cls, warehouse: Warehouse, spec: ChangelogSpec) -> "ChangeLog":
        """Open a changelog for writing."""
        return cls(spec, warehouse.table(spec.table))

    @classmethod
    def stored(cls, warehouse: Warehouse, spec: ChangelogSpec) -> "ChangeLog":
        """Open a changelog for reading. A changelog with no commits reads as empty."""
        return cls(spec, warehouse.stored(spec.table, required=False))

    def read(self) -> DataFrame:
        """Return the current row for each key. Key predicates are pushed down to the file scan."""
        return self._combined(self._turns())

    def register(self, database: str = "default") -> None:
        """Register the view and its table in the Spark catalog. Both reflect later commits."""
        spec = self.spec
        table = f"{database}.{self.table.spec.name}"
        key = ", ".join(self.spec.key)
        self.table.register(table)
        self.table.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{spec.name} AS "
            f"SELECT {key}, {', '.join(spec.aggregates)} FROM {table} GROUP BY {key}"
        )

    def append(self, changes: DataFrame) -> None:
        """Commit ``changes`` (at most one row per key). Existing rows are read only to compact."""
        seq = next_commit_seq(self.table)
        df = changes.hint("rebalance").sortWithinPartitions(*self.spec.key)
        self.table.append(
            df.withColumn(COMMIT_SEQ_COLUMN, F.lit(seq)), {COMMIT_SEQ_COLUMN: seq}
        )
        if len(commits := self._turns()) > self.max_turns:
            base_count, delta_count = (
                self.table.read(zip(seqs)).count()
                for seqs in (commits[:1], commits[1:])
            )
            self._fold(
                commits if delta_count >= COMPACTION_RATIO * base_count else commits[1:]
            )

    def fold(self) -> None:
        """Compact all commits, leaving one row per key in the backing table."""
        self._fold(self._turns())

    def _fold(self, commits: Sequence[int]) -> None:
        if len(commits) > 1:
            merged_df = self._combined(commits).sortWithinPartitions(*self.spec.key)
            compacted_df = merged_df.withColumn(COMMIT_SEQ_COLUMN, F.lit(commits[0]))
            self.table.replace_partitions(compacted_df, dropped=zip(commits))

    def _turns(self) -> list[int]:
        return sorted(int(seq) for (seq,) in self.table.partitions)

    def _combined(self, commits: Sequence[int]) -> DataFrame:
        """Merge commits, grouping only changed keys. If those are broadcast, no others shuffle."""
        key = list(self.spec.key)
        columns = list(self.spec.columns)
        base_df = self.table.read(zip(commits[:1]))
        if len(commits) < 2:
            return base_df.select(columns)
        delta_df = self.table.read(zip(commits[1:]))
        versions_df = base_df.join(delta_df, key, "left_semi").unionByName(delta_df)
        merged_df = versions_df.groupBy(key).agg(*map(F.expr, self.spec.aggregates))
        return (
            base_df.join(delta_df, key, "left_anti")
            .select(columns)
            .unionByName(merged_df)
        )
