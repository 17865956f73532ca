"""Track which periods (seasons or days) have been loaded into a table.

A table's latest period does not imply that earlier ones are present, as a load may have skipped
them. Each load therefore records its periods in the bookmarks, which are committed with the data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import LoadOrderError, Progress, Table
from tallyhouse.spans import Point, Spans

PERIOD_TYPES = {"int": int, "date": date.fromisoformat}


def find_periods_with_data(rows: DataFrame, column: str, candidates: Spans) -> Spans:
    """Return the candidate periods that have rows. Collects at most one row per calendar period."""
    if not candidates:
        return candidates
    periods_df = rows.select(column).filter(candidates.holds(F.col(column))).distinct()
    return Spans.of(*[period for (period,) in periods_df.collect()])


@dataclass(frozen=True)
class Coverage:
    """The periods that have been ``loaded``, and the subset that contained rows (``filled``).

    A period loaded with no rows does not count as a gap. Its source may have been incomplete,
    though, so it needs reloading as soon as a source has rows for it.
    """

    loaded: Spans = Spans()
    filled: Spans = Spans()

    @classmethod
    def of_history(cls, rows: DataFrame, column: str, end_period: Point) -> "Coverage":
        """Return the coverage of a table built from all ``rows`` through ``end_period``."""
        history = Spans.through(end_period)
        return cls(history, find_periods_with_data(rows, column, history))

    @classmethod
    def from_text(cls, record: Mapping, parse: Callable[[str], Point]) -> "Coverage":
        """Deserialize the output of ``as_text``."""
        return cls(
            **{name: Spans.from_text(spans, parse) for name, spans in record.items()}
        )

    def as_text(self) -> dict:
        """Serialize both period sets to a JSON-compatible dict."""
        return {"loaded": self.loaded.as_text(), "filled": self.filled.as_text()}

    def as_progress(self) -> Progress:
        """Return this coverage as a bookmark that ``get_coverage`` can read."""
        return {"periods": self.as_text()}

    def adding(self, requested: Spans, with_data: Spans) -> "Coverage":
        """Return the coverage after loading ``requested`` and finding rows for ``with_data``."""
        return Coverage(self.loaded | requested | with_data, self.filled | with_data)

    def through(self, end_period: Point) -> "Coverage":
        """Return the coverage up to and including ``end_period``."""
        return Coverage(
            self.loaded & Spans.through(end_period),
            self.filled & Spans.through(end_period),
        )

    def due(self, requested: Spans, rows: DataFrame, column: str) -> Spans:
        """Return the ``requested`` periods that still need to be loaded from ``rows``."""
        empty_periods = requested & (self.loaded - self.filled)
        return (requested - self.loaded) | find_periods_with_data(
            rows, column, empty_periods
        )


def _get_period_parser(table: Table) -> Callable[[str], Point]:
    return PERIOD_TYPES[table.spec.columns[table.spec.partition_by[0]]]


def list_snapshot_periods(table: Table) -> list[Point]:
    """Return the periods that have a snapshot, oldest first."""
    return sorted(_get_period_parser(table)(period) for (period,) in table.partitions)


def get_coverage(table: Table) -> Coverage:
    """Return the table's recorded coverage, which applies to each snapshot up to its own period."""
    return Coverage.from_text(
        table.progress.get("periods", {}), _get_period_parser(table)
    )


def require_loaded(table: Table, period: Point) -> None:
    """Raise ``LoadOrderError`` if ``period`` has not been loaded into the table."""
    if period not in get_coverage(table).loaded:
        name = table.spec.name
        column = table.spec.partition_by[0]
        raise LoadOrderError(f"{name} has not been loaded for {column}={period}")


def backfill_progress(
    table: Table, rows: DataFrame, column: str, rebuilt: Spans
) -> Progress:
    """Return the bookmark for backfilling ``rebuilt`` snapshots from the full history in ``rows``.

    A period missing from any of the other snapshots is not marked as loaded.
    """
    old = get_coverage(table)
    new = Coverage.of_history(rows, column, rebuilt.last)
    other_snapshots = Spans.of(*list_snapshot_periods(table)) - rebuilt
    other_range = (
        Spans.through(other_snapshots.last) if other_snapshots else other_snapshots
    )

    def merge_periods(previous: Spans, current: Spans) -> Spans:
        return (current - (other_range - previous)) | (previous - new.loaded)

    coverage = Coverage(
        merge_periods(old.loaded, new.loaded), merge_periods(old.filled, new.filled)
    )
    return coverage.as_progress()
