"""Sets of integers or dates, stored compactly as intervals."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = int | date


def _shift_point(point: Point, offset: int) -> Point:
    return point + (timedelta(days=offset) if isinstance(point, date) else offset)


def _literal(point: Point) -> Column:
    return F.lit(str(point)).cast("date") if isinstance(point, date) else F.lit(point)


@dataclass(frozen=True)
class Spans:
    """A set of sorted, inclusive ``intervals`` that are neither overlapping nor adjacent."""

    intervals: tuple[tuple[Point, Point], ...] = ()

    @classmethod
    def covering(cls, intervals: Iterable[Sequence[Point]]) -> "Spans":
        """Return the union of ``intervals``, ignoring any that end before they start."""
        merged: list[tuple[Point, Point]] = []
        for start, end in sorted(
            (start, end) for start, end in intervals if start <= end
        ):
            if merged and (
                start <= merged[-1][1] or _shift_point(start, -1) == merged[-1][1]
            ):
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return cls(tuple(merged))

    @classmethod
    def between(cls, start: Point, end: Point) -> "Spans":
        """Return the points from ``start`` to ``end``, inclusive."""
        return cls.covering([(start, end)])

    @classmethod
    def through(cls, end: Point) -> "Spans":
        """Return all dates or 32-bit integers up to and including ``end``."""
        return cls.between(date.min if isinstance(end, date) else -(2**31), end)

    @classmethod
    def of(cls, *points: Point) -> "Spans":
        """Return the set containing exactly the given points."""
        return cls.covering(zip(points, points))

    @classmethod
    def from_text(
        cls, intervals: Iterable[Sequence[str]], parse: Callable[[str], Point]
    ) -> "Spans":
        """Deserialize the output of ``as_text``."""
        return cls.covering((parse(start), parse(end)) for start, end in intervals)

    @property
    def first(self) -> Point:
        """The minimum point. The set must not be empty."""
        return self.intervals[0][0]

    @property
    def last(self) -> Point:
        """The maximum point. The set must not be empty."""
        return self.intervals[-1][1]

    def as_text(self) -> list[list[str]]:
        """Return the intervals as JSON-serializable string pairs."""
        return [[str(start), str(end)] for start, end in self.intervals]

    def holds(self, column: Column) -> Column:
        """Build a membership predicate for ``column``. The outer bounds support pushdown."""
        if not self:
            return F.lit(False)
        starts, ends = (list(map(_literal, bounds)) for bounds in zip(*self.intervals))
        in_bounds = column.between(starts[0], ends[-1])
        if len(starts) == 1:
            return in_bounds
        interval_matches = F.zip_with(
            F.array(starts), F.array(ends), lambda lo, hi: column.between(lo, hi)
        )
        return in_bounds & F.array_max(interval_matches)

    def __bool__(self) -> bool:
        return bool(self.intervals)

    def __contains__(self, point: Point) -> bool:
        return any(start <= point <= end for start, end in self.intervals)

    def __iter__(self) -> Iterator[Point]:
        for point, end in self.intervals:
            yield point
            while point < end:
                point = _shift_point(point, 1)
                yield point

    def __or__(self, other: "Spans") -> "Spans":
        return Spans.covering(self.intervals + other.intervals)

    def __and__(self, other: "Spans") -> "Spans":
        return self - (self - other)

    def __sub__(self, other: "Spans") -> "Spans":
        remaining = list(self.intervals)
        for start, end in other.intervals:
            before = [
                (low, min(high, _shift_point(start, -1)))
                for low, high in remaining
                if low < start
            ]
            remaining = before + [
                (max(low, _shift_point(end, 1)), high)
                for low, high in remaining
                if high > end
            ]
        return Spans.covering(remaining)
