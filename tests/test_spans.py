"""Compare interval set operations with Python's built-in sets."""

from datetime import date

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.spans import Spans

POINTS = st.sets(st.integers(-5, 12))


@given(POINTS, POINTS)
def test_spans_match_set_semantics_and_have_canonical_form(set_a, set_b):
    left, right = Spans.of(*set_a), Spans.of(*set_b)
    assert list(left) == sorted(set_a) and all(
        (n in left) == (n in set_a) for n in range(-6, 14)
    )
    assert left | right == Spans.of(*set_a | set_b)
    assert left & right == Spans.of(*set_a & set_b)
    assert left - right == Spans.of(*set_a - set_b)
    assert Spans.from_text(left.as_text(), int) == left


def test_adjacent_dates_merge_across_month_boundary():
    days = Spans.through(date(2023, 1, 31)) | Spans.of(
        date(2023, 2, 1), date(2023, 2, 3)
    )
    assert days.as_text() == [
        ["0001-01-01", "2023-02-01"],
        ["2023-02-03", "2023-02-03"],
    ]
    assert list(Spans.through(days.last) - days) == [date(2023, 2, 2)]


def test_filter_predicate_matches_span_membership(spark):
    for spans in (
        Spans(),
        Spans.of(3),
        Spans.of(1, 2, 5, 8),
        Spans.through(2) | Spans.of(7),
    ):
        rows = spark.range(10).filter(spans.holds(F.col("id"))).collect()
        assert [value for (value,) in rows] == [n for n in range(10) if n in spans]
