"""Null-safe and bounds-safe alternatives to Spark's array functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty instead of propagating null."""
    return F.concat(*[F.coalesce(array, F.array()) for array in arrays])


def element(array: Column, position: Column | int) -> Column:
    """Return the element at a 1-based position, or null if it is out of bounds."""
    return F.get(array, position - 1)


def last_element(array: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(array, F.lit(-1))


def holds(array: Column, value: Column) -> Column:
    """Return whether the array contains ``value``. Never null, even for null arrays or elements."""
    return F.coalesce(F.array_contains(array, value), F.lit(False))


def inclusive_sequence(start: Column, end: Column) -> Column:
    """Return the integers or dates from ``start`` to ``end`` inclusive; empty if end < start."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def array_sum(array: Column) -> Column:
    """Return the sum of the non-null elements as a double."""
    return F.aggregate(
        array, F.lit(0.0), lambda acc, value: acc + F.coalesce(value, F.lit(0))
    )


def distinct_values(value: Column) -> Column:
    """Aggregate a group's distinct values into an ascending array, with null last if present."""
    values = F.sort_array(F.collect_set(value))
    with_null = F.concat(values, F.array(F.lit(None)))
    return F.when(F.bool_or(value.isNull()), with_null).otherwise(values)
