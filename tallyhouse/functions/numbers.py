"""Numeric classification and safe arithmetic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_tiers(
    value: Column, thresholds: Mapping[str, float], lowest: str
) -> Column:
    """Return the label of the highest threshold that ``value`` exceeds.

    Falls back to ``lowest`` if the value is null or exceeds no threshold.
    """
    label = F.lit(lowest)
    for name, threshold in sorted(thresholds.items(), key=lambda tier: tier[1]):
        label = F.when(value > threshold, name).otherwise(label)
    return label


def sum_or_zero(value: Column) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Compute ``sum(numerator) / sum(denominator)`` over rows where both are non-null.

    Returns null if the denominator sums to zero.
    """
    has_both = numerator.isNotNull() & denominator.isNotNull()
    return F.try_divide(
        F.sum(F.when(has_both, numerator)), F.sum(F.when(has_both, denominator))
    )
