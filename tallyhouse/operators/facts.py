"""Fact tables: one row per grain, with ``dim_`` columns to group by and ``m_`` columns to sum."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join


def build_fact(
    lines: DataFrame,
    header: DataFrame,
    join_key: str,
    dimensions: Mapping[str, Column],
    measures: Mapping[str, Column],
    passthrough_cols: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join lines to their header and select dimensions and measures. Unmatched lines are dropped.

    If ``keys_from`` is given (for example, the raw line rows), it is used to detect hot join keys.
    """
    return lookup_join(lines, header, [join_key], keys_from=keys_from).select(
        *[value.alias(f"dim_{name}") for name, value in dimensions.items()],
        *[value.alias(f"m_{name}") for name, value in measures.items()],
        *passthrough_cols,
    )


def flag_rate(fact: DataFrame, by: Sequence[str], flag: str, measure: str) -> DataFrame:
    """Return each group's ``row_count``, measure ``total``, ``flagged`` count and its ``share``."""
    return fact.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.sum(measure).alias("total"),
        F.count_if(flag).alias("flagged"),
        (F.count_if(flag) / F.count("*")).alias("share"),
    )


@contextmanager
def shared_view(
    rows: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Cache ``rows`` and register them as the temp view ``name`` for the duration of the block.

    Run all actions inside the block: the view is dropped and the data unpersisted on exit.
    """
    rows.createTempView(name)
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
        rows.sparkSession.catalog.dropTempView(name)
