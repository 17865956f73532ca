"""Hot key detection and skew-tolerant joins and aggregations.

Every operator returns the same rows as its standard Spark equivalent. Thresholds only affect how
the work is distributed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json import json_object
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.rows import top_rows
from tallyhouse.scratch import cached, materialize_and_measure
from tallyhouse.session import get_shuffle_partitions

# Keys with more rows than this are split across several tasks.
MAX_KEY_ROWS = 100_000
# Maximum broadcast size, measured as uncompressed JSON text.
MAX_BROADCAST_BYTES = 32 * 1024**2
# Session config keys that override these two limits for lookup joins.
KEY_ROWS_SETTING = "spark.tallyhouse.lookup.maxKeyRows"
BROADCAST_BYTES_SETTING = "spark.tallyhouse.lookup.maxBroadcastBytes"
# Target rows per task for narrow rows (a few numeric columns).
NARROW_TASK_ROWS = 250_000
# Rows that one task can group and sort without spilling, at a few hundred bytes per row.
SORTED_TASK_ROWS = 500_000

# Join types whose result is unaffected by replicating right-side rows across tasks.
JoinKind = Literal["inner", "left", "left_semi", "left_anti"]


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a step that fans out rows.

    Adaptive query execution (AQE) sizes tasks by their input, so it would give such a step too few.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def tasks_for(spark: SparkSession, count: int, per_task: int = SORTED_TASK_ROWS) -> int:
    """Return the task count for ``count`` rows at ``per_task`` each, or more to keep cores busy."""
    return max(
        count // per_task + 1,
        min(get_shuffle_partitions(spark), 16 * count // per_task),
    )


def count_and_skew(rows: DataFrame, keys: Sequence[Column | str]) -> tuple[int, bool]:
    """Return the row count and whether any key is hot, scanning only the key columns."""
    key_counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    count, max_count = key_counts_df.agg(F.sum("_size"), F.max("_size")).first()
    return count or 0, (max_count or 0) > max_key_rows(rows)


def colocate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle ``rows`` once for all downstream joins on ``keys`` and groupings that include them.

    The partition count scales with the row count, so partition size stays bounded. If any key is
    hot, ``rows`` is returned unchanged and each downstream step shuffles by its own keys. The key
    columns are read twice.
    """
    count, is_skewed = count_and_skew(rows, keys)
    return (
        rows
        if is_skewed
        else rows.repartition(tasks_for(rows.sparkSession, count), *keys)
    )


def limit_partitions(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce to no more partitions and output files than ``count`` narrow rows need."""
    return rows.coalesce(count // NARROW_TASK_ROWS + 1)


def skew_profile(rows: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Return the ``top`` keys by row count.

    ``share`` is a key's fraction of all rows, and ``times_mean`` is its count relative to the mean.
    """
    key_counts_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    global_stats = F.struct(
        F.sum("row_count").alias("total"), F.avg("row_count").alias("mean")
    )
    order = [F.desc("row_count"), *map(F.asc_nulls_last, keys)]
    return (
        top_rows(key_counts_df, order, top)
        .withColumn("_whole", key_counts_df.agg(global_stats).scalar())
        .withColumn("share", F.col("row_count") / F.col("_whole.total"))
        .withColumn("times_mean", F.col("row_count") / F.col("_whole.mean"))
        .drop("_whole")
    )


def _total_bytes(rows: DataFrame) -> Column:
    return sum_or_zero(F.octet_length(json_object(*rows.columns)))


def _resolve_limit(
    rows: DataFrame, override: int | None, conf_key: str, default: int
) -> int:
    return (
        int(rows.sparkSession.conf.get(conf_key, str(default)))
        if override is None
        else override
    )


def max_key_rows(rows: DataFrame, override: int | None = None) -> int:
    """Return the maximum rows per key in a join task, from ``override`` or the session config."""
    return _resolve_limit(rows, override, KEY_ROWS_SETTING, MAX_KEY_ROWS)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join and its measured size, which determines the join strategy."""

    rows: DataFrame
    size_bytes: int
    max_bytes: int | None = None

    @classmethod
    def stored(cls, rows: DataFrame, max_bytes: int | None = None) -> "Lookup":
        """Materialize ``rows`` and measure their size in the same pass."""
        return cls(*materialize_and_measure(rows, _total_bytes(rows)), max_bytes)

    @classmethod
    def measured(cls, rows: DataFrame, max_bytes: int | None = None) -> "Lookup":
        """Measure ``rows`` without materializing them, for inputs that are cheap to recompute."""
        return cls(rows, rows.agg(_total_bytes(rows)).first()[0], max_bytes)

    def named(self, *names: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*names))

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        limit = _resolve_limit(
            self.rows, self.max_bytes, BROADCAST_BYTES_SETTING, MAX_BROADCAST_BYTES
        )
        return self.size_bytes <= limit

    @property
    def hinted(self) -> DataFrame:
        """The rows with a broadcast hint if small enough, otherwise a sort-merge join hint."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: JoinKind = "inner",
        varying: Sequence[str] = (),
        max_rows: int | None = None,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup without forcing all rows of a hot key into one task.

        A small lookup is broadcast. Otherwise, ``rows`` is read twice and its hot keys are salted
        by the ``varying`` columns (all columns by default). To read an expensive input only once,
        pass a cheaper DataFrame to count its keys in as ``keys_from``.
        """
        if self.is_small:
            return rows.join(self.hinted, list(keys), how)
        hot_df = hot_keys(
            rows if keys_from is None else keys_from, keys, max_key_rows(rows, max_rows)
        )
        return salted_join_with_hot_keys(
            rows, self.hinted, keys, varying or rows.columns, hot_df, how
        )


def as_lookup(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Hint the smaller side of a join for broadcast if it fits, otherwise for a sort-merge join.

    The rows are materialized either way. That lets AQE split hot keys on the other side, which it
    does not do when a join directly follows an aggregation on the same key.
    """
    return Lookup.stored(rows, max_bytes).hinted


def key_salt_counts(
    rows: DataFrame, keys: Sequence[str], max_size: int, size: Column | None = None
) -> DataFrame:
    """Return the keys above ``max_size``, with the number of salts each needs in ``pieces``.

    ``size`` is an aggregate expression that defaults to the key's row count.
    """
    salt_count = F.ceil((F.count("*") if size is None else size) / max_size).cast("int")
    return rows.groupBy(*keys).agg(salt_count.alias("pieces")).filter("pieces > 1")


def hot_keys(
    rows: DataFrame, keys: Sequence[str], max_size: int, size: Column | None = None
) -> DataFrame | None:
    """Return materialized ``key_salt_counts`` with a join hint, or None if no key is hot."""
    hot_lookup = Lookup.stored(
        key_salt_counts(rows, keys, max_size, size), MAX_BROADCAST_BYTES
    )
    return hot_lookup.hinted if hot_lookup.size_bytes else None


def outlier_split_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], is_outlier: Column
) -> DataFrame:
    """Inner join, handling outlier keys separately to avoid shuffling their rows.

    ``lookup_df`` must be unique by key, and ``is_outlier`` is a predicate on it. It is read twice,
    so it should be stored or materialized.
    """
    join_keys = list(keys)
    is_flagged = F.coalesce(is_outlier, F.lit(False))
    outliers_df = as_lookup(lookup_df.filter(is_flagged))
    regular_df = rows.join(outliers_df, join_keys, "left_anti").join(
        lookup_df.filter(~is_flagged), join_keys
    )
    return regular_df.unionByName(rows.join(outliers_df, join_keys))


class _Salting:
    """Salts the hot keys of ``rows`` and replicates the other side of the join for each salt."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        varying: Sequence[str],
        hot_df: DataFrame | None,
    ):
        self._keys, self._hot = list(keys), hot_df
        self._pieces = F.coalesce("_pieces", F.lit(1))
        self.on = self._keys if self._hot is None else [*keys, "_salt"]
        # A join key containing a null never matches, so its rows can go to any partition.
        salt_hash = F.hash(*varying)
        has_null_key = F.array_max(F.array(*map(F.isnull, keys)))
        salt = F.when(has_null_key, salt_hash).otherwise(
            F.pmod(salt_hash, self._pieces)
        )
        self.rows = self._with_salt(rows, salt)

    def partner(self, right_df: DataFrame) -> DataFrame:
        return self._with_salt(
            right_df, F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        hot_df = self._hot.withColumnRenamed("pieces", "_pieces")
        return (
            rows.join(hot_df, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    varying: Sequence[str],
    max_rows: int = MAX_KEY_ROWS,
    how: JoinKind = "inner",
) -> DataFrame:
    """Join after salting the hot keys of ``rows`` with a hash of its ``varying`` columns.

    Rows of ``right_df`` are replicated only for those keys. ``rows`` is read twice.
    """
    return salted_join_with_hot_keys(
        rows, right_df, keys, varying, hot_keys(rows, keys, max_rows), how
    )


def salted_join_with_hot_keys(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    varying: Sequence[str],
    hot_df: DataFrame | None,
    how: JoinKind = "inner",
) -> DataFrame:
    """Run a ``salted_join`` with precomputed ``hot_keys``, avoiding a second scan of ``rows``."""
    salting = _Salting(rows, keys, varying, hot_df)
    return salting.rows.join(salting.partner(right_df), salting.on, how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinKind = "inner",
    max_bytes: int | None = None,
    max_rows: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join via ``Lookup.join_to`` without materializing ``lookup_df``, which should be cheap.

    Either side may be read twice, so prune both to the required columns.
    """
    lookup = Lookup.measured(lookup_df, max_bytes)
    return lookup.join_to(rows, keys, how, max_rows=max_rows, keys_from=keys_from)


@contextmanager
def repeated_join(
    rows: DataFrame,
    keys: Sequence[str],
    varying: Sequence[str],
    max_rows: int = MAX_KEY_ROWS,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeated salted joins of ``rows`` to DataFrames unique by ``keys``.

    ``rows`` is shuffled once and cached within the context, so joins shuffle only the right side.
    """
    salting = _Salting(rows, keys, varying, hot_keys(rows, keys, max_rows))
    with cached(spread(salting.rows, salting.on)) as cached_df:
        # Populate the cache first, as the planner only knows its partitioning afterwards.
        cached_df.count()

        def join(right_df: DataFrame) -> DataFrame:
            replicated_df = salting.partner(right_df).hint("shuffle_hash")
            return cached_df.join(replicated_df, salting.on).drop("_salt")

        yield join


def salted_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregates: Mapping[str, tuple[Column, Callable[[Column], Column]]],
) -> DataFrame:
    """Aggregate by key and ``salt`` first, then merge each key's partial results.

    Each aggregate is a pair of a partial aggregate and its merge function, such as
    ``(F.count("*"), F.sum)``. If the salt is a hash of a column, partial distinct counts of that
    column can simply be summed.
    """
    partials = [partial.alias(name) for name, (partial, _) in aggregates.items()]
    merged = [merge(F.col(name)).alias(name) for name, (_, merge) in aggregates.items()]
    return (
        rows.groupBy(*keys, salt.alias("_salt"))
        .agg(*partials)
        .groupBy(*keys)
        .agg(*merged)
    )
