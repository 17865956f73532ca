"""Row-level operators: union, deduplication, upsert and top-N."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), least: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the highest row by ``order``, or the lowest if ``least`` is set.

    Nulls sort lowest. The remaining columns break ties, so the result does not depend on input
    order or partitioning. Each task shuffles only one row per key, regardless of duplicate count.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in {*keys, *order})]
    if not sort_cols:
        return df.distinct()
    window = Window.partitionBy(*keys).orderBy(
        *map(F.asc if least else F.desc, sort_cols)
    )
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    set_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert full rows for new keys and update ``set_columns`` for existing keys.

    Both sides must be unique by key. ``set_columns`` defaults to all non-key columns, and nulls in
    ``updates`` overwrite existing values. Adds ``action``: ``kept``, ``updated`` or ``inserted``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    old_df = target.select(*keys, F.struct(*value_cols).alias("_old"))
    new_df = updates.select(*keys, F.struct(*value_cols).alias("_new"))
    is_insert = F.col("_old").isNull()
    has_update = F.col("_new").isNotNull()

    def merge_column(name: str) -> Column:
        use_update = (
            has_update if set_columns is None or name in set_columns else is_insert
        )
        return (
            F.when(use_update, F.col("_new")[name])
            .otherwise(F.col("_old")[name])
            .alias(name)
        )

    action = F.when(is_insert, "inserted").when(has_update, "updated").otherwise("kept")
    columns = [name if name in keys else merge_column(name) for name in target.columns]
    return old_df.join(new_df, list(keys), "full").select(
        *columns, action.alias("action")
    )


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``.

    No task holds more than ``limit`` rows.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``position``.

    Each task discards its rows beyond the limit before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
