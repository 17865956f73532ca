"""Data quality reports, and validators that raise on violations."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json import json_object
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import quoted
from tallyhouse.operators.rows import union_labelled
from tallyhouse.scratch import materialize

# Takes a DataFrame and returns the rows that violate a rule.
Check = Callable[[DataFrame], DataFrame]

EXAMPLES_SHOWN = 3
# Keys per bucket in the duplicate prefilter. About 1% of buckets this size have a hash collision.
SCREENED_KEYS = 10_000


class DataQualityError(ValueError):
    """Raised when rows violate a declared data quality rule."""


def _sample_violations(violations: DataFrame) -> list[str]:
    json_rows = violations.select(json_object("*").alias("row"))
    # Ordering makes Spark scan all partitions in one job instead of a series of ever larger jobs.
    return [sample.row for sample in json_rows.orderBy("row").take(EXAMPLES_SHOWN)]


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise if there are any ``violations``, including a few sample rows in the error."""
    if samples := _sample_violations(violations):
        raise DataQualityError(f"{message}, for example {', '.join(samples)}")


def _any_null(names: Sequence[str]) -> Column:
    return reduce(or_, (F.isnull(name) for name in names))


def _is_invalid_enum(name: str, labels: Sequence[str]) -> Column:
    return ~F.col(name).isin(list(labels)) & F.isnotnull(name)


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the given columns, treating null as a distinct value."""
    # xxhash64 skips nulls, so add null flags to distinguish (x, NULL) from (NULL, x).
    return F.xxhash64(*columns, *map(F.isnull, columns))


def key_report(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row report on whether ``key`` is a valid primary key.

    ``null_key_rows`` counts rows with a null key column. Among the rest, ``repeated_keys`` counts
    duplicated keys, and ``surplus_rows`` counts the rows that deduplication would remove.
    """
    rows_per_key = F.col("_copies")
    has_null_key = _any_null(key)
    report = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_copies"))
        .agg(
            sum_or_zero(rows_per_key).alias("row_count"),
            sum_or_zero(F.when(has_null_key, rows_per_key)).alias("null_key_rows"),
            F.count_if(~has_null_key & (rows_per_key > 1)).alias("repeated_keys"),
            sum_or_zero(F.when(~has_null_key, rows_per_key - 1)).alias("surplus_rows"),
        )
    )
    return report.withColumn(
        "passed", F.expr("null_key_rows = 0 AND repeated_keys = 0")
    )


def _candidate_violations(
    rows: DataFrame,
    key: Sequence[str],
    count: int,
    invalid_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Prefilter to rows that have a null or duplicate key or match any of ``invalid_conditions``.

    The result may include a few false positives. ``count`` is the number of input rows.

    One hash assigns keys to buckets of bounded size, and each task shuffles only a set of secondary
    hashes per bucket, at four bytes per key. A bucket with as many distinct hashes as rows has no
    duplicates.
    """
    bucketed = rows.withColumn(
        "_group", F.pmod(F.xxhash64(*key), F.lit(count // SCREENED_KEYS + 1))
    )
    is_invalid = reduce(or_, invalid_conditions, _any_null(key))
    key_hashes = bucketed.select(
        "_group", F.hash(*key).alias("mark"), is_invalid.alias("is_faulty")
    )
    is_candidate = F.bool_or("is_faulty") | (
        F.size(F.collect_set("mark")) < F.count("*")
    )
    candidate_buckets = (
        key_hashes.groupBy("_group")
        .agg(is_candidate.alias("doubt"))
        .filter("doubt")
        .select("_group")
    )
    return bucketed.join(F.broadcast(candidate_buckets), "_group", "left_semi").drop(
        "_group"
    )


def prefiltered_key_report(materialized: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run ``key_report`` on materialized rows expected to pass, shuffling only suspect keys."""
    count = materialized.count()
    report = key_report(_candidate_violations(materialized, key, count), key)
    return report.withColumn("row_count", F.lit(count).cast("long"))


def duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its ``row_count`` and number of ``distinct_versions``.

    Versions are distinguished by a 64-bit row hash, so only keys and hashes are shuffled.
    """
    versions = rows.groupBy(*key, row_hash(rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    key_counts = versions.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_versions")
    )
    return key_counts.filter("row_count > 1")


def enum_violations(rows: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Return rows where ``column`` is non-null and does not exactly match any of ``labels``."""
    return rows.filter(_is_invalid_enum(column, labels))


def rule_report(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Evaluate named SQL rules in one pass. Each rule skips rows where it evaluates to null."""
    rule_results = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(F.expr(condition)).alias("checked_rows"),
            F.count_if(~F.expr(condition)).alias("failed_rows"),
        )
        for name, condition in rules.items()
    ]
    return rows.agg(F.array(*rule_results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def find_orphan_keys(
    rows: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign keys absent from ``parent``, as ``missing_id`` and ``row_count``.

    Rows are aggregated before the join, so that a hot key enters it as a single row.
    """
    key_counts = rows.groupBy(F.col(foreign_key).alias("missing_id")).agg(
        F.count("*").alias("row_count")
    )
    parent_ids = parent.select(F.col(parent_key).alias("missing_id")).distinct()
    return key_counts.filter("missing_id IS NOT NULL").join(
        parent_ids, "missing_id", "left_anti"
    )


def require_constraints(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    enums: Mapping[str, Sequence[str]],
    checks: Mapping[str, Check],
) -> None:
    """Raise on null keys, duplicate keys, invalid enum values or violations found by ``checks``.

    Only a hash of each key is shuffled. Full keys are compared only for candidate violations.
    """
    check_violations = [
        check(rows).withColumn("problem", F.lit(problem))
        for problem, check in checks.items()
    ]
    conditions = {
        f"unknown_{column}": F.bool_or(_is_invalid_enum(column, labels))
        for column, labels in enums.items()
    }
    if key:
        conditions |= {
            "null_key": F.bool_or(_any_null(key)),
            "repeated_key": F.count("*") > 1,
        }
    if not conditions and not check_violations:
        return

    if key:
        rows = _candidate_violations(
            rows, key, rows.count(), list(map(_is_invalid_enum, enums, enums.values()))
        )
    first_problem = F.coalesce(
        *[F.when(condition, problem) for problem, condition in conditions.items()],
        F.lit(None),
    )
    constraint_violations = (
        rows.groupBy(*key)
        .agg(first_problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )
    violations = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        check_violations,
        constraint_violations,
    )
    require_no_violations(violations, f"{name} refuses rows that break its constraints")


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Aggregate rows to an order-independent checksum: row count and sum of 64-bit row hashes."""
    hash_sum = F.sum(row_hash(columns).cast("decimal(28,0)"))
    return F.struct(F.count("*").alias("rows"), hash_sum.alias("hashes"))


def hashable_columns(rows: DataFrame) -> dict[str, Column]:
    """Map each column name to a hashable expression.

    Nested columns are serialized to JSON, as Spark's hashes reject maps and ignore nested nulls.
    """
    columns = {name: F.col(quoted(name)) for name in rows.columns}
    nested_cols = [
        name for name, dtype in rows.dtypes if dtype.endswith(">") or dtype == "variant"
    ]
    return columns | {
        name: json_object(columns[name].alias("value")) for name in nested_cols
    }


def require_same_rows(original: DataFrame, copy: DataFrame, message: str) -> int:
    """Raise unless both inputs contain the same rows, including duplicates; return the row count.

    Only fingerprints are compared, so no rows are shuffled.
    """
    fingerprints = [
        df.agg(fingerprint([*hashable_columns(df).values()])) for df in (original, copy)
    ]
    (expected,), (actual,) = fingerprints[0].union(fingerprints[1]).collect()
    if actual != expected:
        raise DataQualityError(message)
    return actual.rows


def summarise_copies(
    original: DataFrame,
    copies: Mapping[str, DataFrame],
    by: str,
    metrics: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``metrics`` per ``copy`` and group. Raise if any copy differs from the original.

    Each copy is read once, and only fingerprints are compared, so no rows are shuffled.
    """
    combined = union_labelled({"original": original, **copies}, "copy")
    fingerprint_expr = fingerprint(original.columns).alias("fingerprint")
    summary = materialize(combined.groupBy("copy", by).agg(fingerprint_expr, *metrics))
    copies_by_fingerprint = summary.groupBy(by, "fingerprint").agg(
        F.collect_list("copy").alias("only_in")
    )
    mismatches = copies_by_fingerprint.filter(F.size("only_in") <= len(copies))
    require_no_violations(mismatches, "a copy differs from the original")
    return summary.filter("copy <> 'original'").drop("fingerprint")
