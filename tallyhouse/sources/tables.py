"""Warehouse tables stored as plain Parquet datasets: ``<table>/<column>=<value>/<files>``.

Any Parquet reader of a table directory sees exactly the table's rows. Each load is written and
validated in a staging directory before it is published, so a load can read the table it replaces,
and a failed or rejected load changes nothing. A table supports one writer at a time. DataFrames
read before a load must be re-read afterwards. Every load refreshes the table's catalog entries.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.functions.text import quoted
from tallyhouse.operators.quality import Check, require_constraints, require_same_rows
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import cached, create_scratch_dir
from tallyhouse.session import run_concurrently, limit_split_size
from tallyhouse.sources.bucketed import (
    BUCKET_BYTES,
    BUCKET_BYTES_SETTING,
    BucketSpec,
    create_external_table,
    default_bucket_count,
    bucket_count_for_size,
    drop_external_table,
    temp_catalog_name,
    read_bucketed,
    write_bucketed,
)
from tallyhouse.sources.names import find_table_names, register_table_name
from tallyhouse.sources.publishing import (
    TableFolder,
    is_data_file,
    path_with_ancestors,
    unique_folder_name,
)
from tallyhouse.sources.raw import to_ddl

# Spark's directory name for a null or empty partition value, and the characters it escapes.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

SMALL_FILE_BYTES = 16 * 1024**2

Partition = tuple[str, ...]
Progress = Mapping[str, Any]


class LoadOrderError(RuntimeError):
    """Raised when a table's load state is behind, ahead of or incompatible with a job's needs."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints: a key, allowed enum values and custom ``checks``.

    Constraints are validated per load, so the key should determine a row's partition. Partition
    columns must be strings, integers or dates. With ``bucket_by``, each partition is bucketed by
    that column. ``buckets`` defaults to the existing bucket count. The initial load derives the
    count from its largest partition, with the session default as the minimum.

    ``bookkeeping`` columns are stored with every row for later merges and hidden from readers.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    enums: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Mapping[str, Check] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int | None = None
    bookkeeping: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns a load must supply, including bookkeeping columns."""
        return {**self.columns, **self.bookkeeping}


@dataclass(frozen=True)
class StagedLoad:
    """Validated ``files`` staged in ``folder``, with the ``layout`` metadata that readers need."""

    folder: str
    files: list[str]
    layout: Progress


@dataclass(frozen=True)
class PrepartitionedCombiner:
    """A ``combine`` function for ``Table.merge`` whose output is written without another shuffle.

    If it co-locates rows by a subset of the key (``together``), files are matched on that subset.
    """

    combine: Callable[[DataFrame, DataFrame], DataFrame]
    together: Sequence[str] = ()

    def __call__(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        return self.combine(existing_df, changes)


def _to_partition(values: Iterable[Any]) -> Partition:
    return tuple(
        NULL_PARTITION if value in (None, "") else str(value) for value in values
    )


class Table:
    """A warehouse table. Partitions are identified by their values, in ``partition_by`` order."""

    def __init__(self, spark: SparkSession, warehouse: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._files = FileSystem(spark, warehouse)
        self.folder = TableFolder(self._files, warehouse, spec.name)
        self.warehouse = Warehouse(spark, warehouse)

    @property
    def exists(self) -> bool:
        """Whether the table has been loaded, even if it is empty."""
        return self._files.exists(self.folder.path)

    @property
    def progress(self) -> dict[str, Any]:
        """Load bookmarks, which are committed together with the data they describe."""
        return self.folder.bookmarks()

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the stored data, or None if it is not bucketed."""
        bookmarks = self.progress
        key = bookmarks.get("bucket_by", self.spec.bucket_by)
        return (
            BucketSpec(key, bookmarks["buckets"])
            if key and "buckets" in bookmarks
            else None
        )

    @property
    def partitions(self) -> list[Partition]:
        """All loaded partitions, with their values as strings."""
        partitions: list[Partition] = [()] if self.exists else []
        for column in self.spec.partition_by:
            partitions = [
                (*values, unquote(name.removeprefix(f"{column}=")))
                for values in partitions
                for name in self._files.names_in(
                    self.folder.path + self._path_of(values)
                )
                if name.startswith(f"{column}=")
            ]
        return partitions

    def has_partition(self, *values: Any) -> bool:
        """Return whether the partition has been loaded, even if it is empty."""
        return self._files.exists(self.folder.path + self._path_of(values))

    def read(self, partitions: Iterable[Sequence[Any]] | None = None) -> DataFrame:
        """Read the table or the given partitions. Anything not yet loaded is treated as empty."""
        requested = [()] if partitions is None else set(map(_to_partition, partitions))
        paths = [
            self._path_of(values) for values in requested if self.has_partition(*values)
        ]
        return self._scan(self.folder.path, paths).drop(*self.spec.bookkeeping)

    def partition(self, *values: Any) -> DataFrame:
        """Read one partition, preserving any bucketing. The partition must have been loaded."""
        partition_spec = dict(zip(self.spec.partition_by, values))
        if not self.has_partition(*values):
            label = ", ".join(
                f"{name}={value}" for name, value in partition_spec.items()
            )
            raise LoadOrderError(f"{self.spec.name} has not been loaded for {label}")
        buckets, columns = self.buckets, self.spec.columns
        if buckets is None:
            return self.read([values])
        data_columns = {
            name: dtype for name, dtype in columns.items() if name not in partition_spec
        }
        df = read_bucketed(
            self.spark, self.folder.path + self._path_of(values), data_columns, buckets
        )
        literals = {
            name: F.lit(value).cast(columns[name])
            for name, value in partition_spec.items()
        }
        return df.withColumns(literals).select(*columns)

    @contextmanager
    def bucketed(self) -> Iterator[DataFrame]:
        """Yield all partitions of a loaded table, bucketed. Only valid inside the context."""
        name = temp_catalog_name()
        self._declare(self.spark, name)
        try:
            yield self.spark.table(name).select(*self.spec.columns)
        finally:
            drop_external_table(self.spark, name)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the existing partitions that ``rows`` would be written to."""
        existing = self.partitions
        if not self.spec.partition_by or not existing:
            return existing
        by_name = {"\0".join(values): values for values in existing}
        names_df = rows.select(
            F.array_join(self._partition_values(), "\0").alias("name")
        )
        matched_df = names_df.filter(F.col("name").isin(list(by_name))).distinct()
        return [by_name[name] for (name,) in matched_df.collect()]

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``, which resolves whenever the table exists."""
        self._declare(self.spark, name)
        register_table_name(self.spark, name, self.folder.path)

    def buckets_for(self, whole: bool) -> BucketSpec | None:
        """Return the initial bucket spec for the next full (``whole``) or incremental load."""
        spec, current_buckets = self.spec, self.buckets
        if (
            not spec.bucket_by
            or not whole
            and self.exists
            or current_buckets
            and spec.buckets is None
        ):
            return current_buckets
        count = (
            default_bucket_count(self.spark) if spec.buckets is None else spec.buckets
        )
        return BucketSpec(spec.bucket_by, count)

    def stage(
        self,
        rows: DataFrame,
        whole: bool = True,
        in_buckets: bool = False,
        buckets: BucketSpec | None = None,
    ) -> StagedLoad:
        """Write a load to a staging directory and validate it. Columns are matched by name.

        An incremental load (``whole=False``) keeps the existing layout and is rejected if its spec
        lacks a stored column. Set ``in_buckets`` to skip the shuffle when the rows are already
        bucketed, for example after a join with a bucketed partition.
        """
        spec = self.spec
        columns = self.spec.stored_columns
        if not whole and (
            missing := sorted(self.progress.get("columns", {}).keys() - columns.keys())
        ):
            raise LoadOrderError(
                f"this load of {spec.name} lacks its {', '.join(missing)}"
            )
        casts = map(
            "CAST({0} AS {1}) AS {0}".format, map(quoted, columns), columns.values()
        )
        typed_df = rows.selectExpr(*casts)
        folder = self.folder.new_load()
        skip_sizing = bool(
            buckets or spec.buckets or not spec.bucket_by or self.buckets
        )
        if buckets := buckets or self.buckets_for(whole):
            bucketed_df = (
                typed_df
                if in_buckets
                else buckets.gathered(typed_df, spec.partition_by)
            )
            write_bucketed(bucketed_df, f"{folder}/rows", buckets, spec.partition_by)
        else:
            typed_df.write.partitionBy(*spec.partition_by).parquet(f"{folder}/rows")
        bucket_layout = (
            {"bucket_by": buckets.key, "buckets": buckets.count} if buckets else {}
        )
        load = StagedLoad(
            folder, self.folder.claim(folder), {"columns": columns, **bucket_layout}
        )
        if (
            buckets
            and not skip_sizing
            and (target_count := self._needed_buckets(load)) > buckets.count
        ):
            resized_buckets = BucketSpec(buckets.key, target_count)
            rebucketed_load = self.stage(
                self._scan(f"{folder}/rows", [""]), whole, False, resized_buckets
            )
            self.folder.discard(folder)
            return rebucketed_load
        with self.checking(load) as staged_df:
            require_constraints(staged_df, spec.name, spec.key, spec.enums, spec.checks)
        return load

    @contextmanager
    def checking(self, load: StagedLoad) -> Iterator[DataFrame]:
        """Read back a staged load for validation. Discard it if the block raises ``ValueError``."""
        try:
            yield self._scan(f"{load.folder}/rows", [""] if load.files else [])
        except ValueError:
            self.folder.discard(load.folder)
            raise

    def publish(self, load: StagedLoad, progress: Progress | None = None) -> None:
        """Replace the whole table with a staged load and the given bookmarks."""
        self._files.make_folder(f"{load.folder}/rows")
        self._move_in(load, [""], [], progress or {})

    def overwrite(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table, including its bookmarks."""
        self.publish(self.stage(rows), progress)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence[Any]] = (),
        progress: Progress | Callable[[], Progress] | None = None,
        in_buckets: bool = False,
        dropped: Iterable[Sequence[Any]] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus ``partitions`` even if left empty.

        Any other partitions in ``dropped`` are removed in the same commit. If the bookmarks take a
        Spark job to compute, pass ``progress`` as a callable to run it concurrently with the write.
        """
        stage = partial(self.stage, rows, False, in_buckets)
        if callable(progress):
            load, progress = run_concurrently(self.spark, stage, progress)
        else:
            load = stage()
        written_paths = {file.rpartition("/")[0] for file in load.files}
        added_paths = written_paths | self._add_partitions(load, partitions)
        removed_paths = set(map(self._path_of, dropped)) - added_paths
        self._amend(load, sorted(added_paths), sorted(removed_paths), progress)

    def note(self, progress: Progress | None) -> None:
        """Update bookmarks without changing any data."""
        self._amend(StagedLoad(self.folder.new_load(), [], {}), [], [], progress)

    def rebucket(self, buckets: BucketSpec) -> bool:
        """Rebucket the table for this and later loads. Return whether a rewrite was needed.

        No shuffle is needed if the key is unchanged: bucket counts are powers of two, so buckets
        split or merge cleanly. The old files are kept until the new ones are verified to match.
        """
        current = self.buckets
        if current == buckets:
            return False
        df = self._scan(self.folder.path, [""] if self.exists else [])
        with limit_split_size(self.spark):
            load = self.stage(
                df, False, bool(current) and current.key == buckets.key, buckets
            )
        with self.checking(load) as staged_df:
            require_same_rows(
                df, staged_df, f"{self.spec.name} would change with its buckets"
            )
        self._add_partitions(load, self.partitions)
        self.publish(load, self.progress)
        return True

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows. Keys are only validated within the load, so exclude existing keys first."""
        self.add(self.stage(rows, whole=False), progress)

    def add(self, load: StagedLoad, progress: Progress | None = None) -> None:
        """Append the files of a staged load to the table."""
        self._amend(load, load.files, [], progress)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Rewrite the files containing a key in ``changes`` as ``combine(their rows, changes)``.

        Other files are untouched. This is cheap when the changed keys are clustered; use
        ``ChangeLog`` when they are spread across all files. The file lookup scans only the key
        columns of the affected partitions, pruned by the min/max of the first key column.
        ``changes`` is evaluated several times, so it should be cheap, cached or materialized.

        The result is shuffled into key order unless ``combine`` is a ``PrepartitionedCombiner``.
        """
        is_prepartitioned = isinstance(combine, PrepartitionedCombiner)
        matches_df = self._holders(
            changes, list(is_prepartitioned and combine.together or self.spec.key)
        )
        if matches_df is None:
            self.note(progress)
            return
        files = self._files_of(matches_df)
        merged_df = combine(self._scan(self.folder.path, files), changes)
        (self._replace if is_prepartitioned else self._rewrite)(
            files, merged_df, progress
        )

    def patch(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert full rows, unique by key. Like ``merge``, but ``combine`` only resolves matches.

        If the matched keys are few enough to broadcast, unmatched rows are not shuffled: existing
        rows are copied from file to file and new rows keep their partitioning. Each task copies
        only as many rows as it can sort in memory, so the task count grows with the table.
        """
        key = list(self.spec.key)
        matches_df = self._holders(changes, key)
        if matches_df is None:
            self.note(progress)
            return
        with cached(matches_df):
            files = self._files_of(matches_df)
            matched_keys = Lookup.measured(matches_df.select(key))
            inputs = self._scan(self.folder.path, files), changes
            if not files:
                merged_df = changes
            elif matched_keys.is_small:
                resolved_df = combine(
                    *[df.join(matched_keys.hinted, key, "left_semi") for df in inputs]
                )
                unmatched_dfs = [
                    df.join(matched_keys.hinted, key, "left_anti") for df in inputs
                ]
                merged_df = union_all([*unmatched_dfs, resolved_df])
            else:
                merged_df = combine(*inputs)
            sorted_df = merged_df.sortWithinPartitions(*self.spec.partition_by, *key)
            with limit_split_size(self.spark):
                load = self.stage(sorted_df, whole=False)
        self._amend(load, load.files, files, progress)

    def compact(self, threshold_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files smaller than ``threshold_bytes`` in each partition that has several."""
        small_files_df = self._located(
            self.read().filter(F.col("_metadata.file_size") < threshold_bytes)
        )
        by_partition: dict[str, list[str]] = {}
        for file in self._files_of(small_files_df):
            by_partition.setdefault(file.rpartition("/")[0], []).append(file)
        if files := [
            file for group in by_partition.values() if len(group) > 1 for file in group
        ]:
            self._rewrite(files, self._scan(self.folder.path, files), None)

    def drop_partition(self, *values: Any) -> None:
        """Drop one partition from the table."""
        self._amend(
            StagedLoad(self.folder.new_load(), [], {}),
            [],
            [self._path_of(values)],
            None,
        )

    def drop(self) -> None:
        """Drop the table, along with its bookmarks and catalog entries."""
        self.folder.publish(self.folder.new_load(), [], [""], None)
        self.refresh_names(anew=True)

    def refresh_names(self, anew: bool = False) -> None:
        """Sync the table's catalog entries with its files, or recreate them if ``anew`` is set."""
        for session, name in find_table_names(self.spark, self.folder.path):
            if anew:
                self._declare(session, name)
            elif self.spec.partition_by:
                session.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            else:
                session.catalog.refreshTable(name)

    def _declare(self, session: SparkSession, name: str) -> None:
        drop_external_table(session, name)
        if self.exists:
            spec, folder = self.spec, self.folder.path
            create_external_table(
                session, name, folder, spec.columns, spec.partition_by, self.buckets
            )

    def _holders(self, changes: DataFrame, join_keys: list[str]) -> DataFrame | None:
        """Return stored keys that match ``changes``, with their files, or None if it is empty."""
        count, min_key, max_key = changes.agg(
            F.count("*"), F.min(join_keys[0]), F.max(join_keys[0])
        ).first()
        if not count:
            return None
        if self.spec.columns[join_keys[0]] == "timestamp_ntz":
            # A plain datetime literal would be interpreted in the local time zone.
            min_key, max_key = (
                F.lit(str(ts)).try_cast("timestamp_ntz") for ts in (min_key, max_key)
            )
        partitions = self.partitions_of(changes)
        candidates_df = self._located(self.read(partitions)).filter(
            F.col(join_keys[0]).between(min_key, max_key)
        )
        keys_df = candidates_df.select(
            *dict.fromkeys([*join_keys, *self.spec.partition_by]), "_file"
        )
        if len(join_keys) < len(self.spec.key):
            keys_df = keys_df.distinct()
            changes = changes.select(join_keys).distinct()
        return (
            keys_df.join(changes, join_keys, "left_semi")
            if partitions
            else keys_df.limit(0)
        )

    def _rewrite(
        self, files: list[str], rows: DataFrame, progress: Progress | None
    ) -> None:
        """Replace ``files`` with ``rows`` sorted by key, so later merges also touch few files."""
        with cached(rows):
            sorted_df = rows.orderBy(
                *self.spec.partition_by, *(self.spec.key or self.spec.columns)
            )
            load = self.stage(sorted_df, whole=False)
        self._amend(load, load.files, files, progress)

    def _replace(
        self, files: list[str], rows: DataFrame, progress: Progress | None
    ) -> None:
        load = self.stage(rows, whole=False)
        self._amend(load, load.files, files, progress)

    def _amend(
        self,
        load: StagedLoad,
        added_paths: list[str],
        removed_paths: list[str],
        progress: Progress | None,
    ) -> None:
        self._move_in(
            load, added_paths, removed_paths, {**self.progress, **(progress or {})}
        )

    def _move_in(
        self,
        load: StagedLoad,
        added_paths: list[str],
        removed_paths: list[str],
        progress: Progress,
    ) -> None:
        previous = self.progress
        self.folder.publish(
            load.folder, added_paths, removed_paths, {**progress, **load.layout}
        )
        self.refresh_names(anew=previous != {**previous, **load.layout})

    def _add_partitions(
        self, load: StagedLoad, partitions: Iterable[Sequence[Any]]
    ) -> set[str]:
        """Create partition directories, possibly empty, in a staged load and return their paths."""
        paths = set(map(self._path_of, partitions))
        for path in paths:
            self._files.make_folder(f"{load.folder}/rows{path}")
        return paths

    def _needed_buckets(self, load: StagedLoad) -> int:
        partitions = {file.rpartition("/")[0] for file in load.files}
        sizes = [
            self._files.size_of(f"{load.folder}/rows{path}") for path in partitions
        ]
        bytes_per_bucket = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
        )
        return bucket_count_for_size(max(sizes, default=0), bytes_per_bucket)

    def _path_of(self, values: Iterable[Any]) -> str:
        return "".join(
            f"/{column}={PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
            for column, value in zip(self.spec.partition_by, _to_partition(values))
        )

    def _partition_values(self) -> Column:
        string_cols = [F.col(name).cast("string") for name in self.spec.partition_by]
        values = [
            F.when(col != "", col).otherwise(NULL_PARTITION) for col in string_cols
        ]
        return F.array(*values).cast("array<string>")

    def _located(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_file", F.col("_metadata.file_name"))

    def _files_of(self, df: DataFrame) -> list[str]:
        file_rows = df.select(self._partition_values(), "_file").distinct().collect()
        return [f"{self._path_of(values)}/{name}" for values, name in file_rows]

    def _scan(self, root: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.stored_columns))
        if paths:
            reader = reader.option("basePath", root)
        df = reader.parquet(*[root + path for path in paths])
        return df.selectExpr(*map(quoted, self.spec.stored_columns))


class _PendingTableView(Table):
    """A read-only view of a table as it will be once a partially published load completes."""

    buckets = None

    def __init__(self, spark: SparkSession, warehouse: str, spec: TableSpec):
        super().__init__(spark, warehouse, spec)
        self._roots, self._bookmarks = self.folder.outcome()
        self._paths = {
            folder for path in self._roots for folder in path_with_ancestors(path)
        }

    @property
    def exists(self) -> bool:
        return bool(self._paths)

    @property
    def progress(self) -> dict[str, Any]:
        return self._bookmarks

    @property
    def partitions(self) -> list[Partition]:
        pattern = "".join(
            f"/{re.escape(column)}=([^/]*)" for column in self.spec.partition_by
        )
        matches = filter(
            None, (re.fullmatch(pattern, path) for path in sorted(self._paths))
        )
        return [tuple(map(unquote, match.groups())) for match in matches]

    def has_partition(self, *values: Any) -> bool:
        return self._path_of(values) in self._paths

    def read(self, partitions: Iterable[Sequence[Any]] | None = None) -> DataFrame:
        requested_paths = (
            {""} if partitions is None else set(map(self._path_of, partitions))
        )
        files_by_root: dict[str, list[str]] = {self.folder.path: []}
        for path, root in self._roots.items():
            if is_data_file(path) and not requested_paths.isdisjoint(
                path_with_ancestors(path)
            ):
                files_by_root.setdefault(root, []).append(path)
        return union_all(map(self._scan, files_by_root, files_by_root.values())).drop(
            *self.spec.bookkeeping
        )

    def _declare(self, session: SparkSession, name: str) -> None:
        raise LoadOrderError(
            f"a load of {self.spec.name} has not finished; run it again"
        )


class Warehouse:
    """A directory of tables. Defaults to a scratch directory kept until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_dir(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first completing any interrupted publish.

        A table that has never been loaded reads as empty, with its declared schema.
        """
        table = Table(self.spark, self.folder, spec)
        if table.folder.unfinished:
            table.folder.finish()
            table.refresh_names(anew=True)
        return table

    def stored(self, spec: TableSpec, required: bool = True) -> Table:
        """Open a table for reading, without modifying it.

        A partially published load is read in full from its files' current locations.
        """
        table = Table(self.spark, self.folder, spec)
        if table.folder.unfinished:
            table = _PendingTableView(self.spark, self.folder, spec)
        if required and not table.exists:
            raise LoadOrderError(f"{spec.name} has not been loaded")
        return table

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for non-table output, such as an export."""
        return f"{self.folder}/{name}/{unique_folder_name()}"
