"""Read a folder of files whose schemas are not known in advance."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from tallyhouse.functions.text import quoted
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.files import read_csv_as_text
from tallyhouse.sources.raw import SourceError
from tallyhouse.sources.schemas import wider_schema
from tallyhouse.sources.text_types import infer_and_cast_types

FORMATS = ("parquet", "orc", "csv")
# Substrings of Spark's CSV errors, mapped to user-facing messages.
CSV_ERROR_MESSAGES = {
    "CSV header": "its files differ in their headers",
    "MALFORMED_RECORD": "a record does not have the fields of its header",
}
# The type Spark infers for Parquet's null type, which Arrow and pandas use for all-null columns.
PLACEHOLDER_TYPE = IntegerType()
# Glob metacharacters that must be escaped in file paths.
GLOB_CHARS_PATTERN = re.compile(r"[\\*?{}\[\]]")


def _try_read_with_merged_schema(
    spark: SparkSession, paths: list[str], file_format: str, **options: str
) -> DataFrame | None:
    """Read the files with schema merging, or return None if their column types conflict."""
    try:
        return spark.read.load(paths, file_format, mergeSchema=True, **options)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _read_typed_csv(
    spark: SparkSession, folder: str, stored_types: Mapping[str, DataType]
) -> DataFrame:
    try:
        return infer_and_cast_types(read_csv_as_text(spark, folder), stored_types)
    except Py4JJavaError as error:
        for substring, message in CSV_ERROR_MESSAGES.items():
            if substring in str(error):
                raise SourceError(f"{folder} cannot be read: {message}") from error
        raise


def read_schema_groups(
    spark: SparkSession,
    folder: str,
    file_format: str,
    stored_types: Mapping[str, DataType],
) -> list[DataFrame]:
    """Read a folder as one DataFrame per group of files with compatible schemas.

    Executors read only the file footers to group them. Files with conflicting schemas are bisected
    until they merge, so one type change across sequentially named files costs O(log n) jobs.
    CSV files need a full scan for type inference, and keep ``stored_types`` where the values fit.
    """
    if file_format not in FORMATS:
        raise SourceError(f"{file_format!r} is not one of {', '.join(FORMATS)}")
    if file_format == "csv":
        return [_read_typed_csv(spark, folder, stored_types)]
    if (
        merged_df := _try_read_with_merged_schema(spark, [folder], file_format)
    ) is not None:
        return [merged_df]

    def bisect_by_schema(files: list[str]) -> Iterator[tuple[StructType, list[str]]]:
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            if (
                df := _try_read_with_merged_schema(
                    spark, half, file_format, basePath=folder
                )
            ) is None:
                yield from bisect_by_schema(half)
            else:
                yield df.schema, half

    file_uris = sorted(spark.read.load(folder, file_format).inputFiles())
    files_by_schema: dict[StructType, list[str]] = {}
    for schema, files in bisect_by_schema(
        [GLOB_CHARS_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in file_uris]
    ):
        files_by_schema.setdefault(schema, []).extend(files)
    return [
        spark.read.load(files, file_format, schema, basePath=folder)
        for schema, files in files_by_schema.items()
    ]


def _drop_untyped_columns(rows: DataFrame) -> DataFrame:
    candidates = [
        field.name for field in rows.schema if field.dataType == PLACEHOLDER_TYPE
    ]
    counts = (
        rows.agg(*[F.count(quoted(name)) for name in candidates]).first()
        if candidates
        else ()
    )
    return rows.drop(*[name for name, count in zip(candidates, counts) if not count])


@dataclass(frozen=True)
class UnifiedData:
    """``rows`` cast to one ``schema``. ``untyped`` lists all-null columns of unknown type."""

    rows: DataFrame
    schema: StructType
    untyped: list[str]


def unify_schemas(
    dfs: Sequence[DataFrame], stored_schema: StructType, untyped: Sequence[str] = ()
) -> UnifiedData:
    """Union ``dfs`` using the narrowest schema compatible with them and ``stored_schema``.

    An all-null column of the placeholder type is compatible with any type. It stays ``untyped``
    until an input provides a type, unless that would leave no typed columns.
    """
    typed_dfs = list(map(_drop_untyped_columns, dfs))
    known_schema = StructType(
        [field for field in stored_schema if field.name not in untyped]
    )
    merged_schema = reduce(wider_schema, [df.schema for df in typed_dfs], known_schema)
    dtypes = {field.name.lower(): field.dataType for field in merged_schema}
    names: dict[str, str] = {}
    for name in stored_schema.names + [name for df in dfs for name in df.columns]:
        names.setdefault(name.lower(), name)
    fields = [
        StructField(name, dtypes.get(key, PLACEHOLDER_TYPE))
        for key, name in names.items()
    ]
    schema = StructType(fields)
    still_untyped = [
        name for key, name in names.items() if dtypes and key not in dtypes
    ]
    return UnifiedData(
        union_all(df.to(schema) for df in typed_dfs), schema, still_untyped
    )
