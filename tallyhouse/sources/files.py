"""Read and write flat and columnar files with options that make the round trip lossless."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted
from tallyhouse.sources.raw import SourceError, to_ddl

# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
    "orc": {},
    "parquet": {},
}


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"{file_format!r} is not one of {', '.join(FORMAT_OPTIONS)}")
    return FORMAT_OPTIONS[file_format]


def write_files(df: DataFrame, folder: str, file_format: str) -> None:
    """Write ``df`` to a folder, which must not already exist."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(
        folder
    )


def read_files(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a folder with an explicit schema, failing on any malformed record."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_get_format_options(file_format))
    )
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
        # them if nullValue is non-empty, so use a sentinel that never occurs in the data.
        reader = reader.options(nullValue=uuid.uuid4().hex, enforceSchema="false")
    return reader.load(folder, mode="FAILFAST")


def read_csv_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files as string columns named by the header. Mismatched headers fail the read.

    If the header ends in CRLF, a trailing carriage return is stripped from each record. All other
    carriage returns are preserved.
    """
    lines_df = spark.read.text(folder, lineSep="\n")
    if (header := lines_df.first()) is None:
        raise SourceError(f"{folder} has no header")
    columns = spark.read.options(**_get_format_options("csv")).csv(folder).columns
    df = read_files(spark, folder, "csv", to_ddl(dict.fromkeys(columns, "string")))
    if header[0].endswith("\r"):
        # Partition columns discovered from subfolders come after the last CSV field.
        last_column = columns[-len(lines_df.columns)]
        value = F.col(quoted(last_column))
        df = df.withColumn(
            last_column, F.when(value != "\r", F.regexp_replace(value, r"\r\z", ""))
        )
    return df.toDF(*[name.removesuffix("\r") for name in columns])


def folder_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the data files' ``file_count`` and ``total_bytes``. No file is opened."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files_df.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )
