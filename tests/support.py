"""Helpers for building test inputs and comparing results."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.sources.raw import SOURCE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,0)": pa.decimal128(38, 0),
}


def write_inputs(folder, **tables):
    """Write all source tables from lists of dicts. Omitted columns are null, omitted tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, columns in SOURCE_COLUMNS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, Path(folder) / f"{name}.parquet")
    return str(folder)


def get_reference_sql(job):
    """Return the SQL constant named after the job from its package's ``sql`` module."""
    package = job.__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job.__name__.upper())


def run_sql(source, sql):
    """Run a DuckDB query over the tables in ``source`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return " ".join(map(_sort_key, value))
    return f"{value:.6g}" if isinstance(value, float) else str(value)


def _close(one, other):
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def collect_sorted_rows(data):
    """Convert a DataFrame or list of rows to nested tuples in a deterministic order."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(_plain, rows), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def evaluate(spark, expression, dtype, values):
    """Apply a single-column expression to ``values`` and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(expression(df["value"])).collect()]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder):
    """Map each Parquet file under ``folder`` to its size and modification time."""
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in Path(folder).rglob("*.parquet")
    }
