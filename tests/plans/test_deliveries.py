"""Test schema evolution across deliveries."""

from datetime import datetime
from decimal import Decimal
from functools import reduce
from itertools import combinations, count, permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.operators.quality import DataQualityError
from tallyhouse.plans.ingest.deliveries import get_delivered_table_spec, ingest_delivery
from tallyhouse.sources.schemas import INTEGER_TYPES, SchemaConflict, wider_type
from tallyhouse.sources.tables import Warehouse
from tests.support import assert_same_rows, data_files

FIRST_DELIVERY_SQL = """
SELECT 1Y AS id, 0.5F AS share, 7 AS price, DATE '2023-01-02' AS seen, '' AS `the note`,
       array(named_struct('a b', 1)) AS parts, map('k', 1) AS counts
"""
SECOND = """
SELECT map('k', 0.25D) AS counts, array(named_struct('z', 'Ž', 'a b', 5000000000)) AS parts,
       TIMESTAMP_NTZ '2023-01-03 04:05:06' AS seen, 1.25 AS price, 16777217 AS share,
       5000000000 AS ID, true AS fresh
"""
ROWS = [
    (1, 1, 0.5, Decimal(7), datetime(2023, 1, 2), "", [(1, None)], {"k": 1.0}, None),
    (
        2,
        5 * 10**9,
        16777217.0,
        Decimal("1.25"),
        datetime(2023, 1, 3, 4, 5, 6),
        None,
        [(5 * 10**9, "Ž")],
        {"k": 0.25},
        True,
    ),
]


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    input_dirs = (str(tmp_path / f"delivery{index}") for index in count())

    def write_and_ingest(delivery_no, sql, file_format="parquet"):
        spark.sql(sql).write.save(input_dir := next(input_dirs), file_format)
        return ingest_delivery(
            spark, input_dir, warehouse, "things", delivery_no, file_format
        )

    return write_and_ingest


def test_all_readers_see_added_and_widened_columns(spark, warehouse, deliver):
    assert deliver(1, FIRST_DELIVERY_SQL).count() == 1
    tables = Warehouse(spark, warehouse)
    files_before = data_files(warehouse)
    tables.stored(get_delivered_table_spec(tables, "things")).register(
        "delivered_things"
    )

    assert_same_rows(deliver(2, SECOND, "orc"), ROWS)
    assert_same_rows(deliver(1, FIRST_DELIVERY_SQL), ROWS)
    for df in (
        spark.read.parquet(f"{warehouse}/things"),
        spark.table("delivered_things"),
    ):
        assert_same_rows(df.selectExpr("delivery_no", "* EXCEPT (delivery_no)"), ROWS)
    assert files_before.items() < data_files(warehouse).items()


def test_conflicting_and_duplicate_deliveries_leave_table_unchanged(warehouse, deliver):
    dtypes_before = deliver(1, FIRST_DELIVERY_SQL).dtypes
    files_before = data_files(warehouse)
    conflicts = {
        "SELECT 'x' AS share, 1 AS more": "share is stored as float but comes as string",
        "SELECT 1L AS share": "float but comes as bigint",
        "SELECT array(named_struct('a b', 'x')) AS parts": r"parts\[\].a b is stored as int",
        "SELECT 1 AS delivery_no": "own column",
    }
    for sql, message in conflicts.items():
        with pytest.raises(SchemaConflict, match=message):
            deliver(2, sql)
    with pytest.raises(DataQualityError, match="other rows as delivery 1"):
        deliver(1, SECOND)
    assert (
        deliver(1, FIRST_DELIVERY_SQL).dtypes == dtypes_before
        and data_files(warehouse) == files_before
    )


def test_type_widening_is_order_independent():
    dtypes = [*INTEGER_TYPES, FloatType(), DoubleType(), StringType()]
    dtypes += [DecimalType(5, 2), DecimalType(38, 0), DateType(), TimestampNTZType()]

    def try_widen(ordered_types):
        try:
            return reduce(
                lambda stored, incoming: wider_type(stored, incoming, "value"),
                ordered_types,
            )
        except SchemaConflict:
            return None

    assert all(
        len(set(map(try_widen, permutations(triple)))) == 1
        for triple in combinations(dtypes, 3)
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_merges_compatible_file_schemas_within_delivery(
    spark, tmp_path, warehouse, file_format
):
    input_dir = tmp_path / "mixed 100%"

    def write_partition(hour, sql):
        spark.sql(sql).write.save(f"{input_dir}/hour={hour}", file_format)

    for hour, values in enumerate(
        ["1 AS id", "5000000000 AS ID, 'x' AS note", "3 AS id"]
    ):
        write_partition(hour, f"SELECT {values}")
    stored_df = ingest_delivery(
        spark, str(input_dir), warehouse, "things", 1, file_format
    )
    expected = [(0, 1, None), (1, 5 * 10**9, "x"), (2, 3, None)]
    assert_same_rows(stored_df.select("hour", "id", "note"), expected)

    write_partition(3, "SELECT 'four' AS id")
    files_before = data_files(warehouse)
    with pytest.raises(SchemaConflict, match="id .* bigint .* string"):
        ingest_delivery(spark, str(input_dir), warehouse, "things", 2, file_format)
    assert data_files(warehouse) == files_before


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2)])
def test_null_type_column_adopts_type_from_other_deliveries(
    spark, tmp_path, warehouse, order
):
    note_columns = {1: {"note": pa.nulls(1)}, 2: {}, 3: {"note": ["x"]}}
    for delivery_no in order:
        path = str(tmp_path / f"{delivery_no}.parquet")
        pq.write_table(
            pa.table({"id": [delivery_no], **note_columns[delivery_no]}), path
        )
        stored_df = ingest_delivery(spark, path, warehouse, "things", delivery_no)
        assert stored_df.columns == ["delivery_no", "id", "note"]

    reingested_df = ingest_delivery(
        spark, str(tmp_path / "1.parquet"), warehouse, "things", 1
    )
    for df in (reingested_df, spark.read.parquet(f"{warehouse}/things")):
        assert_same_rows(df.select("id", "note"), [(1, None), (2, None), (3, "x")])
