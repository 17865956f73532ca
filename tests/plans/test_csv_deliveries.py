"""Test CSV ingestion and type inference. All records, valid or malformed, are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest

import pytest

from tallyhouse.plans.ingest.deliveries import ingest_delivery
from tallyhouse.sources.raw import SourceError
from tallyhouse.sources.schemas import SchemaConflict
from tallyhouse.sources.text_types import infer_and_cast_types
from tests.support import assert_same_rows, data_files

LONG_ID = "9" * 37 + "1"
TYPE_INFERENCE_CASES = [
    ("int", ["0", "-2147483648", None]),
    ("int", [None]),
    ("bigint", ["1", "2147483648"]),
    ("decimal(38,0)", ["1", LONG_ID]),
    ("double", ["1", "0.10", "1.5E-7"]),
    ("double", ["1.0", "NaN", "-Infinity"]),
    ("decimal(18,1)", ["12345678901234567", "-0.5"]),
    ("boolean", ["true", "FALSE"]),
    ("date", ["2023-01-02"]),
    (
        "timestamp_ntz",
        ["2023-01-02", "2023-01-02T03:04:05.678901", "2023-01-02 03:04:05"],
    ),
    *[
        ("string", ["1", edge_case])
        for edge_case in ("007", "+1", " 1", "1\n", "1d", "", "1e999", "1e-999")
    ],
    ("string", [LONG_ID, "0.5"]),
    ("string", ["true", "yes"]),
    ("string", ["2023-02-30"]),
    ("string", ["2023-01-02 03:04:05.1234567"]),
    ("string", ["2023-01-02 03:04:05Z"]),
]


@pytest.fixture
def deliver(spark, tmp_path_factory, warehouse):
    def write_and_ingest(delivery_no, *file_contents, **options):
        input_dir = tmp_path_factory.mktemp("delivery")
        for index, content in enumerate(file_contents):
            (input_dir / f"{index}.csv").write_bytes(content.encode())
        return ingest_delivery(
            spark, str(input_dir), warehouse, "things", delivery_no, "csv", **options
        )

    return write_and_ingest


def test_infers_type_only_when_cast_is_lossless(spark):
    expected_types, columns = zip(*TYPE_INFERENCE_CASES)
    schema = ", ".join(f"`c.{index}` string" for index in range(len(columns)))
    typed_df = infer_and_cast_types(
        spark.createDataFrame(list(zip_longest(*columns)), schema), {}
    )

    assert [dtype for _, dtype in typed_df.dtypes] == list(expected_types)
    for raw_values, values in zip(columns, zip(*typed_df.collect())):
        assert [value is None for value in values[: len(raw_values)]] == [
            raw is None for raw in raw_values
        ]


def test_stored_types_are_widened_only_when_needed(spark, warehouse, deliver):
    first_csv = (
        'id,code,price,seen,the note,later\n1,007,5000000000,2023-01-02,"a,""b""\nc",\n'
    )
    deliver(1, first_csv)
    files_before = data_files(warehouse)
    header = "later,SEEN,price,code,id,the note\n"
    deliver(
        2, f'{header}x,2023-01-03 04:05:06,0.25,8,{LONG_ID},""\n', f"{header},,,,,\n"
    )
    stored_df = deliver(1, first_csv)

    expected_types = [
        "int",
        "decimal(38,0)",
        "string",
        "decimal(22,2)",
        "timestamp_ntz",
        "string",
        "string",
    ]
    expected = [
        (
            1,
            Decimal(1),
            "007",
            Decimal("5000000000.00"),
            datetime(2023, 1, 2),
            'a,"b"\nc',
            None,
        ),
        (
            2,
            Decimal(LONG_ID),
            "8",
            Decimal("0.25"),
            datetime(2023, 1, 3, 4, 5, 6),
            "",
            "x",
        ),
        (2, *[None] * 6),
    ]
    assert [dtype for _, dtype in stored_df.dtypes] == expected_types
    assert_same_rows(
        spark.read.parquet(f"{warehouse}/things").select(stored_df.columns), expected
    )
    assert files_before.items() < data_files(warehouse).items()


def test_invalid_deliveries_are_rejected_without_partial_writes(warehouse, deliver):
    deliver(1, "id,round\n1,2\n", text_columns=("round",))
    files_before = data_files(warehouse)
    with pytest.raises(SchemaConflict, match="id is stored as int but comes as string"):
        deliver(2, "id,round\n2,1\nn/a,1\n")
    for mismatched_csv in ("round,id\n1,3\n", "id\n3\n"):
        with pytest.raises(SourceError, match="differ in their headers"):
            deliver(2, "id,round\n2,1\n", mismatched_csv)
    for record in ("3", "3,1,1"):
        with pytest.raises(SourceError, match="fields of its header"):
            deliver(2, f"id,round\n2,1\n{record}\n")
    assert data_files(warehouse) == files_before
    assert_same_rows(
        deliver(2, "id,round\n2,Undrafted\n"), [(1, 1, "2"), (2, 2, "Undrafted")]
    )


def test_reads_spreadsheet_exports_with_bom_and_crlf(deliver):
    stored_df = deliver(1, '\ufeffnote,day\r\n"a\r\nb\nc",2023-01-02\r\n Ž ,\r\n')
    assert stored_df.dtypes == [
        ("delivery_no", "int"),
        ("note", "string"),
        ("day", "date"),
    ]
    assert_same_rows(stored_df, [(1, "a\r\nb\nc", date(2023, 1, 2)), (1, " Ž ", None)])
