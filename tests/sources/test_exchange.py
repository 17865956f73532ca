"""Tests for raw inputs, file formats, bucketing, databases and web services."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators.quality import DataQualityError
from tallyhouse.sources.bucketed import BucketSpec
from tallyhouse.sources.files import FORMAT_OPTIONS, read_files, write_files
from tallyhouse.sources.raw import SourceError, check_sources
from tallyhouse.sources.web import fetch_all, url_client
from tests.support import assert_same_rows

# Edge-case strings that expose quoting and escaping bugs.
TEXTS = [None, "", " ", " a ", "a\r\nb", "\r", "\n"]
TEXTS += ['"', '""', "a\\", "a,b", "#", "\0", "é😀", "\\N"]


def test_source_validation_reports_all_schema_mismatches(spark, tmp_path):
    spark.sql("SELECT '1' team_id, 'A' abbreviation").write.parquet(
        str(tmp_path / "teams.parquet")
    )
    with pytest.raises(SourceError) as exc_info:
        check_sources(spark, str(tmp_path), ["teams", "games"])

    for message in (
        "team_id should be bigint but is string",
        "city",
        "games cannot be read",
    ):
        assert message in str(exc_info.value)
    assert "abbreviation" not in str(exc_info.value)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_file_round_trip_preserves_rows(spark, tmp_path, file_format):
    timestamp = datetime(2023, 9, 24, 2, 30, 0, 1)
    max_decimal = Decimal("9" * 38)
    rows = [(text, max_decimal, timestamp, text) for text in TEXTS] * 2 + [
        (None, None, None, None)
    ]
    df = spark.createDataFrame(
        rows, "a string, b decimal(38,0), c timestamp_ntz, d string"
    )

    write_files(df, str(tmp_path / "out"), file_format)

    assert_same_rows(
        read_files(spark, str(tmp_path / "out"), file_format, df.schema), rows
    )


@pytest.mark.parametrize("buckets", [0, -2, 3, 12])
def test_bucket_counts_must_be_powers_of_two(buckets):
    with pytest.raises(ValueError, match="power of two"):
        BucketSpec("id", buckets)


def test_only_transient_failures_are_retried(spark):
    call_counts = Counter()

    def fake_client(request):
        page = request["response_id"]
        call_counts[page] += 1
        status = {0: 404, 1: 503}.get(page, [None, 429, 200][call_counts[page] - 1])
        return status, f"call {call_counts[page]}"

    requests = spark.range(150).toDF("response_id")
    responses = fetch_all(requests, fake_client, tasks=2, backoff_seconds=0).drop(
        "fetched_at"
    )

    recovered = [(page, 200, "call 3") for page in range(2, 150)]
    assert_same_rows(responses, [(0, 404, "call 1"), (1, 503, "call 3"), *recovered])


def test_url_client_returns_none_for_unreachable_url(tmp_path):
    (tmp_path / "page").write_text('{"é": 1}', encoding="utf-8")
    assert url_client()({"url": (tmp_path / "page").as_uri()}) == (200, '{"é": 1}')
    assert url_client()({"url": (tmp_path / "none").as_uri()}) == (None, None)
