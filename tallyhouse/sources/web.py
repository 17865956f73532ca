"""Fetch pages from a web service in parallel on the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.raw import SOURCE_COLUMNS, to_ddl

# Maps a request row to (status, body). The status is None if no response was received.
Client = Callable[[Mapping[str, Any]], tuple[int | None, str | None]]

# Retryable failures: no response, timeout, rate limiting and server errors.
TRANSIENT_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})
# Response bodies can be large, so each task yields them in small batches.
RESPONSES_PER_BATCH = 64


def url_client(
    headers: Mapping[str, str] | None = None, timeout: float = 30.0
) -> Client:
    """Return a client that sends a GET request to each row's ``url``."""

    def get(request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        http_request = urllib.request.Request(
            request["url"], headers=dict(headers or {})
        )
        try:
            try:
                response = urllib.request.urlopen(http_request, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status or 200, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return get


def fetch_all(
    requests: DataFrame,
    client: Client,
    tasks: int | None = None,
    threads: int = 4,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Fetch one raw response per request row. Each row must have a unique ``response_id``.

    At most ``tasks * threads`` requests are in flight. Transient failures are retried with
    exponential backoff and the last result is returned, so one bad page does not fail the job.
    Every action on the result repeats the requests, so write it to storage first.
    """

    def fetch_with_retries(request: Mapping[str, Any]) -> tuple:
        status, body = client(request)
        for retry in range(attempts - 1):
            if status not in TRANSIENT_STATUSES:
                break
            time.sleep(backoff_seconds * 2**retry)
            status, body = client(request)
        return (
            request["response_id"],
            datetime.now(UTC).replace(tzinfo=None),
            status,
            body,
        )

    columns = SOURCE_COLUMNS["api_responses"]
    schema = pa.schema(
        zip(columns, [pa.int64(), pa.timestamp("us"), pa.int32(), pa.string()])
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                    responses = pool.map(
                        fetch_with_retries,
                        batch.slice(offset, RESPONSES_PER_BATCH).to_pylist(),
                    )
                    yield pa.record_batch(list(zip(*responses)), schema=schema)

    repartitioned_df = requests.repartition(
        tasks or get_shuffle_partitions(requests.sparkSession), "response_id"
    )
    return repartitioned_df.mapInArrow(fetch_partition, to_ddl(columns))
