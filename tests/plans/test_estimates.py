"""Test approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.activity import estimates
from tallyhouse.plans.activity.sql import DAILY, ROLLING_ACTIVE_USERS
from tests.support import run_sql


@pytest.fixture(params=["awkward_source", "large_source"])
def source(request):
    return request.getfixturevalue(request.param)


def about(exact):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_rolling_active_users(spark, source):
    actual = sorted(estimates.approx_rolling_active_users(spark, source).collect())
    exact = sorted(run_sql(source, ROLLING_ACTIVE_USERS)[1])
    assert actual == [(day, *map(about, counts)) for day, *counts, _ in exact]


def test_quantiles(spark, source):
    sql = f"WITH {DAILY} SELECT day, list(hits ORDER BY hits) FROM daily GROUP BY day"
    hits_by_day = dict(run_sql(source, sql)[1])
    actual = estimates.approx_daily_hits_quantiles(spark, source).collect()

    assert sorted(row.date for row in actual) == sorted(hits_by_day)
    for row in actual:
        values = hits_by_day[row.date]
        assert (row.users, row.max_hits) == (len(values), values[-1])
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_users(spark, source):
    sql = "SELECT user_id, count(*) FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL"
    exact_hits = dict(run_sql(source, sql)[1])
    total_hits = sum(exact_hits.values())
    actual = {
        row.user_id: row
        for row in estimates.approx_heavy_users(spark, source).collect()
    }

    assert {
        user for user, hits in exact_hits.items() if hits >= 0.01 * total_hits
    } <= actual.keys()
    for user, row in actual.items():
        assert exact_hits[user] >= 0.005 * total_hits and row.total_hits == total_hits
        assert abs(row.estimated_hits - exact_hits[user]) <= 0.0025 * total_hits


def test_column_cardinality(spark, source):
    actual = estimates.approx_column_cardinality(spark, source).collect()
    actual.sort(key=lambda row: (row.distinct_estimate, row.column_name))

    assert [row.sort_position for row in actual] == [1, 2, 3, 4, 5, 6]
    for column, *stats, _ in actual:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM web_events"
        ((row_count, null_count, distinct_count),) = run_sql(source, sql)[1]
        assert stats == [row_count, null_count, about(distinct_count)]
