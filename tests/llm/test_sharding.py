from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.bin_packing import (
    best_fit_decreasing,
    find_balanced_capacity,
    rebalance_bins,
)
from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, document, prose, write_tables

SIZES = st.lists(st.integers(1, 120), max_size=150)


def packed_bins(sizes, capacity):
    runs = best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity)
    return [run.bin for run in runs for _ in range(run.items)]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@settings(deadline=None)
@given(SIZES, st.integers(1, 150))
def test_batched_best_fit_matches_per_item_packing(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        expected.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[expected[-1]] -= size
    assert packed_bins(sizes, capacity) == expected


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_balanced_capacity_respects_bin_limit(sizes, num_bins):
    capacity = find_balanced_capacity(
        sorted(Counter(sizes).items(), reverse=True), num_bins
    )
    assert max(packed_bins(sizes, capacity), default=0) < num_bins


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_rebalancing_assigns_each_item_once_and_is_locally_optimal(sizes, num_bins):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    runs = list(
        rebalance_bins(
            best_fit_decreasing(histogram, find_balanced_capacity(histogram, num_bins)),
            num_bins,
        )
    )
    ranks = [(run.size, run.first + i) for run in runs for i in range(run.items)]
    assert sorted(ranks) == sorted(
        (size, i) for size, count in histogram for i in range(count)
    )
    assert {run.bin for run in runs} == set(range(min(num_bins, len(sizes))))
    loads = [
        sum(run.size * run.items for run in runs if run.bin == i)
        for i in range(num_bins)
    ]
    assert all(loads[run.bin] - min(loads) <= run.size for run in runs)


def test_few_equal_sized_groups_spread_across_all_shards(spark):
    assigned = assign_shards(spark.range(17), F.col("id"), F.lit(10), "id", shards=8)
    assert sorted(map(len, group_by_shard(assigned.collect()).values())) == [2] * 7 + [
        3
    ]


def test_oversized_groups_are_isolated_and_other_shards_are_balanced(spark, tmp_path):
    texts = [prose(i, 1 + i % 90) for i in range(400)] + EDGE_CASE_TEXTS
    texts += [prose(0, 100_000), *[prose(1, 200)] * 200]
    docs = [document(*row) for row in [*enumerate(texts), (3, texts[3])]]
    rows = document_shards(spark, write_tables(tmp_path, documents=docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, crc32(content))
        assert (row.law, row.grown_shard) == ("bytes", None)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(set(texts))
    shards = group_by_shard(rows)
    loads = [sum(row.size for row in shards[shard]) for shard in range(2, 8)]
    assert (len(shards), len(shards[0]), len(shards[1])) == (8, 1, 200)
    assert max(loads) < 1.01 * min(loads)


def test_fixed_capacity_writes_minimum_number_of_shards(spark, tmp_path):
    df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS id", "'old' AS shard", "'x' AS row"
    )
    size = F.when(F.col("id") > 0, 3)
    write_shards(
        assign_shards(df, F.col("id"), size, "id", capacity=4500), str(tmp_path / "out")
    )
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.columns == ["id", "row", "slot", "shard"]
    assert (
        sorted(map(len, group_by_shard(stored.collect()).values()))
        == [1000] + [1500] * 6
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 0}, {"capacity": 5, "shards": 2}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), F.col("id"), F.lit(1), "id", **limits)
