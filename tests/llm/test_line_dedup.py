"""Test line deduplication against a pure Python reference. All texts are synthetic."""

import pickle
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import bloom
from tallyhouse.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    find_candidate_lines,
)
from tallyhouse.llm.queries import boilerplate_lines
from tallyhouse.llm.sql import BOILERPLATE_LINES
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
)
from tests.support import assert_same_rows, run_sql

SHARED_LINES = [
    "Home | About",
    " HOME | about\r",
    "É",
    "é",
    " é",
    "",
    "\t",
    "ab",
    "a long notice " * 9,
]


def reference_line_counts(texts, config):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    doc_freq = Counter(
        key for lines in lines_by_doc.values() for key in set(map(normalize, lines))
    )
    seen, expected = set(), []
    for doc_id, lines in lines_by_doc.items():
        retained_lines = []
        for line in lines:
            is_frequent = doc_freq[normalize(line)] >= config.min_documents
            is_duplicate = is_frequent and len(normalize(line)) >= config.min_length
            if not is_duplicate or config.keep_first and normalize(line) not in seen:
                retained_lines.append(line)
            seen.add(normalize(line))
        text = None if texts[doc_id] is None else "\n".join(retained_lines)
        expected.append((doc_id, text, len(lines), len(lines) - len(retained_lines)))
    return expected


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    corpus = list(EDGE_CASE_TEXTS)
    for seed in range(60):
        lines = prose(seed % 50, 30).split("\n") + rng.choices(
            SHARED_LINES, k=rng.randint(0, 4)
        )
        corpus.append("\n".join(rng.sample(lines, len(lines))))
    corpus.append("\n".join(f"line {number}\nHome | About" for number in range(60_000)))
    return dict(enumerate(corpus))


@pytest.mark.parametrize(
    ("session", "rule", "filter_bytes"),
    [
        ("spark", LineDedupConfig(), bloom.MAX_FILTER_BYTES),
        ("spark", LineDedupConfig(10, 2, keep_first=False), 8),
        ("salting_spark", LineDedupConfig(3, 0), 4096),
    ],
)
def test_dedup_matches_reference_across_configs_and_filter_sizes(
    request, tmp_path, texts, session, rule, filter_bytes
):
    spark = request.getfixturevalue(session)
    docs = read_documents(
        spark, tmp_path, [document(*entry) for entry in texts.items()]
    )
    deduped = drop_duplicate_lines(docs, rule, max_filter_bytes=filter_bytes)

    assert deduped.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = [
        (*row, *"x" * len(CONFLICTING_COLUMNS))
        for row in reference_line_counts(texts, rule)
    ]
    assert_same_rows(
        deduped.select("doc_id", "text", "n_lines", "n_dropped", *CONFLICTING_COLUMNS),
        expected,
    )


def test_candidate_lines_have_few_false_positives(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('own ', id, '\nshared') AS text"
    )
    candidate_counts = Counter(
        row.numbers[0] for row in find_candidate_lines(docs).collect()
    )
    assert candidate_counts[1] == 20_000 and candidate_counts[0] < 400


def test_broadcast_values_unpickle_without_this_package(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    payloads = []

    def record_broadcast(value):
        payloads.append(pickle.dumps(value))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    drop_duplicate_lines(spark.sql("VALUES (1, 'a'), (2, 'a') AS docs(doc_id, text)"))
    assert len(payloads) == 2 and not any(
        b"tallyhouse" in payload for payload in payloads
    )


def test_merged_bloom_filters_match_sequential_inserts(spark, monkeypatch):
    monkeypatch.setattr(bloom, "RANGE_WORDS", 16)
    hashes = np.random.default_rng(1).integers(0, 2**63, 900).tolist()
    hashes += hashes[:50] + hashes[:1] * 300
    df = spark.createDataFrame([(value,) for value in hashes], "hash long").repartition(
        5
    )
    dup_filter = bloom.build_duplicate_filter(
        df, lambda batch: batch[0].to_numpy().astype("u8"), 800
    )

    seen_once, seen_twice = [0] * 100, [0] * 100
    for value in hashes:
        index = (value >> 24) % 100
        mask = sum({1 << (value >> 6 * n & 63) for n in range(4)})
        seen_twice[index] |= seen_once[index] & mask
        seen_once[index] |= mask
    assert dup_filter.words.tolist() == seen_twice
    assert dup_filter.suspects(np.array(hashes[:50], np.uint64)).all()


def test_handles_duplicate_rows_null_ids_and_output_column_conflicts(spark):
    rows = [(7, "a\nb", 1), (7, "a\nb", 2), (None, "c\na", 3), (8, "b\nd", 4)]
    deduped = drop_duplicate_lines(
        spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    )
    assert_same_rows(
        deduped, [(7, "b", 2, 1), (7, "b", 2, 1), (None, "c\na", 2, 0), (8, "d", 2, 1)]
    )


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark, tmp_path):
    assert drop_duplicate_lines(read_documents(spark, tmp_path, [])).collect() == []
    with pytest.raises(ValueError, match="two documents"):
        LineDedupConfig(min_documents=1)


def test_query_matches_reference_sql(spark, data_dir):
    actual = boilerplate_lines(spark, str(data_dir / "sf0.01")).collect()
    assert any(row.n_dropped for row in actual)
    assert_same_rows(actual, run_sql(data_dir / "sf0.01", BOILERPLATE_LINES)[1])


@pytest.mark.parametrize("max_bytes", [200_000, 20_000, 2_000])
def test_unique_hashes_do_not_saturate_size_limited_filter(spark, max_bytes):
    def hash_ids(ids):
        return np.random.default_rng(5).integers(
            2**64, size=200_000, dtype=np.uint64
        )[ids]

    df = spark.range(200_000, numPartitions=3).union(spark.range(500, numPartitions=1))
    dup_filter = bloom.build_duplicate_filter(
        df, lambda batch: hash_ids(batch[0]), 200_500, max_bytes
    )
    is_candidate = dup_filter.suspects(hash_ids(np.arange(200_000)))
    assert dup_filter.words.nbytes <= max_bytes and is_candidate[:500].all()
    assert is_candidate[500:].mean() < 0.05
