"""Test importance resampling against a pure-Python n-gram reference. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import word_automaton
from tallyhouse.llm.importance_model import ImportanceModel, weigh_documents
from tallyhouse.llm.model_files import read_importance_model, write_importance_model
from tallyhouse.llm.queries import (
    TARGET_SAMPLING_CONFIG,
    TARGET_HASHING_CONFIG,
    target_resampling,
)
from tallyhouse.llm.resampling import SamplingConfig, importance_scores, resample
from tallyhouse.llm.word_automaton import FeatureHasher
from tests.llm.corpora import EDGE_CASE_TEXTS, document, prose, read_documents
from tests.support import assert_same_rows, get_physical_plan


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_ngram_buckets(text, hasher):
    words = split_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % hasher.buckets
        for size in range(hasher.min_words, hasher.max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_sample(docs, target, hasher, config):
    corpus_counts = Counter(
        bucket for _, text in docs for bucket in reference_ngram_buckets(text, hasher)
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_ngram_buckets(text, hasher)
    )
    corpus_total = corpus_counts.total() + hasher.buckets
    target_total = target_counts.total() + hasher.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        features = reference_ngram_buckets(text, hasher)
        weight = sum(map(log_ratios.get, features))
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append([doc_id, len(features), weight, weight + gumbel_noise, None])
        if len(split_words(text)) >= config.min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB1 _\n#é😀\x85", "w" * 256, "#0"])).map("".join)
    ),
    st.sampled_from(
        [FeatureHasher(1, 1, 7), FeatureHasher(1, 3), FeatureHasher(2, 4, 2**20)]
    ),
)
def test_hashed_features_match_crc32_of_each_ngram(texts, hasher):
    packed, word_counts = hasher.features([text.encode() for text in texts])
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    actual = [np.frombuffer(buckets, hasher.dtype).tolist() for buckets in packed]
    assert actual == [reference_ngram_buckets(text, hasher) for text in texts]


@pytest.mark.parametrize("target", [[prose(3), None, prose(4)], []])
def test_edge_case_scores_and_ranks_match_reference(spark, tmp_path, target):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        "x" * 3_000_000 + " y",
        prose(99, 200_000),
    ]
    docs = [
        *enumerate(texts),
        (None, prose(5)),
        (10, prose(3)),
        (10, prose(3)),
        (11, prose(8)),
    ]
    hasher = FeatureHasher(1, 2, 500)
    config = SamplingConfig(percent=60, min_words=2, seed=5)
    actual = importance_scores(
        read_documents(spark, tmp_path, [document(*entry) for entry in docs]),
        spark.createDataFrame([(text,) for text in target], "text string"),
        hasher,
        config,
    )
    assert_same_rows(actual, reference_sample(docs, target, hasher, config))


def test_score_ties_are_broken_by_smallest_id(spark):
    docs = [(doc_id, None) for doc_id in range(400)]
    config = SamplingConfig(percent=50, min_words=0)
    expected = reference_sample(docs, [], FeatureHasher(), config)
    assert len({row[3] for row in expected if row[4]}) < 200

    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    assert_same_rows(importance_scores(docs_df, docs_df, draw=config), expected)


def test_resample_returns_full_rows_similar_to_target(salting_spark, tmp_path):
    topic = "orbit comet nebula quasar " * 10
    texts = [
        topic + prose(doc_id, 9) if doc_id % 5 == 0 else prose(doc_id)
        for doc_id in range(50)
    ]
    docs = read_documents(
        salting_spark, tmp_path, [document(*entry) for entry in enumerate(texts)]
    )
    target = salting_spark.createDataFrame([(topic * 50,)], "text string")
    sampled = resample(docs, target, draw=SamplingConfig(percent=20))

    assert sampled.columns == [*docs.columns, "rank"]
    assert_same_rows(sampled.drop("rank"), docs.filter("doc_id % 5 = 0"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = read_documents(spark, tmp_path, [])
    assert resample(docs, docs).collect() == []


def test_target_resampling_matches_reference(spark, small_source):
    docs = pq.read_table(f"{small_source}/documents.parquet").to_pydict()
    target = pq.read_table(f"{small_source}/benchmark.parquet")["text"].to_pylist()
    rows = list(zip(docs["doc_id"], docs["text"]))
    actual = target_resampling(spark, small_source)

    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert_same_rows(
        actual,
        reference_sample(rows, target, TARGET_HASHING_CONFIG, TARGET_SAMPLING_CONFIG),
    )


@pytest.mark.parametrize("slice_bytes", [1, 7, 300])
def test_long_text_is_scanned_in_bounded_slices_without_losing_ngrams(
    monkeypatch, slice_bytes
):
    texts = ["", prose(1, 400), f"a {'é' * 200} B,c", "...", "end"]
    hasher = FeatureHasher(1, 3, 2**22)
    scanned, original_scan = [], word_automaton._scan
    monkeypatch.setattr(word_automaton, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(
        word_automaton,
        "_scan",
        lambda chunk: scanned.append(chunk) or original_scan(chunk),
    )

    packed, word_counts = hasher.features([text.encode() for text in texts])
    actual = [np.frombuffer(buckets, hasher.dtype).tolist() for buckets in packed]
    assert actual == [reference_ngram_buckets(text, hasher) for text in texts]
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        max(len(b"".join(chunk).split()) for chunk in scanned) <= slice_bytes // 2 + 1
    )


def test_incrementally_fitted_model_matches_full_corpus_weights(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(3), prose(99, 50_000)]
    docs = list(enumerate(texts))
    target = [prose(3), None]
    hasher = FeatureHasher(1, 3, 700)
    docs_df = read_documents(spark, tmp_path, [document(*entry) for entry in docs])
    target_df = spark.createDataFrame([(text,) for text in target], "text string")

    partial_model = ImportanceModel.of_target(target_df, hasher).including(
        docs_df.filter("doc_id < 12")
    )
    write_importance_model(spark, partial_model, model_dir := str(tmp_path / "model"))
    model = read_importance_model(spark, model_dir).including(
        docs_df.filter("doc_id >= 12")
    )
    weighted = weigh_documents(docs_df.withColumnRenamed("lang", "weight"), model)

    expected = [
        row[:3] for row in reference_sample(docs, target, hasher, SamplingConfig())
    ]
    assert_same_rows(weighted.select("doc_id", "n_features", "weight"), expected)
    assert_same_rows(weighted.drop("n_features", "weight"), docs_df.drop("lang"))
    assert "Exchange" not in get_physical_plan(weighted)
    assert model.including(docs_df.limit(0)).own.tolist() == model.own.tolist()
    assert weigh_documents(docs_df.limit(0), model).collect() == []
