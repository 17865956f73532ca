import struct

import numpy as np
import pytest

from tallyhouse.llm.queries import url_verdicts
from tallyhouse.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import prose, has_python_udf, split_words, write_tables
from tests.support import get_physical_plan

# Synthetic URLs, each with its expected host, path and matching rule.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    ("http://example.org/en/15#top", "example.org", "/en/15", "example.org/en/1"),
    ("http://example.org/EN/15", "example.org", "/EN/15", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org?to=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("ftp://É.example.com/fr/a://b\n", "É.example.com", "/fr/a://b\n", "com/fr/"),
    ("://com/de/", "com", "/de/", "com/de/"),
    (
        "http://example.net/" + "😀é" * 100_000,
        "example.net",
        "/" + "😀é" * 100_000,
        None,
    ),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_verdict_uses_matching_rule_and_falls_back_to_model(spark, tmp_path):
    pages = [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    classified = url_verdicts(
        spark, write_tables(tmp_path, pages=[*pages, pages[0], (None, None)])
    )
    assert not has_python_udf(classified) and "Exchange" not in get_physical_plan(
        classified
    )
    rows = classified.collect()
    assert len(rows) == len(CASES) + 2
    for row in rows:
        case = CASES[-1 if row.page_id is None else row.page_id]
        assert (row.host, row.path, row.rule) == case[1:]
        allowed = (
            row.rule in ("org/", "com/fr/") if row.rule else row.block_score <= 0.5
        )
        assert row.verdict == ("allow" if allowed else "block")


def test_model_classifies_unseen_urls_by_host_and_path_ngrams(spark):
    # Synthetic URLs. The same word is benign in a path but signals "block" in a host.
    templates = [
        ("http://{}casino.example.com/{}", "block"),
        ("http://{}.example.com/cheap-pills/{}", "block"),
        ("http://{}.example.com/{}", "allow"),
        ("http://news.{}.example.com/casino/{}", "allow"),
    ]
    words = split_words(prose(0, 1200))
    rows = [
        (templates[i % 4][0].format(*words[i::600]), templates[i % 4][1])
        for i in range(600)
    ]
    invalid_rows = [(None, "block"), ("x", None)]
    labelled = spark.createDataFrame(rows[:400] + invalid_rows, ["url", "verdict"])
    model = fit_url_model(labelled, max_examples=300, passes=12)
    classified = classify_urls(
        spark.createDataFrame(rows[400:], ["url", "truth"]), [], model
    ).collect()
    assert np.mean([row.verdict == row.truth for row in classified]) >= 0.97


def test_ties_resolve_to_first_rule_and_allow_verdict(spark):
    urls = spark.createDataFrame(
        [("http://a.test/bc",), ("http://other.test/",)], ["url"]
    )
    rules = [UrlRule("block", "test", "/bc"), UrlRule("allow", "a.test")]
    classified = classify_urls(urls, rules, UrlModel(np.zeros(9))).collect()
    assert [(row.rule, row.verdict) for row in classified] == [
        ("test/bc", "block"),
        (None, "allow"),
    ]


def reference_murmur3(content, seed):
    """Compute Spark's MurmurHash3 variant, which mixes each trailing byte as its own 32-bit word."""

    def rotate_left(value, bits):
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    for word in struct.unpack(f"<{len(content) // 4}i{len(content) % 4}b", content):
        seed = (
            rotate_left(seed ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    seed = seed % 2**32 ^ len(content)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def reference_ngram_features(host, path, num_buckets):
    bucket_ids = [
        reference_murmur3(
            f"#{part}#"[i : i + length].encode(), reference_murmur3(field, 42)
        )
        % num_buckets
        for field, part in ((b"host", host), (b"path", path))
        for length in (3, 4, 5)
        for i in range(len(part) + 3 - length)
    ]
    return [
        *(
            bucket_ids.count(i) / max(len(bucket_ids), 1) ** 0.5
            for i in range(num_buckets)
        ),
        1,
    ]


def test_weights_and_scores_match_newtons_method_on_reference_features(spark):
    cases = [case for case in CASES if case[0] is not None and len(case[0]) < 100]
    labels = np.arange(len(cases)) % 2
    features = np.array(
        [reference_ngram_features(host, path, 64) for _, host, path, _ in cases]
    )
    weights = np.zeros(65)
    for _ in range(20):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (scores * (1 - scores)) @ features + 0.1 * np.eye(65)
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + 0.1 * weights
        )

    verdicts = [
        (case[0], ["allow", "block"][label]) for case, label in zip(cases, labels)
    ]
    labelled = spark.createDataFrame(verdicts, "url string, verdict string")
    model = fit_url_model(labelled, buckets=64, passes=40)
    assert model.weights == pytest.approx(weights, abs=0.01)
    actual = [row.block_score for row in classify_urls(labelled, [], model).collect()]
    assert actual == pytest.approx(1 / (1 + np.exp(-features @ model.weights)))
