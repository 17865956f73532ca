import math
import re
import string
from collections import Counter
from itertools import combinations, pairwise
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.factorization_machine import (
    FEATURE_DTYPE,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tallyhouse.llm.quality import NUM_FEATURES, QualityModel, score_quality
from tallyhouse.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    junk,
    prose,
    read_documents,
    write_tables,
)
from tests.support import collect_sorted_rows

EXAMPLE = np.array([(0, 0.5), (2, -1.0), (3, 2.0), (5, 0.25)], FEATURE_DTYPE)


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture
def machine():
    return FactorizationMachine(0.3, np.random.default_rng(1).normal(0, 0.4, (6, 4)))


def test_linear_time_score_matches_pairwise_sum(machine):
    linear_weights = machine.weights[:, 0]
    factors = machine.weights[:, 1:]
    logit = machine.bias + sum(linear_weights[i] * x for i, x in EXAMPLE)
    logit += sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(EXAMPLE, 2)
    )
    assert machine.probability(EXAMPLE) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences(machine):
    _, gradients = machine.gradient(EXAMPLE, 1)
    for row, column in np.ndindex(gradients.shape):
        perturbed = FactorizationMachine(machine.bias, machine.weights.copy())
        perturbed.weights[EXAMPLE["index"][row], column] += 1e-6
        loss_delta = np.log(
            machine.probability(EXAMPLE) / perturbed.probability(EXAMPLE)
        )
        assert gradients[row, column] == pytest.approx(loss_delta / 1e-6, abs=1e-4)


def test_feature_interactions_learn_xor_pattern():
    pairs = [(0, 2), (0, 3), (1, 2), (1, 3)]
    examples = [np.array([(i, 1), (j, 1)], FEATURE_DTYPE) for i, j in pairs]
    fitted = fit_factorization_machine(
        examples, np.array([1, 0, 0, 1]), 4, TrainingConfig(rate=0.3)
    )
    assert [round(fitted.probability(example)) for example in examples] == [1, 0, 0, 1]


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    source = str(data_dir / "sf0.01")
    predictions = quality_scores(spark, source).join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    )
    rows = predictions.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    assert all(row.predicted for row in rows if row.quality)


def test_edge_cases_are_scored_and_held_out_labels_do_not_leak(spark, tmp_path):
    texts = [prose(i) if i % 2 else junk(i) for i in range(90)]
    texts += [*EDGE_CASE_TEXTS, prose(7, 150_000)]
    docs = [document(i, text) for i, text in enumerate(texts)]
    docs += [docs[1], (None, texts[1], None, None, None)]
    labels = [(i, i % 2) for i in range(90)] + [(1, 1), (None, 0), (91, None), (999, 0)]
    flipped = [(i, label ^ held_out(i)) for i, label in labels[:90]] + labels[90:]
    scores, flipped_scores = (
        quality_scores(
            spark, write_tables(tmp_path / name, documents=docs, labels=rows)
        ).collect()
        for name, rows in (("given", labels), ("flipped", flipped))
    )
    assert collect_sorted_rows(scores) == collect_sorted_rows(flipped_scores) and len(
        scores
    ) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    by_id = {row.doc_id: row for row in scores}
    for i in range(90):
        assert (by_id[i].predicted, by_id[i].held_out) == (i % 2, held_out(i))
    assert by_id[None].score == by_id[1].score and by_id[90].score == by_id[91].score


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    source = write_tables(
        tmp_path, documents=[document(1, prose(1)), document(2, None)]
    )
    assert [row.score for row in quality_scores(spark, source).collect()] == [0.5, 0.5]


def reference_features(text, lang):
    content = (text or "").encode()
    words = content.lower().split()
    lines = [line.strip() for line in re.split(rb"[\r\n]", content) if line.strip()]
    buckets = Counter(crc32(word) % 2**16 for word in words)
    bigrams = list(pairwise(words))
    n_bytes, n_words, n_lines = (
        max(len(items), 1) for items in (content, words, lines)
    )
    char_classes = [
        string.ascii_lowercase + "".join(map(chr, range(128, 256))),
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,",
        set(string.punctuation) - set(".,"),
    ]
    statistics = [
        *[
            math.sqrt(sum(chr(b) in chars for b in content) / n_bytes)
            for chars in char_classes
        ],
        *map(math.log, (n_words, n_bytes / n_words, n_words / n_lines)),
        len(buckets) / n_words,
        (max(buckets.values(), default=1) - 1) / n_words,
        sum(first == second for first, second in bigrams) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b'.?!"' for line in lines) / n_lines,
    ]
    features = {
        i: min(max((value - 0.5) / 0.6, -6), 6) for i, value in enumerate(statistics)
    }
    features[
        15 + xxh64_intdigest(lang.encode(), xxh64_intdigest(b"lang", 42)) % 2**10
    ] = 1
    return features | {
        15 + 2**10 + bucket: math.sqrt(n / n_words) for bucket, n in buckets.items()
    }


def test_scores_match_pairwise_sum_over_reference_features(spark, tmp_path):
    weights = np.random.default_rng(2).normal(0, 0.1, (NUM_FEATURES, 4))
    machine = FactorizationMachine(0.2, weights)
    model = QualityModel(("lang",), np.full(15, 0.5), np.full(15, 0.6), machine)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        *map(junk, range(3)),
        "Same 12 line.\r\nSame 12 line.\rEnd?",
    ]
    docs = read_documents(spark, tmp_path, [document(*row) for row in enumerate(texts)])

    for row in score_quality(docs, model).collect():
        features = reference_features(row.text, row.lang).items()
        logit = 0.2 + sum(weights[i, 0] * x for i, x in features)
        for (i, x), (j, y) in combinations(features, 2):
            logit += weights[i, 1:] @ weights[j, 1:] * x * y
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
