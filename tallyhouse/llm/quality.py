"""A quality classifier: a factorisation machine over word, structure and metadata features.

The model is fitted on a bounded sample of labelled documents, then scores each full text in one
pass without a shuffle. Null text is scored as an empty string, and empty input returns no rows.
Texts are never split, and each needs about 15 times its size in memory.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_bytes, limit_batch_bytes
from tallyhouse.llm.factorization_machine import (
    FEATURE_DTYPE,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)

# Byte classes whose relative frequencies describe the composition of a text.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)
SENTENCE_ENDS = (b".", b"?", b"!", b'"')

# Feature index layout: text statistics, then hashed metadata values, then hashed words.
NUM_STATISTICS = len(BYTE_CLASSES) + 9
METADATA_BUCKETS = 2**10
WORD_BUCKETS = 2**16
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

# Statistics are clipped to this many standard deviations from the sample mean.
MAX_Z_SCORE = 6
MIN_STDDEV = 0.05


def _text_statistics(
    text: bytes, hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute a text's length, composition and repetition statistics, given word hashes and counts."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_bytes = max(len(text), 1)
    num_words = max(len(hashes), 1)
    num_lines = max(len(lines), 1)
    byte_class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    bigrams = np.sort(hashes[:-1] << 32 | hashes[1:])
    return [
        *np.sqrt(byte_class_counts / num_bytes),
        math.log(num_words),
        math.log(num_bytes / num_words),
        math.log(num_words / num_lines),
        len(counts) / num_words,
        (counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(hashes[:-1] == hashes[1:]) / num_words,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / num_words,
        (len(lines) - len(set(lines))) / num_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / num_lines,
    ]


def text_features(text: bytes, metadata: Sequence[int]) -> np.ndarray:
    """Build a sparse vector of text statistics, metadata buckets and L2-normalised word buckets."""
    hashes = np.fromiter(map(crc32, text.lower().split()), np.uint64)
    word_buckets, counts = np.unique(
        (hashes % WORD_BUCKETS).astype(np.int32), return_counts=True
    )
    word_offset = NUM_STATISTICS + len(metadata)
    features = np.ones(word_offset + len(word_buckets), FEATURE_DTYPE)
    features["index"][:word_offset] = [
        *range(NUM_STATISTICS),
        *(NUM_STATISTICS + bucket for bucket in metadata),
    ]
    features["index"][word_offset:] = NUM_STATISTICS + METADATA_BUCKETS + word_buckets
    features["value"][:NUM_STATISTICS] = _text_statistics(text, hashes, counts)
    features["value"][word_offset:] = np.sqrt(counts / max(len(hashes), 1))
    return features


def _extract_features(texts: pa.Array, metadata: pa.Array) -> Iterator[np.ndarray]:
    return map(text_features, as_bytes(texts), metadata.to_pylist())


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(field), F.expr(field).cast("string")) for field in metadata
    ]
    buckets = F.array(*[F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes])
    return F.array_distinct(buckets.cast("array<int>"))


def _standardise(
    example: np.ndarray, mean: np.ndarray, stddev: np.ndarray
) -> np.ndarray:
    result = example.copy()
    z_scores = (example["value"][:NUM_STATISTICS] - mean) / stddev
    result["value"][:NUM_STATISTICS] = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)
    return result


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size depends only on the bucket count and the rank."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    machine: FactorizationMachine

    def probability(self, example: np.ndarray) -> float:
        """Return the probability that a document with these features is high quality."""
        return self.machine.probability(_standardise(example, self.centre, self.spread))


def fit_examples(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    metadata: Sequence[str],
    training: TrainingConfig,
) -> QualityModel:
    """Standardise the examples' text statistics and fit the factorisation machine."""
    statistics = np.array(
        [row["value"][:NUM_STATISTICS] for row in examples] or [[0] * NUM_STATISTICS]
    )
    mean = statistics.mean(axis=0)
    stddev = np.maximum(statistics.std(axis=0), MIN_STDDEV)
    scaled_examples = [_standardise(example, mean, stddev) for example in examples]
    fm_model = fit_factorization_machine(
        scaled_examples, labels, NUM_FEATURES, training
    )
    return QualityModel(tuple(metadata), mean, stddev, fm_model)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on the ``max_examples`` labelled documents with the lowest key hashes.

    ``metadata`` lists SQL expressions over ``docs``; each value, including null, is a category.
    Null keys and labels other than 0 and 1 are ignored. Duplicate keys are merged into one example
    with their mean label. With no training examples, the model scores every document 0.5.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            [example.tobytes() for example in _extract_features(texts, buckets)],
            pa.binary(),
        )

    inputs_df = docs.select(key, text, _metadata_buckets(metadata)).toDF(
        "key", "text", "buckets"
    )
    labels_df = labels.select(key, F.col(label).cast("double")).toDF("key", "label")
    sample_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .join(inputs_df.select("key").distinct(), "key")
        .orderBy(F.xxhash64(F.lit(training.seed), "key"), "key")
        .limit(max_examples)
    )
    training_table = (
        inputs_df.join(F.broadcast(sample_df), "key")
        .select("key", "label", encode_features("text", "buckets").alias("features"))
        .groupBy("key", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    examples = [
        np.frombuffer(row.as_buffer(), FEATURE_DTYPE)
        for row in training_table["features"]
    ]
    return fit_examples(
        examples, training_table["label"].to_numpy(), metadata, training
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1. Identical rows get identical scores."""
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            map(model.probability, _extract_features(texts, buckets)), pa.float64()
        )

    return docs.withColumn(
        "score", score_batch(text, _metadata_buckets(model.metadata))
    )
