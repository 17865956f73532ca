"""Importance resampling of documents to match the word distribution of a target corpus.

Both corpora are reduced to hashed n-gram counts. A document's weight is its log-likelihood ratio
under the two distributions. Taking the top weights after adding Gumbel noise samples without
replacement in proportion to the likelihood ratio. All values are fixed-point integers in
thousandths, so sums are order-independent.

Texts are scanned once and never shuffled for scoring. The driver collects one count per bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_bytes, limit_batch_bytes, text_slices
from tallyhouse.llm.columns import document_key, null_to_empty, pack_rows, unpack_rows
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.word_automaton import SLICE_BYTES, FeatureHasher
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize, materialize_and_measure

SCALE = 1000


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of documents with at least ``min_words``, using ``seed``."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def noise(self, key: Column) -> Column:
        """Derive Gumbel noise in thousandths from the first 32 SHA-256 bits of the seed and key."""
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), null_to_empty(key.cast("string"))), 256
        )
        uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
        return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def hashed_features(
    df: DataFrame, doc_key: Column, text: str, hasher: FeatureHasher
) -> DataFrame:
    """Materialize each row's ``doc`` key, ``n_words`` and packed feature ``buckets``."""
    limit_batch_bytes(df.sparkSession)
    texts_df = df.select(doc_key.alias("doc"), null_to_empty(text).alias("text"))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                buckets, word_counts = hasher.features(
                    as_bytes(batch["text"][row_slice])
                )
                columns = {
                    "doc": batch["doc"][row_slice],
                    "n_words": word_counts,
                    "buckets": buckets,
                }
                yield pa.record_batch(columns)

    schema = f"doc {texts_df.dtypes[0][1]}, n_words long, buckets binary"
    return materialize(texts_df.mapInArrow(extract_features, schema))


def bucket_counts(features: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """Count the features in each bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(hasher.buckets, np.int64)
        for batch in batches:
            buckets = np.frombuffer(
                b"".join(batch["buckets"].to_pylist()), hasher.dtype
            )
            totals += np.bincount(buckets, minlength=hasher.buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": totals[nonempty_buckets]}
        )

    partial_counts = features.select("buckets").mapInArrow(
        count_partition, "bucket long, count long"
    )
    total_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(hasher.buckets, np.int64)
    counts[total_counts["bucket"].to_numpy()] = total_counts["count"].to_numpy()
    return counts


def bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log ratio of target to source frequency, with add-one smoothing."""
    num_buckets = len(source_counts)
    ratios = (
        (target_counts + 1.0)
        * (source_counts.sum() + num_buckets)
        / ((source_counts + 1.0) * (target_counts.sum() + num_buckets))
    )
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def _rank_documents(
    docs: DataFrame,
    target: DataFrame,
    hasher: FeatureHasher,
    draw: SamplingConfig,
    key: str,
    text: str,
) -> DataFrame:
    source_features = hashed_features(docs, document_key(key, text), text, hasher)
    target_features = hashed_features(target, F.lit(0), text, hasher)
    log_ratios = bucket_log_ratios(
        bucket_counts(source_features, hasher), bucket_counts(target_features, hasher)
    )

    @F.arrow_udf("long")
    def compute_weights(packed_buckets: pa.Array) -> pa.Array:
        weights = [
            log_ratios[np.frombuffer(row, hasher.dtype)].sum()
            for row in packed_buckets.to_pylist()
        ]
        return pa.array(weights, pa.int64())

    weighted_df = source_features.select(
        "doc",
        (F.col("n_words") >= draw.min_words).alias("eligible"),
        (F.octet_length("buckets") / hasher.dtype.itemsize)
        .cast("long")
        .alias("n_features"),
        compute_weights("buckets").alias("weight"),
    ).withColumn("score", F.col("weight") + draw.noise(F.col("doc.id")))
    scored_df, num_eligible = materialize_and_measure(
        weighted_df, F.count_if("eligible")
    )
    ranked_df = with_prefix_sums(
        scored_df, ["eligible"], [-F.col("score"), "doc"], {"ahead": F.lit(1)}
    )
    is_sampled = F.col("eligible") & (
        F.col("ahead") < draw.percent * num_eligible // 100
    )
    rank = F.when(is_sampled, F.col("ahead") + 1).alias("rank")
    return ranked_df.select("doc", "n_features", "weight", "score", rank)


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    draw: SamplingConfig = SamplingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    Rank 1 has the highest score. Ties are broken by ascending id, nulls first, then by text hash.
    A text that is null or has no words has no features and a weight of 0. Duplicate rows are kept
    and get consecutive ranks. A null id gets the same noise as an empty string. An empty target is
    treated as a uniform distribution over buckets, and empty ``docs`` returns no rows. Only the key
    and text columns are read. Texts are never split across tasks, but long ones are scanned in
    slices. Memory use is one slice's dictionary, a few copies of the text and about 40 bytes per
    word.
    """
    ranked_df = _rank_documents(docs, target, hasher, draw, key, text)
    return ranked_df.select(F.col("doc.id").alias(key), *ranked_df.columns[1:])


def resample(
    docs: DataFrame,
    target: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    draw: SamplingConfig = SamplingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the full rows sampled by ``importance_scores``, adding or replacing ``rank``.

    Rows with the same id and text are indistinguishable, so all are kept with their best rank.
    """
    sampled_df = _rank_documents(docs, target, hasher, draw, key, text).filter(
        "rank IS NOT NULL"
    )
    rank_lookup = Lookup.stored(
        sampled_df.groupBy("doc").agg(F.min("rank").alias("rank"))
    )
    joined_df = rank_lookup.join_to(
        pack_rows(docs, doc=document_key(key, text)), ["doc"], varying=["doc"]
    )
    return unpack_rows(joined_df, {"rank": F.col("rank")})
