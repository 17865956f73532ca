"""Incremental computation of the ``resampling`` importance weights for a sharded corpus.

Bucket counts are additive, so a new shard is counted without rereading earlier ones. Counting and
weighting each take one scan, persist nothing and shuffle no text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_bytes, limit_batch_bytes, text_slices
from tallyhouse.llm.columns import pack_rows, unpack_rows
from tallyhouse.llm.resampling import bucket_counts, bucket_log_ratios
from tallyhouse.llm.word_automaton import SLICE_BYTES, FeatureHasher


def _packed_buckets(texts: pa.Array, hasher: FeatureHasher) -> Iterator[bytes]:
    for text_slice in text_slices(texts, SLICE_BYTES):
        yield from hasher.features(as_bytes(texts[text_slice]))[0]


def _count_features(docs: DataFrame, text: str, hasher: FeatureHasher) -> np.ndarray:
    limit_batch_bytes(docs.sparkSession)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"buckets": [b"".join(_packed_buckets(batch[0], hasher))]}
            )

    return bucket_counts(
        docs.select(text).mapInArrow(hash_batches, "buckets binary"), hasher
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Feature counts per hash bucket for the source corpus (``own``) and the ``target`` corpus."""

    hashing: FeatureHasher
    own: np.ndarray
    target: np.ndarray

    @classmethod
    def of_target(
        cls,
        target: DataFrame,
        hasher: FeatureHasher = FeatureHasher(),
        text: str = "text",
    ) -> "ImportanceModel":
        """Create a model with the target's feature counts and all source counts at zero."""
        return cls(
            hasher,
            np.zeros(hasher.buckets, np.int64),
            _count_features(target, text, hasher),
        )

    def including(self, docs: DataFrame, text: str = "text") -> "ImportanceModel":
        """Return a copy with the features of ``docs`` added to the source counts.

        Null texts and empty input leave the counts unchanged.
        """
        return replace(self, own=self.own + _count_features(docs, text, self.hashing))


def _importance_weight(
    text: str, hasher: FeatureHasher, log_ratios: np.ndarray
) -> Column:
    @F.arrow_udf("array<long>")
    def compute_weights(texts: pa.Array) -> pa.Array:
        doc_buckets = (
            np.frombuffer(packed, hasher.dtype)
            for packed in _packed_buckets(texts, hasher)
        )
        return pa.array(
            [[len(buckets), log_ratios[buckets].sum()] for buckets in doc_buckets],
            pa.list_(pa.int64()),
        )

    return compute_weights(text)


def weigh_documents(
    docs: DataFrame, model: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_features`` and ``weight`` columns, replacing any input columns with those names.

    Null texts and texts without words have no features and weight 0. Duplicate rows get the same
    weight, and empty input gives empty output. A long text is scanned in slices within one task.
    """
    limit_batch_bytes(docs.sparkSession)
    packed = pack_rows(
        docs,
        found=_importance_weight(
            text, model.hashing, bucket_log_ratios(model.own, model.target)
        ),
    )
    return unpack_rows(
        packed, {"n_features": F.col("found")[0], "weight": F.col("found")[1]}
    )
