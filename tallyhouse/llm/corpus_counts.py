"""Count the tokens in a corpus and sum token weights per document.

The weight table grows with the corpus, so it is never collected in full. A fixed number of its most
frequent tokens are broadcast, which resolves most lookups map-side. The remaining tokens are joined
to the table, with salting for any that are still hot keys, such as frequent but very long tokens.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_batch_bytes, text_slices
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.operators.skew import hot_keys, salted_join_with_hot_keys, max_key_rows
from tallyhouse.scratch import materialize

# Maximum number of rows to broadcast. Only short tokens with a minimum relative frequency are
# eligible, which bounds both the broadcast size and the number of rows to rank.
COMMON_TOKENS = 2**17
MAX_COMMON_BYTES = 64
MIN_COMMON_SHARE = 2**-23
SLICE_BYTES = 2**21 + 2**17


@dataclass(frozen=True)
class Tokenizer:
    """``split`` maps each text to a non-empty list of tokens of SQL type ``kind``."""

    split: Callable[[pa.Array], pa.Array]
    kind: str


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each batch slice with its flattened tokens and the token count per text."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            token_lists = tokenizer.split(batch["text"][row_slice])
            yield batch[row_slice], token_lists.flatten(), pc.list_value_length(
                token_lists
            ).to_numpy()


def count_tokens(
    docs: DataFrame, text: str, is_training: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Materialize each token's frequency in training rows (``count``) and all rows (``uses``)."""
    limit_batch_bytes(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, lengths in _tokenize_batches(batches, tokenizer):
            encoded = tokens.dictionary_encode()
            codes = encoded.indices.to_numpy()
            vocab_size = len(encoded.dictionary)
            is_held_out = np.repeat(
                ~batch["training"].to_numpy(zero_copy_only=False), lengths
            )
            total_counts = np.bincount(codes, minlength=vocab_size)
            train_counts = total_counts - np.bincount(
                codes[is_held_out], minlength=vocab_size
            )
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "count": train_counts,
                    "uses": total_counts,
                }
            )

    texts = docs.select(
        null_to_empty(text).alias("text"),
        is_training.eqNullSafe(True).alias("training"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"token {tokenizer.kind}, count long, uses long"
    )
    totals = [F.sum(name).alias(name) for name in ("count", "uses")]
    return materialize(partial_counts.groupBy("token").agg(*totals))


def sum_token_weights(
    docs: DataFrame,
    key: str,
    text: str,
    tokenizer: Tokenizer,
    vocab: DataFrame,
    weight_cols: Sequence[str],
    max_broadcast_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Sum each of ``weight_cols`` over the tokens of every input row.

    ``vocab`` must be materialized and contain every ``token`` in ``docs`` with its ``uses``. The
    result identifies each document by a ``doc`` struct of its ``key`` and text ``digest``.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    weight_exprs = [F.col(name).cast("double").alias(name) for name in weight_cols]
    is_short = F.octet_length(F.col("token").cast("string")) <= MAX_COMMON_BYTES
    is_frequent = F.col("uses") >= vocab.agg(F.sum("uses")).scalar() * MIN_COMMON_SHARE
    top_tokens = (
        vocab.filter(is_short & is_frequent)
        .orderBy(F.desc("uses"), "token")
        .limit(max_broadcast_tokens)
    )
    broadcast_vocab = spark.sparkContext.broadcast(
        top_tokens.select("token", *weight_exprs).toArrow()
    )

    def sum_broadcast_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_tokens = broadcast_vocab.value["token"].combine_chunks()
        columns = [
            np.append(broadcast_vocab.value[name].to_numpy(), 0.0)
            for name in weight_cols
        ]
        for batch, tokens, lengths in _tokenize_batches(batches, tokenizer):
            indices = (
                pc.index_in(tokens, common_tokens)
                .fill_null(len(common_tokens))
                .to_numpy()
            )
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            sums = [np.add.reduceat(column[indices], bounds[:-1]) for column in columns]
            unmatched = np.flatnonzero(indices == len(common_tokens))
            offsets = pa.array(np.searchsorted(unmatched, bounds), pa.int32())
            rare = pa.ListArray.from_arrays(offsets, tokens.take(unmatched))
            yield pa.record_batch(
                [batch["doc"], rare, *sums], ["doc", "rare", *weight_cols]
            )

    doc_key = F.struct(
        F.col(key).alias("key"), F.xxhash64(null_to_empty(text)).alias("digest")
    )
    texts = docs.select(doc_key.alias("doc"), null_to_empty(text).alias("text"))
    fields = [f"doc {texts.dtypes[0][1]}", f"rare array<{tokenizer.kind}>"]
    schema = ", ".join(fields + [f"{name} double" for name in weight_cols])
    # Materializing makes the row ids stable, so only the id needs to be shuffled with each token.
    with_row_id = texts.mapInArrow(sum_broadcast_weights, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_sums = materialize(with_row_id)
    remaining_tokens = partial_sums.select("row", F.explode("rare").alias("token"))
    skew_threshold = max_key_rows(docs)
    skewed_tokens = vocab.filter(F.col("uses") > skew_threshold)
    non_broadcast_skewed = skewed_tokens.join(
        top_tokens.filter(F.col("uses") > skew_threshold), "token", "left_anti"
    )
    hot_tokens = hot_keys(
        non_broadcast_skewed, ["token"], skew_threshold, F.sum("uses")
    )
    remaining_sums = (
        salted_join_with_hot_keys(
            remaining_tokens,
            vocab.select("token", *weight_exprs),
            ["token"],
            ["row"],
            hot_tokens,
        )
        .groupBy("row")
        .agg(F.struct(*[F.sum(name).alias(name) for name in weight_cols]).alias("rest"))
    )
    totals = [
        (F.col(name) + F.zeroifnull(F.col("rest")[name])).alias(name)
        for name in weight_cols
    ]
    return partial_sums.join(remaining_sums, "row", "left").select("doc", *totals)
