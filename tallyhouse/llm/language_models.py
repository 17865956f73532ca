"""Text scoring with prediction by partial matching (PPM) and a word-frequency baseline.

Both models are fitted on all training rows and kept as distributed tables. Texts are
ASCII-lowercased, null is treated as empty, and an end-of-text symbol is appended so that the
probabilities of all possible texts sum to 1. Rows with a null training flag are excluded from
training. Duplicate rows count once per occurrence in training, and each is scored. Empty input
gives empty output. A text is never split and needs over twenty times its size in memory.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_bytes, to_list_array
from tallyhouse.llm.corpus_counts import (
    COMMON_TOKENS,
    Tokenizer,
    count_tokens,
    sum_token_weights,
)
from tallyhouse.scratch import materialize

# The alphabet is the 256 byte values plus a boundary symbol for end of text and left padding.
BOUNDARY = 256
ALPHABET = 257
# An n-gram packs a context and the next symbol into one integer, with that symbol in the low bits.
SYMBOL_BITS = 9
MAX_ORDER = 6


def _tokenize_words(texts: pa.Array) -> pa.Array:
    """Split each text into words, followed by an empty string as the end-of-text token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _byte_ngrams(texts: pa.Array, order: int) -> pa.Array:
    """Pack each byte and end-of-text symbol into an n-gram with ``order`` symbols of context."""
    text_bytes = as_bytes(pc.ascii_lower(texts))
    lengths = np.fromiter(map(len, text_bytes), np.int64) + 1
    ends = np.cumsum(lengths)
    symbols = np.frombuffer(b" ".join([*text_bytes, b""]), np.uint8).astype(np.int16)
    symbols[ends - 1] = BOUNDARY
    history = [symbols]
    for _ in range(order):
        history.append(np.roll(history[-1], 1))
        history[-1][ends - lengths] = BOUNDARY
    ngrams = np.zeros(len(symbols), np.int64)
    for lagged_symbols in reversed(history):
        ngrams <<= SYMBOL_BITS
        ngrams |= lagged_symbols
    return to_list_array(ngrams, lengths)


def _ngram_suffix(order: int) -> Column:
    """Truncate the context of the n-gram in ``token`` to its last ``order`` symbols."""
    return F.col("token").bitwiseAND(2 ** (SYMBOL_BITS * (order + 1)) - 1)


def _ppm_log_probability(
    count: Column, total: Column, n_distinct: Column, after_escape: Column
) -> Column:
    """Return a symbol's log10 probability given its context's total and distinct symbol counts.

    The escape count is ``n_distinct`` (Moffat's method C). A context with no observed symbols
    escapes with probability 1.
    """
    return (
        F.when(count > 0, F.log10(F.try_divide(count, total + n_distinct)))
        .when(
            n_distinct > 0,
            F.log10(F.try_divide(n_distinct, total + n_distinct)) + after_escape,
        )
        .otherwise(after_escape)
    )


def ngram_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram with its ``uses`` and the log10 probability ``score`` of its last symbol.

    The context trie has one DataFrame per depth, with a row per context and symbol. A context's
    parent is one symbol shorter and has observed a superset of its symbols. An escape therefore
    excludes exactly the current context's symbols, and the backoff log probability
    ``after_escape`` follows from the parent's row. No window partition or join key exceeds 257 rows.
    """
    context_window = Window.partitionBy(F.shiftright("token", SYMBOL_BITS))
    is_seen, parents = F.col("count") > 0, None
    for depth in range(order + 1):
        edges = counts.groupBy(_ngram_suffix(depth).alias("token")).agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
        if parents is None:
            after_escape = -F.log10(ALPHABET - F.col("kinds"))
        else:
            edges = edges.join(
                parents, _ngram_suffix(depth - 1) == F.col("parent.token")
            )
            excluded_count = F.sum(
                F.when(is_seen, F.col("parent.count")).otherwise(0)
            ).over(context_window)
            edges = edges.withColumn("excluded", excluded_count)
            after_escape = _ppm_log_probability(
                F.col("parent.count"),
                F.col("parent.total") - F.col("excluded"),
                F.col("parent.kinds") - F.col("kinds"),
                F.col("parent.after_escape"),
            )
        totals = {
            "total": F.sum("count").over(context_window),
            "kinds": F.count_if(is_seen).over(context_window),
        }
        edges = edges.withColumns(totals).withColumn("after_escape", after_escape)
        state_cols = [
            F.col(name) for name in ("count", "total", "kinds", "after_escape")
        ]
        parents = edges.select(F.struct("token", *state_cols).alias("parent"))
    return edges.select(
        "token", "uses", _ppm_log_probability(*state_cols).alias("score")
    )


def partial_match_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    key: str = "doc_id",
    text: str = "text",
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Return each ``doc`` with its PPM log10 probability ``score``, using up to ``order`` context bytes.

    ``doc`` is a struct of the ``key`` and a ``digest`` of the text. The model is not updated during
    scoring. Without training rows, all 257 symbols are equally likely.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    tokenizer = Tokenizer(partial(_byte_ngrams, order=order), "long")
    ngram_scores = materialize(
        ngram_log_probabilities(count_tokens(docs, text, is_training, tokenizer), order)
    )
    return sum_token_weights(
        docs, key, text, tokenizer, ngram_scores, ["score"], common_tokens
    )


def word_frequency_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Return each ``doc`` with its unigram log10 probability ``base_score``, including end of text.

    Additive ``smoothing`` applies to every token in the training vocabulary and one shared unknown
    token. ``n_tokens`` and ``n_known`` are the document's total and in-vocabulary token counts, and
    ``train_tokens`` is the token count of the training set.
    """
    tokenizer = Tokenizer(_tokenize_words, "string")
    is_known = F.col("count") > 0
    counts = count_tokens(docs, text, is_training, tokenizer)
    total, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(is_known)
    ).first()
    weight_cols = {
        "n_tokens": F.lit(1),
        "n_known": is_known.cast("int"),
        "base_score": F.log10(
            (F.col("count") + smoothing) / (total + smoothing * (vocab_size + 1))
        ),
    }
    token_weights = counts.withColumns(weight_cols)
    return sum_token_weights(
        docs, key, text, tokenizer, token_weights, list(weight_cols), common_tokens
    ).select(
        "doc",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )
