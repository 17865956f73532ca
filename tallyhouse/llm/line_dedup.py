"""Line deduplication across documents, for boilerplate such as menus, notices and footers.

The first scan builds two Bloom filters from the hashes of all lines. The second emits only the
lines flagged as candidate duplicates. Candidates are counted exactly, so false positives affect
shuffle size but never the result. Hot keys are pre-aggregated within each task and salted in
joins. No text is shuffled as long as the duplicate keys fit in a broadcast.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_bytes, limit_batch_bytes
from tallyhouse.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateBloomFilter,
    build_duplicate_filter,
)
from tallyhouse.llm.columns import (
    bind,
    document_key,
    packed_field_path,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize

# Keys of at least this length are replaced by their SHA-256 digest, which no shorter key can equal.
DIGEST_BYTES = 32

# (row index in the batch, line key, zero-based numbers of the row's lines with that key)
Occurrence = tuple[int, bytes, list[int]]


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    A line's key is the line, ASCII-lowercased and trimmed of ASCII whitespace. A line is dropped if
    its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. ``keep_first`` retains the first occurrence in the document with the smallest id.
    """

    min_documents: int = 2
    min_length: int = 1
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a repeat needs at least two documents")

    def occurrences(self, texts: pa.Array) -> list[Occurrence]:
        """Return an occurrence per text and distinct line key of at least ``min_length``."""
        occurrences = []
        sufficient_bytes = 4 * self.min_length
        for row, text in enumerate(as_bytes(texts)):
            line_numbers_by_key: dict[bytes, list[int]] = {}
            for line_number, line in enumerate(text.lower().split(b"\n")):
                line_numbers_by_key.setdefault(line.strip(), []).append(line_number)
            occurrences += [
                (row, key, line_numbers)
                for key, line_numbers in line_numbers_by_key.items()
                if len(key) >= sufficient_bytes
                or len(key.decode(errors="replace")) >= self.min_length
            ]
        return occurrences


def _hash_line_keys(occurrences: list[Occurrence]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(key) for _, key, _ in occurrences), np.uint64
    )


def _compact_key(key: bytes) -> bytes:
    return key if len(key) < DIGEST_BYTES else hashlib.sha256(key).digest()


def find_candidate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the ``doc``, ``line_key`` and line ``numbers`` of possible cross-document duplicates.

    The broadcast Bloom filter uses one byte per line, up to ``max_filter_bytes``. With more distinct
    duplicate lines than that, false positives increase, each adding about 60 bytes of shuffle.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        document_key(key, text).alias("doc"), null_to_empty(text).alias("text")
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    (n_lines,) = texts.agg(F.sum(n_newlines + 1)).first()
    duplicate_filter = build_duplicate_filter(
        texts.select("text"),
        lambda batch: _hash_line_keys(config.occurrences(batch["text"])),
        n_lines or 0,
        max_filter_bytes,
    )
    # Broadcast only the bit array, because broadcasts do not ship class definitions.
    broadcast_bits = docs.sparkSession.sparkContext.broadcast(duplicate_filter.words)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = DuplicateBloomFilter(broadcast_bits.value)
        for batch in batches:
            occurrences = config.occurrences(batch["text"])
            if candidates := list(
                compress(
                    occurrences, bloom_filter.suspects(_hash_line_keys(occurrences))
                )
            ):
                rows, keys, line_numbers = zip(*candidates)
                columns = {
                    "doc": batch["doc"].take(list(rows)),
                    "line_key": pa.array(map(_compact_key, keys), pa.binary()),
                    "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(
        probe_filter, f"doc {texts.dtypes[0][1]}, line_key binary, numbers array<int>"
    )


def _mark_dropped_by_broadcast(
    docs: DataFrame, duplicates: DataFrame, config: LineDedupConfig, text: Column
) -> DataFrame:
    """Add a ``dropped`` column of line numbers to remove, by broadcasting the duplicate keys."""
    keys, first_docs = duplicates.toArrow().to_pydict().values()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        dict(zip(keys, first_docs))
    )

    @F.arrow_udf("array<int>")
    def find_lines_to_drop(doc_keys: pa.Array, texts: pa.Array) -> pa.Array:
        first_doc_by_key = broadcast_lookup.value
        dropped_by_row = {}
        for row, key, line_numbers in config.occurrences(texts):
            if (key := _compact_key(key)) in first_doc_by_key:
                keep_first_line = (
                    config.keep_first and first_doc_by_key[key] == doc_keys[row].as_py()
                )
                dropped_by_row.setdefault(row, []).extend(
                    line_numbers[1:] if keep_first_line else line_numbers
                )
        return pa.array(
            map(dropped_by_row.get, range(len(texts))), pa.list_(pa.int32())
        )

    return docs.withColumn("dropped", find_lines_to_drop("doc", text))


def _mark_dropped_by_join(
    docs: DataFrame, duplicates: Lookup, candidates: DataFrame
) -> DataFrame:
    """Add a ``dropped`` column of line numbers to remove, by joining candidates to duplicate keys."""
    lines_to_drop = (
        duplicates.join_to(candidates, ["line_key"], varying=["doc"])
        .select("doc", "first", F.posexplode("numbers").alias("copy", "number"))
        .filter("copy > 0 OR doc IS DISTINCT FROM first")
        .groupBy("doc")
        .agg(F.collect_set("number").alias("dropped"))
    )
    return Lookup.stored(lines_to_drop).join_to(docs, ["doc"], "left", varying=["doc"])


def drop_duplicate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from each text, adding its original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds, and retained lines are unchanged. A null or empty text counts as
    one empty line, and null stays null. Every row is a document, so duplicate rows count separately
    and all get the same result. Null ids sort first, and a hash of the text breaks ties on id.
    Existing ``n_lines`` and ``n_dropped`` columns are replaced, and empty input gives empty output.
    A text of any length is processed in one task and needs a few times its size in memory.
    """
    candidates = materialize(
        find_candidate_lines(docs, config, key, text, max_filter_bytes)
    )
    first_doc = (
        F.min("doc")
        if config.keep_first
        else F.lit(None).cast(candidates.schema["doc"].dataType)
    )
    duplicates = Lookup.stored(
        candidates.groupBy("line_key")
        .agg(F.count("*").alias("documents"), first_doc.alias("first"))
        .filter(F.col("documents") >= config.min_documents)
        .drop("documents")
    )
    packed = pack_rows(docs, doc=document_key(key, text))
    original_text = F.col(packed_field_path(text))
    if duplicates.is_small:
        marked = _mark_dropped_by_broadcast(
            packed, duplicates.rows, config, original_text
        )
    else:
        marked = _mark_dropped_by_join(packed, duplicates, candidates)

    def rebuild_text(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    lines = F.split(null_to_empty(original_text), "\n")
    output_cols = {
        text: F.when(F.isnull("dropped"), original_text).otherwise(
            bind(lines, rebuild_text)
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("long"),
    }
    return unpack_rows(marked, output_cols)
