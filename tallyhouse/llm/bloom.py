"""A pair of Bloom filters for detecting duplicates in a stream of 64-bit hashes.

Each hash maps to a few bits within one 64-bit word. A bit is set in ``once`` on its first
occurrence and in ``twice`` on any later one. Filter pairs merge by the same rule, so each task
builds its own pair and merge order does not matter. ``twice`` contains every duplicate hash, plus
a small number of false positives.

Tasks emit only their non-zero words, and the merge is partitioned by word range. The work therefore
stays linear regardless of the number of tasks, and a hot hash costs only one word per task.

The pair stays distributed, so it has no size limit. Only ``twice`` is collected, after being split
into bounded-size layers that are ORed together. Saturation of the collected filter thus depends on
the number of duplicate hashes, not on the number of unique ones.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS_PER_HASH = 4
# One filter byte per hash gives a false positive rate of about 3%.
BYTES_PER_HASH = 1
MAX_FILTER_BYTES = 128 * 1024**2
# Full words merged per task, and the number of hashes a task buffers before emitting words.
RANGE_WORDS = 2**16
GATHERED_HASHES = 2**20
# 2^64 divided by the golden ratio. Multiplying by it mixes all bits of a hash into the high bits.
MIXER = np.uint64(0x9E3779B97F4A7C15)

TOUCHED_WORD = np.dtype([("place", "<i8"), ("once", "<u8"), ("twice", "<u8")])


def _word_indices_and_masks(
    hashes: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash."""
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 6 * BITS_PER_HASH) % words).astype(np.int64), masks


def _merge_filter_words(
    indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce to one word pair per index, sorted by index. Each pass merges adjacent entries."""
    order = np.argsort(indices)
    indices, once, twice = indices[order], once[order], twice[order]
    while (same_as_next := indices[:-1] == indices[1:]).any():
        left = np.flatnonzero(same_as_next)
        left = left[(left - np.searchsorted(indices, indices[left])) % 2 == 0]
        twice[left] |= twice[left + 1] | once[left] & once[left + 1]
        once[left] |= once[left + 1]
        indices, once, twice = (
            np.delete(column, left + 1) for column in (indices, once, twice)
        )
    return indices, once, twice


def _coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate the input arrays into fewer, non-empty arrays."""
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= GATHERED_HASHES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class _Layout:
    """Filter shape: ``layers`` by ``words``. A range spans the same ``range_words`` per layer."""

    words: int
    layers: int
    range_words: int

    @classmethod
    def fitting(cls, expected_hashes: int, max_bytes: int) -> "_Layout":
        """Size the layout. Bit collisions grow quadratically with hash count, so layers do too."""
        required_words = max(expected_hashes * BYTES_PER_HASH // 8, 1)
        words = min(required_words, max(max_bytes // 8, 1))
        load_factor = -(-required_words // words)
        return cls(
            words,
            min(load_factor**2, 2**62 // words),
            max(RANGE_WORDS // load_factor, 1),
        )

    def touched_words(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Return the non-zero filter words for these hashes, serialized as one row per range."""
        indices, masks = _word_indices_and_masks(hashes, self.words)
        layers = ((hashes * MIXER >> 24) % self.layers).astype(np.int64)
        merged = _merge_filter_words(
            layers * self.words + indices, masks, np.zeros_like(masks)
        )
        range_ids = merged[0] % self.words // self.range_words
        order = np.argsort(range_ids, kind="stable")
        records = np.rec.fromarrays(merged, dtype=TOUCHED_WORD)[order]
        ranges, starts = np.unique(range_ids[order], return_index=True)
        offsets = (np.append(starts, len(records)) * TOUCHED_WORD.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
        parts = pa.Array.from_buffers(pa.binary(), len(ranges), buffers)
        return pa.record_batch({"range": ranges, "words": parts})

    def seen_twice(self, parts: Iterable[bytes]) -> np.ndarray:
        """Merge all tasks' words for one range and return ``twice`` with its layers ORed."""
        merged = [np.empty(0, TOUCHED_WORD[name]) for name in TOUCHED_WORD.names]
        for chunk in _coalesce_arrays(
            np.frombuffer(part, TOUCHED_WORD) for part in parts
        ):
            merged = _merge_filter_words(
                *map(np.append, merged, (chunk[name] for name in TOUCHED_WORD.names))
            )
        (indices, _, twice), combined = merged, np.zeros(self.range_words, np.uint64)
        np.bitwise_or.at(combined, indices % self.words % self.range_words, twice)
        return combined


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Bloom filter of hashes seen more than once, stored as 64-bit ``words``."""

    words: np.ndarray

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be duplicates. There are no false negatives."""
        indices, masks = _word_indices_and_masks(hashes, len(self.words))
        return self.words[indices] & masks == masks


def build_duplicate_filter(
    rows: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    expected_hashes: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DuplicateBloomFilter:
    """Build both filters from the unsigned hashes of each batch of ``rows`` and collect ``twice``.

    The result is sized for ``expected_hashes`` and capped at ``max_bytes``, which bounds the data
    sent to the driver. Once distinct duplicate hashes outnumber the filter's bytes, the false
    positive rate keeps rising, but there are still no false negatives.
    """
    layout = _Layout.fitting(expected_hashes, max_bytes)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(layout.touched_words, _coalesce_arrays(map(hash_batch, batches)))

    def merge_range(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = layout.seen_twice(
            b"".join(batch["words"].to_pylist()) for batch in batches
        )
        yield pa.record_batch({"range": [key[0].as_py()], "words": [words.tobytes()]})

    schema = "range long, words binary"
    merged = (
        rows.mapInArrow(build_partial_filters, schema)
        .groupBy("range")
        .applyInArrow(merge_range, schema)
        .toArrow()
    )
    twice = np.zeros(
        (-(-layout.words // layout.range_words), layout.range_words), np.uint64
    )
    for range_id, payload in zip(merged["range"].to_numpy(), merged["words"]):
        twice[range_id] = np.frombuffer(payload.as_buffer(), np.uint64)
    return DuplicateBloomFilter(twice.ravel()[: layout.words])
