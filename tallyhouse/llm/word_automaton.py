"""Hash word n-grams with an Aho-Corasick automaton, without building the n-gram strings.

Each distinct word is added to the automaton between two delimiters, with its CRC-32 and length as
the payload. A scan emits these payloads in text order. Because a CRC is linear, the payloads of
adjacent words can be combined into the CRC of the words joined by a space.

A corpus has an unbounded vocabulary, so a separate automaton is built for each batch of texts.
Texts longer than one batch are split into chunks first.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np

from tallyhouse.llm.batches import slices_by_cost

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with a space.
FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# The automaton's depth is limited by its stack, so longer words are added under a short alias.
MAX_ENTRY_BYTES = 256
LONG_WORD = re.compile(rb"(?<= )[^ ]{%d,}" % (MAX_ENTRY_BYTES + 1))
SPACE_CRC = zlib.crc32(b" ")
# Bytes of text per automaton. If no word repeats, memory use is about 50 times this size.
SLICE_BYTES = 2**22 + 2**18


def _apply_linear_map(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map to 32-bit values, using a lookup ``table`` for each of the four bytes."""
    return np.bitwise_xor.reduce([table[i][crcs >> 8 * i & 255] for i in range(4)])


def _one_byte_shift() -> np.ndarray:
    shifted = [
        [zlib.crc32(b"\0", byte << 8 * i) for byte in range(256)] for i in range(4)
    ]
    return np.array(shifted, np.uint32) ^ zlib.crc32(b"\0")


def combine_crcs(
    first: np.ndarray, second: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of two space-joined texts, given their CRCs and the second's length."""
    shift = _one_byte_shift()
    prefix_crcs = _apply_linear_map(shift, first) ^ SPACE_CRC
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(lengths >> bit & 1)
        prefix_crcs[indices] = _apply_linear_map(shift, prefix_crcs[indices])
        shift = _apply_linear_map(shift, shift)
    return prefix_crcs ^ second


def _normalised_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the normalised text in chunks of whole words, each with a delimiter at both ends."""
    normalised = b" %b " % text.translate(FOLDED)
    start, last = 0, len(normalised) - 1
    while start < last:
        stop = normalised.find(b" ", min(start + SLICE_BYTES, last))
        yield normalised[start : stop + 1]
        start = stop


def _scan(folded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan a batch of normalised chunks with one automaton. See ``scan_words`` for the result."""
    automaton, aliases = ahocorasick.Automaton(), {}
    for word in set(chain.from_iterable(map(bytes.split, folded))):
        if len(word) > MAX_ENTRY_BYTES:
            aliases[word] = b"#%d" % len(aliases)
        entry = aliases.get(word, word).decode("latin-1")
        automaton.add_word(f" {entry} ", len(word) << 32 | zlib.crc32(word))
    if aliases:
        folded = [
            LONG_WORD.sub(lambda match: aliases[match[0]], text) for text in folded
        ]
    automaton.make_automaton()
    matches = (
        automaton.iter(b"".join(folded).decode("latin-1")) if len(automaton) else ()
    )
    ends, payloads = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    cumulative_counts = np.searchsorted(ends, np.cumsum([len(text) for text in folded]))
    return (
        payloads.astype(np.uint32),
        payloads >> 32,
        np.diff(cumulative_counts, prepend=0),
    )


def scan_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of every word's CRC-32 and length, and the word count of each text."""
    chunks_by_text = [list(_normalised_chunks(text)) for text in texts]
    chunks = list(chain.from_iterable(chunks_by_text))
    batches = slices_by_cost(np.fromiter(map(len, chunks), np.int64), SLICE_BYTES)
    scans = [_scan(chunks[batch]) for batch in batches] or [_scan([])]
    crcs, lengths, counts = map(np.concatenate, zip(*scans))
    last_chunk_indices = np.cumsum(np.fromiter(map(len, chunks_by_text), np.int64)) - 1
    return crcs, lengths, np.diff(np.cumsum(counts)[last_chunk_indices], prepend=0)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of ``min_words`` to ``max_words`` words into ``buckets`` by their CRC-32.

    A word is a sequence of digits, lowercased ASCII letters and non-ASCII characters.
    """

    min_words: int = 1
    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words or not 1 <= self.buckets <= 2**22:
            raise ValueError(
                "features need at least one word, and from 1 to 2^22 buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets - 1)

    def features(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Return each text's n-gram bucket indices, packed as bytes, and its word count."""
        word_crcs, lengths, counts = scan_words(texts)
        ends = np.cumsum(counts).tolist()
        packed, ngram_crcs = [b""] * len(texts), word_crcs
        for offset in range(min(self.max_words, int(counts.max(initial=0)))):
            if offset:
                ngram_crcs = combine_crcs(
                    ngram_crcs[:-1], word_crcs[offset:], lengths[offset:]
                )
            if offset + 1 >= self.min_words:
                buckets = (ngram_crcs % self.buckets).astype(self.dtype)
                packed = [
                    existing + buckets[start : max(start, end - offset)].tobytes()
                    for existing, start, end in zip(packed, [0, *ends], ends)
                ]
        return packed, counts
