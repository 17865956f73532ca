"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

Encoding and decoding each take one pass with no shuffle. Segmentation depends only on the seed and
the row's key and text, so task retries produce the same token IDs. Without dropout, the IDs match
the SentencePiece library, except that a literal U+2581 uses byte fallback because it would
otherwise decode as a space.

Empty input produces empty output. A text is never split, and encoding it uses about 80 bytes of
memory per character.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    as_bytes,
    to_list_array,
    limit_batch_bytes,
    text_slices,
)
from tallyhouse.llm.merge_dropout import TOMBSTONE, MergeTable, merge_symbols

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Any normalisation, trimming or whitespace collapsing would change this text.
NORMALISATION_PROBE = " ﬁ  A\t① "
SLICE_BYTES = 2**19


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE model whose size depends on the vocabulary, not the corpus."""

    merges: MergeTable
    of_character: np.ndarray
    of_byte: np.ndarray
    unknown: int
    spellings: pa.Array

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as token IDs, prepending a space to non-empty texts."""
        prefixed = [
            " " + text.decode(errors="replace") if text else ""
            for text in as_bytes(texts)
        ]
        lengths = np.fromiter(map(len, prefixed), np.int64)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self.of_character.take(code_points, mode="clip")
        pieces = merge_symbols(self.merges, symbols, lengths, keys, dropout)

        starts = np.flatnonzero(pieces != TOMBSTONE)
        oov_chars = code_points[symbols == self.unknown]
        widths = np.ones(len(starts), np.int64)
        widths[pieces[starts] == self.unknown] = np.digitize(
            oov_chars, [0, 0x80, 0x800, 0x10000]
        )
        starts = np.repeat(starts, widths)
        ids = pieces[starts].astype(np.int32)
        fallback_bytes = oov_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.of_byte[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(
            ids, np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)), flat_ids, self.unknown
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(self.spellings.take(valid_ids), lengths), b""
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pa.array(texts, pa.string())


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a lossless BPE model, which must have byte fallback and no text normalisation.

    Defaults to the 32,000-piece model in ``TOKENIZER_DIR``. The file is read only on the driver.
    Piece scores determine merge priority.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a path, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    ids = {}
    scores = {}
    piece_bytes = []
    byte_to_id = np.full(256, -1, np.int32)
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:-1]))
            byte_to_id[piece_bytes[-1][0]] = piece_id
        elif processor.is_unknown(piece_id):
            piece_bytes.append("\N{REPLACEMENT CHARACTER}".encode())
        elif processor.is_control(piece_id) or processor.is_unused(piece_id):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.encode())
            ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)

    normalised = processor.normalize(NORMALISATION_PROBE).replace(SPACE_MARK, " ")
    if normalised != f" {NORMALISATION_PROBE}" or byte_to_id.min() < 0:
        raise ValueError(
            f"{path} normalises texts or lacks byte fallback, so it is not lossless"
        )
    if len(piece_bytes) >= TOMBSTONE or not set("".join(ids)) <= ids.keys():
        raise ValueError(
            f"{path} has too many pieces, or pieces that no merges can build"
        )
    char_vocab = {
        ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
    }
    char_to_id = np.full(max(char_vocab) + 2, processor.unk_id(), np.int32)
    char_to_id[list(char_vocab)] = list(char_vocab.values())
    merges = MergeTable.of(ids, scores)
    return PieceModel(
        merges, char_to_id, byte_to_id, processor.unk_id(), pa.array(piece_bytes)
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    output: str = "token_ids",
    verify: bool = False,
    vary_copies: bool = False,
) -> DataFrame:
    """Add or replace ``output`` with token IDs, skipping merges with probability ``dropout``.

    Null and empty texts produce no IDs. Rows with the same key (including null) and text get the
    same IDs, so use a different ``seed`` for each epoch. Special token names are treated as plain
    text. With ``verify``, the IDs are decoded immediately and an extra ``lossless`` column records
    whether the round trip restores the original bytes, which it does for all valid UTF-8.

    With ``vary_copies``, consecutive rows in a partition with the same key and text are numbered
    and segmented independently. This matches how ``mix_sources`` writes repeated rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    limit_batch_bytes(docs.sparkSession)
    return_type = "ids array<int>, lossless boolean" if verify else "array<int>"

    def encode_batch(texts: pa.Array, keys: np.ndarray) -> pa.Array:
        slices = text_slices(texts, SLICE_BYTES)
        ids = pa.concat_arrays(
            [model.encode(texts[part], keys[part], dropout) for part in slices]
        )
        if not verify:
            return ids
        lossless = pc.equal(model.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    # Spark runs this UDF and a directly chained decode UDF in the same Python worker.
    @F.arrow_udf(return_type)
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return encode_batch(texts, keys.to_numpy())

    @F.arrow_udf(return_type)
    def encode_copies(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        prev_digest, copy_index = None, 0
        for texts, digests in batches:
            keys = np.zeros(len(texts), np.uint64)
            for i, digest in enumerate(digests.to_pylist()):
                prev_digest, copy_index = digest, (
                    copy_index + 1 if digest == prev_digest else 0
                )
                keys[i] = xxh64_intdigest(b"%d" % digest, copy_index)
            yield encode_batch(texts, keys)

    if vary_copies:
        result = encode_copies(text, F.xxhash64(F.lit(seed), key, text))
    else:
        result = encode(text, F.xxhash64(F.lit(seed), key))
    if verify:
        return docs.withColumns({output: result["ids"], "lossless": result["lossless"]})
    return docs.withColumn(output, result)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add or replace ``output`` with the text decoded from the ``ids`` column.

    A null or empty list decodes to an empty string, and control IDs are skipped. Null IDs, unknown
    IDs and invalid UTF-8 bytes decode to U+FFFD.
    """
    limit_batch_bytes(df.sparkSession)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    return df.withColumn(output, decode(ids))
