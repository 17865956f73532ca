import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.merge_dropout import draw, position_salts
from tallyhouse.llm.queries import piece_round_trip
from tallyhouse.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
    write_tables,
)
from tests.support import get_physical_plan

TOKENIZER_EDGE_CASES = [
    "   indented  twice ",
    "=" * 150,
    "nation" * 30,
    " " * 90,
    "梦😀\r\n;\r",
    prose(3),
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def reference_bpe_encode(library, text, key, dropout):
    """Encode with naive BPE-dropout, repeatedly merging the highest-scoring pair not dropped."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    salts = position_salts(np.array([key]), np.array([len(symbols)])).tolist()
    while True:
        candidates = [
            (-library.get_score(piece_id), i)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := library.piece_to_id(left + right)) != library.unk_id()
            and draw(salts[offset], piece_id) >= dropout * 2**32
        ]
        if not candidates:
            break
        _, i = min(candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces = []
    for _, symbol in symbols:
        in_vocab = library.piece_to_id(symbol) != library.unk_id()
        pieces += (
            [symbol] if in_vocab else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    return library.piece_to_id(pieces)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_batched_encoding_matches_sequential_merges(model, library, dropout):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(TOKENIZER_EDGE_CASES))
    expected = [
        reference_bpe_encode(library, *case, dropout)
        for case in zip(TOKENIZER_EDGE_CASES, keys)
    ]
    assert (
        model.encode(pa.array(TOKENIZER_EDGE_CASES), keys, dropout).to_pylist()
        == expected
    )


def test_random_draws_match_requested_dropout_rate():
    draws = draw(position_salts(np.array([1, 2]), np.array([50_000, 50_000])), 300)
    assert np.mean(draws < 0.1 * 2**32) == pytest.approx(0.1, abs=0.005)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the ▁\n"), min_size=1), st.floats(0, 1))
def test_arbitrary_texts_round_trip(model, library, texts, dropout):
    ids = model.encode(pa.array(texts), np.arange(len(texts)), dropout)
    assert model.decode(ids).to_pylist() == texts
    assert [library.decode(row) if row else "" for row in ids.to_pylist()] == texts


def test_token_ids_match_sentencepiece_without_dropout(spark, model, library, tmp_path):
    texts = [*TOKENIZER_EDGE_CASES, "", "<s> </s>", prose(9, 3000)]
    docs = read_documents(spark, tmp_path, [document(*row) for row in enumerate(texts)])
    for row in encode_pieces(docs, model, dropout=0).collect():
        assert row.token_ids == library.encode(row.text)


def test_token_ids_depend_on_seed_and_key_but_not_partitioning(spark, model, tmp_path):
    docs = read_documents(
        spark, tmp_path, [document(doc_id, prose(1)) for doc_id in (1, 1, 2, None)]
    )

    def collect_encodings(df, seed):
        rows = encode_pieces(df, model, seed=seed).collect()
        return {(row.doc_id, tuple(row.token_ids)) for row in rows}

    baseline = collect_encodings(docs, 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert baseline == collect_encodings(docs.coalesce(1), 0) and baseline.isdisjoint(
        collect_encodings(docs, 1)
    )


def test_edge_case_and_long_texts_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(2, 120_000), "ab" * 100_000]
    source = write_tables(
        tmp_path, documents=[document(*row) for row in enumerate(texts)]
    )
    rows = piece_round_trip(spark, source).drop("token_ids").orderBy("doc_id").collect()
    assert [(row.lossless, row.n_tokens > 0) for row in rows] == [
        (True, bool(t)) for t in texts
    ]


def test_verify_encodes_once_and_detects_invalid_utf8(spark, model):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "if(id = 0, 'a', string(X'61FF')) AS text"
    )
    verified = encode_pieces(docs, model, verify=True)
    assert get_physical_plan(verified).count("encode(") == 1
    assert [row.lossless for row in verified.collect()] == [True, False]


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    word_id, invalid_byte_id = library.piece_to_id(["▁word", "<0xFF>"])
    id_lists = [
        None,
        [library.bos_id(), word_id, library.eos_id()],
        [None, -1, 10**6, invalid_byte_id],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    assert [row.text for row in decode_pieces(df, model).collect()] == [
        "",
        "word",
        "\ufffd" * 4,
    ]


def test_chained_encode_and_decode_share_one_arrow_eval_node(
    spark, large_source, model
):
    docs = spark.read.parquet(f"{large_source}/documents.parquet")
    decoded = decode_pieces(encode_pieces(docs, model), model, output="decoded")
    counts_df = decoded.selectExpr("count(*)", "count_if(decoded = coalesce(text, ''))")
    assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    assert len(set(counts_df.first())) == 1
