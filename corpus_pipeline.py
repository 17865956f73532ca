"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve their input columns, so extra columns pass through regardless of name.
Empty input produces empty output. Documents are never split, and encoding needs about 80 times a
document's size in memory, so a task must have that much available for the longest document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import pack_rows
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.queries import (
    MIN_QUALITY,
    MIX_CONFIG,
    NEAR_DEDUP_CONFIG,
    read_table,
    train_quality_model,
)
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.llm.sentence_pieces import encode_pieces, load_piece_model
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.scratch import materialize


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows where both ``n_chars`` and ``text`` are non-null."""
    can_refresh = F.col("n_chars").isNotNull() & F.col("text").isNotNull()
    return docs.withColumn(
        "n_chars", F.when(can_refresh, F.length("text")).otherwise(F.col("n_chars"))
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and filter out low-scoring rows.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    packed_df = pack_rows(docs, text=F.col("text"), n_chars=F.col("n_chars"))
    scored_df = score_quality(packed_df, train_quality_model(spark, docs, sf_dir))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Null and wordless texts form one cluster."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows. Null or clean text is unchanged."""
    return _refresh_n_chars(mask_secrets(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    Upsampling adds rows with the same ID. A null source is treated as its own source, and
    documents with no words are dropped.
    """
    return _refresh_n_chars(mix_sources(docs, MIX_CONFIG))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    Segmentation varies for each epoch's copy of a document but is deterministic across runs.
    Existing ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    encoded_df = encode_pieces(docs, load_piece_model(), vary_copies=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_found_secrets),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
