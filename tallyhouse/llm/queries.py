"""Queries that run each corpus operator on a full table with its production settings.

The source directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``
and ``conversations`` as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import fold, null_to_empty
from tallyhouse.llm.conversation_repair import repair_conversations
from tallyhouse.llm.exact_search import exact_top_k, quantize
from tallyhouse.llm.language_models import partial_match_scores, word_frequency_scores
from tallyhouse.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from tallyhouse.llm.mixing import MixConfig, round_robin_weights, plan_mix
from tallyhouse.llm.posting_search import build_index, calibrate, search_index
from tallyhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyhouse.llm.resampling import SamplingConfig, importance_scores
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.sentence_pieces import encode_pieces, load_piece_model
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import SimHashConfig, near_duplicate_groups
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tallyhouse.llm.word_automaton import FeatureHasher
from tallyhouse.operators.skew import as_lookup

# Documents are split into this many folds by id. Each model holds out one fold from training.
FOLDS = 5
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_HELD_OUT_FOLD = 1
MIN_QUALITY = 0.3

NEAR_DEDUP_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
MIX_CONFIG = MixConfig(round_robin_weights([5, 2, 1]), volume=1.0, max_epochs=3)
BOILERPLATE_CONFIG = LineDedupConfig(min_documents=10, min_length=1, keep_first=False)
TARGET_HASHING_CONFIG = FeatureHasher(min_words=1, max_words=1, buckets=10_000)
TARGET_SAMPLING_CONFIG = SamplingConfig(percent=10, min_words=20, seed=2024)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table with all its columns from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> QualityModel:
    """Fit the classifier on the training folds, with the bucketed recorded length as metadata."""
    labels = read_table(spark, source, "labels")
    training_labels = labels.filter(fold("doc_id", FOLDS) != QUALITY_HELD_OUT_FOLD)
    length_bucket = "floor(log2(coalesce(n_chars, length(text), 0) + 1))"
    return fit_quality_model(docs, training_labels, metadata=[length_bucket])


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document with a factorisation machine."""
    docs = read_table(spark, source, "documents")
    return score_quality(docs, train_quality_model(spark, docs, source)).select(
        "doc_id",
        (fold("doc_id", FOLDS) == QUALITY_HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document adds to a mix with source weights 5, 2, 1, 5, ..."""
    return plan_mix(read_table(spark, source, "documents"), MIX_CONFIG)


def exact_neighbours(
    spark: SparkSession, source: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` quantized vectors by inner product, for ids divisible by ``every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return exact_top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def piece_round_trip(
    spark: SparkSession,
    source: str,
    model_file: str | None = None,
    dropout: float = 0.1,
) -> DataFrame:
    """Tokenize every document with merge dropout and check whether decoding restores its text."""
    docs = read_table(spark, source, "documents")
    model = load_piece_model(model_file)
    return encode_pieces(docs, model, dropout, verify=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    model = fit_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def approximate_neighbours(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find approximate nearest neighbours using posting lists, for ids divisible by ``every``."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % every == 0)
    index = build_index(vectors)
    probe_config = calibrate(index, queries, k)
    return search_index(index, queries, k, probe_config).withColumn(
        "sample_recall", F.lit(probe_config.recall)
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest for the three base rules."""
    base_spans = F.filter("spans", lambda span: span.rule < len(BASE_RULES))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *[count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, source, "documents"), NEAR_DEDUP_CONFIG
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, colocating identical texts."""
    text = null_to_empty("text")
    doc_sizes_df = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("digest"),
    )
    return assign_shards(
        doc_sizes_df, F.col("digest"), F.col("size"), shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(
    spark: SparkSession, source: str, order: int = 4
) -> DataFrame:
    """Compute each document's log10 probability under partial-match and word-frequency models."""
    docs = read_table(spark, source, "documents")
    is_training = fold("doc_id", FOLDS) != LANGUAGE_HELD_OUT_FOLD
    scores_by_doc = partial_match_scores(docs, is_training, order).groupBy("doc")
    return (
        word_frequency_scores(docs, is_training)
        .join(as_lookup(scores_by_doc.agg(F.min("score").alias("score"))), "doc")
        .withColumn("doc_id", F.col("doc.key"))
        .withColumn("held_out", ~is_training)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Find the minimum-cost edits that give each conversation a valid role order."""
    return repair_conversations(read_table(spark, source, "conversations"))


def boilerplate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's lines that appear in ten or more documents, and hash the rest."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, BOILERPLATE_CONFIG).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def target_resampling(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by its word-level similarity to the benchmark texts, and sample 10%."""
    docs = read_table(spark, source, "documents")
    target = read_table(spark, source, "benchmark")
    return importance_scores(
        docs, target, TARGET_HASHING_CONFIG, TARGET_SAMPLING_CONFIG
    )


QUERIES = (
    quality_scores,
    source_mix,
    exact_neighbours,
    piece_round_trip,
    url_verdicts,
    approximate_neighbours,
    secret_findings,
    simhash_groups,
    document_shards,
    language_model_scores,
    repaired_conversations,
    boilerplate_lines,
    target_resampling,
)
