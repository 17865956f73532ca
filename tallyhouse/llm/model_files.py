"""Persistence for fitted models and vector indexes, so later runs can use them without refitting.

Each is written as Parquet to a folder that must not already exist, on any file system Spark can
access. A model is stored as a few named arrays of bounded size and is loaded without unpickling.
"""

from dataclasses import asdict, fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tallyhouse.llm.centroids import CentroidGraph
from tallyhouse.llm.factorization_machine import FactorizationMachine
from tallyhouse.llm.importance_model import ImportanceModel
from tallyhouse.llm.posting_search import (
    IndexConfig,
    PostingIndex,
    Postings,
    Router,
    build_postings,
)
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.url_filter import UrlModel
from tallyhouse.llm.word_automaton import FeatureHasher
from tallyhouse.sources.bucketed import (
    BucketSpec,
    default_bucket_count,
    read_bucketed,
    write_bucketed,
)


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def _write_arrays(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    table = pa.table(
        {"name": list(arrays), "npy": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(folder)


def _read_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(folder).select("name", "npy").collect()
    return {name: np.load(BytesIO(npy_bytes)) for name, npy_bytes in rows}


def write_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save a quality classifier, including the SQL expressions for its metadata features."""
    scaling = {"centre": model.centre, "spread": model.spread}
    _write_arrays(
        spark, folder, metadata=model.metadata, **scaling, **asdict(model.machine)
    )


def read_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load a saved quality classifier. Its scores are identical to the original model's."""
    arrays = _read_arrays(spark, folder)
    classifier = FactorizationMachine(arrays["bias"].item(), arrays["weights"])
    metadata = tuple(arrays["metadata"].tolist())
    return QualityModel(metadata, arrays["centre"], arrays["spread"], classifier)


def write_url_model(spark: SparkSession, model: UrlModel, folder: str) -> None:
    """Save the weights of a URL classifier."""
    _write_arrays(spark, folder, **asdict(model))


def read_url_model(spark: SparkSession, folder: str) -> UrlModel:
    """Load a saved URL classifier."""
    return UrlModel(**_read_arrays(spark, folder))


def write_importance_model(
    spark: SparkSession, model: ImportanceModel, folder: str
) -> None:
    """Save the source and target bucket counts along with the feature hasher settings."""
    _write_arrays(
        spark, folder, own=model.own, target=model.target, **asdict(model.hashing)
    )


def read_importance_model(spark: SparkSession, folder: str) -> ImportanceModel:
    """Load a saved importance model for weighting documents or for incremental updates."""
    arrays = _read_arrays(spark, folder)
    hasher = FeatureHasher(
        *[arrays[field.name].item() for field in fields(FeatureHasher)]
    )
    return ImportanceModel(hasher, arrays["own"], arrays["target"])


def write_index(index: PostingIndex, folder: str, max_k: int = 100) -> None:
    """Save an index. The router is written last so that a partially written index cannot be read.

    Postings are bucketed, so searches for up to ``max_k`` neighbours read them in place.
    Searches for more neighbours rebuild the postings from the vectors.
    """
    spark = index.vectors.sparkSession
    router = index.router
    index.vectors.write.parquet(f"{folder}/vectors")
    postings = build_postings(index, max_k)
    bucket_spec = BucketSpec("shard", default_bucket_count(spark))
    write_bucketed(
        bucket_spec.gathered(postings.rows, []), f"{folder}/postings", bucket_spec
    )
    partitioning = {
        "pieces": postings.pieces,
        "max_k": max_k,
        "buckets": bucket_spec.count,
    }
    arrays = asdict(router.graph) | asdict(router.layout) | partitioning
    _write_arrays(spark, f"{folder}/router", radius=router.radius, **arrays)


def read_index(spark: SparkSession, folder: str) -> PostingIndex:
    """Load a saved index. Only the router is collected; vectors and postings stay distributed."""
    arrays = _read_arrays(spark, f"{folder}/router")
    graph = CentroidGraph(*[arrays[field.name] for field in fields(CentroidGraph)])
    config = IndexConfig(*[arrays[field.name].item() for field in fields(IndexConfig)])
    router = Router(graph, arrays["radius"].item(), config)
    vectors = spark.read.parquet(f"{folder}/vectors")
    schema = dict(vectors.drop("lists").dtypes, list="int", shard="bigint")
    bucket_spec = BucketSpec("shard", arrays["buckets"].item())
    posting_rows = read_bucketed(spark, f"{folder}/postings", schema, bucket_spec)
    return PostingIndex(
        router,
        vectors,
        Postings(posting_rows, arrays["pieces"], arrays["max_k"].item()),
    )
