"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and vectors into shards, both of bounded size. Each tile scores
one block against one shard and keeps k candidates per query. A tree reduction merges these lists.

Rows are dropped if the id or vector is null, or if any component is null or non-finite. Duplicate
ids keep their greatest vector. Shorter vectors are zero-padded. Ties are broken by the smaller id,
and queries without candidates produce no rows. Ids must be integers.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.columns import bind
from tallyhouse.operators.rows import top_rows_per_key
from tallyhouse.scratch import materialize_and_count
from tallyhouse.session import get_shuffle_partitions

# Target maximum number of queries, and of vectors, per tile.
TILE_ROWS = 32_768
# Do not split shards below this size just to increase parallelism.
MIN_SHARD_ROWS = 1024
# Number of scores computed per matrix multiplication within a tile.
BLOCK_CELLS = 2**20
# Number of candidate lists per query combined in one merge step.
FAN_IN = 32

MAX_LONG = 2**63 - 1


def _is_finite(component: Column) -> Column:
    return F.coalesce(F.abs(component.cast("double")) < float("inf"), F.lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the integer ``floor(scale * x)``, or null if it is not finite."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``vector`` per ``id``."""
    renamed = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    valid = renamed.filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Equal vectors tie, so only their ``k`` smallest ids can rank, plus one in case one is the query.
    """
    return top_rows_per_key(vectors, ["vector"], ["id"], k + 1).drop("position")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    bound: float,
) -> np.ndarray:
    """Compute inner products of the given pairs, summing in component order so all tiles agree."""
    if np.issubdtype(np.result_type(queries, vectors), np.floating):
        dtype = np.float64
    else:
        dtype = np.int64 if bound < MAX_LONG / 2 else object
    scores = np.zeros(len(rows), dtype)
    for left, right in zip(queries.T, vectors.T):
        scores += left[rows].astype(dtype) * right[columns].astype(dtype)
    return (
        scores.clip(-MAX_LONG, MAX_LONG).astype(np.int64) if dtype is object else scores
    )


def _tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the shard's top ``k`` vectors for each query in the block, as (-score, id) pairs."""
    vectors = as_matrix(
        shard["vector"], pc.max(pc.list_value_length(block["vector"])).as_py() or 1
    )
    queries = as_matrix(block["vector"], vectors.shape[1])
    dim = vectors.shape[1]
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    float_vectors = vectors.astype(np.float64)
    max_norm = np.linalg.norm(float_vectors, axis=1).max()
    step = max(1, BLOCK_CELLS // len(ids))
    kth = -min(k, len(ids))
    results = []
    for start in range(0, len(queries), step):
        batch = queries[start : start + step]
        batch_ids = query_ids[start : start + step]
        approx_scores = batch.astype(np.float64) @ float_vectors.T
        is_eligible = (batch_ids[:, None] != ids) | (not exclude_self)
        approx_scores[~is_eligible] = -np.inf
        # Also rescore any candidate that rounding error could have pushed below the k-th score.
        bounds = np.linalg.norm(batch.astype(np.float64), axis=1) * max_norm
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - 4 * dim * np.finfo(float).eps * bounds
        )
        rows, columns = np.nonzero(is_eligible & ~(approx_scores < cutoff[:, None]))
        losses = -_exact_scores(batch, vectors, rows, columns, bounds.max())
        order = np.lexsort((ids[columns], losses, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        pairs = pa.StructArray.from_arrays(
            [losses[top_k], ids[columns[top_k]]], ["loss", "id"]
        )
        candidate_lists = to_list_array(
            pairs, np.bincount(rows[top_k], minlength=len(batch))
        )
        node_ids = np.full(len(batch), shard["shard"][0].as_py(), np.int64)
        results.append(
            pa.table({"query_id": batch_ids, "node": node_ids, "best": candidate_lists})
        )
    return pa.concat_tables(results)


def _merge_top_k(candidate_lists: Column, k: int) -> Column:
    """Merge and deduplicate the candidate lists, keeping the top ``k`` entries."""

    def deduplicate(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(F.get(entries, i - 1))
        )

    return F.slice(bind(F.sort_array(F.flatten(candidate_lists)), deduplicate), 1, k)


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    tile_keys: Sequence[str],
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Find each query's top ``k`` candidates per tile, as input to ``merge_tiles``.

    Both inputs must have ``id``, ``vector`` and the numeric ``tile_keys`` columns, which must
    include ``shard``.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return pa.table({})
        return _tile_top_k(block, shard, k, exclude_self)

    key_exprs = [F.col(name).cast("long").alias(name) for name in tile_keys]
    query_groups, vector_groups = (
        df.select(*key_exprs, "id", "vector").groupBy(*tile_keys)
        for df in (queries, vectors)
    )
    return query_groups.cogroup(vector_groups).applyInArrow(
        search_tile,
        f"query_id long, node long, best array<struct<loss: {score_type}, id: long>>",
    )


def merge_tiles(candidates: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Merge per-tile candidates into the ``exact_top_k`` result. Shards must be numbered from 0."""
    while num_shards > 1:
        parent = F.call_function("div", F.col("node"), F.lit(FAN_IN)).alias("node")
        top_k = _merge_top_k(F.collect_list("best"), k).alias("best")
        candidates = candidates.groupBy("query_id", parent).agg(top_k)
        num_shards = ceil(num_shards / FAN_IN)
    return candidates.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("vec_id"),
        (0 - F.col("col.loss")).alias("score"),
    )


def hash_bucket_by_id(num_buckets: Column | int, salt: str) -> Column:
    """Hash ``id`` into ``[0, num_buckets)``. Different salts give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(num_buckets))


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    If ``exclude_self`` is set, the corpus row with the query's id is skipped. Integer vectors give
    exact integer scores, clamped to the 64-bit range. Other vectors give doubles.
    """
    query_vectors, query_count = materialize_and_count(
        select_valid_vectors(queries, key, vector)
    )
    corpus_vectors, vector_count = materialize_and_count(
        prune_duplicate_vectors(select_valid_vectors(corpus, key, vector), k)
    )
    num_blocks = max(1, ceil(query_count / tile_rows))
    shards_for_parallelism = min(
        ceil(get_shuffle_partitions(corpus.sparkSession) / num_blocks),
        vector_count // MIN_SHARD_ROWS,
    )
    num_shards = max(1, shards_for_parallelism, ceil(vector_count / tile_rows))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    candidates = search_tiles(
        query_vectors.withColumn(
            "block", hash_bucket_by_id(num_blocks, "block")
        ).withColumn("shard", explode_buckets(num_shards)),
        corpus_vectors.withColumn(
            "shard", hash_bucket_by_id(num_shards, "shard")
        ).withColumn("block", explode_buckets(num_blocks)),
        ["shard", "block"],
        k,
        exclude_self,
    )
    return merge_tiles(candidates, num_shards, k)
