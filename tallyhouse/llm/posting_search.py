"""Approximate inner product search over balanced posting lists (based on Chen et al., 2021).

Centroids are fitted on a bounded sample. If the corpus needs more lists than that sample supports,
the executors split each list further using a per-list sample. Each vector is then assigned to the
list of its nearest centroid, and boundary vectors are replicated to neighbouring lists. A query
traverses the centroid graph and probes only the lists whose centroids are nearly as close as the
nearest one. The required probe width depends on the data, so it is calibrated against exact search.

Invalid rows and other edge cases are handled as in ``exact_search``. Zero vectors are also
excluded. A search returns no rows if there are no valid vectors or queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import inclusive_sequence
from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_nonempty_centroids,
    project_to_sphere,
)
from tallyhouse.llm.columns import array_literal
from tallyhouse.llm.exact_search import (
    TILE_ROWS,
    as_matrix,
    prune_duplicate_vectors,
    hash_bucket_by_id,
    exact_top_k,
    merge_tiles,
    search_tiles,
    select_valid_vectors,
)
from tallyhouse.operators.rows import top_rows_per_key
from tallyhouse.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)

# Sample points per centroid: the minimum, and the target when splitting a list.
MIN_LIST_SIZE = 8
SPLIT_LIST_SIZE = 64
MIN_BEAM_WIDTH = 32


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building an index.

    Each centroid fit uses at most ``sample_size`` vectors, sampled by id hash. A vector is assigned
    to up to ``replicas`` lists within ``boundary_ratio`` times its nearest centroid distance. Every
    task holds all centroids in memory, so their total size is capped at ``max_centroid_bytes``.
    """

    sample_size: int = 32_768
    replicas: int = 6
    boundary_ratio: float = 1.3
    max_centroid_bytes: int = 512 * 1024**2


@dataclass(frozen=True)
class ProbeConfig:
    """Settings to probe up to ``lists`` lists within ``ratio`` times the nearest centroid distance.

    ``recall`` is the fraction of true neighbours found with these settings, if measured.
    """

    lists: int
    ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class Router:
    """Routes indexed vectors and queries to posting lists."""

    graph: CentroidGraph
    radius: float
    layout: IndexConfig

    def points(self, vectors: pa.Array, radius: float = 0.0) -> np.ndarray:
        """Project vectors into centroid space. Pass ``radius`` for indexed vectors, not queries."""
        dim = self.graph.centres.shape[1] - 1
        return project_to_sphere(as_matrix(vectors, dim), dim, radius)

    def homes(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of the posting lists that each vector is assigned to."""
        points = self.points(vectors, self.radius)
        list_ids, distances = self.graph.nearest(points, self.layout.replicas)
        in_range = distances <= distances[:, :1] * self.layout.boundary_ratio
        return to_list_array(list_ids[in_range].astype(np.int32), in_range.sum(axis=1))

    def probes(self, queries: pa.Array, probe_config: ProbeConfig, k: int) -> pa.Array:
        """Return the lists to probe per query. Pruning always leaves ``k`` other vectors."""
        probe_lists = []
        for point in self.points(queries):
            list_ids, distances = self.graph.search(
                point, max(2 * probe_config.lists, k + 1, MIN_BEAM_WIDTH)
            )
            num_in_range = min(
                np.count_nonzero(distances <= distances[0] * probe_config.ratio),
                probe_config.lists,
            )
            min_probes = (
                np.searchsorted(self.graph.residents[list_ids].cumsum(), k + 1) + 1
            )
            probe_lists.append(
                list_ids[: max(num_in_range, min_probes)].astype(np.int32)
            )
        return pa.array(probe_lists, pa.list_(pa.int32()))


@dataclass(frozen=True)
class Postings:
    """Candidate ``rows`` for a top-``k`` search, keyed by ``list`` and ``shard``.

    ``pieces`` holds the number of shards in each list. Shards are numbered consecutively across all
    lists.
    """

    rows: DataFrame
    pieces: np.ndarray
    k: int


@dataclass(frozen=True)
class PostingIndex:
    """Materialized ``vectors`` with their assigned ``lists`` and optional prebuilt ``postings``."""

    router: Router
    vectors: DataFrame
    postings: Postings | None = None

    @property
    def list_count(self) -> int:
        """The number of posting lists."""
        return len(self.router.graph.centres)


def _nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return select_valid_vectors(
        df.filter(F.exists(vector, lambda x: x != 0)), key, vector
    )


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    """Sample the rows with the lowest id hashes, ranking only ids to avoid shuffling vectors."""
    sampled_ids = vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(size)
    return vectors.join(F.broadcast(sampled_ids), "id")


def _list_sizes(routed_df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in (
        routed_df.select(F.explode("lists")).groupBy("col").count().collect()
    ):
        sizes[list_id] = size
    return sizes


def _lookup_by_list(values: np.ndarray) -> Column:
    return array_literal(values.astype(np.int64), "long")[F.col("list")]


def _assign_lists(vectors: DataFrame, router: Router) -> DataFrame:
    @F.arrow_udf("array<int>")
    def route_vectors(batch: pa.Array) -> pa.Array:
        return router.homes(batch)

    return materialize(vectors.withColumn("lists", route_vectors("vector")))


def _split_lists(vectors: DataFrame, router: Router, target_lists: int) -> Router:
    """Return a router with about ``target_lists`` lists, splitting each in proportion to its size."""
    max_samples = router.layout.sample_size
    coarse_centroids = router.graph.centres
    assigned_df = _assign_lists(
        vectors, replace(router, layout=replace(router.layout, replicas=1))
    )
    sizes = _list_sizes(assigned_df, len(coarse_centroids))
    split_counts = np.rint(sizes * (target_lists / sizes.sum())).clip(
        1, max(max_samples // MIN_LIST_SIZE, 1)
    )
    members_df = assigned_df.withColumn("list", F.col("lists")[0])
    sampled_df = members_df.filter(
        hash_bucket_by_id(_lookup_by_list(sizes), "split")
        < _lookup_by_list(split_counts * SPLIT_LIST_SIZE)
    )

    def fit_subclusters(sample: pa.Table) -> pa.Table:
        list_id = sample["list"][0].as_py()
        sorted_vectors = sample.sort_by("id")["vector"]
        num_centroids = min(int(split_counts[list_id]), len(sorted_vectors))
        centroids, cluster_sizes = fit_nonempty_centroids(
            router.points(sorted_vectors, router.radius), num_centroids
        )
        row = {
            "list": list_id,
            "centres": centroids.tobytes(),
            "residents": cluster_sizes,
        }
        return pa.Table.from_pylist([row])

    samples_by_list = top_rows_per_key(
        sampled_df, ["list"], [F.xxhash64("id")], max_samples
    ).groupBy("list")
    fitted_rows = samples_by_list.applyInArrow(
        fit_subclusters, "list long, centres binary, residents array<long>"
    ).collect()
    subclusters = {
        list_id: (
            np.frombuffer(centroids).reshape(len(cluster_sizes), -1),
            np.array(cluster_sizes),
        )
        for list_id, centroids, cluster_sizes in sorted(fitted_rows)
    }
    graph = CentroidGraph.of_families(
        coarse_centroids[list(subclusters)], list(subclusters.values())
    )
    return replace(router, graph=graph)


def build_index(
    corpus: DataFrame,
    config: IndexConfig = IndexConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> PostingIndex:
    """Index all ``n`` valid vectors into about ``2 * sqrt(n)`` posting lists."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df, (num_vectors, radius, dim) = materialize_and_measure(
        _nonzero_vectors(corpus, key, vector),
        F.struct(F.count("*"), F.sqrt(F.max(squared_norm)), F.max(F.size("vector"))),
    )
    presampled_df = valid_df.filter(
        hash_bucket_by_id(max(num_vectors, 1), "sample") < 2 * config.sample_size
    )
    sample = (
        _sample(presampled_df, config.sample_size).toArrow().sort_by("id")["vector"]
    )
    points = (
        project_to_sphere(as_matrix(sample, dim), dim, radius)
        if num_vectors
        else np.eye(1, 2)
    )
    target_lists = min(
        2 * isqrt(num_vectors), config.max_centroid_bytes // points[0].nbytes
    )
    num_lists = max(1, min(target_lists, len(points) // MIN_LIST_SIZE))
    router = Router(CentroidGraph.fit(points, num_lists), radius or 0.0, config)
    if target_lists > num_lists and num_vectors > len(points):
        router = _split_lists(valid_df, router, target_lists)
    return PostingIndex(router, _assign_lists(valid_df, router))


def _candidate_probe_configs(num_lists: int) -> Iterator[ProbeConfig]:
    """Yield increasingly wide probe configs, ending with one that probes every list."""
    num_probes, slack = 2, 0.2
    while num_probes < num_lists:
        yield ProbeConfig(num_probes, 1 + slack)
        num_probes = ceil(num_probes * 1.25)
        slack = slack * 1.1
    while slack < 100:
        yield ProbeConfig(num_lists, 1 + slack)
        slack *= 2
    yield ProbeConfig(num_lists, inf)


def calibrate(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    sample_size: int = 128,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
) -> ProbeConfig:
    """Find the narrowest probe config that reaches ``target_recall`` on a sample of queries.

    Exact search provides the ground truth. The reported recall is measured on up to ``sample_size``
    held-out queries, or on the tuning sample if there are none.
    """
    sampled_queries = materialize(
        _sample(_nonzero_vectors(queries, key, vector), 2 * sample_size)
    )
    ground_truth_df = exact_top_k(
        sampled_queries, index.vectors, k, "id", "vector", exclude_self
    )
    neighbours_df = index.vectors.join(
        F.broadcast(ground_truth_df), F.col("id") == F.col("vec_id")
    )
    neighbours = neighbours_df.select("query_id", "lists").collect()
    sample = (
        sampled_queries.withColumn("draw", F.xxhash64("id")).toArrow().sort_by("draw")
    )
    tuning_set = sample[:sample_size]
    held_out_set = sample[sample_size:]

    def measure_recall(query_set: pa.Table, probe_config: ProbeConfig) -> float:
        probes = index.router.probes(query_set["vector"], probe_config, k).to_pylist()
        probes_by_query = dict(zip(query_set["id"].to_pylist(), map(set, probes)))
        missed = [
            probes_by_query[query_id].isdisjoint(list_ids)
            for query_id, list_ids in neighbours
            if query_id in probes_by_query
        ]
        return 1 - sum(missed) / max(len(missed), 1)

    for probe_config in _candidate_probe_configs(index.list_count):
        if measure_recall(tuning_set, probe_config) >= target_recall:
            break
    calibrated_config = replace(
        probe_config, recall=measure_recall(held_out_set or tuning_set, probe_config)
    )
    log.info("%s for %d lists", calibrated_config, index.list_count)
    return calibrated_config


def build_postings(index: PostingIndex, k: int, tile_rows: int = TILE_ROWS) -> Postings:
    """Build top-``k`` postings, sharding lists that exceed twice the mean size or ``tile_rows``."""
    pruned_df = materialize(prune_duplicate_vectors(index.vectors, k))
    sizes = _list_sizes(pruned_df, index.list_count)
    shard_counts = np.ceil(sizes / min(2 * sizes.mean() + 1, tile_rows)).clip(1)
    shard_id = _lookup_by_list(
        shard_counts.cumsum() - shard_counts
    ) + hash_bucket_by_id(_lookup_by_list(shard_counts), "shard")
    postings_df = pruned_df.select("id", "vector", F.explode("lists").alias("list"))
    return Postings(postings_df.withColumn("shard", shard_id), shard_counts, k)


def search_index(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    probe_config: ProbeConfig,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` vectors from its probed lists, in the ``exact_top_k`` schema.

    All shards of a probed list are scanned, and scores are exact. If the index has stored postings,
    only the queries are shuffled. Queries for a hot list are split into blocks, and the list's
    postings are replicated for each additional block.
    """

    @F.arrow_udf("array<int>")
    def route_queries(vectors: pa.Array) -> pa.Array:
        return router.probes(vectors, probe_config, k)

    router = index.router
    valid_queries = _nonzero_vectors(queries, key, vector)
    routed_queries = materialize(
        valid_queries.withColumn("lists", route_queries("vector"))
    )
    can_reuse_postings = index.postings is not None and k <= index.postings.k
    postings = (
        index.postings if can_reuse_postings else build_postings(index, k, tile_rows)
    )
    shard_ends = postings.pieces.cumsum()
    block_counts = np.ceil(
        _list_sizes(routed_queries, index.list_count) / tile_rows
    ).clip(1)
    shard_ids = F.sequence(
        _lookup_by_list(shard_ends - postings.pieces), _lookup_by_list(shard_ends - 1)
    )
    probes_df = (
        routed_queries.select("id", "vector", F.explode("lists").alias("list"))
        .withColumn("block", hash_bucket_by_id(_lookup_by_list(block_counts), "block"))
        .withColumn("shard", F.explode(shard_ids))
    )
    tile_results = search_tiles(
        probes_df.filter("block = 0"), postings.rows, ["shard"], k, exclude_self
    )
    if block_counts.max() > 1:
        extra_block_ids = inclusive_sequence(
            F.lit(1), _lookup_by_list(block_counts - 1)
        )
        replicated_df = postings.rows.withColumn("block", F.explode(extra_block_ids))
        extra_results = search_tiles(
            probes_df.filter("block > 0"),
            replicated_df,
            ["shard", "block"],
            k,
            exclude_self,
        )
        tile_results = tile_results.union(extra_results)
    return merge_tiles(tile_results, int(shard_ends[-1]), k)
