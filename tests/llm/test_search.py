import math

import duckdb
import numpy as np
import pytest

from tallyhouse.llm.centroids import CentroidGraph, nearest_centroids, project_to_sphere
from tallyhouse.llm.exact_search import exact_top_k
from tallyhouse.llm.posting_search import (
    IndexConfig,
    ProbeConfig,
    build_index,
    calibrate,
    search_index,
)
from tallyhouse.llm.queries import approximate_neighbours, exact_neighbours, read_table
from tallyhouse.llm.sql import EXACT_NEIGHBOURS
from tests.llm.corpora import write_tables
from tests.support import assert_same_rows, collect_sorted_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def brute_force_top_k(vectors, query_ids, k):
    ids, rows = sorted(vectors), []
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float32).astype(float)
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).cumsum(axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected):
    pairs = {(row.query_id, row.vec_id) for row in actual}
    return sum(
        (query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected
    ) / len(expected)


def embeddings(spark, folder, vectors):
    return read_table(
        spark, write_tables(folder, embeddings=list(vectors.items())), "embeddings"
    )


def test_exact_neighbours_match_reference_sql(spark, tmp_path):
    grid_points = np.random.default_rng(0).integers(-2, 3, (260, 2)) / 300
    rows = [
        *enumerate(grid_points.tolist()),
        *((300 + 50 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    source = write_tables(tmp_path, embeddings=[*rows, (-50, [0.0, 0.0])])
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{source}/embeddings.parquet/*.parquet'"
        )
        expected = conn.sql(EXACT_NEIGHBOURS).fetchall()
    assert len(expected) == 35
    assert_same_rows(exact_neighbours(spark, source), expected)


def test_small_tiles_with_multi_level_merge_match_brute_force(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(600, 9))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    corpus = embeddings(spark, tmp_path, vectors)
    actual = exact_top_k(corpus.filter("vec_id < 25"), corpus, 7, tile_rows=12)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force_top_k(vectors, range(25), 7)
    )


def test_exact_top_k_handles_overflow_short_vectors_and_duplicate_ids(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (2, [5]),
        (3, [2**40, 0]),
        (4, []),
        (None, [1]),
    ]
    corpus = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    assert collect_sorted_rows(exact_top_k(corpus.filter("vec_id = 1"), corpus, 5)) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, (2**30 + 1) ** 2),
        (1, 3, 4, 0),
    ]


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroids():
    points = project_to_sphere(np.random.default_rng(2).normal(size=(8000, 12)), 12)
    graph = CentroidGraph.fit(points, 200)
    assert graph.residents.max() < 1.6 * graph.residents.mean()
    nearest, _ = nearest_centroids(points[:50], graph.centres, 5)
    assert [
        graph.search(point, 20)[0][:5].tolist() for point in points[:50]
    ] == nearest.tolist()


def test_recall_on_source_embeddings(spark, large_source):
    corpus = read_table(spark, large_source, "embeddings")
    vectors = dict(corpus.select("vec_id", "embedding").collect())
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = approximate_neighbours(spark, large_source).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    assert all(
        scores.get((row.query_id, row.vec_id), row.score) == row.score for row in actual
    )


def test_index_preserves_recall_and_rows_with_varying_norms_and_skew(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(30, 10))[rng.integers(30, size=1500)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.3, 2, (1500, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    corpus = embeddings(spark, tmp_path, vectors)
    queries = corpus.filter("vec_id < 200")
    expected = brute_force_top_k(vectors, range(200), 10)
    index = build_index(corpus, IndexConfig(sample_size=500))
    lists_per_vector = [len(row.lists) for row in index.vectors.collect()]
    assert (
        len(lists_per_vector) == 1500 < sum(lists_per_vector)
        and min(lists_per_vector) >= 1
    )

    probe_config = calibrate(index, queries, 10)
    assert probe_config.lists < index.list_count
    assert (
        recall(search_index(index, queries, 10, probe_config).collect(), expected)
        >= 0.9
    )
    full_probe = ProbeConfig(index.list_count, math.inf)
    assert collect_sorted_rows(
        search_index(index, queries, 10, full_probe, tile_rows=120)
    ) == collect_sorted_rows(expected)


def test_list_count_scales_with_corpus_and_recall_holds_for_unseen_queries(
    spark, tmp_path
):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(6400, 8)).tolist()))
    corpus = embeddings(spark, tmp_path, vectors)
    index_config = IndexConfig(sample_size=160)
    small_index = build_index(corpus.filter("vec_id < 1600"), index_config)
    index = build_index(corpus, index_config)
    assert 70 < small_index.list_count < 90 and 140 < index.list_count < 180
    assert index.vectors.filter("size(lists) > 0").count() == len(vectors)

    probe_config = calibrate(index, corpus.filter("vec_id < 1000"), 10)
    actual = search_index(
        index, corpus.filter("vec_id >= 6200"), 10, probe_config
    ).collect()
    assert probe_config.lists < index.list_count / 4 and probe_config.recall >= 0.9
    assert recall(actual, brute_force_top_k(vectors, range(6200, 6400), 10)) >= 0.9


@pytest.mark.parametrize("count", [1, 24])
def test_search_skips_invalid_vectors_and_returns_up_to_k_neighbours(
    spark, tmp_path, count
):
    rows = [(i, [math.cos(i), math.sin(i)]) for i in range(count)]
    invalid_rows = [
        (100 + 20 * i, vector)
        for i, vector in enumerate([*INVALID_VECTORS, [0.0, 0.0], []])
    ]
    source = write_tables(tmp_path, embeddings=[*rows, rows[0], *invalid_rows])
    actual = approximate_neighbours(spark, source).collect()
    assert len(actual) == (40 if count > 20 else 0) and all(
        row.vec_id < count for row in actual
    )
