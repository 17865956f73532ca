"""Test graph operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.graph.connectivity import connected_components, nearest_source
from tallyhouse.operators.graph.group_graph import build_group_graph
from tallyhouse.operators.graph.neighbours import top_neighbours, two_hop_reach
from tallyhouse.operators.graph.pairs import (
    GroupingSpec,
    aggregate_cooccurrences,
    find_large_sides,
    same_side_edges,
)
from tallyhouse.operators.graph.propagation import label_propagation, pagerank
from tallyhouse.operators.graph.triangles import triangle_counts
from tests.support import assert_same_rows, get_physical_plan

GROUPING = GroupingSpec(member="guest", group="party", side="room")
SMALL_BLOCK_GROUPING = replace(GROUPING, block_size=8)


def _generate_visits():
    """Generate small groups, a hub, overlapping large groups, multi-side members, a path and isolated vertices."""
    rng = random.Random(5)
    rows = [
        (p, rng.randrange(2), rng.randrange(150)) for p in range(70) for _ in range(7)
    ]
    rows += [(party, 0, 3) for party in range(0, 70, 2)]
    for party, room, size in [
        (100, 0, 70),
        (100, 1, 25),
        (101, 0, 20),
        (102, 0, 20),
        (102, 1, 2),
    ]:
        rows += [(party, room, guest) for guest in rng.sample(range(150), size)]
    rows += [
        (200 + edge, 0, 500 + edge + offset) for edge in range(9) for offset in (0, 1)
    ]
    rows += [(300, room, guest) for room in range(3) for guest in (-1, 2**40)]
    rows += [(301, 0, 900), (101, 5, 901)]
    return rows + rng.choices(rows, k=30)


VISITS = _generate_visits()
GUESTS = sorted({guest for _, _, guest in VISITS})


def _reference_edge_weights(visits):
    guests_by_room = defaultdict(set)
    parties_by_pair = defaultdict(set)
    for party, room, guest in visits:
        guests_by_room[party, room].add(guest)
    for (party, _), guests in guests_by_room.items():
        for pair in permutations(guests, 2):
            parties_by_pair[pair].add(party)
    weights = {guest: {} for guest in GUESTS}
    for (src, dst), shared_parties in parties_by_pair.items():
        weights[src][dst] = len(shared_parties)
    return weights


NEIGHBOURS = _reference_edge_weights(VISITS)


def _reference_distances(start):
    distances, frontier = {start: 0}, [start]
    for vertex in frontier:
        for neighbour in NEIGHBOURS[vertex].keys() - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            frontier.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(
        VISITS, "party long, room long, guest long"
    ).checkpoint()


@pytest.fixture(scope="module")
def memberships(visits):
    return visits.withColumnRenamed("guest", "id").distinct().checkpoint()


@pytest.fixture(
    scope="module", params=[GROUPING, SMALL_BLOCK_GROUPING], ids=["arcs", "crowds"]
)
def graph(request, visits):
    group_graph = build_group_graph(visits, request.param)
    assert (group_graph.crowds is not None) == (request.param is SMALL_BLOCK_GROUPING)
    return group_graph


def test_arcs_outside_large_groups_share_no_join_key(graph):
    assert graph.crowds is None or "[coalesce(cohort" in get_physical_plan(
        graph.arcs_outside_crowds()
    )


def test_tiled_pairing_emits_each_edge_once(visits):
    large_sides_df = find_large_sides(visits, SMALL_BLOCK_GROUPING)
    expected = [
        (a, b, weight) for a in GUESTS for b, weight in NEIGHBOURS[a].items() if a > b
    ]

    assert large_sides_df.agg(F.max("pieces")).first()[0] > 4
    assert_same_rows(
        same_side_edges(visits, SMALL_BLOCK_GROUPING, large_sides_df), expected
    )


def test_new_rows_produce_edge_weight_deltas(visits):
    old_weights = _reference_edge_weights([row for row in VISITS if sum(row) % 3])
    deltas = [
        (a, b, w - old_weights[a].get(b, 0))
        for a in GUESTS
        for b, w in NEIGHBOURS[a].items()
    ]

    actual_df = same_side_edges(
        visits, GROUPING, None, counted=F.expr("(party + room + guest) % 3 <> 0")
    )

    assert_same_rows(
        actual_df, [(a, b, delta) for a, b, delta in deltas if a > b and delta]
    )


def test_cooccurrences_are_independent_of_block_size(visits):
    df = visits.withColumn(
        "drinks", F.expr("nullif(pmod(hash(party, room, guest), 4), 0)")
    )

    tiled_df = aggregate_cooccurrences(df, SMALL_BLOCK_GROUPING, "drinks", ["drinks"])

    assert_same_rows(
        tiled_df, aggregate_cooccurrences(df, GROUPING, "drinks", ["drinks"])
    )


def test_top_neighbours(graph):
    expected = [
        (vertex, neighbour, NEIGHBOURS[vertex][neighbour], rank)
        for vertex, weights in NEIGHBOURS.items()
        for rank, neighbour in enumerate(
            sorted(weights, key=lambda v: (-weights[v], v))[:3], 1
        )
    ]
    assert_same_rows(top_neighbours(graph, 3), expected)


def test_two_hop_reach(graph):
    expected = [
        (
            src,
            len(neighbours),
            len(
                {dst for mid in neighbours for dst in NEIGHBOURS[mid]}
                - {src, *neighbours}
            ),
        )
        for src, neighbours in NEIGHBOURS.items()
    ]
    assert_same_rows(two_hop_reach(graph, max_readers=20), expected)


def test_triangle_counts(graph):
    expected = [
        (
            vertex,
            len(neighbours),
            sum(b in NEIGHBOURS[a] for a, b in combinations(neighbours, 2)),
        )
        for vertex, neighbours in NEIGHBOURS.items()
    ]
    assert_same_rows(triangle_counts(graph, max_readers=3), expected)


def test_pagerank(graph):
    scores = dict.fromkeys(GUESTS, 1.0)
    for _ in range(3):
        contributions = Counter()
        for vertex in GUESTS:
            weights = NEIGHBOURS[vertex] or {vertex: 1}
            for neighbour, weight in weights.items():
                contributions[neighbour] += (
                    scores[vertex] * weight / sum(weights.values())
                )
        scores = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in GUESTS}

    assert_same_rows(pagerank(graph, 3, max_rows=20), scores.items())


def test_label_propagation(graph):
    def select_label(vertex):
        votes = Counter()
        for neighbour, weight in (NEIGHBOURS[vertex] or {vertex: 1}).items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {vertex: vertex for vertex in GUESTS}
    for iterations in (1, 2):
        labels = {vertex: select_label(vertex) for vertex in GUESTS}
        assert_same_rows(
            label_propagation(graph, iterations, max_rows=20), labels.items()
        )


def test_connected_components(memberships):
    expected = [
        (vertex, min(_reference_distances(vertex)), len(_reference_distances(vertex)))
        for vertex in GUESTS
    ]
    assert_same_rows(connected_components(memberships, ["party", "room"]), expected)


def test_nearest_source(spark, memberships):
    source_ids = [GUESTS[10], GUESTS[40], 500, 504, 900]
    nearest = {}
    for source_id in source_ids:
        for vertex, hops in _reference_distances(source_id).items():
            nearest[vertex] = min(
                nearest.get(vertex, (hops, source_id)), (hops, source_id)
            )
    sources_df = spark.createDataFrame(
        [(source_id,) for source_id in source_ids], "id long"
    )

    actual_df = nearest_source(memberships, ["party", "room"], sources_df, max_rows=20)

    assert_same_rows(
        actual_df,
        [(vertex, source_id, hops) for vertex, (hops, source_id) in nearest.items()],
    )


def test_large_group_is_not_expanded_into_pairs(spark):
    size = 100_000
    clique = build_group_graph(
        spark.range(size).selectExpr("0 party", "0 room", "id guest"), GROUPING
    )

    counts_df = triangle_counts(clique).groupBy("degree", "triangles").count()

    assert clique.arcs.isEmpty() and clique.crowds.links.count() == 1
    assert_same_rows(counts_df, [(size - 1, (size - 1) * (size - 2) // 2, size)])
