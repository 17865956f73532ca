"""Test conversation repair against a reference edit-script search. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import segment_chains
from tallyhouse.llm.conversation_repair import (
    SEGMENT_BYTES,
    TURN_OVERHEAD_BYTES,
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from tallyhouse.llm.queries import repaired_conversations
from tallyhouse.llm.suffix_automaton import START, EditCosts, SuffixAutomaton
from tests.llm.repairs import find_min_cost_repair, reference_report
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TEXTS = [None, "", " \t\x0b", "Yes.", "No!\n", "Why? ", "cut of", "end. ", "😀"]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 2, 1, 0), EditCosts(9, 9, 1, 5)]
)
def test_automaton_solves_each_suffix_once_and_matches_reference(costs):
    words = [
        "".join(word) + "$"
        for size in range(5)
        for word in product("suaoxSUA", repeat=size)
    ]
    automaton = SuffixAutomaton(costs)
    for word in sorted(words, key=lambda word: word[::-1]):
        automaton.add(word[::-1])
        turns = [(symbol.lower(), "") for symbol in word[:-1]]
        violations = [
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in word[:-1]
        ]
        assert (
            automaton.repair(START)
            == find_min_cost_repair(turns, violations, costs)[:2]
        )
    assert automaton.nodes_built == len(words)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "And then"),
    ]
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    (result,) = repairs.collect()

    assert (result.cost, result.audit) == (11, "KKDRD")
    assert [turn.fault for turn in result.turns] == [
        None,
        None,
        "duplicate",
        None,
        "truncated",
    ]
    assert list(map(tuple, result.repaired)) == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello.", "K"),
        (2, "assistant", "Hi!", "R"),
    ]
    assert repair_report(repairs).first()[:8] == (1, 2, 0, 1, 1, 3, 11, "KKDRD")


@pytest.mark.parametrize(
    ("session", "segment_bytes"),
    [
        ("spark", SEGMENT_BYTES),
        ("spark", 1),
        ("salting_spark", 4 * TURN_OVERHEAD_BYTES),
    ],
)
def test_edge_cases_match_reference_for_any_segment_size(
    request, session, segment_bytes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)

    def make_turn(size):
        number = rng.choice([None, *range(-1, 2 * size)])
        text = rng.choice([*TEXTS, *[f"Turn {rng.random()}."] * 12])
        return number, rng.choice(ROLES), text

    sizes = {None: 6, -1: 300} | {key: rng.randint(1, 14) for key in range(150)}
    convs = {key: [make_turn(size) for _ in range(size)] for key, size in sizes.items()}
    convs[0].append((3, "user", "long " * 1_000_000))
    convs[1] += convs[1][:1] * 40
    df = spark.createDataFrame(
        [(key, *row) for key in convs for row in convs[key]], SCHEMA
    )
    conflicting_df = df.withColumns(
        dict.fromkeys(["conv", "segment", "cost", "turns"], F.lit("x"))
    )

    report = repair_report(
        repair_conversations(conflicting_df, segment_bytes=segment_bytes)
    )
    assert_same_rows(report, [reference_report(*conv) for conv in convs.items()])


def test_large_conversation_is_split_into_bounded_segments(spark):
    df = spark.range(30_001).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    result = (
        repair_conversations(df)
        .orderBy("segment")
        .select(F.size("turns"), "audit")
        .collect()
    )
    assert max(size for size, _ in result) <= SEGMENT_BYTES // TURN_OVERHEAD_BYTES
    assert "".join(audit for _, audit in result) == "K" * 30_001 + "I"


def test_deep_segment_tree_breaks_ties_like_unsegmented_repair(spark, monkeypatch):
    monkeypatch.setattr(segment_chains, "FAN_IN", 3)
    rng = random.Random(6)
    sizes = {None: 26} | {key: key % 13 + 2 for key in range(40)}

    def make_turn(number):
        text = rng.choice(["", f"{number}", f"{number}.", "long " * 500 + f"{number}."])
        return number, rng.choice(ROLES), text

    convs = {key: list(map(make_turn, range(size))) for key, size in sizes.items()}
    df = spark.createDataFrame(
        [(key, *row) for key in convs for row in convs[key]], SCHEMA
    )
    report = repair_report(repair_conversations(df, segment_bytes=TURN_OVERHEAD_BYTES))
    assert_same_rows(report, [reference_report(*conv) for conv in convs.items()])


def test_single_oversized_turn_needs_no_segment_chain(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hello.")], SCHEMA)
    assert_same_rows(
        repair_conversations(df, segment_bytes=1).select("audit"), [("KI",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).collect()
        == []
    )


def test_query_repairs_every_conversation(spark, small_source):
    convs = {}
    for key, *row in spark.read.parquet(
        f"{small_source}/conversations.parquet"
    ).collect():
        convs.setdefault(key, []).append(row)
    report = repair_report(repaired_conversations(spark, small_source))
    assert_same_rows(report, [reference_report(*conv) for conv in convs.items()])


@pytest.mark.parametrize("segment_bytes", [SEGMENT_BYTES, 1])
def test_repaired_turns_are_numbered_without_gaps_across_segments(spark, segment_bytes):
    turns = [
        (3, "user", "Hi."),
        (3, "user", "Hi."),
        (4, "assistant", "Yes?"),
        (9, "user", "Bye."),
    ]
    rows = [(key, *turn) for key in (1, None) for turn in turns] + [
        (2, 0, "user", None)
    ]
    repairs = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), segment_bytes=segment_bytes
    )
    expected = [
        (0, "user", "Hi.", "K", 3),
        (1, "assistant", "Yes?", "K", 4),
        (2, "user", "Bye.", "K", 9),
        (3, "assistant", "", "I", None),
    ]
    assert_same_rows(
        explode_repaired_turns(repairs),
        [(key, *turn) for key in (1, None) for turn in expected],
    )
