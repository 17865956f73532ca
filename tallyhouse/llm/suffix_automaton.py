"""Minimum-cost repair of conversation turn sequences, using an automaton of shared suffixes.

A *signature* has one symbol per turn: ``s``, ``u``, ``a`` or ``o`` (other) for the role, uppercase
if the turn is truncated, or ``x`` if it must be deleted. The final symbol is ``$`` at the end of a
conversation, or otherwise the digit of the grammar state in which the next segment starts.

Signatures are processed in reverse so that equal suffixes share a node. The minimum cost and edit
script for a suffix, from each grammar state, are computed once per node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize

# States of the grammar (s?(ua)+)?, transitions by role, and the role an edit assigns in each state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EXPECTED_ROLES = "uuau"
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
UNUSABLE, END = "x", "$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("no cost may be negative, and inserting cannot be free")


class EditPath(NamedTuple):
    """The optimal path from a node and state: its total cost and the edits up to the next node."""

    cost: int
    edits: str
    state: int


# A node holds the optimal path from each state, or None if no path exists.
Node = list[EditPath | None]


def _with_inserts(direct_paths: Node, costs: EditCosts) -> Node:
    """Allow each path to start with up to two inserted turns. Any more would form a cycle."""
    node = []
    for state in STATES:
        candidates = []
        for num_inserts in range(3):
            if path := direct_paths[state]:
                edits = "I" * num_inserts + path.edits
                candidates.append(
                    EditPath(path.cost + num_inserts * costs.insert, edits, path.state)
                )
            state = TRANSITIONS[state][EXPECTED_ROLES[state]]
        node.append(min(candidates, default=None))
    return node


def _terminal_node(symbol: str, costs: EditCosts) -> Node:
    final_states = ACCEPTING_STATES if symbol == END else [int(symbol)]
    node = [
        EditPath(0, "", state) if state in final_states else None for state in STATES
    ]
    return _with_inserts(node, costs) if symbol == END else node


def _predecessor_node(successor: Node, symbol: str, costs: EditCosts) -> Node:
    """Build the node for ``symbol`` followed by the suffix that ``successor`` represents.

    Equal-cost paths differ in their local edits, so these suffice to break ties in ASCII order.
    """
    penalty = costs.truncated * symbol.isupper()
    direct_paths = []
    for state in STATES:
        steps = [(costs.delete, "D", state)]
        if symbol != UNUSABLE:
            steps.append(
                (costs.rerole + penalty, "R", TRANSITIONS[state][EXPECTED_ROLES[state]])
            )
        if symbol.lower() in TRANSITIONS[state]:
            steps.append((penalty, "K", TRANSITIONS[state][symbol.lower()]))
        candidates = [
            EditPath(cost + successor[dst].cost, edit, dst)
            for cost, edit, dst in steps
            if successor[dst]
        ]
        direct_paths.append(min(candidates, default=None))
    return _with_inserts(direct_paths, costs)


class SuffixAutomaton:
    """Processes reversed signatures in sorted order, so those with a common suffix are adjacent.

    Nodes not shared with the next signature are never reused, so only the current path is stored.
    """

    def __init__(self, costs: EditCosts):
        self.nodes_built = 0
        self._costs, self._symbols = costs, ""
        self._path: list[Node] = []

    def add(self, reversed_signature: str) -> None:
        """Make ``reversed_signature`` the current signature and build any missing nodes."""
        del self._path[len(commonprefix([self._symbols, reversed_signature])) :]
        for symbol in reversed_signature[len(self._path) :]:
            if self._path:
                self._path.append(
                    _predecessor_node(self._path[-1], symbol, self._costs)
                )
            else:
                self._path.append(_terminal_node(symbol, self._costs))
            self.nodes_built += 1
        self._symbols = reversed_signature

    def repair(self, state: int) -> tuple[int, str] | None:
        """Return the current signature's cost and edit script from ``state``, if a path exists."""
        if not (best_path := self._path[-1][state]):
            return None
        edit_script = []
        for node in reversed(self._path):
            _, edits, state = node[state]
            edit_script.append(edits)
        return best_path.cost, "".join(edit_script)


def solve_signatures(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute ``repairs`` for each distinct ``signature``: a ``cost`` and ``audit`` per state.

    ``audit`` holds the edit script. Signatures are range-partitioned by suffix, so only the nodes
    on the path at a partition boundary are built by both tasks.
    """
    repairs_type = pa.list_(pa.struct({"cost": pa.int64(), "audit": pa.string()}))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in batches:
            repairs = []
            for signature in batch["signature"].to_pylist():
                automaton.add(signature[::-1])
                repairs.append([automaton.repair(state) for state in STATES])
            yield batch.append_column("repairs", pa.array(repairs, repairs_type))

    by_suffix = materialize(df.select("signature").distinct()).orderBy(
        F.reverse("signature")
    )
    schema = "signature string, repairs array<struct<cost: long, audit: string>>"
    return by_suffix.mapInArrow(solve_partition, schema)
