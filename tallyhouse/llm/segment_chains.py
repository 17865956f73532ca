"""Minimum-cost selection of grammar states at the segment boundaries of long conversations.

An *option* is a segment's best path from an ``entry`` to an ``exit`` state, with its ``cost`` and
the ``rank`` of its audit string in ASCII order. Runs of consecutive segments are merged in a tree
reduction until each conversation is a single segment. Its only start-to-end path is then traced
back down the tree to determine the path of each child segment. Each task therefore processes only
one run at a time, regardless of conversation length.
"""

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.suffix_automaton import END, START, STATES
from tallyhouse.scratch import materialize, materialize_and_measure

# Maximum number of segments in a run.
FAN_IN = 1024

CHOICE = ["conv", "segment", "entry", "exit"]
PARTS = "parts array<long>, states string"


def _merge_segment_options(run: pa.Table) -> pa.Table:
    """Merge a run into one segment's options, recording its ``parts`` and boundary ``states``.

    A segment's audit strings are prefix-free, so merged audits can be compared by their part ranks.
    """
    columns = [
        run[name].to_pylist() for name in ("part", "entry", "exit", "cost", "rank")
    ]
    parts, best_paths = [], [(0, b"", str(state)) for state in STATES]
    for part, options in groupby(sorted(zip(*columns)), itemgetter(0)):
        extended_paths = [
            (path_cost + option_cost, ranks + bytes([rank]), states + exit_state)
            for _, entry_state, exit_state, option_cost, rank in options
            for path_cost, ranks, states in best_paths
            if states[-1] == str(entry_state)
        ]
        best_paths = {
            (path[2][0], path[2][-1]): path
            for path in sorted(extended_paths, reverse=True)
        }.values()
        parts.append(part)
    costs, _, state_paths = zip(*sorted(best_paths, key=itemgetter(1)))
    key_columns = {
        name: run[name].take([0] * len(state_paths)) for name in ("conv", "segment")
    }
    option_columns = {
        "entry": pa.array([int(states[0]) for states in state_paths], pa.int32()),
        "exit": [states[-1] for states in state_paths],
        "cost": costs,
        "rank": pa.array(range(len(state_paths)), pa.int32()),
        "parts": [parts] * len(state_paths),
        "states": state_paths,
    }
    return pa.table(key_columns | option_columns)


def find_min_cost_paths(options: DataFrame) -> DataFrame:
    """Return the ``entry`` and ``exit`` of each ``segment`` on the minimum-cost path per ``conv``.

    Segment numbers may have gaps. Only the last segment has options that exit in the end state.
    """
    top_level_df, max_segment = materialize_and_measure(options, F.max("segment"))
    schema = StructType([*top_level_df.schema, *StructType.fromDDL(PARTS)])
    levels = []
    while max_segment:
        segment_exprs = ("segment AS part", f"segment div {FAN_IN} AS segment")
        runs_df = top_level_df.selectExpr(
            "conv", *segment_exprs, "entry", "exit", "cost", "rank"
        )
        top_level_df = materialize(
            runs_df.groupBy("conv", "segment").applyInArrow(
                _merge_segment_options, schema
            )
        )
        levels.append(top_level_df)
        max_segment //= FAN_IN
    path_df = top_level_df.filter(
        (F.col("entry") == START) & (F.col("exit") == END)
    ).select(CHOICE)
    for level_df in reversed(levels):
        selected_df = level_df.join(path_df, CHOICE, "left_semi")
        path_df = selected_df.select(
            "conv", "states", F.posexplode("parts")
        ).selectExpr(
            "conv",
            "col AS segment",
            "int(substr(states, pos + 1, 1)) AS entry",
            "substr(states, pos + 2, 1) AS exit",
        )
    return path_df
