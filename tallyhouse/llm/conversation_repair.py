"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

Turns are ordered by turn number (nulls first), then by role and text. Roles are matched on their
first letter. Each turn is labelled with the first fault that applies: ``blank``, ``duplicate``
(same role and text as an earlier turn), or ``truncated`` (does not end in one of ``.!?``). Blank
and duplicate turns are deleted. The remaining edits are the minimum-cost sequence that gives a
valid role order. Ties are broken by ASCII order of the *audit* string, which has one letter per
edit: Delete, Insert, Keep or Rerole.

Long conversations are split into bounded-size segments, each solved for every possible entry and
exit state. A tree reduction combines these costs, so the result matches an unsegmented repair.
"""

import hashlib
from collections.abc import Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_batch_bytes
from tallyhouse.llm.columns import null_safe_key, null_to_empty, prefix_scan
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.segment_chains import find_min_cost_paths
from tallyhouse.llm.suffix_automaton import (
    AFTER_USER,
    END,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    solve_signatures,
)
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# A segment may exceed this size by one turn. A turn's size is its bytes plus a fixed overhead.
SEGMENT_BYTES = 4 * 1024**2
TURN_OVERHEAD_BYTES = 1024

ORDER = ["turn", "role", "text"]
SEGMENT_KEYS = ["conv", "segment"]


def _estimate_turn_bytes() -> Column:
    return (F.octet_length("role") + F.octet_length("text")).cast(
        "long"
    ) + TURN_OVERHEAD_BYTES


def _assign_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each turn a ``segment`` and flag it ``seen`` if an earlier segment has its content."""
    segmented = with_prefix_sums(
        turns, ["conv"], ORDER, {"before": _estimate_turn_bytes()}
    ).withColumns(
        {
            "segment": F.expr(f"before div {segment_bytes}"),
            "is_last": F.col("before") + _estimate_turn_bytes() == F.col("weight"),
            "content": F.struct(
                "conv", "role", F.unhex(F.sha2("text", 256)).alias("text")
            ),
        }
    )
    segmented = materialize(segmented)
    stats = segmented.groupBy("content").agg(
        F.min("segment").alias("first"), F.count("*").alias("n")
    )
    duplicates = Lookup.stored(stats.filter("n > 1"))
    joined = duplicates.join_to(segmented, ["content"], "left", varying=["segment"])
    return joined.withColumn("seen", F.expr("(first < segment) IS TRUE"))


def _group_by_segment(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with its sorted ``turns`` and their ``symbols``."""
    occurrence = F.row_number().over(
        Window.partitionBy(*SEGMENT_KEYS, "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("seen") | (F.col("copy") > 1), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )

    def to_symbol(turn: Column) -> Column:
        initial = turn.role.substr(1, 1)
        role = F.when(initial.isin(*"sua"), initial).otherwise("o")
        when_valid = F.when(turn.fault.isNull(), role)
        return when_valid.when(turn.fault == "truncated", F.upper(role)).otherwise(
            UNUSABLE
        )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*ORDER, "copy", fault.alias("fault")))
    )
    return (
        turns.withColumn("copy", occurrence)
        .groupBy(*SEGMENT_KEYS)
        .agg(sorted_turns.alias("turns"), F.bool_or("is_last").alias("is_last"))
        .withColumn("symbols", F.array_join(F.transform("turns", to_symbol), ""))
    )


def _with_boundary_states(
    segments: DataFrame, segment_exits: DataFrame, solutions: Lookup
) -> DataFrame:
    """Add ``entry`` and ``exit`` states to the segments of multi-segment conversations."""
    multi_segment = segment_exits.filter("segment > 0 OR NOT is_last")
    audit_window = Window.partitionBy(*SEGMENT_KEYS).orderBy("repair.audit", "entry")
    candidates = (
        solutions.join_to(multi_segment, ["signature"], varying=SEGMENT_KEYS)
        .select(*SEGMENT_KEYS, "exit", F.posexplode("repairs").alias("entry", "repair"))
        .filter("repair IS NOT NULL")
        .withColumn("rank", F.row_number().over(audit_window))
        .select(*SEGMENT_KEYS, "entry", "exit", "repair.cost", "rank")
    )
    return Lookup.stored(find_min_cost_paths(candidates)).join_to(
        segments, SEGMENT_KEYS, "left", SEGMENT_KEYS
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Add ``repaired`` turns by applying each segment's ``audit`` from its ``entry`` state."""
    edits = F.regexp_extract_all("audit", F.lit("(.)"))
    consumed = prefix_scan(
        F.transform(edits, lambda edit: (edit != "I").cast("int")), add
    )

    def build_step(edit: Column, num_consumed: Column) -> Column:
        source_turn = F.when(edit != "I", F.get("turns", num_consumed - 1))
        return F.struct(edit.alias("edit"), source_turn.alias("origin"))

    first_step = F.get("steps", 0)
    has_system = (
        (first_step.edit == "K") & first_step.origin.role.startswith("s")
    ).eqNullSafe(True)
    role_offset = (has_system | (F.col("entry") == AFTER_USER)).cast("int")

    def build_turn(step: Column, i: Column) -> Column:
        expected_role = F.when((i + role_offset) % 2 == 0, "user").otherwise(
            "assistant"
        )
        return F.struct(
            step.origin.turn.alias("turn"),
            F.when(step.edit == "K", step.origin.role)
            .otherwise(expected_role)
            .alias("role"),
            null_to_empty(step.origin.text).alias("text"),
            step.edit.alias("edit"),
        )

    steps = F.filter(
        F.zip_with(edits, consumed, build_step), lambda step: step.edit != "D"
    )
    return segments.withColumn("steps", steps).withColumn(
        "repaired", F.transform("steps", build_turn)
    )


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Repair all conversations, returning one row each, or one per ``segment`` for long ones.

    Each row contains ``conv_id``, a ``segment`` number increasing from 0, an ``is_last`` flag, the
    input ``turns`` with their ``fault``, the ``cost`` and ``audit`` of the edits, and the
    ``repaired`` turns. Inserted turns have empty text and a null turn number.

    Null roles and texts are treated as empty, and rows with a null id form one conversation.
    Repeated rows count as duplicates. Other columns are ignored, and empty input returns no rows.
    Turns are never split, so a turn larger than ``segment_bytes`` produces an oversized segment.
    """
    turns = df.select(
        null_safe_key(key), turn, null_to_empty(role), null_to_empty(text)
    ).toDF("conv", *ORDER)
    conv_sizes = turns.groupBy("conv").agg(
        F.sum(_estimate_turn_bytes()).alias("weight")
    )
    long_convs = Lookup.stored(conv_sizes.filter(F.col("weight") > segment_bytes))
    defaults = {
        "segment": F.lit(0).cast("long"),
        "is_last": F.lit(True),
        "seen": F.lit(False),
    }
    segmented = turns.withColumns(defaults)
    if long_convs.size_bytes:
        long_conv_turns = _assign_segments(
            long_convs.join_to(turns, ["conv"]), segment_bytes
        ).select(segmented.columns)
        segmented = (
            long_convs.join_to(segmented, ["conv"], "left_anti")
            .unionByName(long_conv_turns)
            .repartition(*SEGMENT_KEYS)
        )
    else:
        # A constant partition key would stop the planner from reusing this shuffle for all steps.
        segmented = segmented.repartition("conv")
    segments = materialize(_group_by_segment(segmented))

    signature = F.concat("symbols", "exit")
    exits = F.when(F.col("is_last"), F.lit([END])).otherwise(
        F.lit(list(map(str, STATES)))
    )
    segment_exits = segments.withColumn("exit", F.explode(exits)).withColumn(
        "signature", signature
    )
    solutions = Lookup.stored(solve_signatures(segment_exits, costs))
    if long_convs.size_bytes:
        with_states = _with_boundary_states(segments, segment_exits, solutions).fillna(
            {"entry": START, "exit": END}
        )
    else:
        with_states = segments.withColumns({"entry": F.lit(START), "exit": F.lit(END)})
    with_signature = with_states.withColumn("signature", signature)
    repair = F.get("repairs", "entry")
    joined = solutions.join_to(with_signature, ["signature"], varying=SEGMENT_KEYS)
    return _apply_edits(
        joined.withColumns({"cost": repair.cost, "audit": repair.audit})
    ).select(
        F.col("conv.value").alias("conv_id"),
        "segment",
        "is_last",
        F.transform("turns", lambda turn: turn.dropFields("copy")).alias("turns"),
        "cost",
        "audit",
        "repaired",
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per turn, ready for training.

    Turns are renumbered consecutively from 0 across all segments of a conversation. Each row also
    has the ``edit`` that produced it and its original number, ``given_turn`` (null if inserted).
    Conversations with no remaining turns produce no rows.
    """
    keyed = repairs.withColumn("conv", null_safe_key("conv_id"))
    sizes = keyed.filter("segment > 0 OR NOT is_last").selectExpr(
        *SEGMENT_KEYS, "size(repaired) AS n"
    )
    offsets = Lookup.stored(
        with_prefix_sums(sizes, ["conv"], ["segment"], {"before": F.col("n")})
    )
    with_offsets = offsets.join_to(keyed, SEGMENT_KEYS, "left", SEGMENT_KEYS)
    return with_offsets.select(
        "*", F.posexplode("repaired").alias("place", "new")
    ).select(
        "conv_id",
        (F.zeroifnull("before") + F.col("place")).alias("turn"),
        "new.role",
        "new.text",
        "new.edit",
        F.col("new.turn").alias("given_turn"),
    )


def _is_invalid_transition(prev_role: Column, role: Column) -> Column:
    return ~F.concat(prev_role.substr(1, 1), role.substr(1, 1)).isin(
        *VALID_ROLE_TRANSITIONS
    )


def _segment_metrics(repairs: DataFrame) -> DataFrame:
    """Add per-segment report metrics and a ``transcript`` of the repaired turns."""
    turns = F.col("turns")
    turn_numbers = F.array_compact(F.col("turns.turn").cast("array<long>"))
    span = F.array_max(turn_numbers) - F.array_min(turn_numbers) + 1
    invalid_transitions = F.filter(
        turns,
        lambda turn, i: _is_invalid_transition(F.get(turns, i - 1).role, turn.role),
    )
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter(turns, lambda turn: turn.fault == fault)).cast("long")

    return repairs.withColumns(
        {
            "gaps": F.zeroifnull(span - F.size(F.array_distinct(turn_numbers))),
            **{fault: count_faults(fault) for fault in FAULTS},
            "illegal": F.size(invalid_transitions).cast("long"),
            "transcript": F.array_join(lines, "\n"),
        }
    )


def _chained_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each segment's transcript with the running SHA-256 of its conversation."""
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = []
        for segment, lines in zip(
            batch["segment"].to_pylist(), batch["transcript"].to_pylist()
        ):
            if segment == 0:
                hasher, separator = hashlib.sha256(), b""
            if lines:
                hasher.update(separator + lines)
                separator = b"\n"
            digests.append(hasher.digest())
        field_index = batch.schema.get_field_index("transcript")
        yield batch.set_column(
            field_index, "transcript", pa.array(digests, pa.binary())
        )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Report the faults and edits from ``repair_conversations``, one row per conversation.

    ``gaps`` counts missing turn numbers, each fault column counts the affected turns, and
    ``illegal`` counts invalid role transitions. ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines. Hashing is sequential, so the segments of a long conversation
    stream through a single task, which holds one segment in memory at a time.
    """
    metric_cols = ["gaps", *FAULTS, "illegal", "cost"]
    is_single_segment = F.expr("segment = 0 AND is_last")
    single_segment_report = _segment_metrics(repairs.filter(is_single_segment)).select(
        "conv_id",
        *metric_cols,
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    segments = _segment_metrics(repairs.filter(~is_single_segment)).selectExpr(
        "conv_id",
        "segment",
        *metric_cols,
        "audit",
        "array_min(turns.turn) AS low",
        "array_max(turns.turn) AS high",
        "turns[0].role AS first_role",
        "element_at(turns, -1).role AS last_role",
        "binary(transcript) AS transcript",
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    boundary_gaps = F.greatest(
        F.col("low") - F.lag("high").over(conv_window) - 1, F.lit(0)
    )
    is_invalid_boundary = _is_invalid_transition(
        F.lag("last_role").over(conv_window), F.col("first_role")
    ).eqNullSafe(True)
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    multi_segment_report = (
        sorted_segments.mapInArrow(_chained_digests, segments.schema)
        .withColumn("gaps", F.col("gaps") + boundary_gaps)
        .withColumn("illegal", F.col("illegal") + is_invalid_boundary.cast("long"))
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in metric_cols],
            F.array_join(audits, "").alias("audit"),
            F.lower(F.hex(F.max_by("transcript", "segment"))).alias("repaired_sha256"),
        )
    )
    limit_batch_bytes(repairs.sparkSession)
    return single_segment_report.unionByName(multi_segment_report)
