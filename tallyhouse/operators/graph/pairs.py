"""Co-occurrence edges between members of the same group.

When the full edge list is required, the number of edges cannot be reduced, but the work per task
can be bounded: large groups are split into blocks, and each pair of blocks forms a separate tile.
Individual pairs are never shuffled. A task either pre-aggregates them into edges, or emits an
adjacency list per member, which is then exploded and aggregated within the same task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import holds
from tallyhouse.operators.rows import dedup_by_key
from tallyhouse.operators.skew import count_and_skew, hot_keys, spread, tasks_for

# Number of pairs that one task can aggregate into edges and sort without spilling.
TASK_PAIRS = 2_500_000


@dataclass(frozen=True)
class GroupingSpec:
    """Names of the columns that assign a ``member`` to a ``side`` of a ``group``.

    A group or side is considered large if it has more than roughly ``block_size`` members. The
    block size affects only how the work is partitioned, never the result.
    """

    member: str
    group: str
    side: str
    block_size: int = 512


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Convert each undirected edge into two arcs, one in each direction."""
    return edges.unionByName(
        edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})
    )


def _size(spec: GroupingSpec) -> Column:
    return F.approx_count_distinct(spec.member, rsd=0.15)


def _find_oversized_keys(
    rows: DataFrame, keys: Sequence[str], spec: GroupingSpec
) -> DataFrame | None:
    return hot_keys(rows, keys, spec.block_size, _size(spec))


def _estimate_pair_workload(
    rows: DataFrame, spec: GroupingSpec
) -> tuple[DataFrame | None, int]:
    """Return the groups larger than one block (or None) and the task count needed for all pairs."""
    group_sizes = rows.groupBy(spec.group).agg(_size(spec).alias("_size"))
    size = F.col("_size")
    sum_of_squares, max_size = group_sizes.agg(F.sum(size * size), F.max(size)).first()
    large = (
        _find_oversized_keys(rows, [spec.group], spec)
        if (max_size or 0) > spec.block_size
        else None
    )
    return large, tasks_for(rows.sparkSession, (sum_of_squares or 0) // 2, TASK_PAIRS)


def find_large_sides(rows: DataFrame, spec: GroupingSpec) -> DataFrame | None:
    """Return the (group, side) keys larger than one block, or None if there are none."""
    return _find_oversized_keys(rows, [spec.group, spec.side], spec)


def _build_tiles(
    members: DataFrame, keys: Sequence[str], large: DataFrame | None, tasks: int | None
) -> DataFrame:
    """Collect ``members`` into one struct array per key and (``low``, ``high``) block pair."""
    member_cols = [name for name in members.columns if name not in keys]
    num_blocks = F.lit(1)
    if large is not None:
        members, num_blocks = members.join(large, list(keys), "left"), F.coalesce(
            "pieces", num_blocks
        )
    replicated = members.select(
        *keys,
        F.struct(*member_cols, F.pmod(F.hash("id"), num_blocks).alias("block")).alias(
            "member"
        ),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    ).withColumns(
        {
            "low": F.least("member.block", "other"),
            "high": F.greatest("member.block", "other"),
        }
    )
    tile_keys = [*keys, "low", "high"]
    partitioned = (
        replicated.repartition(tasks, *tile_keys)
        if tasks
        else spread(replicated, tile_keys)
    )
    return partitioned.groupBy(*tile_keys).agg(
        F.collect_list("member").alias("members")
    )


def _generate_pairs(
    members: DataFrame,
    keys: Sequence[str],
    large: DataFrame | None,
    tasks: int | None = None,
) -> DataFrame:
    """Generate all pairs of member structs that share a key and include a ``fresh`` member.

    ``first`` is the fresh member, or the one with the greater ``id`` if both are fresh.
    """
    return (
        _build_tiles(members, keys, large, tasks)
        .withColumn("first", F.explode("members"))
        .filter("first.fresh")
        .withColumn("second", F.explode("members"))
        .filter("first.id > second.id OR NOT second.fresh")
        .filter("low = high OR first.block <> second.block")
        .withColumn("src", F.greatest("first.id", "second.id"))
        .withColumn("dst", F.least("first.id", "second.id"))
    )


def appearances(
    rows: DataFrame, spec: GroupingSpec, measure_col: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate by group and member, keeping the side and measure of the last row by ``order``."""
    dedup_keys = [spec.group, spec.member]
    projected = rows.select(
        *dict.fromkeys([*dedup_keys, *order, spec.side, measure_col])
    )
    return dedup_by_key(projected, dedup_keys, order).select(
        *dedup_keys, spec.side, measure_col
    )


def _group_by_pair_and_side(pairs: DataFrame) -> GroupedData:
    return pairs.groupBy(
        "src", "dst", F.expr("(first.side = second.side) IS TRUE AS same_side")
    )


def _partner_lists(tiles: DataFrame) -> DataFrame:
    """Build each tile member's adjacency list of lower-id partners, as parallel arrays."""
    is_partner = "other.id < own.id AND (low = high OR other.block <> own.block)"
    return (
        tiles.withColumn("members", F.sort_array("members"))
        .withColumn("own", F.explode("members"))
        .withColumn("partners", F.expr(f"filter(members, other -> {is_partner})"))
        .selectExpr(
            "own.id AS src",
            "own.measure AS src_measure",
            "partners.id AS dst",
            "partners.measure AS dst_measure",
            "transform(partners, other -> (other.side = own.side) IS TRUE) AS same_side",
        )
    )


def aggregate_cooccurrences(
    rows: DataFrame, spec: GroupingSpec, measure_col: str, order: Sequence[str]
) -> DataFrame:
    """Aggregate co-occurrence metrics by member pair and ``same_side``.

    Rows are first deduplicated with ``appearances``. The result has ``src`` (the greater id),
    ``dst``, ``same_side`` (false if either side is null) and the number of shared ``groups``.
    ``src_total`` and ``dst_total`` sum each member's measure, and ``src_measured`` and
    ``dst_measured`` count its non-null values.
    """
    members = appearances(rows, spec, measure_col, order).toDF(
        spec.group, "id", "side", "measure"
    )
    large, tasks = _estimate_pair_workload(rows, spec)
    adjacency_lists = _partner_lists(_build_tiles(members, [spec.group], large, tasks))
    _, is_skewed = count_and_skew(rows, [spec.member])
    # Repartitioning by src would send all of a hub's lists to one task. Without this shuffle,
    # Spark partitions the aggregation by edge.
    if not is_skewed:
        adjacency_lists = adjacency_lists.repartition(tasks, "src")
    partners = F.inline(F.arrays_zip("dst", "dst_measure", "same_side"))
    pairs = adjacency_lists.select("src", "src_measure", partners)
    return pairs.groupBy("src", "dst", "same_side").agg(
        F.count("*").alias("groups"),
        F.sum("src_measure").alias("src_total"),
        F.sum("dst_measure").alias("dst_total"),
        F.count("src_measure").alias("src_measured"),
        F.count("dst_measure").alias("dst_measured"),
    )


def cooccurrence_deltas(
    rows: DataFrame, spec: GroupingSpec, measure_col: str
) -> DataFrame:
    """Compute the deltas to add to the ``aggregate_cooccurrences`` metrics when groups change.

    ``rows`` holds the appearances of the changed groups, with ``sign`` 1 for inserted rows, -1 for
    retracted rows and 0 for unchanged rows. Two unchanged rows are never paired.
    """
    sign = F.col("sign").cast("long")
    projected = rows.select(
        spec.group, spec.member, spec.side, measure_col, sign, sign != 0
    )
    members = projected.toDF(spec.group, "id", "side", "measure", "sign", "fresh")
    pairs = _generate_pairs(members, [spec.group], *_estimate_pair_workload(rows, spec))
    metric_exprs = {"groups": "first.sign"}
    for endpoint in ("src", "dst"):
        measure_expr = f"if(first.id = {endpoint}, first.measure, second.measure)"
        metric_exprs[f"{endpoint}_total"] = f"first.sign * coalesce({measure_expr}, 0)"
        metric_exprs[f"{endpoint}_measured"] = f"nvl2({measure_expr}, first.sign, 0)"
    # A retracted row and an inserted row never belong to the same version of their group.
    deltas = _group_by_pair_and_side(pairs.filter("first.sign * second.sign >= 0")).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()]
    )
    return deltas.filter(" OR ".join(f"{name} <> 0" for name in metric_exprs))


def same_side_edges(
    rows: DataFrame,
    spec: GroupingSpec,
    large: DataFrame | None,
    counted: Column | None = None,
) -> DataFrame:
    """Build edges (``src`` > ``dst``) weighted by the number of groups where both share a side.

    ``rows`` may contain duplicates, and ``large`` is their ``find_large_sides`` result. If two
    members share several sides of a group, the group is counted once, on the first shared side.
    ``counted`` flags rows processed by an earlier call; each ``weight`` is then only the increment
    contributed by the remaining rows.
    """
    counted_side = F.when(
        F.lit(False) if counted is None else counted, F.col(spec.side)
    )
    keys = [spec.group, spec.side]
    members = (
        rows.groupBy(spec.group, F.col(spec.member).alias("id"))
        .agg(
            F.collect_set(spec.side).alias("sides"),
            F.collect_set(counted_side).alias("seen"),
        )
        .withColumn("sides", F.sort_array("sides"))
        .select("*", F.posexplode("sides").alias("index", spec.side))
        .select(
            *keys, "id", "seen", F.slice("sides", 1, F.col("index")).alias("earlier")
        )
        .withColumn("fresh", ~holds(F.col("seen"), F.col(spec.side)))
    )
    return (
        _generate_pairs(members, keys, large)
        .filter(~F.arrays_overlap("first.earlier", "second.earlier"))
        .filter(~F.arrays_overlap("first.seen", "second.seen"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
