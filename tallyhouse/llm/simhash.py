"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight byte positions. Pairs
that share at least this many postings become candidates, and their Hamming distance is then
verified.

A single byte's posting list holds 1/256 of the corpus, too much for an all-pairs comparison. The
index is therefore partitioned by anchor, a blocking key made of the first few bytes a pair shares.
Within each anchor's posting list, the later bytes are indexed and their matches counted, and each
task emits only its local connected components.

Fingerprints are deduplicated first, but a large cluster of near duplicates still produces skewed
posting lists. These are split into chunks, which connect most of the cluster at linear cost. Only
members left outside a list's largest component are then compared with the other chunks, in tiles
(chunk pairs) of bounded size. No connectivity is lost.

Null texts and texts with no words have fingerprint 0 and are matched like any other. A text is
never split, so its task holds all of its words in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import as_bytes, limit_batch_bytes, slices_by_cost
from tallyhouse.llm.columns import packed_field_path, null_safe_key, pack_rows
from tallyhouse.operators.graph.connectivity import connected_components
from tallyhouse.operators.skew import Lookup, key_salt_counts, limit_partitions, spread
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.session import get_shuffle_partitions

FINGERPRINT_BYTES = 8
HASH_SEED = 42
# Anchor length is chosen to keep the mean posting list size at or below this value.
MEAN_LIST_ROWS = 64
# Postings per Python UDF call, and the number of pairs that call processes at a time.
BATCH_ROWS = 100_000
PAIR_BUDGET = 2**18


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching texts whose word-shingle fingerprints are within ``max_distance`` bits.

    Two settings affect only partitioning: posting lists are split into chunks of about
    ``piece_rows`` fingerprints, and ``anchor_bytes`` scales with the corpus size by default.
    """

    shingle_words: int = 4
    max_distance: int = 4
    anchor_bytes: int | None = None
    piece_rows: int = 384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BYTES:
            raise ValueError(
                f"shingles need a word, and the distance must lie below {FINGERPRINT_BYTES}"
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of byte positions at which two near-duplicate fingerprints match."""
        return FINGERPRINT_BYTES - self.max_distance


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*[words[start:] for start in range(min(shingle_words, len(words)))])
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash: each bit set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text, shingle_words) for text in as_bytes(texts)
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(text)


def _equal_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of equal keys, with the lower index first."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    indices = np.arange(len(keys))
    counts = np.searchsorted(sorted_keys, sorted_keys, side="right") - indices - 1
    left = np.repeat(indices, counts)
    right = (
        left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
    )
    return order[left], order[right]


def _verified_pairs(
    fingerprints: np.ndarray,
    list_ids: np.ndarray,
    indexed_from: np.ndarray,
    min_matches: int,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-list pairs within ``max_distance`` that share ``min_matches`` indexed bytes."""
    candidates = []
    for position in range(FINGERPRINT_BYTES):
        members = np.flatnonzero(indexed_from <= position)
        left, right = _equal_key_pairs(
            list_ids[members] << 8 | fingerprints[members] >> 8 * position & 0xFF
        )
        candidates.append(members[left] * len(fingerprints) + members[right])
    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(pairs[match_counts >= min_matches], len(fingerprints))
    is_match = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_match], right[is_match]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, using the smallest node in each component as its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _slice_by_pair_budget(list_ids: np.ndarray) -> Iterator[slice]:
    """Yield slices of complete posting lists, sized so that their pairs fit in memory."""
    sizes = np.bincount(list_ids)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for part in slices_by_cost(sizes * sizes // 2, PAIR_BUDGET):
        yield slice(offsets[part.start], offsets[part.stop])


def _local_components(
    batch: pa.Table, node_col: str, min_matches: int, max_distance: int
) -> pa.Table:
    """Map each non-isolated node in the batch to the smallest node in its connected component."""
    batch = batch.sort_by([("list", "ascending"), ("tile", "ascending")])
    anchors, tiles, indexed_from, fingerprints = (
        batch[name].to_numpy()
        for name in ("list", "tile", "indexed_from", "fingerprint")
    )
    list_ids = np.concatenate(
        [[0], np.cumsum((np.diff(anchors) != 0) | (np.diff(tiles) != 0))]
    )
    node_ids, node_indices = np.unique(batch[node_col].to_numpy(), return_inverse=True)
    roots = np.arange(len(node_ids))
    for part in _slice_by_pair_budget(list_ids):
        endpoints = _verified_pairs(
            fingerprints[part],
            list_ids[part],
            indexed_from[part],
            min_matches,
            max_distance,
        )
        _union_roots(roots, *(node_indices[part][side] for side in endpoints))
    is_connected = np.bincount(roots)[roots] > 1
    return pa.table(
        {"id": node_ids[is_connected], "root": node_ids[roots[is_connected]]}
    )


def _posting(number: int, anchor: tuple[int, ...], anchor_matches: int) -> Column:
    """Build a fingerprint's posting for one anchor: its list key and the first byte to index."""
    key = F.lit(number).cast("long")
    for position in anchor:
        key = F.shiftleft(key, 8) + F.shiftright(
            "fingerprint", 8 * position
        ).bitwiseAND(0xFF)
    indexed_from = anchor[-1] + 1 if anchor_matches == len(anchor) else anchor[-1]
    return F.struct(key.alias("list"), F.lit(indexed_from).alias("indexed_from"))


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("list", "fingerprint"), num_chunks)


def _unresolved_tiles(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Build tiles covering all pairs in each posting list, except within its largest component."""
    largest = F.max(F.struct("count", "component"))
    list_stats = (
        members.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(
            largest["component"].alias("main"),
            F.ceil(largest["count"] / chunk_rows).alias("main_pieces"),
            F.ceil((F.sum("count") - largest["count"]) / chunk_rows).alias(
                "stray_pieces"
            ),
        )
    )
    minor_chunks = F.col("stray_pieces")
    is_minor = F.col("component") != F.col("main")
    num_chunks = minor_chunks + F.col("main_pieces")
    chunk_id = F.when(is_minor, _chunk_id(minor_chunks)).otherwise(
        minor_chunks + _chunk_id(F.col("main_pieces"))
    )
    other_chunks = F.sequence(
        F.lit(0), F.when(is_minor, num_chunks).otherwise(minor_chunks) - 1
    )
    return (
        Lookup.stored(list_stats.filter(minor_chunks > 0))
        .join_to(members, ["list"])
        .withColumn("other", F.explode(other_chunks))
        .filter(F.col("other") != chunk_id)
        .withColumn(
            "tile",
            F.least(chunk_id, "other") * num_chunks + F.greatest(chunk_id, "other"),
        )
    )


def _merge_components(components: DataFrame, merges: Lookup) -> DataFrame:
    """Apply ``merges``, which maps component roots and isolated fingerprints to new components."""
    joined = merges.named("component", "merged").join_to(
        components, ["component"], "left"
    )
    members = joined.select(
        "fingerprint", F.coalesce("merged", "component").alias("component")
    )
    return members.union(merges.rows).distinct()


def cluster_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Map each ``fingerprint`` that matches a different one to its ``component``'s minimum."""
    deduplicated = limit_partitions(
        fingerprints.select("fingerprint").distinct(), fingerprints.count()
    )
    distinct, count = materialize_and_count(deduplicated)
    default_length = max(2, ceil((count // MEAN_LIST_ROWS).bit_length() / 8))
    anchor_length = min(
        config.anchor_bytes or default_length, config.min_matches, FINGERPRINT_BYTES - 1
    )
    # Each anchor must leave enough trailing bytes for the remaining required matches.
    anchors = list(
        combinations(range(config.max_distance + anchor_length), anchor_length)
    )
    # Matches guaranteed by the anchor. Leave at least one to be counted, as that step finds pairs.
    anchor_matches = min(anchor_length, config.min_matches - 1)
    entries = [
        _posting(number, anchor, anchor_matches)
        for number, anchor in enumerate(anchors)
    ]
    postings = distinct.select("fingerprint", F.inline(F.array(*entries)))
    posting_count = count * len(anchors)
    num_buckets = max(
        4 * get_shuffle_partitions(fingerprints.sparkSession),
        posting_count // BATCH_ROWS,
    )

    def build_forest(
        tiles: DataFrame, node_col: str = "fingerprint"
    ) -> tuple[DataFrame, int]:
        def cluster_batch(batch: pa.Table) -> pa.Table:
            return _local_components(
                batch,
                node_col,
                config.min_matches - anchor_matches,
                config.max_distance,
            )

        bucket = F.pmod(F.xxhash64("list"), F.lit(num_buckets)).alias("bundle")
        projected = tiles.select(
            *dict.fromkeys([*postings.columns, node_col]), "tile", bucket
        )
        grouped = spread(projected, ["bundle", "tile"]).groupBy("bundle", "tile")
        forest = grouped.applyInArrow(cluster_batch, "id long, root long").distinct()
        return materialize_and_count(limit_partitions(forest, posting_count))

    def find_components(forest: DataFrame) -> DataFrame:
        labels = connected_components(forest, ["root"])
        return labels.selectExpr("id AS fingerprint", "component_id AS component")

    skewed_lists = Lookup.stored(key_salt_counts(postings, ["list"], config.piece_rows))
    if not skewed_lists.size_bytes:
        return find_components(build_forest(postings.withColumn("tile", F.lit(0)))[0])
    chunked = skewed_lists.join_to(postings, ["list"], "left").fillna({"pieces": 1})
    components = materialize(
        find_components(
            build_forest(chunked.withColumn("tile", _chunk_id(F.col("pieces"))))[0]
        )
    )
    members = chunked.filter("pieces > 1").join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    cross_edges, edge_count = build_forest(
        _unresolved_tiles(members, config.piece_rows), "component"
    )
    return (
        limit_partitions(
            _merge_components(components, Lookup.stored(find_components(cross_edges))),
            count,
        )
        if edge_count
        else components
    )


def _assign_components(
    docs: DataFrame, config: SimHashConfig, key: str, text: str
) -> DataFrame:
    """Compute and materialize each row's ``key``, ``fingerprint`` and ``component``."""
    limit_batch_bytes(docs.sparkSession)
    fingerprints = materialize(
        docs.select(key, fingerprint(text, config.shingle_words)).toDF(
            "key", "fingerprint"
        )
    )
    components = Lookup.stored(cluster_fingerprints(fingerprints, config))
    joined = components.join_to(fingerprints, ["fingerprint"], "left")
    return materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (its component's smallest key).

    Duplicate rows are preserved, and null keys are ignored when finding the smallest key. Empty
    input produces empty output.
    """
    clustered = _assign_components(docs, config, key, text)
    min_keys = (
        clustered.groupBy("component")
        .agg(F.min("key").alias("smallest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    labelled = Lookup.stored(limit_partitions(min_keys, clustered.count())).join_to(
        clustered, ["component"], "left"
    )
    return labelled.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("smallest", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest key (nulls last) from each group of near duplicates.

    Ties on the key are broken by fingerprint, then by the smallest text. Exact duplicate rows are
    reduced to one.
    """
    clustered = _assign_components(docs, config, key, text)
    first = F.min(F.struct(F.isnull("key"), "key", "fingerprint")).alias("first")
    canonical = materialize(
        clustered.groupBy("component")
        .agg(first)
        .select(null_safe_key("first.key").alias("key"), "first.fingerprint")
    )
    key_counts = clustered.groupBy(null_safe_key("key").alias("key")).count()
    duplicate_keys = Lookup.stored(key_counts.filter("count > 1").select("key"))
    excluded_keys = (
        key_counts.join(canonical, "key", "left_anti")
        .select("key")
        .unionByName(duplicate_keys.rows)
    )
    keyed = pack_rows(docs, key=null_safe_key(key))
    varying = [packed_field_path(text)]
    deduplicated = (
        Lookup.stored(excluded_keys)
        .join_to(keyed, ["key"], "left_anti", varying)
        .select("row.*")
    )
    if not duplicate_keys.size_bytes:
        return deduplicated
    content = F.col("row")[text]
    row_number = F.row_number().over(
        Window.partitionBy("key", "fingerprint").orderBy(content)
    )
    return deduplicated.union(
        duplicate_keys.join_to(keyed, ["key"], "left_semi", varying)
        .withColumn("fingerprint", fingerprint(content, config.shingle_words))
        .join(canonical, ["key", "fingerprint"], "left_semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
        .select("row.*")
    )
