import random

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import simhash_groups
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
    split_words,
    write_tables,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def all_pairs_components(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        connected = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in connected] + [
            {value}.union(*connected)
        ]
    return groups


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        long_text,
        long_text + " tail",
        long_text.replace("a", "A"),
    ]
    texts += [f"{prose(i % 4, 150)} ending {i}" for i in range(40)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b c")]
    fingerprints = [reference_simhash(text) for _, text in rows]
    min_doc_ids = {}
    for group in all_pairs_components(fingerprints, 4):
        ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids))
    assert len(set(min_doc_ids.values())) < len(min_doc_ids)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    source = write_tables(tmp_path, documents=[document(*row) for row in rows])
    assert collect_sorted_rows(simhash_groups(spark, source)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", SimHashConfig(piece_rows=20)),
        ("salting_spark", SimHashConfig(piece_rows=20)),
        ("spark", SimHashConfig(anchor_bytes=3)),
        ("spark", SimHashConfig(anchor_bytes=4, piece_rows=50)),
        ("spark", SimHashConfig(max_distance=7)),
    ],
    ids=str,
)
def test_clusters_match_reference_regardless_of_index_partitioning(
    request, session, settings
):
    spark = request.getfixturevalue(session)
    rng, fingerprints = random.Random(5), []
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(6):
            changed_bytes = rng.sample(
                range(8), settings.max_distance + rng.randint(0, 1)
            )
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << 8 * i + rng.randrange(8) for i in changed_bytes)
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) << 30 for _ in range(150)]
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    groups = [
        g for g in all_pairs_components(signed, settings.max_distance) if len(g) > 1
    ]
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    expected = [(value, min(group)) for group in groups for value in group]
    assert collect_sorted_rows(
        cluster_fingerprints(df, settings)
    ) == collect_sorted_rows(expected)


def test_deduplication_keeps_one_full_row_per_group_with_duplicate_ids(spark, tmp_path):
    expected = [
        (1, prose(1, 2000)),
        (2, prose(2)),
        (2, prose(3)),
        (4, None),
        (None, prose(5)),
    ]
    duplicates = [
        (9, prose(1, 2000) + " x"),
        (2, prose(2)),
        (2, prose(1, 2000)),
        (5, ""),
        (None, " "),
    ]
    docs = read_documents(
        spark, tmp_path, [document(*row) for row in expected + duplicates]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduplicated.select("doc_id", "text")
    ) == collect_sorted_rows(expected)


def test_rejects_max_distance_too_large_to_guarantee_shared_byte():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=8)
