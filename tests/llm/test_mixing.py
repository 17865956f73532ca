from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    source_targets,
)
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.queries import MIX_CONFIG, read_table, source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
    split_words,
    write_tables,
)


def reference_capped_targets(sizes, weights):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    targets = {}
    while True:
        active = [name for name in sizes if name not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in active
        )
        capped = {
            name: 3 * sizes[name]
            for name in active
            if scale * weights[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in active}
        targets |= capped


def test_prefix_sums_span_partitions_and_treat_null_as_a_key(spark):
    rows = [([None, "hot", "hot", "hot", "cold"][i % 5], i, i % 7) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    result = with_prefix_sums(
        df, ["key"], ["place"], {"before": F.col("value")}
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.before == sum(
            n for key, pos, n in rows if key == row.key and pos < row.place
        )


def test_each_source_meets_its_token_budget_exactly(spark, tmp_path):
    names = ["B", "a", "a", "a", "é", "😀", "\uffff", None]
    docs = [document(i, prose(i, 5 + i % 40), names[i % 8]) for i in range(240)]
    docs += [document(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [document(400, prose(1, 12_000), "a"), document(401, "tiny one", "A")]
    docs += [document(402, None, "blank")]
    source = write_tables(tmp_path, documents=docs)
    sizes = Counter()
    for _, text, _, name, _ in docs:
        sizes[name] += len(split_words(text))
    ordered = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_capped_targets(
        sizes, {name: [5, 2, 1][i % 3] for i, name in enumerate(ordered)}
    )
    assert targets["A"] == 6

    plan = source_mix(spark, source).collect()
    planned = Counter()
    texts = dict(d[:2] for d in docs)
    assert len(plan) == len(docs)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_words(texts[row.doc_id])),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        planned[row.source] += row.taken
    assert all(abs(planned[name] - target) <= 0.5 for name, target in targets.items())

    input_df = read_table(spark, source, "documents").repartition(5)
    mixed = mix_sources(input_df, MIX_CONFIG)
    emitted = Counter()
    assert mixed.dtypes == input_df.dtypes
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text) and row.epoch == "x"
        emitted[row.doc_id] += len(split_words(row.text))
    assert emitted == {row.doc_id: row.taken for row in plan if row.taken}


def test_unweighted_source_gets_zero_when_all_others_are_capped(spark):
    sources = spark.createDataFrame(
        [("a", 10), ("b", 1000), (None, 7)], ["source", "source_size"]
    )
    targets = source_targets(
        sources, MixConfig(named_weights({"a": 1, None: 2}), max_epochs=1.5)
    )
    assert {row.source: row.target for row in targets.collect()} == {
        "a": 15,
        "b": 0,
        None: 10.5,
    }


@pytest.mark.parametrize("volume, wholes, halves", [(1.5, 3, 0), (1.75, 3, 1)])
def test_at_most_one_copy_of_long_text_is_truncated(
    spark, tmp_path, volume, wholes, halves
):
    full_text = " " + "a\tb  " * 100_000
    half_text = " " + ("a\tb  " * 50_000).rstrip()
    docs = read_documents(spark, tmp_path, [document(None, full_text)] * 2)
    mixed = mix_sources(docs, MixConfig(named_weights({}, default=1), volume=volume))
    counts = Counter(
        {full_text: "whole", half_text: "half"}.get(row.text) for row in mixed.collect()
    )
    assert counts == Counter(whole=wholes, half=halves)


@pytest.mark.parametrize("session", ["spark", "salting_spark"])
def test_duplicate_ids_meet_budget_with_one_truncation_per_source(request, session):
    texts = [f"w{size} " * size for size in (1, 2, 3, 94)]
    rows = [(None, text, "unnamed", i) for i, text in enumerate(texts)]
    rows += [(7, text, None, i) for i, text in enumerate(texts)]
    rows += [(7, "x " * 4, "copies", i) for i in range(25)]
    rows += [(8, "y " * 100, "single", 0)]
    schema = "doc_id long, text string, source string, copy int"
    docs = request.getfixturevalue(session).createDataFrame(rows, schema)
    config = MixConfig(named_weights({}, default=1), volume=0.55)
    budgets = {source: 55 for _, _, source, _ in rows}

    planned = Counter()
    emitted = Counter()
    truncated = Counter()
    for row in plan_mix(docs, config).collect():
        planned[row.source] += row.taken
    mixed = mix_sources(docs, config).collect()
    for row in mixed:
        emitted[row.source] += len(split_words(row.text))
        truncated[row.source] += tuple(row) not in rows
    assert planned == emitted == budgets
    assert set(truncated.values()) == {1}
    assert Counter(mix_sources(docs.repartition(3), config).collect()) == Counter(mixed)
