from functools import partial

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.sentence_pieces import decode_pieces, load_piece_model
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    junk,
    prose,
    split_words,
    write_tables,
)
from tests.support import collect_sorted_rows


def test_empty_tables_give_no_rows(spark, tmp_path):
    source = write_tables(tmp_path)

    def check(query):
        assert query(spark, source).collect() == [], query.__name__

    run_concurrently(
        spark, *[partial(check, run) for run in (*queries.QUERIES, corpus_pipeline.run)]
    )


def test_each_stage_acts_on_what_the_one_before_it_kept(spark, tmp_path):
    clean = {at: prose(at) for at in range(60)}
    # The password is made up for the test.
    clean |= {
        60: prose(60, 40_000),
        61: f"{prose(61)} password=madeupvalue",
        None: prose(62),
    }
    copies = {70: clean[1], 71: clean[60] + " More."}
    odd = {80 + at: text for at, text in enumerate(EDGE_CASE_TEXTS)}
    bad = {at: junk(at) for at in range(100, 145)}
    texts = clean | copies | odd | bad
    docs = [
        document(at, text, "long" if at == 60 else None) for at, text in texts.items()
    ]
    labels = [(at, int(at not in bad)) for at in texts]
    source = write_tables(tmp_path, documents=[*docs, docs[2]], labels=labels)

    rows = queries.read_table(spark, source, "documents")
    stages = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        given = rows
        rows = materialize(stage(spark, rows, source))
        assert rows.dtypes == given.dtypes
        stages.append(rows.collect())
        assert all(row.score == row.row == "x" for row in stages[-1])
        assert all(
            row.text is None or row.n_chars == len(row.text) for row in stages[-1]
        )
    good, distinct, masked, mixed = stages

    assert (
        {*clean, *copies} <= {row.doc_id for row in good} <= texts.keys() - bad.keys()
    )
    assert sorted(row.text for row in distinct if row.doc_id not in odd) == sorted(
        clean.values()
    )
    changed = {row.doc_id: row.text for row in masked if row.text != texts[row.doc_id]}
    assert len(masked) == len(distinct) and changed == {61: f"{prose(61)} [SECRET]"}
    sizes = [
        sum(len(split_words(row.text)) for row in stage) for stage in (masked, mixed)
    ]
    unnamed = sum(len(split_words(row.text)) for row in mixed if row.source is None)
    assert sizes[0] == sizes[1] and unnamed == round(sizes[0] * 2 / 7)

    encoded = corpus_pipeline.STAGES[-1][1](spark, rows, source)
    decoded = decode_pieces(encoded, load_piece_model()).select("text").collect()
    assert sorted(row.text for row in decoded) == sorted(row.text for row in mixed)


def test_the_epochs_of_a_document_are_segmented_differently_and_alike_in_every_run(
    spark,
):
    rows = [(key, prose(7, 300), "a", 0, "old") for key in (1, None)]
    rows.append((2, prose(8, 9000), "b", 0, "old"))
    columns = "doc_id long, text string, source string, n_chars long, n_tokens string"

    def encoded(tasks):
        docs = spark.createDataFrame(rows, columns).repartition(tasks)
        mixed = materialize(corpus_pipeline.mix_to_target_weights(spark, docs, ""))
        return materialize(corpus_pipeline.encode_documents(spark, mixed, "")).filter(
            "source = 'a'"
        )

    first, second = run_concurrently(spark, partial(encoded, 1), partial(encoded, 3))
    assert len(set(collect_sorted_rows(first))) == 6 and collect_sorted_rows(
        first
    ) == collect_sorted_rows(second)
    decoded = decode_pieces(first, load_piece_model()).collect()
    assert all(
        row.text == prose(7, 300) and row.n_tokens == len(row.token_ids)
        for row in decoded
    )
