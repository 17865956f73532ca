"""Test that results are unchanged when lookups cannot be broadcast and hot keys need salting."""

from functools import partial

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.language_models import word_frequency_scores
from tallyhouse.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, document, prose, write_tables
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Skewed corpus: one text, one source and the null ID each cover about a third of the rows."""
    duplicates = [document(i, prose(0), f"site {i % 4}") for i in range(30)]
    # These passwords are fake test values.
    null_id_docs = [
        document(None, f"{prose(i)} password=madeup{i:04}", None) for i in range(1, 31)
    ]
    texts = [*EDGE_CASE_TEXTS, *[f"{prose(i % 5 + 40, 300)} {i}" for i in range(25)]]
    other_docs = [document(100 + i, text) for i, text in enumerate(texts)]
    rows = [*duplicates, *null_id_docs, *other_docs, other_docs[-1]]
    return write_tables(tmp_path_factory.mktemp("hot"), documents=rows)


def assert_salted_matches_unsalted(spark, salting_spark, query):
    """Assert that both sessions give the same result and return the salted physical plan."""

    def run_query(session):
        result = query(session)
        return result.columns, result.collect(), get_physical_plan(result)

    unsalted, salted = run_concurrently(
        spark, partial(run_query, spark), partial(run_query, salting_spark)
    )
    assert salted[0] == unsalted[0] and unsalted[1]
    assert_same_rows(salted[1], unsalted[1])
    return salted[2]


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.secret_findings, queries.simhash_groups]
)
def test_query_salts_hot_keys(spark, salting_spark, source, query):
    assert "_salt" in assert_salted_matches_unsalted(
        spark, salting_spark, partial(query, source=source)
    )


@pytest.mark.parametrize("name", ["simhash_near_dedup", "secret_scan", "source_mixing"])
def test_pipeline_stage_salts_hot_keys(spark, salting_spark, source, name):
    def run_stage(session):
        docs = queries.read_table(session, source, "documents")
        return dict(corpus_pipeline.STAGES)[name](session, docs, source)

    assert "_salt" in assert_salted_matches_unsalted(spark, salting_spark, run_stage)


def test_salting_does_not_change_shards(spark, salting_spark, source):
    assert_salted_matches_unsalted(
        spark, salting_spark, partial(queries.document_shards, source=source)
    )


def test_salting_does_not_change_language_model_scores(spark, salting_spark, source):
    assert_salted_matches_unsalted(
        spark, salting_spark, partial(queries.language_model_scores, source=source)
    )


def test_frequent_token_too_long_to_broadcast_is_salted(spark, salting_spark):
    def compute_scores(session):
        docs = session.range(40).selectExpr(
            "id AS doc_id", "repeat('x', 70) || ' ' || id AS text"
        )
        return word_frequency_scores(docs, docs.doc_id > 3)

    salted = compute_scores(salting_spark)
    assert "_salt" in get_physical_plan(salted)
    assert_same_rows(salted, compute_scores(spark))
