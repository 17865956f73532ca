import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import model_files
from tallyhouse.llm.posting_search import (
    IndexConfig,
    ProbeConfig,
    build_index,
    search_index,
)
from tallyhouse.llm.quality import TrainingConfig, fit_quality_model, score_quality
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.url_filter import UrlModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    junk,
    prose,
    read_documents,
    write_tables,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("metadata", [(), ("lang", "n_chars > 500")])
def test_quality_model_round_trip_preserves_scores(spark, tmp_path, metadata):
    docs = [document(i, prose(i) if i % 2 else junk(i)) for i in range(20)]
    source = write_tables(
        tmp_path / "old", documents=docs, labels=[(0, 0), (1, 1), (2, 0), (3, 1)]
    )
    tables = [read_table(spark, source, name) for name in ("documents", "labels")]
    fitted = fit_quality_model(*tables, metadata, training=TrainingConfig(min_steps=50))
    texts = [prose(50), junk(51), *EDGE_CASE_TEXTS]
    new_docs = read_documents(
        spark, tmp_path / "new", [document(*row) for row in enumerate(texts)]
    )

    model_files.write_quality_model(spark, fitted, f"{tmp_path}/model")
    restored = model_files.read_quality_model(spark, f"{tmp_path}/model")

    assert restored.metadata == metadata
    assert (
        score_quality(new_docs, restored).collect()
        == score_quality(new_docs, fitted).collect()
    )


def test_saved_url_model_preserves_weights_and_is_not_overwritten(spark, tmp_path):
    weights = np.random.default_rng(0).normal(size=65)
    model_dir = f"{tmp_path}/model"
    model_files.write_url_model(spark, UrlModel(weights), model_dir)

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model_files.write_url_model(spark, UrlModel(-weights), model_dir)

    assert np.array_equal(model_files.read_url_model(spark, model_dir).weights, weights)


def test_index_round_trip_preserves_search_results(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(200, 6)).tolist()
    corpus = read_table(
        spark, write_tables(tmp_path, embeddings=enumerate(vectors)), "embeddings"
    )
    original = build_index(corpus, IndexConfig(replicas=3))

    model_files.write_index(original, f"{tmp_path}/index")
    restored = model_files.read_index(spark, f"{tmp_path}/index")

    before, after = (
        collect_sorted_rows(
            search_index(index, corpus.filter("vec_id < 10"), 3, ProbeConfig(4, 1.5))
        )
        for index in (original, restored)
    )
    assert restored.router.layout == original.router.layout
    assert len(before) == 30 and after == before

    plan = get_physical_plan(
        search_index(restored, corpus.filter("vec_id < 10"), 3, ProbeConfig(4, 1.5))
    )
    *_, plan_between_scans, postings_scan = plan.split("FileScan")
    assert "Bucketed: true" in postings_scan and "Exchange" not in plan_between_scans
