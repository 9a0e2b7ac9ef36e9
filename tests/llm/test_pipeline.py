import os

import pytest

import corpus_pipeline
from surgeplane.llm import contamination, katz, mixing, neighbours, ngram_join, pages, quality, repeated_text, sharding, surrogates

JOBS = {
    "documents": [
        quality.score_documents, ngram_join.near_duplicates, surrogates.private_documents, sharding.shard_documents,
        mixing.mix_sources, katz.text_scores, repeated_text.repeated_text_removal, contamination.benchmark_contamination,
    ],
    "pages": [pages.page_texts],
    "embeddings": [neighbours.near_duplicate_vectors],
}


@pytest.fixture
def surrogate_key(spark):
    spark.conf.set(surrogates.KEY_SETTING, "made up for the test")
    yield
    spark.conf.unset(surrogates.KEY_SETTING)


@pytest.mark.usefixtures("surrogate_key")
@pytest.mark.parametrize(("table", "job"), [(t, j) for t, jobs in JOBS.items() for j in jobs], ids=lambda v: getattr(v, "__name__", v))
def test_jobs_return_a_row_for_every_row(spark, table, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_every_stage_keeps_the_columns_of_documents(spark, documents, odd_rows, tmp_path):
    docs = documents(odd_rows)
    spark.createDataFrame([(5, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", "one")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[: len(docs.columns)] == docs.columns, name
        assert out.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
        assert out.count() > 0 and stage(spark, docs.limit(0), str(tmp_path)).isEmpty()


def test_the_pipeline_ends_in_shards_of_clean_distinct_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    assert contamination.drop_contaminated(out, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == out.count()
    found = ngram_join.ngram_components(out.dropDuplicates(["doc_id"]))
    assert found.filter("doc_id <> component_id").isEmpty()
