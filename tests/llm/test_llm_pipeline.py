"""The document pipeline and every training-data job over delivered tables, odd ones included."""

import re

import pytest

import corpus_pipeline
from conftest import data_dir
from skillgrid.llm import queries


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark):
    folder = data_dir("sf0.001")
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept, before = spark.read.parquet(f"{folder}/documents.parquet"), len(documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == columns, name
        assert 0.8 * before < kept.count() <= before, name
        before = kept.count()
    normal = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    items = [normal(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    left = {r.doc_id: normal(r.text) for r in kept.collect()}
    assert len(set(left.values())) == len(left)
    assert not any(item in text for item in items for text in left.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()


JOBS = (
    "judged_pages", "document_languages", "document_quality", "exact_copies", "near_duplicate_groups", "license_labels",
    "leaked_benchmark_items", "sharded_documents", "packed_sequences",
)


@pytest.mark.parametrize("job", JOBS)
def test_jobs_accept_nulls_and_repeats(spark, job):
    """Each job gives a row for every delivered row, unless it reports matches or pieces."""
    folder = data_dir("odd")
    rows = getattr(queries, job)(spark, folder).count()
    source = spark.read.parquet(f"{folder}/{'pages' if job == 'judged_pages' else 'documents'}.parquet").count()
    assert rows == source or (job == "leaked_benchmark_items" and 0 < rows < source) or (job == "packed_sequences" and rows > source)


def test_pipeline_accepts_nulls_and_repeats(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0
