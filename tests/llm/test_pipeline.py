"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from lapak.llm import jobs
from lapak.sources.tables import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns
        assert kept.count() > 0
    result = corpus_pipeline.run(spark, small_tables)
    assert result.columns == [*docs.columns, "ids", "decoded"]
    assert result.where("decoded <> text").count() == 0


def test_stages_take_empty_and_odd_tables(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_tables).count() == 0
        stage(spark, docs, odd_tables).count()


def test_jobs_return_a_row_for_each_document(spark, odd_tables):
    n = read_table(spark, odd_tables, "documents").count()
    for job in (jobs.languages, jobs.near_duplicate_groups, jobs.token_round_trip, jobs.quality_rules,
                jobs.repeated_line_runs, jobs.repeated_passages, jobs.toxicity_scores):
        assert job(spark, odd_tables).count() == n
    assert jobs.page_texts(spark, odd_tables).count() == read_table(spark, odd_tables, "pages").count()
