"""End-to-end tests for the corpus pipeline and for behavior shared by all corpus queries."""

from __future__ import annotations

import pytest

import corpus_pipeline
from flightloom.llm import queries
from flightloom.llm.documents import read_corpus_table
from flightloom.llm.personal_data import scan_text
from flightloom.storage.scratch import materialize
from tests.support import losing_work, rows

QUERIES = [
    queries.quality_verdicts,
    queries.language_mixtures,
    queries.language_model_scores,
    queries.secret_spans,
    queries.chat_transcripts,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.toxicity_grades,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def collect_stage_results(spark, data_dir):
    results = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


def test_each_stage_transforms_sample_corpus(spark, sample_dir):
    filtered, deduplicated, decontaminated, masked, packed = collect_stage_results(
        spark, sample_dir
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, masked_ids, packed_ids = (
        {row.doc_id for row in result}
        for result in (filtered, deduplicated, decontaminated, masked, packed)
    )
    assert filtered_ids == {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample_dir).filter("kept").collect()
    }
    assert deduplicated_ids < filtered_ids and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    contaminated = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert (
        decontaminated_ids
        == deduplicated_ids - {row.doc_id for row in contaminated}
        != deduplicated_ids
    )
    assert any(scan_text(row.text) for row in decontaminated) and not any(
        scan_text(row.text) for row in masked
    )
    assert {row for row in decontaminated if not scan_text(row.text)} <= set(masked)
    assert decontaminated_ids == masked_ids == packed_ids


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.near_duplicate_components]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    with losing_work(spark):
        recovered_rows = rows(query(spark, sample_dir))
    assert recovered_rows == rows(query(spark, sample_dir))
