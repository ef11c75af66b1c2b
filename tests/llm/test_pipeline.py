"""Tests for the corpus pipeline stages and behaviour shared by all corpus jobs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludolens.jobs import discover_jobs
from ludolens.llm import jobs
from ludolens.session import materialize_as_table, run_concurrently
from tests.llm.corpus import (
    count_row_occurrences,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import Stopped, get_physical_plan


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    long_text = prose(1, 3000)
    texts = {
        doc_id: prose(doc_id, doc_id - 90) if doc_id % 5 else junk(doc_id)
        for doc_id in range(100, 250)
    }
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in texts]
    texts |= {
        300: junk(3),
        301: texts[101],
        302: long_text,
        303: f"{long_text} Edited.",
    }
    rows = [
        (*row, None, ["a", "b", None][index % 3])
        for index, row in enumerate([*texts.items(), *make_edge_case_rows()])
    ]
    data_dir = write_corpus(tmp_path, rows, labels)

    docs, ids_by_stage = (
        with_conflicting_columns(jobs.read("documents", spark, data_dir)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize_as_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes and set(
            count_row_occurrences(docs)
        ) <= set(count_row_occurrences(input_docs))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.collect() if row.doc_id in texts
        )
    high_quality_ids = {doc_id for doc_id in texts if doc_id % 5}
    assert ids_by_stage["quality_classifier"] == Counter(high_quality_ids)
    assert ids_by_stage["exact_dedup"] == Counter(high_quality_ids - {101})
    assert ids_by_stage["simhash_near_dedup"] == Counter(high_quality_ids - {101, 303})
    assert 1 < max(ids_by_stage["mixing"].values()) <= 3

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert count_row_occurrences(
        packed.where("start = 0"), "doc_id"
    ) == count_row_occurrences(docs, "doc_id")


def test_end_to_end_run_packs_sequences_efficiently(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir)
    num_tokens, id_bytes, num_sequences = packed.agg(
        F.sum("length"), F.sum(F.length("ids")), F.max("sequence_id") + 1
    ).first()
    assert (
        id_bytes == 4 * num_tokens and 0.98 < num_tokens / (1024 * num_sequences) <= 1
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, stop_at_commit
):
    stage_calls = []

    def drop_first_document(spark, docs, data_dir):
        stage_calls.append(data_dir)
        return docs.where("doc_id > 1")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filter", drop_first_document), corpus_pipeline.STAGES[-1]],
    )
    data_dir = write_corpus(tmp_path, [(1, "one"), (2, "two"), (3, "three")])
    output_dir = str(tmp_path / "sequences")
    work_dir = str(tmp_path / "work")
    stop_at_commit(2)
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, work_dir)
    corpus_pipeline.main([data_dir, output_dir, "--work-dir", work_dir])
    assert stage_calls == [data_dir]
    assert [
        (row.n_tokens, len(row.ids)) for row in spark.read.parquet(output_dir).collect()
    ] == [(4, 4 * 1024)]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), work_dir)


def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    all_jobs = [*discover_jobs([jobs]).values(), corpus_pipeline.run]
    assert (
        run_concurrently(spark, lambda job: job(spark, data_dir).collect(), all_jobs)
        == [[]] * 11
    )


@pytest.mark.parametrize(
    "job", [jobs.apply_quality_rules, jobs.remove_repeated_lines, jobs.mix_sources]
)
def test_native_spark_jobs_avoid_python_udfs_and_cross_joins(spark, small_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(job(spark, small_dir)),
    )
