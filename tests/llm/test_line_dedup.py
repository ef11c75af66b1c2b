"""Tests for sliding-window line deduplication."""

import random

import pytest
from pyspark.sql import functions as F

from ludolens.llm import jobs, jobs_sql
from ludolens.llm.line_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_equals_sql,
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def run_line_dedup(spark, texts, **options):
    result = remove_repeated_passages(
        documents(spark, list(enumerate(texts))), **options
    )
    return sorted(result.collect())


def test_removes_repeated_windows_and_merges_overlapping_spans(spark):
    texts = [
        "a b c d e",
        "x a b c d y c d e",
        "b c d",
        "a b z c d",
        "q q q q q",
        "    k",
        "    m",
        "a b c c d e z",
    ]
    result = run_line_dedup(spark, [text.replace(" ", "\n") for text in texts])
    assert [
        (row.text.replace("\n", " "), row.n_removed_lines, row.removed_spans)
        for row in result
    ] == [
        ("a b c d e", 0, []),
        ("x y", 7, [(1, 5), (6, 9)]),
        ("", 3, [(0, 3)]),
        ("a b z c d", 0, []),
        ("q", 4, [(1, 5)]),
        ("    k", 0, []),
        ("    m", 0, []),
        ("z", 6, [(0, 6)]),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_skewed_input_matches_brute_force(spark, like_a_cluster, size):
    rng = random.Random(size)
    seen = set()
    expected = []
    texts = [
        rng.choices([*"abcdefgh", ""], k=rng.randint(1, 12)) + ["x", "y", "z"] * (n % 2)
        for n in range(300)
    ]
    for lines in texts:
        removed_indices = set()
        for start in range(len(lines) - size + 1):
            window = tuple(lines[start : start + size])
            if any(window) and window in seen:
                removed_indices.update(range(start, start + size))
            seen.add(window)
        expected.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    assert [
        row.text
        for row in run_line_dedup(spark, list(map("\n".join, texts)), window_lines=size)
    ] == expected


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = remove_repeated_passages(docs.withColumn("n_lines", F.lit("replaced")))
    assert result.columns == [
        *docs.columns,
        "n_lines",
        "n_removed_lines",
        "removed_spans",
    ]
    assert count_row_occurrences(
        result.drop("n_lines", "n_removed_lines", "removed_spans")
    ) == count_row_occurrences(docs)


def test_null_ids_sort_first_and_duplicate_ids_keep_one_occurrence(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, f"{long_text}\nown"),
        (1, f"{long_text}\nown"),
        (None, long_text),
        (2, "a\nb\nc\nx"),
        (2, "a\nb\nc\ny"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert count_row_occurrences(result, "doc_id", "n_removed_lines") == {
        (1, 30_000): 2,
        (None, 0): 1,
        (2, 0): 1,
        (2, 3): 1,
    }


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.remove_repeated_lines(spark, sample_dir),
        jobs_sql.REMOVE_REPEATED_LINES,
        sample_dir,
    )
