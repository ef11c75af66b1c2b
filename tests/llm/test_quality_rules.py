"""Tests for count-based quality metrics and distances from per-language reference profiles."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludolens.llm import jobs
from ludolens.llm.quality_rules import (
    QualityThresholds,
    jensen_shannon_divergence,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate, read_stored_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(doc_id, prose(doc_id, 300), "en") for doc_id in range(30)] + [
        (30, "too little text", "xx")
    ]
    return build_language_profiles(documents(spark, rows, "lang string"))


def run_quality_rules(spark, rows, references, *thresholds):
    return evaluate_quality(
        with_conflicting_columns(documents(spark, rows, "lang string")),
        references,
        *thresholds
    )


def test_counts_for_edge_case_rows_and_threshold_boundaries(spark, references):
    def make_distinct_words(count):
        return " ".join(map(str, range(count)))

    rows = make_edge_case_rows() + [
        (20, "a b\n\n \na b\n \na b\r\n#*$%&|<>@"),
        (21, "x x x x y"),
        (22, "ab c d a bc d"),
    ]
    rows += [
        (23, make_distinct_words(49)),
        (24, make_distinct_words(50)),
        (25, "r " * 30 + make_distinct_words(30)),
        (26, "r " * 31 + make_distinct_words(30)),
    ]
    result = run_quality_rules(
        spark, [(*row, lang) for row in rows for lang in ("en", None)], references
    )
    assert count_row_occurrences(result, *COUNT_COLUMNS) == Counter(
        compute_expected_counts(*row) for row in rows * 2
    )
    assert result.filter("kept IS NULL OR (base_failed AND kept)").count() == 0


def test_jensen_shannon_divergence_matches_known_values(spark):
    pairs = [([1, 3], [10, 30]), ([5, 0], [0, 2]), ([1, 0, 0], [1, 1, 0])]
    actual = evaluate(
        spark,
        jensen_shannon_divergence(F.col("p"), F.col("q")),
        "p array<int>, q array<long>",
        pairs,
    )
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_language_profile_and_distances_match_known_values(spark):
    rows = [
        (1, "A a b.7#", "en"),
        (2, "B a c.7#", "en"),
        (6, "###", "en"),
        (3, "zzz", None),
    ]
    rows += [(4, None, "en"), (5, None, "fr")]
    references = build_language_profiles(
        documents(spark, rows, "lang string"), common_words=2
    )
    assert references.collect() == [
        ("en", [250, 250, 125, 125, 125, 125], ["a", "b"], [3, 2, 1])
    ]
    thresholds = QualityThresholds(min_characters=0, min_terms=0, min_reference_terms=0)
    texts = [(1, "A a b.7#B a c.7#", "en"), (2, "a", "en")]
    matching_row, divergent_row = sorted(
        run_quality_rules(spark, texts, references, thresholds).collect()
    )
    assert (
        matching_row.character_distance,
        matching_row.word_distance,
    ) == pytest.approx((0, 0), abs=1e-7)
    assert divergent_row.word_distance == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )


def test_rejects_divergent_documents_unless_data_is_insufficient(spark, references):
    # Synthetic low-quality inputs: all-caps text, and a keyword list with no common words.
    uppercase_text = prose(1, 200).upper()
    keywords = " ".join(w for w in prose(2, 400).split() if len(w) > 5)
    texts = [(prose(99, 60), "en"), (uppercase_text, "en"), (keywords, "en")]
    texts += [(uppercase_text, None), (uppercase_text, "xx"), ("AB", "en")]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)]
    result = sorted(
        run_quality_rules(
            spark, rows, references, QualityThresholds(min_words=1)
        ).collect()
    )
    assert [row.kept for row in result] == [True, False, False, True, True, True]
    assert result[1].character_distance > 0.6 > 0.3 > result[1].word_distance
    assert result[2].word_distance > 0.4 > 0.3 > result[2].character_distance
    assert {(row.character_distance, row.word_distance) for row in result[3:]} == {
        (None, None)
    }


def test_empty_input(spark):
    assert (
        run_quality_rules(
            spark, [], build_language_profiles(documents(spark, [], "lang string"))
        ).count()
        == 0
    )


def test_job_matches_expected_counts_and_labels(spark, sample_dir):
    result = jobs.apply_quality_rules(spark, sample_dir).collect()
    expected = [
        compute_expected_counts(row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert sorted(row[: len(COUNT_COLUMNS)] for row in result) == sorted(expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in result if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
