"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ludolens.llm import exact_dedup, jobs, jobs_sql
from ludolens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_representative_indices,
)
from tests.llm.corpus import (
    assert_equals_sql,
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def test_hash_collisions_do_not_merge_distinct_texts():
    texts = ["a", "b", "a", "", "ab", "b", "a"]
    representative_indices = find_representative_indices(
        pa.array(texts), np.full(len(texts), -1)
    )
    assert [texts[index] for index in representative_indices] == texts and len(
        set(representative_indices)
    ) == 4


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    long_text = prose(10, 40_000)
    rows = [
        *make_edge_case_rows(),
        (20, long_text),
        (21, long_text + "."),
        (22, "one"),
        (23, "One "),
        (24, "é"),
        (25, "e\u0301"),
    ]
    assert count_row_occurrences(
        find_exact_duplicates(with_conflicting_columns(documents(spark, rows))).drop(
            "document"
        )
    ) == brute_force_dedup(rows)


def test_skewed_input_is_split_recursively_into_small_partitions(
    spark, like_a_cluster, monkeypatch
):
    max_partition_sizes = []
    original_partition = exact_dedup._partition

    def partition_spy(*args):
        partitioned_df = original_partition(*args)
        max_partition_sizes.append(
            max(count_row_occurrences(partitioned_df, "part").values())
        )
        return partitioned_df

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    rows = [
        (doc_id, prose(0 if doc_id % 2 else doc_id % 300, 15)) for doc_id in range(2400)
    ] + [(None, prose(0, 15))]
    assert count_row_occurrences(
        find_exact_duplicates(documents(spark, rows), table_bytes=4000).drop("document")
    ) == brute_force_dedup(rows)
    assert len(max_partition_sizes) >= 3 and max(max_partition_sizes) < 60


def test_hot_key_is_combined_before_shuffle_even_with_duplicate_ids(spark, monkeypatch):
    shuffled_counts = Counter()
    original_settle_parts = exact_dedup._settle_parts

    def settle_parts_spy(partitioned_df):
        shuffled_counts.update(count_row_occurrences(partitioned_df, "text"))
        return original_settle_parts(partitioned_df)

    monkeypatch.setattr(exact_dedup, "_settle_parts", settle_parts_spy)
    hot_text = prose(0, 15)
    rows = [(None, hot_text), (7, hot_text)] * 2000 + [
        (doc_id, prose(doc_id, 15)) for doc_id in range(1, 200)
    ]
    assert count_row_occurrences(
        find_exact_duplicates(documents(spark, rows), table_bytes=50_000).drop(
            "document"
        )
    ) == brute_force_dedup(rows)
    assert 0 < shuffled_counts[(hot_text,)] < 20


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "c"),
        (None, "a"),
        (4, None),
        (0, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_df = with_conflicting_columns(
        documents(spark, [(2, "a"), (3, "b"), (None, "c"), (4, None)])
    )
    assert deduplicated_df.columns == expected_df.columns and count_row_occurrences(
        deduplicated_df
    ) == count_row_occurrences(expected_df)


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.mark_exact_duplicates(spark, sample_dir),
        jobs_sql.MARK_EXACT_DUPLICATES,
        sample_dir,
    )
