"""Tests for SimHash fingerprints, the grid join and connected components against a brute-force reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ludolens.llm import jobs, popcount_grid
from ludolens.llm.popcount_grid import (
    choose_groups_per_grid,
    segment_counts,
    find_spanning_edges,
)
from ludolens.llm.simhash import drop_near_duplicates, find_near_duplicates, fingerprint
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate, create_dataframe, read_stored_rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    return {
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    }


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def brute_force_clusters(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(list(set(fingerprints)), 4)
    )
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (row[0], fp)
        for row, fp in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fp], doc_id)
    return [
        (row[0], fp, min_doc_ids.get(components[fp]))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def test_fingerprint_handles_short_texts_and_tied_bits():
    first, second = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert fingerprint(b" \n", 4) == 0
    assert fingerprint(b"A\tb", 4) == to_signed_int64(
        xxhash.xxh64_intdigest(b"a b", 42)
    )
    assert fingerprint(b"a b c d e", 4) == to_signed_int64(first & second)


def test_segment_counts_are_unary_encoded(spark):
    fingerprints = [0b11_10_01_00, -1, -(2**63)]
    assert evaluate(spark, segment_counts(F.col("x")), "x long", fingerprints) == [
        0b11_01_01_00,
        -1,
        2**62,
    ]


def test_chooses_finer_grids_for_larger_inputs():
    assert [choose_groups_per_grid(10**power, 4) for power in (3, 6, 8)] == [1, 2, 3]


@pytest.mark.parametrize(
    ("distance", "groups", "part_points"),
    [(4, 3, 2048), (4, 4, 2048), (4, 1, 16), (1, 2, 8)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, settings, distance, groups, part_points
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(400)] + [0, -1]
    boundary_points = [
        flip_random_bits(centre, rng.choice([distance, distance + 1]))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 6)) for _ in range(400)
    ]
    fingerprints = list({*centres, *boundary_points, *dense_cluster})
    points = create_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    actual_edges = set(
        count_row_occurrences(
            find_spanning_edges(points, distance, groups, part_points)
        )
    )
    expected_edges = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(
        fingerprints, actual_edges
    ) == find_connected_components(fingerprints, expected_edges)


def test_dense_cluster_avoids_pairwise_partition_comparisons(spark, monkeypatch):
    tile_counts = []
    original_search = popcount_grid._search

    def search_spy(tiles, max_distance):
        tile_counts.append(count_row_occurrences(tiles, "tile"))
        return original_search(tiles, max_distance)

    monkeypatch.setattr(popcount_grid, "_search", search_spy)
    # Only segments of the first of five groups vary, so in four of the five grids all points share one cell.
    bits = [
        1 << 2 * segment + offset for segment in range(0, 32, 5) for offset in (0, 1)
    ]
    dense_cluster = [
        sum(subset)
        for count in range(5)
        for subset in itertools.combinations(bits, count)
    ]
    fingerprints = [*dense_cluster, sum(bits), sum(bits[1:])]
    points = create_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    components = find_connected_components(
        fingerprints,
        set(
            count_row_occurrences(
                find_spanning_edges(points, 4, groups_per_grid=1, part_points=32)
            )
        ),
    )
    assert set(components.values()) == {
        frozenset(dense_cluster),
        frozenset(fingerprints[-2:]),
    }
    assert sum(counts.total() for counts in tile_counts) < 12 * len(fingerprints)
    assert max(max(counts.values()) for counts in tile_counts) <= 3 * 32


def test_clusters_edge_case_rows_and_exact_and_near_duplicates(spark, like_a_cluster):
    base_text = prose(30, 3000)
    rows = (
        make_edge_case_rows()
        + [(100 + index, f"{base_text} edit {index % 40}") for index in range(120)]
        + [(99, base_text.upper())]
    )
    result = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert count_row_occurrences(
        result, "doc_id", "fingerprint", "component_id"
    ) == Counter(brute_force_clusters(rows))
    assert count_row_occurrences(
        result.filter("component_id = 99"), "component_size", "kept"
    ) == {(121, True): 1, (121, False): 120}


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    long_text = prose(1, 3000)
    expected_rows = [
        (3, long_text + " more"),
        (5, prose(2)),
        (5, prose(3)),
        (6, None),
        (None, prose(4)),
    ]
    rows = [*expected_rows, (4, long_text), (None, long_text), (5, prose(2)), (7, " ")]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert count_row_occurrences(result) == count_row_occurrences(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        [
            (row["doc_id"], row["text"])
            for row in read_stored_rows(sample_dir, "documents")
        ]
    )
    actual = count_row_occurrences(
        jobs.mark_near_duplicates(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in expected
    )
