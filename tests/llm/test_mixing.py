"""Tests for per-source targets, shard quota allocation and the mixed output."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolens.llm import jobs, mixing
from ludolens.llm.hypergeometric import allocate_shard_quotas, sample_hypergeometric
from ludolens.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_stored_rows

FEW_SHARDS = MixSettings(min_shards=6)


def compute_capped_targets(sizes, weights):
    """Compute weighted targets, capping each at three times its source's size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(usage, source_by_id, tolerance):
    sizes = Counter()
    sampled_words = Counter()
    epochs = defaultdict(set)
    for row in usage:
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
        epochs[source_by_id[row.doc_id]].add(len(row.shards))
        assert row.taken == row.size * len(row.shards) and len(row.shards) <= 3
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    assert [row.source_size for row in usage] == [
        sizes[source_by_id[row.doc_id]] for row in usage
    ]
    assert [row.target for row in usage] == pytest.approx(
        [targets[source_by_id[row.doc_id]] for row in usage]
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=tolerance)
    assert all(max(counts) - min(counts) <= 1 for counts in epochs.values())


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(population, num_successes, num_draws, num_samples):
        sample_col = sample_hypergeometric(
            *(
                F.lit(value).cast("long")
                for value in (population, num_successes, num_draws)
            ),
            F.col("id"),
        )
        return np.array(
            [row[0] for row in spark.range(num_samples).select(sample_col).collect()]
        )

    expected_pmf = [
        math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(8)
    ]
    assert np.bincount(draw_samples(12, 7, 8, 20_000)) / 20_000 == pytest.approx(
        expected_pmf, abs=0.01
    )
    samples = draw_samples(10**6, 300_000, 500_000, 300)
    assert samples.mean() == pytest.approx(
        150_000, abs=50
    ) and samples.std() == pytest.approx(229, rel=0.15)


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_allocates_exact_quotas_across_balanced_shards(spark, shards):
    quotas = {"hot": 6000, "b": 2500, "c": 1502, "one": 1, "none": 0}
    allocations = allocate_shard_quotas(
        create_dataframe(spark, "source string, quota long", list(quotas.items())),
        shards,
        seed=3,
    ).collect()
    indices_by_source = defaultdict(list)
    shard_sizes = Counter()
    for row in allocations:
        indices_by_source[row.source] += range(row.first, row.first + row.quota)
        shard_sizes[row.shard] += row.quota
    assert all(
        sorted(indices_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if shards == 100:
        assert np.std(
            [row.quota for row in allocations if row.source == "hot"]
        ) == pytest.approx(4.9, rel=0.25)


def test_handles_skewed_sources_and_cascading_caps(spark, like_a_cluster):
    rng = random.Random(1)
    counts = {"hot": 1500, "Z": 3, "é": 20, None: 170, "": 300, "b": 130}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows, "source string")
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), FEW_SHARDS)
    usage = plan.usage().collect()
    mix = plan.apply(docs).collect()
    assert_meets_targets(usage, sources, tolerance=0.002)

    assert Counter((r.row.doc_id, r.shard) for r in mix) == Counter(
        (r.doc_id, s) for r in usage for s in r.shards
    )
    for shard in range(6):
        shard_rows = [row for row in mix if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            len(shard_rows) == pytest.approx(len(mix) / 6, rel=0.2)
            and len({row.row.source for row in shard_rows[:30]}) > 2
        )
    assert plan.apply(docs).select("row.*").collect() == [record.row for record in mix]
    repartitioned_plan = plan_mix(
        docs.repartition(5), assign_cyclic_weights(docs, (1, 2, 3)), FEW_SHARDS
    )
    assert count_row_occurrences(repartitioned_plan.apply(docs)) == Counter(
        map(tuple, mix)
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (20, None, "blank"),
        (21, "a b", "unlisted"),
        (22, "c", "zero"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, "source string"))
    weights = create_dataframe(
        spark,
        "source string, weight int",
        [(None, 1), ("blank", 5), ("zero", 0), ("absent", 9)],
    )
    plan = plan_mix(docs, weights, MixSettings(scale=5, max_epochs=2, min_shards=2))
    assert count_row_occurrences(plan.usage(), "doc_id") == count_row_occurrences(
        docs, "doc_id"
    )
    assert set(
        count_row_occurrences(
            plan.usage().filter("doc_id IN (20, 21, 22)"), "target", "taken"
        )
    ) == {(0, 0)}
    null_source_counts = count_row_occurrences(docs.filter("source IS NULL"))
    assert (
        count_row_occurrences(plan.apply(docs).select("row.*"))
        == null_source_counts + null_source_counts
    )


def test_single_document_source_rounds_to_nearest_epoch_count(spark):
    docs = documents(
        spark, [(1, "w " * 100, "a"), (2, "w " * 170, "b")], "source string"
    )
    usage = plan_mix(docs, assign_cyclic_weights(docs, (1, 2)), FEW_SHARDS).usage()
    assert set(count_row_occurrences(usage, "doc_id", "target", "taken")) == {
        (1, 90, 100),
        (2, 180, 170),
    }


def compute_usage_with_short_documents(spark, long_rows, target):
    """Return usage rows for a 130,000-word source: 3,000 short documents plus 100,000 words in ``long_rows``."""
    short_rows = [
        (doc_id, "w " * (1, 7, 13, 19)[doc_id % 4], "a") for doc_id in range(3000)
    ]
    docs = documents(spark, short_rows + long_rows, "source string")
    settings = MixSettings(scale=target / 130_000, min_shards=6)
    return plan_mix(docs, assign_cyclic_weights(docs, (1,)), settings).usage().collect()


@pytest.mark.parametrize("words, repeats", [(100_000, 1), (50, 2000)])
def test_skips_oversized_item_and_fills_shards_evenly_with_short_documents(
    spark, words, repeats
):
    usage = compute_usage_with_short_documents(
        spark, [(-1, "w " * words, "a")] * repeats, target=29_000
    )
    assert sum(row.taken for row in usage) == 29_000 and all(
        len(row.shards) <= 1 for row in usage
    )
    shard_words = [
        sum(row.size for row in usage if shard in row.shards) for shard in range(6)
    ]
    assert shard_words == pytest.approx([29_000 / 6] * 6, rel=0.1)


def test_prioritizes_long_document_when_required_to_meet_target(spark):
    usage = compute_usage_with_short_documents(
        spark, [(-1, "w " * 100_000, "a")], target=101_000
    )
    assert sum(row.taken for row in usage) == 101_000 and all(
        len(row.shards) <= 1 for row in usage
    )


def run_and_verify_first_fit(spark, sizes, budgets, stretch_items):
    """Check the last epoch's first-fit selection against a sequential reference and return the selected items."""
    rows, expected = [], []
    for source, item_sizes in sizes.items():
        offset = 0
        remaining_budget = budgets.get(source, 0)
        for index, num_words in enumerate(item_sizes):
            rows.append((source, num_words, offset, index // stretch_items, None))
            if num_words <= remaining_budget:
                expected.append((source, offset, remaining_budget))
                remaining_budget -= num_words
            offset += num_words
    items_df = create_dataframe(
        spark, "source string, words long, before long, stretch long, room double", rows
    )
    selected_df = mixing._select_first_fit(
        items_df,
        create_dataframe(spark, "source string, room double", list(budgets.items())),
    )
    assert count_row_occurrences(selected_df, "source", "before", "room") == Counter(
        expected
    )
    return expected


def test_spark_job_count_does_not_scale_with_overflows(spark):
    sc = spark.sparkContext

    def count_spark_jobs(num_overflows):
        # Each long item fits the remaining budget until the preceding one-word item is selected.
        sizes = [
            num_words
            for index in range(num_overflows)
            for num_words in (1, 100 - index)
        ]
        sc.setLocalProperty("spark.jobGroup.id", f"overflows-{num_overflows}")
        try:
            assert (
                len(
                    run_and_verify_first_fit(
                        spark, {"a": sizes}, {"a": 100.0}, stretch_items=4
                    )
                )
                == num_overflows
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"overflows-{num_overflows}"))

    assert count_spark_jobs(12) < 2 * count_spark_jobs(1)


def test_items_exceeding_queue_capacity_are_processed_in_later_passes(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "_QUEUE_ITEMS", 8)
    rng = random.Random(2)
    budgets = {
        "none": 0.0,
        "tight": 7.5,
        "narrow": 61.25,
        "wide": 2500.1,
        "all": 10.0**6,
    }
    sizes = {
        source: [rng.randint(1, 60) for _ in range(200)]
        for source in [*budgets, "unlisted"]
    }
    sizes["late"], budgets["late"] = [60] * 100 + [30] * 100 + [10], 100.0
    selected = run_and_verify_first_fit(spark, sizes, budgets, stretch_items=4)
    assert [
        remaining_budget for source, _, remaining_budget in selected if source == "late"
    ] == [100, 40, 10]


def test_empty_input(spark):
    docs = documents(spark, [], "source string")
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), FEW_SHARDS)
        .usage()
        .count()
        == 0
    )


def test_job_meets_source_targets(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    usage = jobs.mix_sources(spark, sample_dir).collect()
    assert sorted(row[:2] for row in usage) == sorted(
        (r["doc_id"], len(r["text"].encode().split())) for r in rows
    )
    assert_meets_targets(
        usage, {row["doc_id"]: row["source"] for row in rows}, tolerance=0.02
    )
