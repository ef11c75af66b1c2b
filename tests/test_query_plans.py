"""Tests for the physical plan properties that determine job cost at scale."""

import inspect
import re

import pytest

from ludolens.jobs import discover_jobs
from ludolens.plans import collection, market, monitoring, quality, success
from tests.support import get_physical_plan

# Limit to read-only jobs, where the result's query plan reflects the work the job does.
READ_ONLY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if not {"output_dir", "connection"} & set(inspect.signature(job).parameters)
    and not job.__module__.endswith(("landing", "adhoc"))
}


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cartesian_products_and_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(READ_ONLY_JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_aggregation_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir
):
    tiers_df = success.price_tier_success(spark, small_dir)
    formatted_plan = get_physical_plan(tiers_df, "formatted")
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", formatted_plan)[1])
    assert columns == [
        "type",
        "price_final",
        "genres",
        "positive_reviews",
        "negative_reviews",
    ]
    assert "EqualTo(type,game)" in formatted_plan
    assert get_physical_plan(tiers_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        market.enrich_games,
        quality.constraint_violations,
        quality.validate_game_schema,
        quality.game_consistency_issues,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job", [market.review_momentum, quality.orphan_review_snapshots]
)
def test_snapshots_are_partially_aggregated_before_shuffle_to_limit_skew(
    spark, small_dir, like_a_cluster, job
):
    plan_above_scan = get_physical_plan(job(spark, small_dir)).partition("FileScan")[0]
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "job",
    [
        market.market_overview,
        quality.quality_distribution,
        monitoring.request_quota_audit,
    ],
)
def test_order_dependent_metrics_use_single_scan(spark, small_dir, job):
    result_df = job(spark, small_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "job", [collection.flatten_game_payloads, collection.ingest_review_payloads]
)
def test_payloads_are_deduplicated_by_fetch_id_not_body(spark, small_dir, job):
    assert re.findall(
        r"hashpartitioning\((\w+)#\w+, \d+\)", get_physical_plan(job(spark, small_dir))
    ) == ["fetch_id"]
