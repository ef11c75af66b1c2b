"""Check that every job with a reference SQL query returns the same columns, types and rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ludolens.jobs import discover_jobs
from ludolens.plans import quality, quality_sql
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

JOBS = discover_jobs()

# Spark session config to use with each data directory fixture.
CONF_BY_DATA_FIXTURE = {
    "sample_dir": {},
    "awkward_dir": {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty_dir": {},
}


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def test_only_expected_jobs_lack_reference_sql():
    assert sorted(set(JOBS) - set(JOBS_WITH_SQL)) == [
        "approx_genre_quantiles",
        "approx_genre_studios",
        "approx_response_time_quantiles",
        "classify_review_sentiment",
        "cluster_market_positions",
        "create_catalogue",
        "estimate_game_owners",
        "find_market_niches",
        "forecast_review_totals",
        "land_database_games",
        "land_json_files",
        "maintain_shared_catalogue",
        "predict_game_success",
        "publish_hosted_dashboard",
        "publish_standalone_dashboard",
        "quality_report",
        "repair_and_quarantine_games",
        "run_sql",
        "sample_collection_candidates",
        "studio_networks",
        "write_insight_texts",
    ]


@pytest.fixture(scope="module", params=CONF_BY_DATA_FIXTURE)
def comparisons(spark, request):
    """Run the selected jobs' SQL comparisons on one dataset concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CONF_BY_DATA_FIXTURE[request.param].items():
        session.conf.set(key, value)

    def compare_with_sql(job_name):
        assert_matches_sql(
            JOBS[job_name](session, data_dir), get_reference_sql(job_name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(5)
    yield {job_name: pool.submit(compare_with_sql, job_name) for job_name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("folder", CONF_BY_DATA_FIXTURE)
def test_quality_report_includes_advice_iff_rule_triggers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    findings_df = quality.quality_report(spark, data_dir)
    assert_matches_sql(
        findings_df.drop("advice"), quality_sql.QUALITY_FINDINGS, data_dir
    )
    assert all(bool(row.advice) == row.triggered for row in findings_df.collect())
