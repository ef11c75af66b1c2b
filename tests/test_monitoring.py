"""Tests for the request quota audit."""

import random
import re

from ludolens.plans import monitoring, monitoring_sql
from tests.support import (
    assert_matches_sql,
    at,
    get_physical_plan,
    make_request,
    collect_sorted_rows,
)


def test_load_window_spans_midnight_counts_simultaneous_requests_and_expires_after_one_period(
    spark, tables
):
    offsets = [-300, -299, 0, 0, 300]
    requests = [
        make_request(i, at(seconds=offset), success=offset < 300)
        for i, offset in enumerate(offsets)
    ]
    audit_df = monitoring.request_quota_audit(
        spark, tables(request_log=[*requests, requests[0]]), calls=2
    )
    assert collect_sorted_rows(audit_df) == [
        (1, at(days=-1).date(), 2, 2, 0, 1.0, True),
        (1, at().date(), 3, 3, 2, 2 / 3, False),
    ]


def test_audit_matches_reference_sql(spark, awkward_dir, like_a_cluster):
    audit_df = monitoring.request_quota_audit(spark, awkward_dir)
    assert_matches_sql(audit_df, monitoring_sql.REQUEST_QUOTA_AUDIT, awkward_dir)


def test_constant_request_rate_has_constant_load_across_time_bucket_boundaries(
    spark, tables
):
    requests = [make_request(i, at(seconds=7 * i)) for i in range(200)]
    audit_df = monitoring.request_quota_audit(
        spark, tables(request_log=requests), calls=42
    )
    assert collect_sorted_rows(audit_df, "peak_load", "over_quota") == [(43, 200 - 42)]


def test_load_is_exact_for_irregular_and_duplicate_requests(
    spark, tables, like_a_cluster
):
    rng = random.Random(1)
    requests = [
        make_request(i, at(seconds=rng.randint(-4000, 4000)), i % 2)
        for i in range(10_500)
    ]
    data_dir = tables(request_log=requests + requests[::3])
    assert_matches_sql(
        monitoring.request_quota_audit(spark, data_dir),
        monitoring_sql.REQUEST_QUOTA_AUDIT,
        data_dir,
    )


def test_only_exact_duplicates_are_dropped_and_null_timestamps_have_zero_load(
    spark, tables
):
    before_midnight = at(seconds=-1)
    requests = [
        make_request(1, before_midnight),
        make_request(1, at()),
        make_request(1, at(), success=None),
        make_request(None, before_midnight),
        make_request(2, None),
        make_request(3, before_midnight, collector_id=None),
        make_request(4, at(seconds=90), collector_id=None),
    ]
    assert collect_sorted_rows(
        monitoring.request_quota_audit(spark, tables(request_log=requests * 2), calls=2)
    ) == [
        (None, before_midnight.date(), 1, 1, 0, 1.0, True),
        (None, at().date(), 1, 2, 0, 1.0, True),
        (1, None, 1, 0, 0, 1.0, True),
        (1, before_midnight.date(), 2, 2, 0, 1.0, True),
        (1, at().date(), 2, 4, 2, 0.5, False),
    ]


def test_requests_are_shuffled_only_once_before_aggregation(spark, small_dir):
    audit_df = monitoring.request_quota_audit(spark, small_dir)
    audit_df.collect()
    plan = get_physical_plan(audit_df).partition("== Initial Plan ==")[0]
    assert "Exchange" not in plan[plan.index("Window") : plan.index("Union")]
    assert len(re.findall("- Exchange", plan)) == 3
