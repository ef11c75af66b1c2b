"""Tests that sketch-based estimates are within tolerance of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ludolens.operators.market.estimates import approx_genre_studios
from ludolens.plans import market, monitoring
from tests.support import collect_sorted_rows, read_stored_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_games(data_dir: str) -> list[dict]:
    return [row for row in read_stored_rows(data_dir, "games") if row["type"] == "game"]


def assert_within_rank_error(
    estimates: list, probabilities: list[float], values: list
) -> None:
    if not values:
        assert set(estimates) == {None}
        return
    values, tolerance = sorted(values), 0.01 * len(values) + 1
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank, f"{estimate} is not one of the values"
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_genre_quartiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_games(data_dir):
        genre = (
            row["genres"][0]
            if row["genres"] and row["genres"][0] is not None
            else "Other"
        )
        if (row["price_final"] or 0) > 0:
            groups[genre, "price_final"].append(row["price_final"])
        if None not in (row["positive_reviews"], row["negative_reviews"]):
            groups[genre, "reviews"].append(
                row["positive_reviews"] + row["negative_reviews"]
            )

    actual = collect_sorted_rows(market.approx_genre_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in sorted(groups.items())
    ]
    for genre, measure, _, *quartiles in actual:
        assert_within_rank_error(quartiles, [0.25, 0.5, 0.75], groups[genre, measure])


def test_response_time_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for call in {
        row["request_id"]: row for row in read_stored_rows(data_dir, "request_log")
    }.values():
        groups[call["endpoint"], call["requested_at"].date()].append(call)

    actual = collect_sorted_rows(
        monitoring.approx_response_time_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in actual] == sorted(groups)
    for endpoint, day, request_count, failed_count, timed_count, *quantiles in actual:
        calls = groups[endpoint, day]
        latencies = [
            call["response_time"] for call in calls if call["response_time"] is not None
        ]
        latencies = list(filter(math.isfinite, latencies))
        assert (request_count, failed_count, timed_count) == (
            len(calls),
            sum(not call["success"] for call in calls),
            len(latencies),
        )
        assert_within_rank_error(quantiles, [0.5, 0.9, 0.95], latencies)


def test_distinct_studios(spark, data_dir):
    game_counts = Counter()
    companies = defaultdict(set)
    for row in read_games(data_dir):
        for genre in set(filter(None, row["genres"] or [])):
            game_counts[genre] += 1
            for role in ("developers", "publishers"):
                companies[genre, role].update(filter(None, row[role] or []))

    actual = collect_sorted_rows(market.approx_genre_studios(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(game_counts.items())
    for genre, _, *estimates in actual:
        for role, estimate in zip(("developers", "publishers"), estimates, strict=True):
            exact_count = len(companies[genre, role])
            assert estimate == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )


def test_distinct_studios_when_cardinality_far_exceeds_sketch_size(spark):
    games_df = spark.range(600_000).select(
        F.lit("game").alias("type"),
        F.lit(["Indie"]).alias("genres"),
        F.array((F.col("id") % 400_000).cast("string")).alias("developers"),
        F.lit(["", None]).alias("publishers"),
    )
    assert collect_sorted_rows(approx_genre_studios(games_df)) == [
        ("Indie", 600_000, pytest.approx(400_000, rel=0.05), 0)
    ]
