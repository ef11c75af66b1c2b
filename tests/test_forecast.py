"""Forecasts of review totals."""

import pytest

from ludolens.plans.models import forecast_review_totals
from tests.support import START, at, collect_sorted_rows, write_tables


def run_forecast(spark, base_dir, *snapshots):
    rows = [
        {
            "id": snapshot_id,
            "app_id": app_id,
            "created_at": day and at(days=day),
            "total_reviews": total,
        }
        for snapshot_id, (app_id, day, total) in enumerate(snapshots)
    ]
    data_dir = write_tables(base_dir, game_reviews=rows)
    return collect_sorted_rows(
        forecast_review_totals(
            spark, data_dir, history_end=START, forecast_at=at(days=100)
        )
    )


@pytest.mark.parametrize("outcome", [3100, 5])
def test_extrapolates_growth_rate_without_leaking_future_totals(
    spark, tmp_path, outcome
):
    linear_growth = [
        (1, -200, 1000),
        (1, -150, 1500),
        (1, -100, 2000),
        (1, 5, 9),
        (1, 10, outcome),
    ]
    duplicate_timestamps = [(2, -100, 90), (2, -100, 100)]
    zero_totals = [(3, -9, 0), (3, -5, 0)]
    unusable = [(4, 5, 70), (5, -5, -1), (5, None, 4), (5, -5, None), (None, -5, 4)]
    assert run_forecast(
        spark, tmp_path, *linear_growth, *duplicate_timestamps, *zero_totals, *unusable
    ) == [
        (1, 2000, True, at(days=10), outcome, 3100.0),
        (2, 100, False, at(days=100), None, 200.0),
        (3, 0, False, at(days=100), None, 0.0),
    ]


def test_decreasing_total_forecasts_flat_and_empty_history_returns_no_rows(
    spark, tmp_path
):
    assert run_forecast(spark, tmp_path / "none") == []
    assert (
        run_forecast(spark, tmp_path / "falling", (1, -9, 50), (1, -5, 10))[0][-1] == 10
    )


def test_forecast_outperforms_naive_baseline(spark, large_dir, output_dir, stored):
    forecast_review_totals(spark, large_dir, output_dir)
    ((app_count, error, baseline_error),) = stored("forecast_quality")
    assert app_count > 300 and error < 0.5 * baseline_error
