"""Tests for the side outputs and parameters of reports, dashboards and the validator."""

import pytest

from ludolens.plans import dashboards, market, normalization, quality, success
from ludolens.plans.reporting import ReportError, write_report
from ludolens.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, failing, game, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "report", "sections"),
    [
        (
            market.market_summary_report,
            "market_summary",
            {
                "overview": market.market_overview,
                "genres": market.genre_price_profile,
                "prices": market.price_band_crosstab,
                "platforms": market.platform_mix,
                "developers": market.developer_ecosystem,
            },
        ),
        (
            market.market_trend_report,
            "market_trend",
            {
                "genres": market.genre_trends,
                "prices": market.price_range_trends,
                "size": market.market_size,
                "tiers": success.success_tiers,
            },
        ),
        (
            success.success_factor_report,
            "success_factor",
            {
                "prices": success.price_tier_success,
                "genres": success.genre_success_patterns,
                "platforms": success.platform_strategy_success,
            },
        ),
        (
            quality.quality_report,
            "quality",
            {
                "basic": quality.quality_basic_score,
                "distribution": quality.quality_distribution,
                "freshness": quality.quality_freshness,
            },
        ),
    ],
)
def test_report_writes_sections_findings_and_run_status(
    spark, small_dir, output_dir, stored, job, report, sections
):
    findings_df = job(spark, small_dir, output_dir)
    assert stored(f"{report}_findings") == collect_sorted_rows(findings_df)
    for section, section_job in sections.items():
        assert_same_rows(
            stored(f"{report}_{section}"),
            collect_sorted_rows(section_job(spark, small_dir)),
        )
    assert stored("report_runs", "report", "status", "failed_sections") == [
        (report, "completed", 0)
    ]


def test_failed_report_is_recorded_and_preserves_last_successful_output(
    spark, output_dir, stored
):
    def run_report(df, **sections):
        return write_report(
            Warehouse(spark, output_dir),
            "test",
            df,
            sections,
            lambda **outputs: outputs["good"],
        )

    run_report(spark.range(1), good=lambda df: df)
    with pytest.raises(ReportError) as exc_info:
        run_report(
            spark.range(3),
            good=lambda df: df,
            breaks=failing,
            unplannable=lambda df: df.select("nothing"),
        )
    assert list(exc_info.value.failures) == ["breaks", "unplannable"]
    assert stored("test_good") == stored("test_findings") == [(0,)]
    assert stored("report_runs", "status", "failed_sections") == [
        ("completed", 0),
        ("failed", 2),
    ]


def test_success_summary_writes_top_games_or_logs_when_empty(
    spark, tables, output_dir, stored, caplog
):
    data_dir = tables(games=[game(1)])
    assert success.success_summary_report(spark, data_dir, output_dir).isEmpty()
    assert "No indie game has reviews" in caplog.text
    success.success_summary_report(
        spark, tables(games=[game(2, total_reviews=4, price_final=250)]), output_dir
    )
    assert stored("success_summary_top_games", "name", "price_usd") == [("Game 2", 2.5)]


@pytest.fixture
def shelf(tables):
    """Write four games created on consecutive days and return the data directory."""
    genre_prices = [("RPG", 400), ("RPG", 2000), ("Puzzle", 2000), ("Puzzle", None)]
    return tables(
        games=[
            game(
                app_id,
                genres=[genre, "Indie", "Casual", "Sports"],
                developers=["Studio"],
                price_final=cents,
                is_free=cents is None,
                positive_reviews=app_id,
                total_reviews=app_id,
                created_at=at(days=app_id),
            )
            for app_id, (genre, cents) in enumerate(genre_prices, start=1)
        ]
    )


def test_status_report_writes_three_ranking_tables(spark, shelf, output_dir, stored):
    quality.catalogue_status_report(spark, shelf, output_dir)
    assert stored("catalogue_most_reviewed", "place", "app_id", "genres")[0] == (
        1,
        4,
        ["Puzzle", "Indie", "Casual"],
    )
    assert stored("catalogue_recently_added", "place", "added_on")[0] == (
        1,
        at(days=4).date(),
    )
    assert stored("catalogue_most_active_developers") == [("Studio", 1, 4, 2.5)]


@pytest.mark.parametrize(
    ("filters", "games_by_tier"),
    [
        ({}, [(2, 1), (4, 2), (5, 1)]),
        ({"price_range": (0, 4)}, [(2, 1), (5, 1)]),
        ({"price_range": (4, 20), "genres": ["Puzzle"]}, [(4, 1)]),
    ],
)
def test_price_range_includes_free_games_only_when_lower_bound_is_zero(
    spark, shelf, filters, games_by_tier
):
    assert (
        collect_sorted_rows(
            dashboards.dashboard_price_rating(spark, shelf, **filters),
            "tier_order",
            "games",
        )
        == games_by_tier
    )


def test_overview_dashboard_writes_price_categories(spark, shelf, output_dir, stored):
    dashboards.dashboard_market_overview(spark, shelf, output_dir)
    assert stored("overview_prices", "category_order", "games", "share") == [
        (1, 1, 25.0),
        (2, 1, 25.0),
        (4, 2, 50.0),
    ]


def test_newest_games_are_selected_before_price_filter(
    spark, shelf, output_dir, stored
):
    summary_df = dashboards.newest_games_dashboard(
        spark, shelf, output_dir, count=3, price_range=(0, 5)
    )
    assert collect_sorted_rows(summary_df, "selection", "games") == [
        ("all", 1),
        ("indie", 1),
    ]
    assert stored("newest_genres", "selection", "primary_genre") == [
        ("all", "Puzzle"),
        ("indie", "Puzzle"),
    ]
    assert stored("newest_price_bands") == [("all", "Free", 1), ("indie", "Free", 1)]
    assert stored("newest_preview", "place", "app_id") == [(1, 4), (2, 3), (3, 2)]


def test_explore_genres_applies_top_k_to_genres_but_not_price_bands(
    spark, shelf, tables
):
    tables(
        games=[
            game(5, genres=["RPG"], price_final=900),
            game(6, genres=["RPG"], price_final=2001),
        ]
    )
    actual = collect_sorted_rows(
        market.explore_genres(spark, shelf, indie_only=False, max_price=20, k=1),
        "section",
        "games",
    )
    assert actual == [("band", 1), ("band", 1), ("band", 1), ("band", 2), ("genre", 3)]


def test_freshness_is_relative_to_as_of_timestamp(spark, shelf):
    freshness_df = quality.quality_freshness(spark, shelf, as_of=at(days=10))
    assert collect_sorted_rows(freshness_df, "last_day", "last_week", "last_month") == [
        (0, 2, 4)
    ]


def test_alphabetical_genre_and_leaders_views_are_registered(spark, shelf):
    normalization.alphabetical_genre_view(spark, shelf)
    assert spark.table("alphabetical_genre_view").count() == 4
    assert collect_sorted_rows(
        spark.table("alphabetical_genre_leaders"), "primary_genre", "games"
    ) == [("Casual", 4)]


def test_validator_writes_each_issue_with_its_invalid_value(
    spark, tables, output_dir, stored
):
    complete_fields = {
        "developers": ["A"],
        "publishers": ["A"],
        "release_date_text": "2020",
    }
    invalid_fields = {
        "type": None,
        "is_free": True,
        "price_final": 999,
        "positive_reviews": 5,
        "total_reviews": 7,
    }
    data_dir = tables(
        games=[game(1, **complete_fields), game(2, **complete_fields, **invalid_fields)]
    )
    scores_df = quality.validate_games(spark, data_dir, output_dir)
    assert collect_sorted_rows(scores_df, "app_id", "quality_score") == [
        (1, 1.0),
        (2, pytest.approx(1 - (1 + 0.6 + 0.6 + 0.2) / 4)),
    ]
    assert stored(
        "validation_issues", "app_id", "rule", "original_value", "suggested_value"
    ) == [
        (1, "schema_valid", None, None),
        (2, "free_but_priced", "999", None),
        (2, "missing_required", None, None),
        (2, "schema_invalid", "type", None),
        (2, "total_mismatch", "7", "5"),
    ]
    assert collect_sorted_rows(quality.validation_advice(spark, data_dir)) == [
        (
            2,
            ["type: A required field is missing."],
            ["Fill in the required fields.", "Correct the errors."],
        )
    ]
