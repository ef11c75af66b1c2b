"""Check reports against hand-calculated results for a six-game catalogue covering boundary values and ties."""

from datetime import date

import pytest

from ludolens.plans import dashboards, market, normalization, quality, success
from tests.support import (
    START,
    assert_same_rows,
    at,
    game,
    make_request,
    collect_sorted_rows,
    write_tables,
)


def listed(app_id, price_cents, positive, negative, platforms, genres, **overrides):
    platform_flags = {
        f"platforms_{name}": name[0] in platforms or None
        for name in ("windows", "mac", "linux")
    }
    total = None if negative is None else positive + negative
    review_counts = {
        "positive_reviews": positive,
        "negative_reviews": negative,
        "total_reviews": total,
    }
    created_at = at(days=app_id // 2)
    return game(
        app_id,
        price_final=price_cents,
        genres=genres,
        created_at=created_at,
        **platform_flags,
        **review_counts,
        **overrides,
    )


@pytest.fixture(scope="module")
def six_games(spark, tmp_path_factory):
    """Games 1 to 3 sit exactly on the rating of a tier, 4 on the least reviews, and 5 is self-published."""
    games = [
        listed(1, 500, 108, 12, "wml", ["RPG", "Indie"], developers=["b"]),
        listed(2, 1000, 52, 13, "wm", ["RPG", "Indie", "RPG"], developers=["b"]),
        listed(3, 1500, 21, 9, "w", ["RPG"], developers=["c"], publishers=["d"]),
        listed(4, 3000, 10, 0, "w", ["Indie"], developers=["a"], is_free=True),
        listed(5, 3000, 9, 0, "m", ["RPG"], developers=["B"], publishers=["B"]),
        listed(6, None, 70, None, "", None, name="", developers=[]),
        listed(7, 100, 999, 0, "w", ["RPG", "Indie"], type="dlc"),
    ]
    requests = [make_request(1, START)] * 3 + [make_request(2, START)]
    return write_tables(
        tmp_path_factory.mktemp("six"), games=games, request_log=requests
    )


EXPECTED = {
    success.success_tiers: [
        ("Below Average", 4, 1, 30.0, 1.0, 100.0, 1.0),
        ("Highly Successful", 1, 1, 5.0, 3.0, 100.0, 0.9),
        ("Moderately Successful", 3, 1, 15.0, 1.0, 0.0, 0.7),
        ("Successful", 2, 1, 10.0, 2.0, 100.0, 0.8),
    ],
    success.price_tier_success: [
        ("$0-$5", 1, 1, 1, 100.0, 0.9, 5.0, 120.0),
        ("$20-$30", 4, 1, 0, 0.0, 1.0, 30.0, 10.0),
        ("$5-$10", 2, 1, 1, 100.0, 0.8, 10.0, 65.0),
    ],
    success.platform_strategy_success: [
        ("Multi-Platform", 1, 1, 100.0, 0.9, 5.0, 3.0),
        ("Windows + Mac", 1, 1, 100.0, 0.8, 10.0, 2.0),
        ("Windows Only", 1, 0, 0.0, 1.0, 30.0, 1.0),
    ],
    market.market_overview: [
        (
            "all",
            6,
            100,
            4,
            15.0,
            (350 / 3) ** 0.5,
            5,
            8.75,
            12.5,
            18.75,
            30,
            400 / 6,
            50,
            100 / 6,
            8 / 6,
            200 / 6,
        ),
        (
            "indie",
            4,
            400 / 6,
            3,
            15.0,
            175**0.5,
            5,
            7.5,
            10,
            20,
            30,
            75,
            75,
            25,
            1.75,
            50,
        ),
        ("other", 2, 200 / 6, 1, 15.0, None, 15, 15, 15, 15, 15, 50, 0, 0, 0.5, 0),
    ],
    market.market_size: [(6, 3, 1, 6, 4, 3, 1, 50.0, 100 / 6, 100.0, 15.0, 234)],
    market.genre_trends: [("RPG", 5, 14.0, 0, 0.0, 0.84, 1.8)],
    market.price_range_trends: [
        ("$0-$5", 1, 1, 1, 100.0, 0.9, 3.0),
        ("$10-$20", 3, 1, 0, 0.0, 0.7, 1.0),
        ("$20-$30", 4, 2, 1, 50.0, 1.0, 1.0),
        ("$30+", 5, 1, 0, 0.0, 0.0, 0.0),
        ("$5-$10", 2, 1, 1, 100.0, 0.8, 2.0),
    ],
    market.developer_portfolios: [
        ("B", 1, 30.0, 2),
        ("a", 1, 0.0, 3),
        ("b", 2, 7.5, 1),
    ],
    quality.quality_distribution: [
        (6, 5, 10, 15, 30, 30, 18.0, 9, 30, 120, 46.8, 0, 4, 3, 1)
    ],
    quality.quality_basic_score: [
        (
            6,
            6,
            1,
            1,
            0,
            0,
            1,
            1,
            0,
            0,
            0,
            1,
            0,
            0,
            18.0,
            132.5**0.5,
            100 * 67 / 72,
            100 * 5 / 6,
        )
    ],
    normalization.genre_and_market_stats: [
        ("genre", "Indie", 4, 3, 1, None, 0.9, 65.0),
        ("genre", "RPG", 5, 3, 0, None, 0.85, 56.0),
        ("market", "", 6, 4, 1, None, 0.88, 46.8),
    ],
    normalization.build_game_bridges: [
        *[
            ("developers", app_id, name_id, True)
            for app_id, name_id in enumerate([3, 3, 4, 2, 1], 1)
        ],
        ("genres", 1, 1, False),
        ("genres", 1, 2, True),
        ("genres", 2, 1, False),
        ("genres", 2, 2, True),
        ("genres", 3, 2, True),
        ("genres", 4, 1, True),
        ("genres", 5, 2, True),
        ("genres", 7, 1, False),
        ("genres", 7, 2, True),
        ("publishers", 3, 2, True),
        ("publishers", 5, 1, True),
    ],
    market.enrich_games: [
        (1, 5.0, "Mid-range ($5-15)", True, "RPG", "b", 3, 108, 12, 120, 0.9),
        (2, 10.0, "Mid-range ($5-15)", True, "RPG", "b", 2, 52, 13, 65, 0.8),
        (3, 15.0, "Premium ($15-30)", False, "RPG", "c", 1, 21, 9, 30, 0.7),
        (4, 0.0, "Free", True, "Indie", "a", 1, 10, 0, 10, 1.0),
        (5, 30.0, "AAA ($30+)", True, "RPG", "B", 1, 9, 0, 9, 1.0),
        (6, None, "AAA ($30+)", False, "Other", "Unknown", 0, 70, 0, 0, 0.0),
    ],
    market.genre_indie_platform_rates: [
        ("Indie", 1, 1, 100.0, 0.0, 1.0, 100.0, 0.0, 0.0, 1.0),
        ("Other", 1, 0, 0.0, None, 0.0, None, None, None, None),
        ("RPG", 4, 3, 75.0, 15.0, 1.75, 200 / 3, 100.0, 100 / 3, 2.0),
    ],
    market.genre_combinations: [("RPG, Indie", 1, 1), ("RPG, Indie, RPG", 2, 1)],
    market.indie_definition_agreement: [
        (False, False, False, False, False, 2, 100 / 3),
        (False, False, False, True, True, 1, 100 / 6),
        (True, True, True, True, True, 3, 50.0),
    ],
    market.most_active_developers: [("b", 1, 2, 92.5)],
    success.success_correlations: [
        ("all", "", 5, 4, 80.0, 0.925, 51.0, 4, None, None),
        ("genre", "Indie", 1, 1, 100.0, 1.0, 10.0, 1, None, None),
        ("genre", "RPG", 4, 3, 75.0, 0.9, 194 / 3, 3, None, None),
    ],
    dashboards.dashboard_price_strategy: [
        ("all", "", 3, 15.0, 10.0, 100 / 3, "low", True, None),
        ("genre", "RPG", 2, 7.5, 7.5, 0.0, "low", False, None),
    ],
}
# Jobs checked on only a subset of their output columns.
EXPECTED_COLUMNS = {
    market.indie_key_figures: (
        ("games", "budget_share", "median_price", "top_genre", "top_genre_share"),
        [(4, 25.0, 10.0, "RPG", 75.0)],
    ),
    success.price_band_success: (
        ("price_band", "games", "successful_games"),
        [
            ("AAA ($30+)", 1, 1),
            ("Free", 1, 1),
            ("Mid-range ($5-15)", 2, 2),
            ("Premium ($15-30)", 1, 0),
        ],
    ),
    quality.duplicate_key_report: (
        ("distinct_keys", "repeated_keys", "surplus_rows", "most_copies"),
        [(0, 0, 0, 0), (0, 0, 0, 0), (2, 1, 2, 3), (7, 0, 0, 1)],
    ),
    quality.validation_advice: (
        ("app_id", "advice"),
        [(4, ["Correct the errors."]), (6, ["Correct the errors."])],
    ),
    quality.validation_rule_counts: (
        ("rule", "apps"),
        [
            ("free_but_priced", 1),
            ("missing_recommended", 7),
            ("schema_invalid", 1),
            ("schema_valid", 6),
            ("total_mismatch", 1),
        ],
    ),
    dashboards.load_indie_dashboard: (
        (
            "app_id",
            "is_free",
            "price_jpy",
            "platform_count",
            "rating",
            "primary_publisher",
            "price_category",
        ),
        [
            (1, False, 750.0, 3, 90.0, "Unknown", "低価格帯 (¥0-750)"),
            (2, False, 1500.0, None, 80.0, "Unknown", "中価格帯 (¥750-2,250)"),
            (4, True, 4500.0, None, 100.0, "Unknown", "無料"),
        ],
    ),
    dashboards.dashboard_competitor_tiers: (
        ("tier_order", "games", "share", "median_price", "avg_rating", "avg_reviews"),
        [
            (2, 1, 100 / 3, 5.0, 90.0, 120.0),
            (3, 1, 100 / 3, 10.0, 80.0, 65.0),
            (4, 1, 100 / 3, 30.0, 100.0, 10.0),
        ],
    ),
    normalization.build_games_normalized: (
        ("app_id", "is_indie"),
        [(1, True), (2, True), (3, False), (4, True), (5, True), (6, False), (7, True)],
    ),
    success.niche_games: (("app_id",), [(1,), (2,), (4,), (5,)]),
    normalization.alphabetical_genre_leaders: (
        ("primary_genre", "avg_price"),
        [("Indie", 11.5), ("RPG", 22.5)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_full_output_matches_expected(spark, six_games, job):
    assert_same_rows(collect_sorted_rows(job(spark, six_games)), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_selected_columns_match_expected(spark, six_games, job):
    columns, expected = EXPECTED_COLUMNS[job]
    assert_same_rows(collect_sorted_rows(job(spark, six_games), *columns), expected)


def test_rankings_include_all_app_types_and_break_ties_by_id(spark, six_games):
    def get_ranked_app_ids(job):
        return [
            app_id
            for _, app_id in collect_sorted_rows(
                job(spark, six_games), "place", "app_id"
            )
        ]

    assert get_ranked_app_ids(quality.most_reviewed_games)[:6] == [7, 1, 2, 3, 4, 5]
    assert get_ranked_app_ids(quality.recently_added_games) == [6, 7, 4, 5, 2]


def test_price_histogram_keeps_empty_bins_and_includes_max_price_in_last_bin(
    spark, six_games
):
    bins = collect_sorted_rows(
        market.price_histogram(spark, six_games), "bin", "indie_games", "other_games"
    )
    assert len(bins) == 30
    assert [row for row in bins if any(row[1:])] == [
        (0, 1, 0),
        (6, 1, 0),
        (12, 0, 1),
        (29, 1, 0),
    ]


def test_completeness_distinguishes_null_from_empty(spark, six_games):
    metrics_by_column = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            quality.column_completeness(spark, six_games)
        )
    }
    assert len(metrics_by_column) == 25
    assert [
        metrics_by_column[name]
        for name in ("name", "developers", "negative_reviews", "categories")
    ] == [
        [0, 1, 6, 6 / 7],
        [1, 1, 5, 5 / 7],
        [1, 0, 6, 6 / 7],
        [7, 0, 0, 0],
    ]


def test_explore_genres_applies_max_price_and_indie_filters(spark, six_games):
    result_df = market.explore_genres(spark, six_games, indie_only=True, max_price=5)
    assert collect_sorted_rows(result_df, "section", "item", "games", "place") == [
        ("band", "Free", 1, 1),
        ("band", "Mid-range ($5-15)", 1, 2),
        ("genre", "Indie", 1, 1),
        ("genre", "RPG", 1, 2),
    ]


def test_momentum_uses_latest_snapshot_per_month_and_skips_empty_months(spark, tables):
    snapshot_values = [
        (1, 0, 5, 10),
        (3, 10, 9, 12),
        (2, 10, 1, 1),
        (4, 10, None, 99),
        (5, 11, 0, 0),
        (6, 73, 2, 8),
    ]
    snapshots = [
        {
            "id": snapshot_id,
            "app_id": 1,
            "created_at": at(days=days),
            "total_positive": positive,
            "total_reviews": total,
        }
        for snapshot_id, days, positive, total in snapshot_values
    ]
    assert collect_sorted_rows(
        market.review_momentum(spark, tables(game_reviews=snapshots))
    ) == [
        (1, date(2025, 6, 1), 12, 0.75, None, None, None),
        (1, date(2025, 7, 1), 0, None, -12, -9, 1),
        (1, date(2025, 9, 1), 8, 0.25, 8, 2, 2),
    ]


def test_plausibility_rules_trigger_only_beyond_thresholds(spark, tables):
    in_range = {
        "price_final": 20_000,
        "total_reviews": 10**6,
        "recommendation_score": 100.0,
        "name": "é" * 500,
    }
    out_of_range = {
        "price_final": 20_001,
        "total_reviews": 10**6 + 1,
        "recommendation_score": -0.5,
        "name": "é" * 501,
    }
    games = [
        game(1, **in_range, release_date_text="2027, x1980"),
        game(2, **out_of_range, release_date_text="x2020 1989"),
        game(
            3,
            price_final=50,
            recommendation_score=float("nan"),
            release_date_text="1990",
        ),
        game(4, price_final=49, publishers=[None, "SEGA Europe"]),
    ]
    assert collect_sorted_rows(
        quality.game_plausibility_issues(spark, tables(games=games))
    ) == [
        (2, "high_price", "pricing", "warning", 200.01, None),
        (2, "long_text", "name", "warning", 501, None),
        (2, "many_reviews", "reviews", "info", 10**6 + 1, None),
        (2, "odd_year", "release_date", "warning", 1989, None),
        (2, "score_range", "recommendation_score", "error", -0.5, 0),
        (4, "low_price", "pricing", "info", 0.49, None),
        (4, "major_publisher", "classification", "info", None, None),
    ]
