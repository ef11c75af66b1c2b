"""Boundary-value tests for row-level rules and readers, using small handwritten datasets."""

import json
from datetime import date

from ludolens.plans import collection, dashboards, market, normalization, quality
from tests.support import (
    START,
    assert_same_rows,
    at,
    details,
    game,
    make_response,
    reviews,
    collect_sorted_rows,
)


def reviewed(app_id, positive, negative, total, **columns):
    return game(
        app_id,
        positive_reviews=positive,
        negative_reviews=negative,
        total_reviews=total,
        **columns
    )


def test_indie_candidates_are_confirmed_by_first_matching_rule_on_latest_details(
    spark, tables
):
    titles = {
        1: "PIXEL Run",
        2: "Solos",
        3: "Retro",
        4: "A small thing",
        5: "Tanks",
        6: "Puzzle",
    }
    body = json.dumps(
        {
            "applist": {
                "apps": [
                    {"appid": app_id, "name": name} for app_id, name in titles.items()
                ]
            }
        }
    )
    responses = [
        details(1, 1, genres=["Casual"], publishers=["SEGA"]),
        details(2, 2, genres=["RPG"], categories=["Indie pick"], publishers=["SEGA"]),
        details(3, 3, at(seconds=1), genres=["RPG"], publishers=["SEGA Europe"]),
        details(4, 3),
        details(5, 4, genres=None),
        details(6, 5),
    ]
    data_dir = tables(
        app_lists=[{"list_id": 1, "fetched_at": START, "body": body}],
        detail_payloads=responses,
    )
    assert collect_sorted_rows(
        collection.confirm_indie_candidates(spark, data_dir)
    ) == [
        (1, True, "genre"),
        (2, True, "category"),
        (3, False, "major_publisher"),
        (4, True, "default"),
    ]


def test_review_ingestion_deduplicates_responses_and_keeps_first_ten_reviews(
    spark, tables
):
    review_items = [
        {"review_id": 1},
        *({"review_id": review_id, "review": "fine"} for review_id in range(2, 12)),
    ]
    long_response = reviews(1, 9, 7, 4, listed=review_items)
    failed_response = make_response(
        3, 9, {"success": 2, "query_summary": {"total_reviews": 1}}
    )
    data_dir = tables(
        review_payloads=[
            long_response,
            long_response,
            reviews(2, 9, 0),
            failed_response,
            {**reviews(4, 9, 1), "http_status": 429},
        ]
    )
    assert collect_sorted_rows(collection.ingest_review_payloads(spark, data_dir)) == [
        (1, 9, START, 7, 4, 11, 0, "", list(range(1, 11)), [None] + ["fine"] * 9),
        (2, 9, START, 0, 0, 0, 0, "", [], []),
    ]


def test_major_company_lookup_matches_exact_name_and_role(spark, tables):
    games = [
        game(
            1,
            genres=[None, ""],
            developers=["Big", "big"],
            publishers=["Big", "Huge", " "],
        )
    ]
    major_companies = [
        {"name": "Big", "major_developer": True, "major_publisher": False},
        {"name": "Huge", "major_developer": False, "major_publisher": True},
    ]
    assert collect_sorted_rows(
        normalization.build_name_dimensions(
            spark, tables(games=games, major_companies=major_companies)
        )
    ) == [
        ("developers", "Big", 1, False, None),
        ("developers", "big", 2, True, None),
        ("publishers", " ", 1, None, False),
        ("publishers", "Big", 2, None, False),
        ("publishers", "Huge", 3, None, True),
    ]


def test_year_over_year_growth_requires_consecutive_years(spark, tables):
    release_dates = [
        "Mar 7, 2018",
        "7 MAR, 2018",
        "2019-12-31",
        "1/1/2021",
        "2021",
        "Coming soon",
    ]
    games = [
        game(app_id, release_date_text=text, price_final=100 * app_id)
        for app_id, text in enumerate(release_dates, 1)
    ]
    games.append(game(9, release_date_text="2019-01-01", genres=[], is_free=True))
    assert collect_sorted_rows(
        market.release_year_trends(spark, tables(games=games))
    ) == [
        (2018, "Indie", 2, 100, 1.5, None),
        (2019, "Indie", 1, 50, 3, -50),
        (2019, "Other", 1, 50, 0, None),
        (2021, "Indie", 1, 100, 4, None),
    ]


def test_constraints_flag_values_just_outside_bounds(spark, tables):
    games = [
        reviewed(1, 60, 40, 105, price_initial=0, price_final=0),
        reviewed(2, 60, 40, 106, price_initial=-2, price_final=-1),
        reviewed(3, 101, 0, 100),
        reviewed(4, -1, None, 4),
    ]
    assert collect_sorted_rows(
        quality.constraint_violations(spark, tables(games=games))
    ) == [
        (2, "negative_price", -1, 0),
        (2, "price_above_initial", -1, -2),
        (2, "total_far_from_sum", 106, 100),
        (3, "rating_above_one", 1.01, 1),
        (3, "total_below_sum", 100, 101),
        (4, "rating_below_zero", -0.25, 0),
    ]


def test_value_on_iqr_boundary_is_not_an_outlier(spark, tables):
    values = [(70, 69), (100, 100), (110, 110), (120, 120), (151, 150), (0, None)]
    games = [
        game(app_id, price_final=cents, total_reviews=total)
        for app_id, (cents, total) in enumerate(values, 1)
    ]
    assert collect_sorted_rows(quality.iqr_outliers(spark, tables(games=games))) == [
        ("price_final", 5, 151, 70, 150),
        ("total_reviews", 1, 69, 70, 150),
    ]


def test_snapshots_are_orphans_only_if_app_id_matches_no_app_of_any_type(spark, tables):
    rows = [
        (1, 1, START),
        (5, 2, START),
        (3, 2, at(days=1)),
        (4, 3, None),
        (2, None, START),
    ]
    snapshots = [
        {"id": snapshot_id, "app_id": app_id, "created_at": created_at}
        for snapshot_id, app_id, created_at in rows
    ]
    data_dir = tables(games=[game(1, type="dlc")], game_reviews=snapshots)
    assert collect_sorted_rows(quality.orphan_review_snapshots(spark, data_dir)) == [
        (2, 2, 3, at(days=1)),
        (3, 1, 4, None),
    ]


def test_schema_validation_lists_failed_fields_in_order_and_trims_names(spark, tables):
    games = [
        game(
            1,
            name="　A\t",
            type="DLC",
            short_description="é" * 1000,
            developers=["b\xa0", " ", "b"],
        ),
        reviewed(
            0,
            0,
            -1,
            None,
            name=" ",
            type=None,
            short_description="é" * 1001,
            publishers=[None],
        ),
    ]
    failed_fields = [
        "app_id",
        "name",
        "type",
        "short_description",
        "publishers",
        "negative_reviews",
    ]
    assert collect_sorted_rows(
        quality.validate_game_schema(spark, tables(games=games))
    ) == [
        (0, False, failed_fields, "", None, None, None),
        (1, True, [], "A", "dlc", ["b", "b"], None),
    ]


def test_consistency_issues_report_rule_field_severity_and_detail(spark, tables):
    complete_fields = {
        "developers": ["a"],
        "publishers": ["b"],
        "release_date_text": "",
    }
    games = [
        reviewed(
            1,
            0,
            0,
            5,
            **complete_fields,
            short_description="0123456789",
            detailed_description="",
            is_free=True
        ),
        reviewed(
            2,
            3,
            None,
            4,
            type=None,
            publishers=[],
            short_description="é" * 9,
            is_free=True,
            price_final=1,
        ),
        game(
            3,
            **complete_fields,
            genres=["RPG", "Co-op", "x"],
            categories=["co-op", "rpg", "x "]
        ),
    ]
    assert collect_sorted_rows(
        quality.game_consistency_issues(spark, tables(games=games))
    ) == [
        (2, "free_but_priced", "pricing", "error", "1"),
        (
            2,
            "missing_recommended",
            "metadata",
            "warning",
            "developers, publishers, release_date",
        ),
        (2, "missing_required", "type", "critical", None),
        (2, "short_text", "short_description", "warning", "9"),
        (2, "total_mismatch", "reviews", "warning", "3"),
        (3, "genre_category_overlap", "classification", "info", "co-op, rpg"),
    ]


def test_detail_payload_validation_reports_each_violation_once(spark, tables):
    valid_price = {"currency": "USD", "initial": "5", "final": 5}
    responses = [
        details(
            1,
            1,
            name="a !?",
            type="DLC",
            price_overview=valid_price,
            release_date={"date": "7 mär, 2018 or so"},
        ),
        details(2, 2, name="a!?", type="music", release_date={"date": " 2018-03-07"}),
        details(3, 3, name=None, type=None, price_overview={"initial": -1, "final": 0}),
        details(4, 4, price_overview={**valid_price, "final": "N/A"}),
    ]
    issues_df = quality.validate_detail_payloads(
        spark, tables(detail_payloads=responses * 2)
    )
    assert collect_sorted_rows(issues_df, "fetch_id", "rule", "severity") == [
        (2, "odd_date", "warning"),
        (2, "odd_name", "warning"),
        (2, "unknown_type", "warning"),
        (3, "missing_name", "critical"),
        (3, "missing_type", "critical"),
        (3, "price_incomplete", "warning"),
        (3, "price_negative", "warning"),
        (3, "price_raised", "warning"),
        (4, "price_not_numeric", "warning"),
    ]


def test_genre_dashboard_requires_five_games_and_breaks_ties_by_rank(spark, tables):
    games = [
        reviewed(
            app_id,
            3,
            1,
            0,
            genres=["RPG", "Indie"],
            price_final=100,
            is_free=app_id == 0,
        )
        for app_id in range(6)
    ]
    games += [
        reviewed(app_id, 6, 2, 0, genres=["Action", "Indie"], price_final=50)
        for app_id in range(10, 15)
    ]
    games += [
        game(app_id, genres=["Indie"] if app_id % 2 == 0 else ["Sports", "Indie"])
        for app_id in range(20, 29)
    ]
    assert_same_rows(
        collect_sorted_rows(
            dashboards.dashboard_genre_stats(spark, tables(games=games))
        ),
        [
            ("all", "Action", 2, 5, 0.5, None, 40, 0.75, False, False, True),
            ("all", "RPG", 1, 6, 1.0, None, 24, 0.75, True, True, False),
            ("paid", "Action", 1, 5, 0.5, None, 40, 0.75, True, False, True),
            ("paid", "RPG", 2, 5, 1.0, None, 20, 0.75, False, True, False),
        ],
    )
