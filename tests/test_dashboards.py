"""Tests for dashboard metrics against hand-computed values. The malformed bodies are synthetic test data."""

import json

import pytest

from ludolens.functions.pricing import YEN_LABELS
from ludolens.plans import dashboards
from tests.support import (
    START,
    at,
    make_export_file,
    game,
    collect_sorted_rows,
    write_tables,
)


def entry(name, price, release_date, positive=None, negative=0, genres=()):
    review_counts = {"positive_reviews": positive, "negative_reviews": negative}
    return {
        "name": name,
        "price": price,
        "release_date": release_date,
        "genres": genres,
        **review_counts,
    }


@pytest.fixture(scope="module")
def standalone_dir(spark, tmp_path_factory):
    """Write entries scoring 85, 80, null, 50 and 75. The last has no date, so only unfiltered pages show it."""
    entries = [
        entry("Edge", 5, "Jan 1, 2020", 170, 29, ["RPG", "Action"]),
        7,
        entry("Top", "20", "2024-12-31", 4, genres=["RPG", "RPG", None]),
        entry("Old", 10, "12/31/2019"),
        entry("Free", 0, "1 Jan, 2020", 1, genres=["Action", "Zen"]),
        entry("Undated", 120, "Coming soon", 3),
    ]
    files = [{"file_id": 1, "body": json.dumps(entries)}, {"file_id": 2, "body": "[{"}]
    return write_tables(tmp_path_factory.mktemp("standalone"), standalone_files=files)


def test_standalone_overview_by_year_and_year_range(spark, standalone_dir):
    assert collect_sorted_rows(
        dashboards.standalone_overview(spark, standalone_dir)
    ) == [
        (2019, 1, 10.0, 0, None, 0, 0.0, []),
        (2020, 2, 2.5, 200, 67.5, 1, 50.0, ["Action", "RPG", "Zen"]),
        (2024, 1, 20.0, 4, 80.0, 0, 0.0, ["RPG"]),
    ]
    period_df = dashboards.standalone_period_overview(
        spark, standalone_dir, first_year=2020, last_year=2023
    )
    assert collect_sorted_rows(period_df) == [(2, 2.5, 200, 67.5, 1, 50.0)]


def test_standalone_top_games_price_ranges_and_histograms(spark, standalone_dir):
    top_games_df = dashboards.standalone_top_games(spark, standalone_dir, k=1)
    assert collect_sorted_rows(top_games_df, "sort_by", "entry_no") == [
        ("price", 6),
        ("review_score", 1),
        ("total_reviews", 1),
    ]
    price_ranges_df = dashboards.standalone_price_effect(spark, standalone_dir)
    assert collect_sorted_rows(
        price_ranges_df, "scheme", "lower_edge", "median_score"
    ) == [
        *[("dashboard", 0, 85), ("dashboard", 10, 80)],
        *[("documented", 0, 85), ("documented", 15, 80), ("documented", 30, 75)],
    ]
    assert collect_sorted_rows(
        dashboards.standalone_review_histograms(spark, standalone_dir)
    ) == [
        *(("review_score", edge, edge + 5, 1) for edge in (50, 75, 80, 85)),
        *(("total_reviews", edge, 2 * edge, 1) for edge in (1, 2, 4, 128)),
    ]
    histogram_df = dashboards.standalone_price_histogram(spark, standalone_dir, bins=2)
    assert collect_sorted_rows(histogram_df) == [
        (0, 5, 62.5, 3, 1),
        (1, 62.5, 120, 1, 0),
    ]


def test_filter_applies_to_all_dashboard_sections(
    spark, standalone_dir, output_dir, stored
):
    metrics_df = dashboards.publish_standalone_dashboard(
        spark, standalone_dir, output_dir
    )
    sections = {}
    for _, section, item, value in collect_sorted_rows(
        metrics_df.filter("selection = 'filtered'")
    ):
        sections.setdefault(section, {})[item] = value
    summary_metrics = {
        "games": 2,
        "avg_price": 12.5,
        "total_reviews": 203,
        "avg_score": 82.5,
    }
    assert sections == {
        "overview": summary_metrics | {"successful_games": 1, "success_rate": 50},
        "genre": {"RPG": 3, "Action": 1},
        "price_range": {"0": 85, "10": 80},
        "review_score": {"80": 1, "85": 1},
        "total_reviews": {"4": 1, "128": 1},
        "top_review_score": {"1:1": 1, "1:3": 2},
        "top_total_reviews": {"1:1": 1, "1:3": 2},
        "top_price": {"1:3": 1, "1:1": 2},
    }
    assert stored("standalone_headlines", "selection", "games") == [
        ("all", 4),
        ("filtered", 2),
    ]
    assert stored("rejected_standalone_files") == [(2, "invalid_json")]


def test_empty_selection_has_no_rows(spark, standalone_dir):
    metrics_df = dashboards.publish_standalone_dashboard(
        spark, standalone_dir, year_range=(1990, 1991)
    )
    assert set(collect_sorted_rows(metrics_df, "selection")) == {("all",)}


def test_hosted_overview_buckets_by_price_only_and_counts_all_records(
    spark, tables, output_dir, stored
):
    entries = [
        game(1, price_final=500, is_free=True, positive_reviews=8, negative_reviews=2),
        game(1, price_final=1500, type="dlc", genres=["RPG"], positive_reviews=99),
        game(2, price_final="0"),
        "stray",
    ]
    data_dir = tables(
        export_files=[
            make_export_file(1, *entries),
            {"file_id": 2, "written_at": START, "body": "{}"},
        ]
    )
    categories = [YEN_LABELS[index] for index in (0, 2, 3, 4)], [1, 1, 1, 1]
    assert collect_sorted_rows(
        dashboards.publish_hosted_dashboard(spark, data_dir, output_dir)
    ) == [
        ("documents", 0, 0, 0.0, 0.0, 0.0, None, 0.0, [], [], [], "quiet", None, "few"),
        (
            "exports",
            4,
            1,
            25,
            25,
            10,
            10,
            1500,
            ["Indie", "RPG", "Unknown"],
            *categories,
            "quiet",
            "mid",
            "many",
        ),
    ]
    assert stored("rejected_exports") == [(2, "unknown_shape")]

    tables(
        game_documents=[
            {"doc_id": "1", "body": '{"price_final": 499}'},
            {"doc_id": "2", "body": "{"},
        ]
    )
    overview_df = dashboards.publish_hosted_dashboard(
        spark, data_dir, output_dir, sources=["documents"]
    )
    assert collect_sorted_rows(overview_df, "total_games", "price_categories") == [
        (2, [YEN_LABELS[1], YEN_LABELS[4]])
    ]
    assert stored("rejected_documents", "doc_id", "problem") == [("2", "invalid_json")]


def test_main_dashboard_price_categories_genre_choices_and_histogram(spark, tables):
    prices_and_genres = [
        (500, "RPG"),
        (501, "RPG"),
        (None, "Zen"),
        (6000, "Action"),
        (100, "Indie"),
    ]
    games = [
        game(n, price_final=price, genres=[genre, "Indie"])
        for n, (price, genre) in enumerate(prices_and_genres)
    ]
    data_dir = tables(games=[*games, game(9, genres=["Racing"])])
    categories_df = dashboards.dashboard_price_categories(spark, data_dir)
    assert collect_sorted_rows(categories_df, "category_order", "games", "share") == [
        (2, 2, 40),
        (3, 1, 20),
        (5, 2, 40),
    ]
    assert collect_sorted_rows(
        dashboards.dashboard_genre_choices(spark, data_dir, k=2)
    ) == [("Action", 1, 2), ("RPG", 2, 1)]
    histogram_df = dashboards.dashboard_price_histogram(
        spark, data_dir, price_range=(1, 5), bins=2
    )
    assert collect_sorted_rows(histogram_df) == [(0, 150, 450, 1), (1, 450, 750, 1)]


def test_newest_games_summary_and_price_range(spark, tables, output_dir, stored):
    prices = [9, 0, 300, 5000, 5001]
    games = [
        game(n, price_final=price, is_free=not price, created_at=at(days=n))
        for n, price in enumerate(prices)
    ]
    data_dir = tables(games=games)
    assert collect_sorted_rows(
        dashboards.newest_games_summary(spark, data_dir, count=4)
    ) == [(4, 25.7525, 1, 75.0)]
    dashboards.newest_games_dashboard(spark, data_dir, output_dir, count=4)
    assert stored("newest_paid_prices") == [("all", 3.0, 50.0), ("indie", 3.0, 50.0)]
