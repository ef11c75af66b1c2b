"""Tests for repairing records and quarantining those that still fail validation."""

import pytest

from ludolens.operators.quality.repair import REPAIRED_FIELDS, repair_games
from ludolens.plans import quality
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse
from tests.support import game, collect_sorted_rows

COMPLETE_FIELDS = {
    "developers": ["A"],
    "publishers": ["B"],
    "release_date_text": "2020",
}


def test_repairs_scores_and_quarantine_match_expected_values(
    spark, tables, output_dir, stored
):
    dirty_fields = {
        "name": "　Two ",
        "type": "GAME",
        "developers": [" A", None],
        "publishers": [" "],
    }
    games = [
        game(1, **COMPLETE_FIELDS),
        game(
            2,
            **COMPLETE_FIELDS | dirty_fields,
            positive_reviews=3,
            total_reviews=9,
            recommendation_score=140.0
        ),
        game(3, **COMPLETE_FIELDS, name=" ", type=None),
    ]
    result_df = quality.repair_and_quarantine_games(
        spark, tables(games=games), output_dir
    )
    assert collect_sorted_rows(result_df.drop("score_before", "score_after")) == [
        (1, "Game 1", "game", ["A"], ["B"], None, None, [], False),
        (2, "Two", "game", ["A"], None, 3, 100.0, list(REPAIRED_FIELDS), False),
        (3, "", None, ["A"], ["B"], None, None, ["name"], True),
    ]
    scores = collect_sorted_rows(result_df, "app_id", "score_before", "score_after")
    assert scores == [
        (1, 1, 1),
        pytest.approx((2, 1 - 1.4 / 3, 0.9)),
        pytest.approx((3, 0.2, 0.2)),
    ]
    assert stored("clean_games", "name", "genres") == [
        ("Game 1", ["Indie"]),
        ("Two", ["Indie"]),
    ]
    assert stored("quarantine_issues", "app_id", "rule") == [
        (3, "missing_required"),
        (3, "schema_invalid"),
    ]
    assert {(2, "publishers", '[" "]', None), (2, "total_reviews", "9", "3")} < set(
        stored("game_repairs")
    )


def test_scores_match_validator_and_repair_is_idempotent(
    spark, awkward_dir, output_dir
):
    result_df = quality.repair_and_quarantine_games(spark, awkward_dir, output_dir)
    validated_df = quality.validate_games(spark, awkward_dir)
    assert collect_sorted_rows(
        result_df, "app_id", "score_before"
    ) == collect_sorted_rows(validated_df, "app_id", "quality_score")
    warehouse = Warehouse(spark, output_dir)
    repaired_df = warehouse.read("clean_games").union(
        warehouse.read("quarantined_games")
    )
    assert repaired_df.columns == read_games(spark, awkward_dir).columns
    unchanged_df = repair_games(repaired_df, quality.DEFAULT_YEAR).filter(
        "size(repaired_fields) = 0"
    )
    assert collect_sorted_rows(
        unchanged_df, "app_id", "score_before"
    ) == collect_sorted_rows(result_df, "app_id", "score_after")
