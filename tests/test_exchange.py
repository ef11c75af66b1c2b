"""Tests for exports, imports, the document collection, the database copy and raw file ingestion.

The truncated files and the password are synthetic test data.
"""

import json
from pathlib import Path

import pytest
from ludolens.plans import collection, landing
from ludolens.sources.tables import read_games
from tests.support import at, details, game, collect_sorted_rows

EDGE_CASE_GAMES = [
    game(
        2**62,
        name=' 工房 "🎲"\n',
        developers=[None, "", "b", "a"],
        publishers=[],
        created_at=at(microseconds=1),
    ),
    game(1, name="", short_description="", is_free=False, total_reviews=3),
]


def test_response_files_are_ingested_once_and_feed_initial_collection(
    spark, output_dir, tmp_path, stored
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()

    def ingest_response(app_id):
        (landing_dir / f"app_{app_id}.json").write_text(details(0, app_id)["body"])
        return collect_sorted_rows(
            landing.land_json_files(
                spark, output_dir, "detail_payloads", str(landing_dir)
            ),
            "fetch_id",
        )

    landing.create_catalogue(spark, output_dir)
    assert (ingest_response(70), ingest_response(30)) == ([(1,)], [(2,)])
    collection.collect_new_games(spark, output_dir, output_dir)
    assert stored("games", "app_id", "name") == [(30, "Game 30"), (70, "Game 70")]

    row_counts = dict(collect_sorted_rows(landing.create_catalogue(spark, output_dir)))
    assert (
        row_counts["games"],
        row_counts["detail_payloads"],
        row_counts["request_log"],
    ) == (2, 2, 0)
    assert ("Sony", True, False) in stored("major_companies")
