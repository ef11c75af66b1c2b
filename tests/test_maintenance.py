"""End-to-end test of the import, batch and streaming collectors, and migration on a shared catalogue."""

import pytest
from pyspark.errors import StreamingQueryException

from ludolens.plans.maintenance import maintain_shared_catalogue
from tests.support import (
    Stopped,
    make_app_list,
    at,
    details,
    make_export_file,
    game,
    reviews,
    collect_sorted_rows,
)


def test_resumes_after_interruptions_and_populates_games_history_and_model(
    spark, tables, output_dir, stored, stop_at_commit
):
    imported_game = game(
        3,
        genres=["RPG", "Indie"],
        developers=["Giant", "Small"],
        publishers=["", "Giant"],
    )
    data_dir = tables(
        games=[
            game(
                1, genres=["Racing"], type="dlc", publishers=["Giant"], total_reviews=4
            ),
            game(2),
        ],
        game_reviews=[{"id": 1, "app_id": 1}, {"id": 2, "app_id": 2}],
        export_files=[make_export_file(1, imported_game, game(6, genres=["Sports"]))],
        app_lists=[make_app_list(1, [3, 4])],
        detail_payloads=[
            details(
                fetch_id,
                3 + fetch_id // 2,
                at(hours=fetch_id),
                name=["Early", "Late"][fetch_id % 2],
            )
            for fetch_id in range(6)
        ],
        review_payloads=[
            reviews(1, 4, 1),
            reviews(2, 4, 8, 2),
            reviews(3, 5, 7),
            reviews(3, 5, 7),
            reviews(4, 3, 9),
        ],
        major_companies=[
            {"name": "Giant", "major_developer": True, "major_publisher": True}
        ],
    )
    # Interrupt successive runs in the batch collector, the streaming collector and the migration.
    for commit_number in (2, 2, 3):
        stop_at_commit(commit_number)
        with pytest.raises((Stopped, StreamingQueryException)):
            maintain_shared_catalogue(spark, data_dir, output_dir)

    assert collect_sorted_rows(
        maintain_shared_catalogue(spark, data_dir, output_dir)
    ) == [
        (1, "kept", "Game 1", None, None, 4, 1, "Racing", None, "Giant", None, True),
        (
            3,
            "imported",
            "Game 3",
            None,
            None,
            None,
            0,
            "RPG",
            "Giant",
            None,
            False,
            None,
        ),
        (4, "batch", "Late", 8, 2, 10, 1, "Indie", "Studio", None, True, None),
        (5, "stream", "Early", 7, 0, 7, 1, "Indie", "Studio", None, True, None),
        (
            6,
            "imported",
            "Game 6",
            None,
            None,
            None,
            0,
            "Sports",
            None,
            None,
            None,
            None,
        ),
    ]
    assert stored("game_reviews", "id", "app_id") == [(1, 1), (2, 2), (3, 4), (4, 5)]
    assert stored("genres", "id", "name") == [
        (1, "Indie"),
        (2, "RPG"),
        (3, "Racing"),
        (4, "Sports"),
    ]
    assert stored("developers") == [
        (1, "Giant", False, 1),
        (2, "Small", True, 1),
        (3, "Studio", True, 2),
    ]
