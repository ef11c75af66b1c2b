"""Check that the batch collector processes each candidate exactly once across interruptions."""

import pytest

from ludolens.plans import batches
from ludolens.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    make_app_list,
    details,
    game,
    reviews,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def listed(tables):
    """Write inputs for apps 1 to 10: 1 is already processed, 2 is stored, 3 is a DLC and 4 was never fetched."""
    return tables(
        games=[game(2)],
        app_lists=[make_app_list(1, range(1, 11))],
        collection_batches=[{"batch_id": 70, "app_ids": [1, 1, None]}],
        detail_payloads=[
            details(3, 3, type="dlc"),
            *(details(app_id, app_id) for app_id in (1, 2, *range(5, 11))),
        ],
        review_payloads=[reviews(1, 5, 8, 2)],
    )


def test_interrupted_run_resumes_from_last_commit(
    spark, listed, output_dir, stored, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(Stopped):
        batches.resume_batch_collection(
            spark, listed, output_dir, batch_size=4, batches_per_commit=1
        )
    assert stored("games", "app_id", "total_reviews") == [(2, None), (5, 10)]

    outcomes_df = batches.resume_batch_collection(
        spark, listed, output_dir, batch_size=4
    )
    assert collect_sorted_rows(outcomes_df) == [
        (2, "existing", 2),
        (3, "not_indie", 2),
        (4, "no_details", 2),
        (5, "collected", 2),
        *((app_id, "collected", 3) for app_id in range(6, 10)),
        (10, "collected", 4),
    ]
    assert stored("games", "app_id") == [(app_id,) for app_id in (2, *range(5, 11))]
    completed_batches = stored("collection_batches", "batch_id", "app_ids")
    assert completed_batches[1:] == [(71, [2, 3, 4, 5]), (72, [6, 7, 8, 9]), (73, [10])]
    assert stored("collection_totals") == [(9, 6)]
    assert stored("game_reviews", "id", "app_id", "total_reviews") == [(1, 5, 10)]


def test_commits_each_batch_separately_when_configured(spark, tables, output_dir):
    data_dir = tables(app_lists=[make_app_list(1, range(1, 21))])
    batches.resume_batch_collection(
        spark, data_dir, output_dir, batch_size=1, batches_per_commit=1
    )
    assert len(Warehouse(spark, output_dir).folders("batch_outcomes")) == 20


def test_collect_until_target_preserves_totals_and_is_idempotent_once_complete(
    spark, listed, output_dir, stored
):
    def run_collection(**options):
        return collect_sorted_rows(
            batches.collect_until_target(
                spark, listed, output_dir, target=4, batch_size=2, **options
            )
        )

    expected_progress = [
        (1, 2, 0, 2, 0, 0.0),
        (2, 2, 1, 4, 1, 25.0),
        (3, 2, 2, 6, 3, 75.0),
        (4, 2, 2, 8, 5, 125.0),
    ]
    assert run_collection(max_batches=2) == expected_progress[:2]
    assert run_collection() == expected_progress
    assert run_collection() == expected_progress
    assert stored("games", "app_id") == [(app_id,) for app_id in (2, *range(5, 10))]
    assert stored("games", "app_id", "total_reviews")[1:2] == stored(
        "game_reviews", "app_id", "total_reviews"
    )


def test_first_run_succeeds_without_checkpoint_or_review_tables(spark, tmp_path):
    rows = {"app_lists": [make_app_list(1, [1])], "detail_payloads": [details(1, 1)]}
    data_dir = write_tables(
        tmp_path,
        without=["collection_batches", "review_payloads", "game_reviews"],
        **rows
    )
    assert collect_sorted_rows(batches.resume_batch_collection(spark, data_dir)) == [
        (1, "collected", 1)
    ]
