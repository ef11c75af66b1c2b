"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ludolens.plans.batches import collect_until_target
from ludolens.plans.collection import upsert_games
from ludolens.sources import files
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse, Write
from ludolens.streaming import catalogue, catalogue_sql, requests, requests_sql
from ludolens.streaming.runner import TriggerConfig
from tests.support import (
    Stopped,
    make_app_list,
    assert_matches_sql,
    at,
    details,
    game,
    make_request,
    reviews,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (catalogue.stream_collect_games, catalogue_sql.STREAM_COLLECT_GAMES),
        (
            catalogue.stream_refresh_review_totals,
            catalogue_sql.STREAM_REFRESH_REVIEW_TOTALS,
        ),
        (
            catalogue.stream_catalogue_freshness,
            catalogue_sql.STREAM_CATALOGUE_FRESHNESS,
        ),
        (
            requests.stream_request_window_stats,
            requests_sql.STREAM_REQUEST_WINDOW_STATS,
        ),
        (requests.stream_adaptive_rate_limit, requests_sql.STREAM_ADAPTIVE_RATE_LIMIT),
    ],
    ids=["games", "review totals", "freshness", "windows", "limits"],
)
def test_out_of_order_stream_matches_sql_after_restart(
    spark, awkward_dir, output_dir, stop_at_commit, job, statement
):
    trigger = TriggerConfig(files_per_batch=1)
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, awkward_dir, output_dir, trigger)
    assert_matches_sql(
        job(spark, awkward_dir, output_dir, trigger), statement, awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            requests.stream_request_window_stats,
            requests_sql.STREAM_REQUEST_WINDOW_STATS,
        ),
        (requests.stream_adaptive_rate_limit, requests_sql.STREAM_ADAPTIVE_RATE_LIMIT),
    ],
    ids=["windows", "limits"],
)
def test_hourly_partitioning_matches_sql_and_rejects_layout_change(
    spark, tables, output_dir, job, statement
):
    request_rows = [make_request(hour, at(hours=hour, minutes=1)) for hour in range(3)]
    job(
        spark,
        tables(request_log=request_rows),
        output_dir,
        layout=requests.PartitionLayout(60, 2),
    )
    data_dir = tables(
        request_log=[request_rows[2], make_request(9, at(minutes=59), success=False)]
    )
    with pytest.raises(ValueError, match="period_minutes"):
        job(spark, data_dir, output_dir, layout=requests.RUNNING_LAYOUT)
    assert_matches_sql(job(spark, data_dir, output_dir), statement, data_dir)


def test_warehouse_copy_without_checkpoint_is_rejected(
    spark, tables, output_dir, tmp_path
):
    data_dir = tables(games=[game(1)])
    catalogue.stream_catalogue_freshness(spark, data_dir, output_dir)
    copy_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="already taken"):
        catalogue.stream_catalogue_freshness(spark, data_dir, str(copy_dir))


def test_warehouse_managed_table_is_rejected_as_stream_source(spark, tables):
    data_dir = tables(games=[game(1)])
    Warehouse(spark, data_dir).save(Write("games", read_games(spark, data_dir)))
    with pytest.raises(ValueError, match="plain folder"):
        catalogue.stream_catalogue_freshness(spark, data_dir)


def test_batch_committed_before_crash_is_not_reapplied(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(games=[game(1, created_at=at())])
    original_publish = files.publish_text

    def publish_and_stop(*args):
        original_publish(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(files, "publish_text", publish_and_stop)
        catalogue.stream_catalogue_freshness(spark, data_dir, output_dir)
    freshness_df = catalogue.stream_catalogue_freshness(spark, data_dir, output_dir)
    assert collect_sorted_rows(freshness_df, "total_games", "last_day") == [(1, 1)]


def test_interval_trigger_processes_new_files_until_stopped(
    spark, tables, output_dir, stored
):
    data_dir = tables(games=[game(1)])
    trigger = TriggerConfig(interval="1 second")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Warehouse(spark, output_dir).mark("catalogue_freshness") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            catalogue.stream_catalogue_freshness, spark, data_dir, output_dir, trigger
        )
        try:
            wait_for_batch(0)
            tables(games=[game(2)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        collect_sorted_rows(future.result(), "total_games")
        == stored("catalogue_freshness", "total_games")
        == [(2,)]
    )


def test_freshness_is_relative_to_latest_record(spark, tables, output_dir):
    def run_batch(*games):
        freshness_df = catalogue.stream_catalogue_freshness(
            spark, tables(games=games), output_dir
        )
        return collect_sorted_rows(
            freshness_df, "total_games", "last_day", "last_week", "last_month"
        )[0]

    assert run_batch(game(1)) == (1, 0, 0, 0)
    assert run_batch(game(2, created_at=at())) == (2, 1, 1, 1)
    assert run_batch(
        game(3, created_at=at(days=30)), game(4, created_at=at(microseconds=-1))
    ) == (4, 1, 1, 2)


def test_late_response_with_earlier_event_time_replaces_collected_game(
    spark, tables, output_dir, stored
):
    tables(games=[game(9)], review_payloads=[reviews(1, 1, 4)])

    def run_batch(*payloads):
        collected_df = catalogue.stream_collect_games(
            spark, tables(detail_payloads=payloads), output_dir
        )
        return collect_sorted_rows(collected_df, "app_id", "fetch_id")

    assert run_batch(details(5, 1), details(6, 2)) == [(1, 5), (2, 6)]
    assert run_batch(
        details(7, 1, at(days=-3), name="Early"), details(8, 2, at(days=1), name="Late")
    ) == [(1, 7), (2, 6)]
    games = stored("games", "app_id", "name", "total_reviews")
    assert games == [(1, "Early", 4), (2, "Game 2", None), (9, "Game 9", None)]
    assert stored("game_reviews", "app_id", "total_reviews") == [(1, 4)]


def test_review_totals_batch_writes_deltas_without_rewriting_games(
    spark, tables, output_dir, stored
):
    tables(games=[game(app_id, price_final=app_id) for app_id in range(100)])

    def run_batch(*payloads):
        catalogue.stream_refresh_review_totals(
            spark, tables(review_payloads=payloads), output_dir, fold_after=2
        )
        games = collect_sorted_rows(
            read_games(spark, output_dir), "app_id", "price_final", "positive_reviews"
        )
        assert [row[:2] for row in games] == [(app_id, app_id) for app_id in range(100)]
        return {app_id: positive for app_id, _, positive in games if positive}, len(
            stored("review_total_updates")
        )

    assert run_batch(reviews(1, 7, 50)) == ({7: 50}, 1)
    games_dirs = Warehouse(spark, output_dir).folders("games")
    assert run_batch(reviews(2, 7, 20, fetched_at=at(days=-1))) == ({7: 50}, 2)
    assert run_batch(reviews(3, 8, 5)) == ({7: 50, 8: 5}, 2)
    assert Warehouse(spark, output_dir).folders("games") == games_dirs


def test_catalogue_upsert_merges_streamed_review_totals(
    spark, tables, output_dir, stored
):
    data_dir = tables(
        games=[game(1), game(2)], review_payloads=[reviews(1, 1, 5), reviews(2, 2, 6)]
    )
    catalogue.stream_refresh_review_totals(spark, data_dir, output_dir)
    upsert_games(
        spark,
        tables(detail_payloads=[details(1, 2)], review_payloads=[reviews(3, 2, 9)]),
        output_dir,
    )
    assert stored("games", "app_id", "positive_reviews") == [(1, 5), (2, 9)]


def test_game_collected_between_batches_gets_earlier_review_totals(
    spark, tables, output_dir, stored
):
    new_game_inputs = {
        "app_lists": [make_app_list(1, [2])],
        "detail_payloads": [details(1, 2)],
    }
    data_dir = tables(
        games=[game(1)], review_payloads=[reviews(1, 2, 8)], **new_game_inputs
    )
    catalogue.stream_refresh_review_totals(spark, data_dir, output_dir)
    collect_until_target(spark, data_dir, output_dir)
    assert stored("games", "app_id", "positive_reviews") == [(1, None), (2, 8)]
    catalogue.stream_refresh_review_totals(
        spark, tables(review_payloads=[reviews(2, 1, 3)]), output_dir
    )
    assert stored("games", "app_id", "positive_reviews") == [(1, 3), (2, 8)]


def test_late_arriving_failure_recomputes_subsequent_rate_limits(
    spark, tables, output_dir, stored
):
    def run_batch(*request_rows):
        history_df = requests.stream_adaptive_rate_limit(
            spark, tables(request_log=request_rows), output_dir
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                history_df.filter("collector_id = 1"),
                "minute_start",
                "old_limit",
                "new_limit",
            )
        ]

    request_rows = [make_request(day, at(days=day)) for day in range(3)]
    assert run_batch(*request_rows, make_request(9, at(), collector_id=2)) == [
        (100, 110),
        (110, 121),
        (121, 133),
    ]
    assert run_batch(make_request(3, at(days=1), success=False), request_rows[2]) == [
        (100, 110),
        (110, 88),
        (88, 96),
    ]
    assert run_batch(make_request(4, at(days=9)))[-1] == (96, 105)
    assert stored("current_limits") == [(1, 105), (2, 110)]


@pytest.mark.parametrize(
    ("job", "table", "rewritten"),
    [
        (requests.stream_request_window_stats, "request_windows", 1),
        (requests.stream_adaptive_rate_limit, "limit_history", 2),
    ],
    ids=["windows", "limits"],
)
def test_late_request_rewrites_only_affected_partitions(
    spark, tables, output_dir, job, table, rewritten
):
    def run_batch_and_list_dirs(*request_rows):
        job(spark, tables(request_log=request_rows), output_dir)
        return [
            set(Warehouse(spark, output_dir).folders(name))
            for name in (table, f"{table}_seen")
        ]

    dirs_before, seen_dirs_before = run_batch_and_list_dirs(
        *(
            make_request(i, at(days=i % 3, hours=9), collector_id=i // 3)
            for i in range(60)
        )
    )
    dirs_after, seen_dirs_after = run_batch_and_list_dirs(
        make_request(99, at(days=1, hours=5), success=False)
    )
    assert len(dirs_before) == len(dirs_after) == len(seen_dirs_after) == 12
    assert (len(dirs_after - dirs_before), len(seen_dirs_after - seen_dirs_before)) == (
        rewritten,
        1,
    )
