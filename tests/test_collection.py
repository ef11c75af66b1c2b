"""Tests for the collection jobs' rules, stored output, idempotency and failure recovery.

The malformed response bodies in this module are synthetic.
"""

import json
from collections import Counter

import pytest

from ludolens.functions.indie import CollectorRules
from ludolens.operators.collection.screening import sample_candidates
from ludolens.plans import collection
from ludolens.sources.responses import ID_KEY_SETTING
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse
from tests.support import (
    START,
    Stopped,
    make_app_list,
    at,
    details,
    create_dataframe,
    game,
    make_response,
    reviews,
    collect_sorted_rows,
)

# For each collector rule, the minimal overrides to an indie game that make that rule determine its classification.
OVERRIDES_BY_RULE = {
    "incomplete": {"store_appid": 0},
    "no_genres": {"genres": []},
    "no_developers": {"developers": [], "genres": ["Indie", "RPG"]},
    "excluded_name": {"name": "Demon Hunt"},
    "not_game": {"type": "GAME"},
    "major_publisher": {"publishers": ["Team North"]},
    "indie_genre": {"developers": None, "genres": ["RPG", None, "INDEPENDENT"]},
    "indie_category": {"genres": ["RPG"], "categories": ["Indie Spotlight"]},
    "self_published": {
        "genres": ["RPG"],
        "developers": ["A", "B", "C"],
        "publishers": ["C", "B", "A", "A"],
    },
    "small_team": {"genres": ["RPG"], "developers": ["A", "B"]},
    "large_team": {"genres": ["RPG"], "developers": ["A", "B", "C"]},
}
ACCEPTING_RULES = ("indie_genre", "indie_category", "self_published", "small_team")


def test_each_rule_classifies_matching_payload(spark, tables):
    payloads = [
        details(app_id, app_id, **fields)
        for app_id, fields in enumerate(OVERRIDES_BY_RULE.values(), start=1)
    ]
    classified_df = collection.classify_indie_payloads(
        spark, tables(detail_payloads=payloads)
    )
    assert collect_sorted_rows(classified_df) == [
        (app_id, rule in ACCEPTING_RULES, rule)
        for app_id, rule in enumerate(OVERRIDES_BY_RULE, start=1)
    ]


def test_publishers_can_be_matched_as_whole_words(spark, tables):
    data_dir = tables(
        detail_payloads=[
            details(1, 1, publishers=["Team North"]),
            details(2, 2, publishers=["EA Play"]),
        ]
    )
    classified_df = collection.classify_indie_payloads(
        spark, data_dir, CollectorRules(whole_words=True)
    )
    assert collect_sorted_rows(classified_df, "app_id", "is_indie") == [
        (1, True),
        (2, False),
    ]


def test_app_id_key_is_configurable(spark, tables):
    data_dir = tables(detail_payloads=[details(1, 1, store_appid=None, shop_id=1)])
    session = spark.newSession()
    session.conf.set(ID_KEY_SETTING, "shop_id")
    assert collect_sorted_rows(
        collection.classify_indie_payloads(spark, data_dir), "rule"
    ) == [("incomplete",)]
    assert collect_sorted_rows(
        collection.classify_indie_payloads(session, data_dir), "rule"
    ) == [("indie_genre",)]


def test_invalid_responses_are_quarantined_with_reason(
    spark, tables, output_dir, stored
):
    valid_response = details(0, 1)
    cases = [
        ("failed_call", valid_response["body"], None),
        ("invalid_json", valid_response["body"][:-1], 200),
        ("invalid_json", valid_response["body"] + " and more", 200),
        ("invalid_json", valid_response["body"].replace('"', "'"), 200),
        ("invalid_json", None, 200),
        ("refused", {"1": {"success": False}}, 200),
        ("no_content", {"1": {"success": True, "data": {}}}, 200),
    ]
    invalid_responses = [
        make_response(fetch_id, 1, body, status=status)
        for fetch_id, (_, body, status) in enumerate(cases, start=1)
    ]
    flattened_df = collection.flatten_game_payloads(
        spark,
        tables(
            detail_payloads=[
                valid_response,
                valid_response,
                *invalid_responses,
                *invalid_responses,
            ]
        ),
        output_dir,
    )
    assert collect_sorted_rows(flattened_df, "fetch_id") == [(0,)]
    assert stored("rejected_details", "fetch_id", "problem") == list(
        enumerate((case[0] for case in cases), start=1)
    )


def test_malformed_pages_are_quarantined(spark, tables, output_dir, stored):
    malformed_pages = [
        {"list_id": list_id, "fetched_at": START, "body": body}
        for list_id, body in ((2, '{"app'), (3, "{}"))
    ]
    screened_df = collection.screen_app_list(
        spark,
        tables(app_lists=[make_app_list(1, [5, 0, -1]), *malformed_pages]),
        output_dir,
    )
    assert collect_sorted_rows(screened_df) == [(5, "Game 5", False)]
    assert stored("rejected_pages") == [(2, "invalid_json"), (3, "unknown_shape")]


@pytest.fixture
def fetched(tables):
    """Write inputs where app 1 is stored, 2 and 3 are new, 4 is no longer indie, and 5 is new but not on the app list."""
    return tables(
        games=[game(1, price_final=100, total_reviews=5)],
        game_reviews=[{"id": 40, "app_id": 1}],
        app_lists=[make_app_list(1, [1, 2, 3, 4, 6])],
        detail_payloads=[
            details(
                1,
                1,
                name="Renamed",
                price_overview={"final": 999},
                detailed_description="Longer",
            ),
            details(2, 2, name="Draft", price_overview={"final": "500"}),
            details(
                3,
                2,
                at(hours=1),
                name="Final",
                price_overview={"final": 700},
                categories=["Co-op"],
            ),
            details(4, 3),
            details(5, 4),
            details(6, 4, type="dlc"),
            details(7, 5),
            details(8, 7, name=None),
        ],
        review_payloads=[
            reviews(1, 2, 9, 1, at(hours=1)),
            reviews(2, 2, 3),
            reviews(3, 1, 7),
            reviews(3, 1, 7),
        ],
    )


def test_collect_new_games_inserts_full_rows_and_snapshots_once(
    spark, fetched, output_dir, stored
):
    assert collect_sorted_rows(
        collection.collect_new_games(spark, fetched, output_dir), "app_id"
    ) == [(2,), (3,), (5,)]
    assert collection.collect_new_games(spark, fetched, output_dir).isEmpty()
    assert stored("games")[0] == collect_sorted_rows(read_games(spark, fetched))[0]
    assert stored(
        "games", "app_id", "name", "categories", "total_reviews", "created_at"
    )[1:] == [
        (2, "Final", ["Co-op"], 10, at(hours=1)),
        (3, "Game 3", [], None, START),
        (5, "Game 5", [], None, START),
    ]
    assert stored("game_reviews", "id", "app_id", "total_positive") == [
        (40, 1, None),
        (41, 2, 9),
    ]


def test_nightly_run_resumes_after_interruption_between_stages(
    spark, fetched, output_dir, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(Stopped):
        collection.collect_and_migrate(spark, fetched, output_dir)
    assert "games_normalized" not in Warehouse(spark, output_dir)

    row_counts = dict(
        collect_sorted_rows(collection.collect_and_migrate(spark, fetched, output_dir))
    )
    dimension_counts = {"genres": 1, "developers": 1, "publishers": 0, "categories": 1}
    bridge_counts = {
        "game_genres": 3,
        "game_developers": 2,
        "game_publishers": 0,
        "game_categories": 1,
    }
    assert row_counts == {
        "games": 3,
        "games_normalized": 3,
        "game_reviews": 2,
        **dimension_counts,
        **bridge_counts,
    }
    assert (
        dict(
            collect_sorted_rows(
                collection.collect_and_migrate(spark, fetched, output_dir)
            )
        )
        == row_counts
    )


def test_nightly_run_rejects_catalogue_with_missing_columns(
    spark, tmp_path, output_dir
):
    spark.range(1).toDF("app_id").write.parquet(str(tmp_path / "games.parquet"))
    with pytest.raises(ValueError, match="lacks the columns name"):
        collection.collect_and_migrate(spark, str(tmp_path), output_dir)


def test_run_summary_counts_each_candidate_once(spark, fetched):
    assert collect_sorted_rows(collection.collection_run_summary(spark, fetched)) == [
        (5, 1, 1, 1, 2, 50.0, [2, 3])
    ]


def test_upsert_updates_text_and_reviews_but_preserves_prices(
    spark, fetched, output_dir, stored
):
    merged_df = collection.upsert_games(spark, fetched, output_dir)
    assert collect_sorted_rows(
        merged_df, "app_id", "action", "name", "price_final", "total_reviews"
    )[:2] == [
        (1, "updated", "Renamed", 100, 7),
        (2, "inserted", "Final", 500, 10),
    ]
    assert stored("games", "app_id", "detailed_description", "developers")[0] == (
        1,
        "Longer",
        None,
    )
    assert stored("rejected_details", "app_id", "problem") == [(7, "missing_name")]

    first_run_rows = stored("games")
    collection.upsert_games(spark, fetched, output_dir)
    assert stored("games") == first_run_rows


def test_interrupted_upsert_leaves_catalogue_unchanged(
    spark, fetched, output_dir, stored, stop_at_commit
):
    collection.collect_new_games(spark, fetched, output_dir)
    original_rows = stored("games")
    stop_at_commit(1)
    with pytest.raises(Stopped):
        collection.upsert_games(spark, fetched, output_dir)
    assert stored("games") == original_rows


def test_appends_one_review_snapshot_per_fetch_for_existing_games(
    spark, fetched, tables, output_dir, stored
):
    collection.append_review_snapshots(spark, fetched, output_dir)
    tables(review_payloads=[reviews(4, 1, 7)])
    assert collect_sorted_rows(
        collection.append_review_snapshots(spark, fetched, output_dir), "fetch_id"
    ) == [(4,)]
    assert stored("game_reviews", "id", "fetch_id", "total_positive") == [
        (40, None, None),
        (41, 3, 7),
        (42, 4, 7),
    ]
    assert stored("rejected_reviews", "fetch_id", "problem") == [
        (1, "unknown_app"),
        (2, "unknown_app"),
    ]


def test_candidate_sampling_depends_on_seed_but_not_partitioning(
    spark, tables, settings
):
    titles = ["Pixel Run", "Harbor", None, "Harbor DLC"]
    apps = [{"appid": 200 - index, "name": titles[index % 4]} for index in range(205)]
    pages = [
        {
            "list_id": start,
            "fetched_at": START,
            "body": json.dumps({"applist": {"apps": apps[start : start + 60]}}),
        }
        for start in range(0, 205, 50)
    ]
    data_dir = tables(files=3, app_lists=pages)

    def collect_sample(**options):
        return collect_sorted_rows(
            collection.sample_collection_candidates(spark, data_dir, **options)
        )

    candidates = collect_sample(likely=3, others=20)
    assert [position for position, _, _ in candidates] == list(range(1, 24))
    assert {app_id for _, app_id, likely_indie in candidates if likely_indie} == {
        200,
        196,
        192,
    }
    sampled_ids = {app_id for _, app_id, likely_indie in candidates if not likely_indie}
    assert len(sampled_ids) == 20 and all(
        app_id > 0 and app_id % 4 in (2, 3) for app_id in sampled_ids
    )
    assert len(collect_sample()) == 150
    assert collect_sample(likely=3, others=20, seed=1) != candidates
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sample(likely=3, others=20) == candidates


def test_candidate_sampling_is_uniform(spark):
    rows = [(app_id, 1, app_id, False) for app_id in range(10_000)]
    screened_df = create_dataframe(
        spark, "app_id bigint, list_id bigint, position int, likely_indie boolean", rows
    )
    sampled_rows = collect_sorted_rows(
        sample_candidates(screened_df, likely=0, others=2000, seed=0), "app_id"
    )
    decile_counts = Counter(app_id // 1000 for (app_id,) in sampled_rows)
    assert len(decile_counts) == 10 and all(
        150 < count < 250 for count in decile_counts.values()
    )
