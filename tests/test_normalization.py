"""Tests for migration outputs and surrogate key stability."""

import pytest
from pyspark.sql import functions as F

from ludolens.functions.dates import timestamp_literal
from ludolens.operators.normalization import model
from ludolens.plans import normalization
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse, Write
from tests.support import START, Stopped, make_export_file, game, collect_sorted_rows


@pytest.fixture
def catalogue(tables):
    return tables(
        games=[
            game(
                1,
                genres=["RPG", "Indie", "RPG"],
                developers=["Giant", "Small"],
                publishers=["Giant"],
            ),
            game(
                2, genres=["", "RPG"], developers=[None, "Small"], categories=["Co-op"]
            ),
        ],
        major_companies=[
            {"name": "Giant", "major_developer": True, "major_publisher": False}
        ],
    )


def test_migration_writes_dimension_and_bridge_tables_and_registers_views(
    spark, catalogue, output_dir, stored
):
    normalization.migrate_to_normalized(spark, catalogue, output_dir)
    assert stored("genres", "id", "name") == [(1, "Indie"), (2, "RPG")]
    assert stored("developers", "name", "is_indie") == [
        ("Giant", False),
        ("Small", True),
    ]
    assert stored("publishers", "name", "is_major") == [("Giant", False)]
    assert stored("game_genres") == [(1, 1, False), (1, 2, True), (2, 2, False)]
    assert stored("game_categories") == [(2, 1)]

    columns = ("app_id", "primary_genre", "primary_developer", "developer_is_indie")
    expected = [(1, "RPG", "Giant", False), (2, None, None, None)]
    assert collect_sorted_rows(spark.table("game_analysis_view"), *columns) == expected
    assert collect_sorted_rows(
        spark.table("genre_stats_view"), "genre", "game_count"
    ) == [("Indie", 1), ("RPG", 2)]
    assert collect_sorted_rows(
        spark.table("market_stats_view"), "game_count", "indie_count"
    ) == [(2, 1)]
    assert (
        collect_sorted_rows(
            normalization.game_analysis_view(spark, output_dir), *columns
        )
        == expected
    )


def test_migration_is_append_only_and_idempotent(
    spark, catalogue, tables, output_dir, stored
):
    def run_migration():
        normalization.migrate_to_normalized(spark, catalogue, output_dir)
        return {table: stored(table) for table in model.MODEL_TABLES}

    first = run_migration()
    tables(games=[game(3, genres=["Puzzle", "Action", "RPG"])])
    second = run_migration()
    assert all(set(first[table]) <= set(second[table]) for table in first)
    assert second["genres"] == [
        (1, "Indie", 1),
        (2, "RPG", 1),
        (3, "Action", 2),
        (4, "Puzzle", 2),
    ]
    assert second["game_genres"][3:] == [(3, 2, False), (3, 3, False), (3, 4, True)]
    assert run_migration() == second


def test_changed_genres_add_links_without_second_primary(
    spark, catalogue, output_dir, stored
):
    games_df = read_games(spark, catalogue)
    warehouse = Warehouse(spark, output_dir)
    normalization.migrate(warehouse, games_df)
    normalization.migrate(warehouse, games_df.withColumn("genres", F.lit(["Sports"])))
    assert [link for link in stored("game_genres") if link[1] == 3] == [
        (1, 3, False),
        (2, 3, True),
    ]


def test_orphan_links_are_detected_and_block_migration(spark, catalogue, output_dir):
    games_df = read_games(spark, catalogue)
    warehouse = Warehouse(spark, output_dir)
    tables = normalization.migrate(warehouse, games_df)
    corrupted_tables = warehouse.save(
        Write("genres", tables["genres"].filter("name = 'Indie'")),
        Write("games_normalized", tables["games_normalized"].filter("app_id = 1")),
    )
    assert collect_sorted_rows(model.find_orphan_links(tables | corrupted_tables)) == [
        ("games_normalized", 2, 3),
        ("genres", 2, 2),
    ]
    with pytest.raises(ValueError, match="point at nothing"):
        normalization.migrate(warehouse, games_df.limit(0))


def test_rebuild_replaces_all_tables_atomically(
    spark, catalogue, output_dir, stored, stop_at_commit
):
    normalization.migrate_to_normalized(spark, catalogue, output_dir)
    stop_at_commit(1)
    with pytest.raises(Stopped):
        normalization.rebuild_indie_normalized(spark, catalogue, output_dir)
    assert stored("game_categories") == [(2, 1)]

    normalization.rebuild_indie_normalized(spark, catalogue, output_dir)
    assert stored("game_categories") == stored("categories") == []
    assert stored("game_genres") == [(1, 1, False), (1, 2, False)]
    assert Warehouse(spark, output_dir).mark("rebuilt_rows") == {
        "games_normalized": 1,
        "game_genres": 2,
    }


def test_refresh_sets_updated_at_on_upserted_rows_and_is_idempotent(
    spark, tables, output_dir, stored
):
    old_export = make_export_file(1, game(1, name="Old", price_final=100), game(2))
    data_dir = tables(
        games=[game(1, name="New", price_final=200), game(3)], export_files=[old_export]
    )

    def run_refresh():
        normalization.refresh_normalized_games(
            spark, data_dir, output_dir, as_of="2025-06-21"
        )
        return Warehouse(spark, output_dir).read("games_normalized")

    first_run_df = run_refresh()
    assert collect_sorted_rows(first_run_df, "app_id", "name", "price_final") == [
        (1, "New", 100),
        (2, "Game 2", None),
        (3, "Game 3", None),
    ]
    assert collect_sorted_rows(
        first_run_df.filter(F.col("updated_at") == timestamp_literal("2025-06-21")),
        "app_id",
    ) == [(1,), (3,)]
    assert stored("games_normalized", "app_id", "updated_at")[1] == (2, START)
    assert collect_sorted_rows(run_refresh()) == collect_sorted_rows(first_run_df)


def test_migration_after_refresh_adds_links_without_duplicating_games(
    spark, catalogue, output_dir, stored
):
    normalization.refresh_normalized_games(spark, catalogue, output_dir)
    normalization.incremental_migration(spark, catalogue, output_dir)
    assert stored("games_normalized", "app_id") == [(1,), (2,)]
    assert stored("game_categories") == [(2, 1)]
    assert stored("developers", "name", "is_indie", "first_run") == [
        ("Giant", False, 2),
        ("Small", True, 2),
    ]
