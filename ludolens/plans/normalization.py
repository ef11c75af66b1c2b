"""Normalisation jobs: migrate the denormalised catalogue to the normalised tables and register views over them."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.dates import timestamp_literal
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.operators.collection import exchange
from ludolens.operators.collection.collector import REVIEW_COLUMN_MAPPING
from ludolens.operators.core.joins import lookup_join
from ludolens.operators.core.merge import upsert
from ludolens.operators.core.reshape import count_table_rows, union_all
from ludolens.operators.normalization import model as normalized
from ludolens.operators.normalization import views
from ludolens.operators.normalization.model import BRIDGE_TABLES, MODEL_TABLES, Model
from ludolens.plans import DEFAULT_AS_OF
from ludolens.plans.inputs import read_exports
from ludolens.session import materialize_all
from ludolens.sources.exports import explode_export_entries
from ludolens.sources.rejects import filter_valid
from ludolens.sources.tables import Workspace, has_table, read_games, read_table
from ludolens.sources.warehouse import (
    Commit,
    Warehouse,
    Write,
    append,
    replace,
    write_labelled_table,
)

log = logging.getLogger(__name__)


def build_games_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the normalised games table, with the indie flag and parsed release date."""
    games = normalized.normalize_games(read_games(spark, data_dir))
    source_columns = (
        "app_id",
        "name",
        "type",
        "is_free",
        "price_final",
        "total_reviews",
        "release_date_text",
    )
    return games.select(*source_columns, "release_date", "is_indie", "created_at")


def build_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre, developer, publisher and category dimensions with dense surrogate keys and company flags."""
    dimensions = normalized.assign_ids(
        normalized.extract_name_links(read_games(spark, data_dir))
    )
    flagged_dimensions = normalized.with_company_flags(
        dimensions, read_table(spark, data_dir, "major_companies")
    )
    return flagged_dimensions.select("dimension", "name", "id", "is_indie", "is_major")


def build_game_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge rows linking games to genres, developers, publishers and categories, flagging primary links."""
    links = normalized.extract_name_links(read_games(spark, data_dir))
    return union_all(
        normalized.build_bridge_rows(links, normalized.assign_ids(links)).values()
    )


def read_stored_model(warehouse: Warehouse) -> Model | None:
    """Read the normalised tables from the warehouse, or return None if any is missing."""
    if all(table in warehouse for table in MODEL_TABLES):
        return {table: warehouse.read(table) for table in MODEL_TABLES}
    return None


def _get_rows_to_insert(
    warehouse: Warehouse, games: DataFrame, major_companies: DataFrame | None, run: int
) -> Model:
    if stored_model := read_stored_model(warehouse):
        return normalized.find_missing_rows(games, major_companies, stored_model, run)
    model = normalized.build_full_model(games, major_companies, run)
    if "games_normalized" not in warehouse:
        return model
    # An earlier refresh created the games table without the dimension or bridge tables.
    new_games = normalized.find_missing_games(
        model["games_normalized"], warehouse.read("games_normalized")
    )
    return {**model, "games_normalized": new_games}


def _backfill_rebuilt_model(
    commit: Commit,
    stored_model: Model,
    games: DataFrame,
    major_companies: DataFrame | None,
    run: int,
) -> Model:
    """Backfill primary links and company flags; ``model_is_rebuilt`` stays set until all games have them."""
    tables = normalized.backfill_indie_model(games, major_companies, stored_model, run)
    written = commit.write(
        append("games_normalized", tables.pop("games_normalized")), *replace(**tables)
    )
    unmatched_games = stored_model["games_normalized"].join(
        games, "app_id", "left_anti"
    )
    commit.set_mark(
        "model_is_rebuilt", major_companies is None or not unmatched_games.isEmpty()
    )
    return written


def migrate(
    warehouse: Warehouse,
    games: DataFrame,
    major_companies: DataFrame | None = None,
    run: int | None = None,
) -> dict[str, DataFrame]:
    """Insert missing rows into the warehouse's normalised tables, then validate and return the tables.

    All nine tables are committed atomically, and only if every bridge row references an existing game and dimension
    row. New dimension rows record the ``run`` that added them (default: last run + 1). Surrogate keys never change.
    """
    run = run or warehouse.mark("migration_run", 0) + 1
    with warehouse.commit() as commit:
        # Existing bridge rows only need revalidation if another job has modified the tables since the last check.
        is_verified = commit.fingerprint(MODEL_TABLES) == warehouse.mark(
            "verified_model"
        )
        if warehouse.mark("model_is_rebuilt"):
            written = _backfill_rebuilt_model(
                commit, read_stored_model(warehouse), games, major_companies, run
            )
        else:
            inserts = _get_rows_to_insert(warehouse, games, major_companies, run)
            written = commit.write(
                *(append(table, df) for table, df in inserts.items())
            )
        model = {table: commit.read(table) for table in MODEL_TABLES}
        orphans = normalized.find_orphan_links(
            model | {table: written[table] for table in BRIDGE_TABLES if is_verified}
        )
        if orphans.count():
            raise ValueError(
                f"The migration would leave links that point at nothing, such as {orphans.take(5)}."
            )
        commit.set_mark("verified_model", commit.fingerprint(MODEL_TABLES))
        commit.set_mark("migration_run", max(run, warehouse.mark("migration_run", 0)))
    return model


def migrate_to_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the catalogue to the normalised tables, register the three views, and return row counts per table."""
    workspace = Workspace(spark, data_dir, output_dir)
    games = workspace.current("games")
    model = migrate(workspace, games, workspace.current("major_companies"))
    register_views(model)
    return count_table_rows(
        {
            "games": games,
            **model,
            "indie_games": model["games_normalized"].filter("is_indie"),
        }
    )


def incremental_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_before: datetime | str = "2025-01-01",
) -> DataFrame:
    """Migrate the games created before ``first_run_before``, then all games, preserving existing surrogate keys.

    Returns each dimension value with its id, the run that added it and its game count.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    games = workspace.current("games")
    companies = (
        workspace.current("major_companies")
        if has_table(spark, data_dir, "major_companies")
        else None
    )
    migrate(
        workspace,
        games.filter(F.col("created_at") < timestamp_literal(first_run_before)),
        companies,
        run=1,
    )
    model = migrate(workspace, games, companies, run=2)
    game_counts = (
        normalized.union_bridges(model)
        .groupBy("dimension", F.col("name_id").alias("id"))
        .count()
    )
    dimensions = normalized.union_dimensions(model).join(
        game_counts, ["dimension", "id"], "left"
    )
    return dimensions.select(
        "dimension", "name", "id", "first_run", fill_null("count", 0).alias("games")
    )


def rebuild(commit: Commit, games: DataFrame) -> dict[str, DataFrame]:
    """Overwrite all normalised tables using only the indie games, and return the new tables."""
    model = commit.write(*replace(**normalized.build_indie_model(games)))
    counts = dict(
        count_table_rows(
            {table: model[table] for table in ("games_normalized", "game_genres")}
        ).collect()
    )
    commit.set_mark("migration_run", 1)
    commit.set_mark("model_is_rebuilt", True)
    commit.set_mark("rebuilt_rows", counts)
    log.info(
        "Rebuilt %(games_normalized)d games with %(game_genres)d genre links.", counts
    )
    return model


def rebuild_indie_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the normalised tables for indie games only, and return the bridge rows with dimension names."""
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.commit() as commit:
        model = rebuild(commit, workspace.current("games"))
    dimensions = normalized.union_dimensions(model).select(
        "dimension", F.col("id").alias("name_id"), "name"
    )
    links = lookup_join(
        normalized.union_bridges(model), dimensions, ["dimension", "name_id"]
    )
    return links.select("dimension", "app_id", "name_id", "name")


def refresh_normalized_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the catalogue into ``games_normalized``, updating only the names and review counts of existing games.

    If the table does not exist, it is first bootstrapped from the export files. Inserted and updated rows have
    ``updated_at`` set to ``as_of``, and each row's ``action`` is stored separately in ``games_normalized_actions``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = "games_normalized"
    if table not in workspace:
        entries = filter_valid(
            exchange.validate_entries(
                explode_export_entries(read_exports(spark, data_dir))
            )
        )
        workspace.save(
            Write(table, normalized.normalize_games(exchange.entries_to_games(entries)))
        )
    incoming = normalized.normalize_games(workspace.current("games")).withColumn(
        "updated_at", timestamp_literal(as_of)
    )
    existing = workspace.read(table).select(*incoming.columns)
    merged = upsert(
        existing, incoming, "app_id", ["name", *REVIEW_COLUMN_MAPPING, "updated_at"]
    )
    with workspace.commit() as commit:
        written = write_labelled_table(commit, table, merged, "action")
    return written.select(
        "app_id",
        "action",
        "name",
        "type",
        "is_free",
        "price_final",
        *REVIEW_COLUMN_MAPPING,
    )


def register_views(model: Model) -> None:
    """Register the analysis, market and genre views of the model as temporary views."""
    _register_view(views.build_game_analysis(model), "game_analysis_view")
    _register_view(views.compute_market_stats(model), "market_stats_view")
    _register_view(views.genre_stats(model), "genre_stats_view")


def game_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``game_analysis_view``: one row per game with its primary dimension names, rating and price category."""
    model = _model(spark, data_dir, views.PRIMARY_COLUMNS)
    return _register_view(
        views.build_game_analysis(model), "game_analysis_view"
    ).select(
        "app_id",
        "name",
        "price_usd",
        "platform_count",
        "rating",
        "is_indie",
        "primary_genre",
        "primary_developer",
        "developer_is_indie",
        "primary_publisher",
        "price_category",
    )


def genre_and_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``genre_stats_view`` and ``market_stats_view``, and return their union with a ``scope`` column."""
    model = _model(spark, data_dir, ["genres"])
    genre_stats = _register_view(views.genre_stats(model), "genre_stats_view")
    market_stats = _register_view(
        views.compute_market_stats(model), "market_stats_view"
    )
    market_stats = market_stats.select(
        *alias_columns(scope=F.lit("market"), genre=F.lit("")), "*"
    )
    return genre_stats.select(F.lit("genre").alias("scope"), "*").unionByName(
        market_stats
    )


def alphabetical_genre_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``alphabetical_genre_view``, which uses each app's alphabetically first genre as its primary genre.

    Also registers the top ten genres by rated game count as ``alphabetical_genre_leaders``.
    """
    analysis = _register_view(
        views.build_alphabetical_analysis(read_games(spark, data_dir)),
        "alphabetical_genre_view",
    )
    _register_view(views.most_rated_genres(analysis), "alphabetical_genre_leaders")
    return analysis


def alphabetical_genre_leaders(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Count rated games by their alphabetically first genre, and return the top ``k`` with mean rating and price."""
    return views.most_rated_genres(
        views.build_alphabetical_analysis(read_games(spark, data_dir)), k
    )


def _model(spark: SparkSession, data_dir: str, dimensions: Collection[str]) -> Model:
    """Read the normalised tables if ``data_dir`` is a migrated warehouse; otherwise build the required ones."""
    if stored_model := read_stored_model(Warehouse(spark, data_dir)):
        return stored_model
    companies = (
        read_table(spark, data_dir, "major_companies")
        if "developers" in dimensions
        else None
    )
    model = normalized.build_full_model(
        read_games(spark, data_dir), companies, dimensions=dimensions
    )
    bridges = {table: df for table, df in model.items() if table.startswith("game_")}
    return {
        **model,
        **dict(zip(bridges, materialize_all(*bridges.values()), strict=True)),
    }


def _register_view(rows: DataFrame, view_name: str) -> DataFrame:
    rows.createOrReplaceTempView(view_name)
    return rows
