"""Analytical views built on the normalised tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.indie import is_game
from ludolens.functions.lists import distinct_names
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.platforms import known_platform_count
from ludolens.functions.pricing import (
    DASHBOARD_TIERS,
    VIEW_CATEGORIES,
    cents_to_dollars,
)
from ludolens.functions.ratings import rating_of_total
from ludolens.operators.core.joins import lookup_join
from ludolens.operators.core.ranking import top_k
from ludolens.operators.normalization.model import DIMENSIONS, Model
from ludolens.session import run_concurrently

# For each dimension with a primary name, maps its table's columns to their aliases in the analysis view.
PRIMARY_COLUMNS = {
    "genres": {"name": "primary_genre"},
    "developers": {"name": "primary_developer", "is_indie": "developer_is_indie"},
    "publishers": {"name": "primary_publisher", "is_major": "publisher_is_major"},
}


def with_primary_names(apps: DataFrame, model: Model) -> DataFrame:
    """Add each app's primary genre, developer and publisher, along with the developer and publisher flags."""

    def get_primary_names(dimension: str) -> DataFrame:
        join_key = DIMENSIONS[dimension]
        aliases = PRIMARY_COLUMNS[dimension]
        links = (
            model[f"game_{dimension}"]
            .filter("is_primary")
            .select(F.col("game_id").alias("app_id"), join_key)
        )
        names = (
            model[dimension]
            .select("id", *aliases)
            .withColumnsRenamed({"id": join_key, **aliases})
        )
        return lookup_join(links, names, [join_key]).drop(join_key)

    for names in run_concurrently(
        apps.sparkSession, get_primary_names, PRIMARY_COLUMNS
    ):
        apps = apps.join(names, "app_id", "left")
    return apps


def build_game_analysis(model: Model) -> DataFrame:
    """Return one row per game with its normalised columns, primary names, rating and price category."""
    games = model["games_normalized"].filter(is_game()).drop("detailed_description")
    return with_primary_names(games, model).withColumns(
        {
            "price_usd": cents_to_dollars("price_final"),
            "platform_count": known_platform_count(),
            "rating": rating_of_total(),
            "price_category": VIEW_CATEGORIES.label("price_final", free="is_free"),
        }
    )


def _game_metrics() -> list[Column]:
    def mask_non_games(value: Column) -> Column:
        return F.when(is_game(), value)

    return alias_columns(
        game_count=F.count("*"),
        indie_count=F.count_if(mask_non_games(F.col("is_indie"))),
        free_count=F.count_if(mask_non_games(F.col("is_free"))),
        avg_price=cents_to_dollars(
            F.avg(mask_non_games(F.when(~F.col("is_free"), F.col("price_final"))))
        ),
        avg_rating=F.avg(mask_non_games(rating_of_total())),
        avg_reviews=F.avg(mask_non_games(F.col("total_reviews"))),
    )


def compute_market_stats(model: Model) -> DataFrame:
    """Return a single row of metrics aggregated over all games."""
    return model["games_normalized"].filter(is_game()).agg(*_game_metrics())


def genre_stats(model: Model) -> DataFrame:
    """Compute metrics per genre. ``game_count`` includes apps of any type; the other metrics cover only games."""
    genre_apps = model["game_genres"].join(
        model["games_normalized"], F.col("game_id") == F.col("app_id")
    )
    # Join names after aggregating to avoid skew: by then even the most frequent genre is a single row.
    metrics = genre_apps.groupBy("genre_id").agg(*_game_metrics())
    names = model["genres"].select(
        *alias_columns(genre_id=F.col("id"), genre=F.col("name"))
    )
    return names.join(metrics, "genre_id").drop("genre_id")


def build_alphabetical_analysis(games: DataFrame) -> DataFrame:
    """Return one row per app of any type, using its alphabetically first genre as the primary genre."""
    return games.select(
        "app_id",
        "name",
        cents_to_dollars("price_final").alias("price_usd"),
        "total_reviews",
        *alias_columns(
            rating=F.try_divide("positive_reviews", "total_reviews"),
            primary_genre=fill_null(F.array_min(distinct_names("genres")), "Unknown"),
            price_category=DASHBOARD_TIERS.label("price_final"),
        ),
    )


def most_rated_genres(analysis: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` primary genres in an analysis view by rated game count, with mean rating and price."""
    metrics = alias_columns(
        games=F.count("*"), avg_rating=F.avg("rating"), avg_price=F.avg("price_usd")
    )
    genres = analysis.dropna(subset="rating").groupBy("primary_genre").agg(*metrics)
    return top_k(genres, k, [F.desc("games"), "primary_genre"])
