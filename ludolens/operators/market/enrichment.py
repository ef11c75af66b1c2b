"""Enriched game rows shared by the market and success analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.lists import first_or_default
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.platforms import PLATFORMS, platform_count
from ludolens.functions.pricing import (
    MARKET_BANDS,
    cents_to_dollars,
    effective_price_cents,
)
from ludolens.functions.ratings import rating_of_total
from ludolens.operators.core.reshape import explode_records, optional_struct


def build_analysis_rows(games: DataFrame) -> DataFrame:
    """Filter to apps of type ``game`` and add derived columns; ``cents`` is 0 for free games."""
    priced_df = games.filter(indie.is_game()).withColumn(
        "cents", effective_price_cents()
    )
    return priced_df.withColumns(
        {
            "price_usd": cents_to_dollars("cents"),
            "price_band": MARKET_BANDS.label("cents"),
            "is_indie": indie.by_analysis(),
            "primary_genre": first_or_default("genres", "Other"),
            "primary_developer": first_or_default("developers", "Unknown"),
            "platform_count": platform_count(),
            "positive_ratio": fill_null(rating_of_total(), 0.0),
        }
    )


def select_structure_columns(df: DataFrame) -> DataFrame:
    """Project analysis rows to the columns used by the market structure analyses."""
    price_cols = ("is_free", "cents", "price_usd", "price_band")
    return df.select(
        "is_indie",
        "primary_genre",
        "primary_developer",
        *price_cols,
        "platform_count",
        *PLATFORMS.values(),
    )


def enrich_games(games: DataFrame) -> DataFrame:
    """Return each game's derived columns and review counts, filling null counts with 0."""
    review_counts = {
        name: fill_null(name, 0)
        for name in ("positive_reviews", "negative_reviews", "total_reviews")
    }
    return build_analysis_rows(games).select(
        "app_id",
        "price_usd",
        "price_band",
        "is_indie",
        "primary_genre",
        "primary_developer",
        "platform_count",
        *alias_columns(**review_counts),
        "positive_ratio",
    )


def explode_scopes(df: DataFrame, keep: list[str]) -> DataFrame:
    """Emit each row twice: in ``scope`` "all" with an empty ``genre``, and in scope "genre" with its primary genre."""
    return explode_records(
        df,
        [
            optional_struct(scope="all", genre=""),
            optional_struct(scope="genre", genre=F.col("primary_genre")),
        ],
        keep,
    )
