"""Lightweight dashboards covering only the most recently added games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.numbers import mean_or_zero, percent_where
from ludolens.functions.platforms import PLATFORMS, platform_rates
from ludolens.functions.pricing import cents_to_dollars, paid_price_cents
from ludolens.functions.ratings import displayed_percent
from ludolens.operators.core.ranking import top_k_by_frequency, top_k
from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.operators.market.enrichment import build_analysis_rows


def get_latest_games(games: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently added games, ranked newest first in ``place``."""
    analysis_df = build_analysis_rows(games).select(
        "app_id",
        "name",
        "created_at",
        "is_free",
        "price_final",
        "cents",
        "price_usd",
        "price_band",
        "primary_genre",
        "platform_count",
        *PLATFORMS.values(),
        *alias_columns(is_indie=indie.by_substring(), rating=displayed_percent()),
    )
    return top_k(analysis_df, limit, [F.desc("created_at"), "app_id"])


def build_selections(
    latest_games: DataFrame, price_range: Sequence[float]
) -> DataFrame:
    """Return games in a USD price range with ``selection`` "all", repeating indie games under "indie"."""
    in_range_df = latest_games.filter(F.col("price_usd").between(*price_range))
    return explode_records(
        in_range_df,
        [
            optional_struct(selection="all"),
            optional_struct(F.col("is_indie"), selection="indie"),
        ],
        latest_games.columns,
    )


def headlines(selections: DataFrame) -> DataFrame:
    """Compute KPIs and three threshold flags for each selection."""
    metrics_df = selections.groupBy("selection").agg(
        *alias_columns(
            games=F.count("*"),
            indie_ratio=percent_where("is_indie"),
            avg_price=cents_to_dollars(mean_or_zero(paid_price_cents("cents"))),
            median_price=cents_to_dollars(F.median(paid_price_cents("cents"))),
            avg_platforms=F.avg("platform_count"),
        ),
        *platform_rates(),
    )
    return metrics_df.withColumns(
        {
            "indie_led": F.col("indie_ratio") > 50,
            "low_priced": F.col("avg_price") < 10,
            "windows_needed": F.col("windows_rate") > 90,
        }
    )


def get_top_genres(selections: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent primary genres for each selection."""
    return top_k_by_frequency(selections, "primary_genre", k, per=["selection"])


def count_by_price_band(selections: DataFrame) -> DataFrame:
    """Count games by selection and price band."""
    return selections.groupBy("selection", "price_band").agg(
        F.count("*").alias("games")
    )


def paid_price_range(selections: DataFrame) -> DataFrame:
    """Return the minimum and maximum paid price for each selection, or nulls if it has no paid games."""
    paid_price = cents_to_dollars(paid_price_cents("cents"))
    return selections.groupBy("selection").agg(
        *alias_columns(min_price=F.min(paid_price), max_price=F.max(paid_price))
    )


def build_preview(latest_games: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` newest games for the data preview."""
    preview_cols = (
        "place",
        "app_id",
        "name",
        "created_at",
        "price_usd",
        "primary_genre",
        "platform_count",
        "rating",
    )
    return latest_games.select(*preview_cols).orderBy("place").limit(k)


def summary(latest_games: DataFrame) -> DataFrame:
    """Summarize all the latest games in one row for the minimal dashboard, treating null prices as 0."""
    return latest_games.agg(
        *alias_columns(
            games=F.count("*"),
            avg_price=cents_to_dollars(F.avg(fill_null("price_final", 0))),
            free_games=F.count_if("is_free"),
            avg_rating=F.avg("rating"),
        )
    )
