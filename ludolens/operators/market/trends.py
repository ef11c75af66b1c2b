"""Market size and trends across all games by genre, price range and release year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.dates import parse_release_date
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.numbers import mean_or_zero, percent, percent_where
from ludolens.functions.platforms import PLATFORMS, platform_count
from ludolens.functions.pricing import (
    MARKET_BANDS,
    TREND_RANGES,
    cents_to_dollars,
    paid_price_cents,
)
from ludolens.functions.ratings import rating_or_zero, review_sum
from ludolens.operators.core.ranking import top_k_by_frequency, top_k
from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.operators.market.enrichment import build_analysis_rows
from ludolens.session import materialize

MIN_GENRE_GAMES = 5


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode ``genres`` into a ``genre`` column, dropping nulls and keeping duplicates."""
    return rows.withColumn("genre", F.explode("genres")).filter(
        F.col("genre").isNotNull()
    )


def _mean_price_with_zero_fill() -> Column:
    return cents_to_dollars(mean_or_zero(fill_null(paid_price_cents(), 0)))


def genre_trends(games: DataFrame, k: int = 25) -> DataFrame:
    """Return metrics for the top ``k`` genres by game count, counting a game under each of its genres."""
    rows = games.filter(indie.is_game()).withColumns(
        {"rating": rating_or_zero(), "platforms": platform_count()}
    )
    genres = (
        explode_genres(rows)
        .groupBy("genre")
        .agg(
            *alias_columns(
                game_count=F.count("*"),
                avg_price=_mean_price_with_zero_fill(),
                free_games=F.count_if("is_free"),
                free_game_ratio=percent_where("is_free"),
                avg_rating=mean_or_zero("rating"),
                avg_platforms=F.avg("platforms"),
            )
        )
    )
    return (
        genres.filter(F.col("game_count") >= MIN_GENRE_GAMES)
        .orderBy(F.desc("game_count"), "genre")
        .limit(k)
    )


def price_range_trends(games: DataFrame) -> DataFrame:
    """Summarise game count, indie share, rating and platform count by listed price range."""
    rows = games.filter(indie.is_game()).withColumn("is_indie", indie.by_substring())
    ranges = rows.groupBy(TREND_RANGES.index("price_final").alias("range_order")).agg(
        *alias_columns(
            game_count=F.count("*"),
            indie_count=F.count_if("is_indie"),
            indie_ratio=percent_where("is_indie"),
            avg_rating=mean_or_zero(rating_or_zero()),
            avg_platforms=F.avg(platform_count()),
        )
    )
    return ranges.select(TREND_RANGES.label_at("range_order").alias("price_range"), "*")


def market_size(games: DataFrame) -> DataFrame:
    """Return a single row of counts and shares for the whole market."""
    segments = {
        "indie": indie.by_substring(),
        "free": F.col("is_free"),
        "reviewed": F.col("positive_reviews") > 0,
    }
    return games.filter(indie.is_game()).agg(
        F.count("*").alias("total_games"),
        *(
            F.count_if(condition).alias(f"{segment}_games")
            for segment, condition in (segments | PLATFORMS).items()
        ),
        *(
            percent_where(condition).alias(f"{segment}_ratio")
            for segment, condition in segments.items()
        ),
        *alias_columns(
            avg_price=_mean_price_with_zero_fill(), total_reviews=F.sum(review_sum())
        ),
    )


def genre_combinations(games: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent genre lists among multi-genre indie games, preserving each list's stored order."""
    has_multiple_genres = F.array_size(F.array_compact("genres")) > 1
    rows = games.filter(indie.is_game() & indie.by_exact_genre() & has_multiple_genres)
    combinations = rows.select(F.array_join("genres", ", ").alias("combination"))
    return top_k_by_frequency(combinations, "combination", k).select(
        "combination", "place", "games"
    )


def explore_genres(
    games: DataFrame, indie_only: bool, max_price: float, k: int = 10
) -> DataFrame:
    """Summarise games priced up to ``max_price`` by ``section``: the ``k`` largest primary genres and all price bands."""
    rows = build_analysis_rows(games).filter(F.col("price_usd") <= max_price)
    if indie_only:
        rows = rows.filter(indie.by_substring())
    sections = [
        optional_struct(section="genre", item=F.col("primary_genre")),
        optional_struct(section="band", item=F.col("price_band")),
    ]
    metrics = alias_columns(
        games=F.count("*"),
        avg_price=cents_to_dollars(F.avg("cents")),
        avg_platforms=F.avg("platform_count"),
    )
    groups = (
        explode_records(rows, sections, keep=["cents", "platform_count"])
        .groupBy("section", "item")
        .agg(*metrics)
    )
    ranked = top_k(
        groups,
        max(k, len(MARKET_BANDS.labels)),
        [F.desc("games"), "item"],
        per=["section"],
    )
    return ranked.filter((F.col("section") == "band") | (F.col("place") <= k))


def release_year_trends(games: DataFrame) -> DataFrame:
    """Compute game count, yearly share, mean price and year-over-year growth per release year and primary genre."""
    rows = build_analysis_rows(games).withColumn(
        "release_year", F.year(parse_release_date("release_date_text"))
    )
    year_genre_stats = rows.groupBy("release_year", "primary_genre").agg(
        *alias_columns(
            games=F.count("release_year"), avg_price=cents_to_dollars(F.avg("cents"))
        )
    )
    # Drop undated games by filtering on the count; filtering on the year would parse every date twice.
    year_genre_stats = materialize(year_genre_stats.filter(F.col("games") > 0))
    year_totals = year_genre_stats.groupBy("release_year").agg(
        F.sum("games").alias("year_games")
    )
    prev_year_games = F.sum("games").over(
        Window.partitionBy("primary_genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    # Safe to broadcast: years have four digits, which bounds the row count.
    return year_genre_stats.join(F.broadcast(year_totals), "release_year").select(
        "release_year",
        "primary_genre",
        "games",
        percent("games", "year_games").alias("year_share"),
        "avg_price",
        percent(F.col("games") - prev_year_games, prev_year_games).alias("growth_rate"),
    )
