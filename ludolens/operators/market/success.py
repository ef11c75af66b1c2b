"""Game success metrics by price, genre and platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.logic import first_match, alias_columns
from ludolens.functions.numbers import pearson_correlation, mean_or_zero, percent_where
from ludolens.functions.platforms import platform_count, platform_strategy
from ludolens.functions.pricing import TREND_RANGES, cents_to_dollars
from ludolens.functions.ratings import (
    DEFAULT_TIER_LABEL,
    SUCCESS_TIERS,
    SUCCESSFUL,
    has_enough_reviews,
    rating_of_sum,
    review_sum,
)
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import explode_records, optional_struct, union_all
from ludolens.operators.market.enrichment import build_analysis_rows, explode_scopes
from ludolens.operators.market.trends import MIN_GENRE_GAMES, explode_genres

# Relaxed definition: a game is successful if it has a high rating or many reviews, and niche if highly rated with few reviews.
HIGH_RATING_THRESHOLD = 0.8
MIN_POPULAR_REVIEWS = 1000
MAX_NICHE_REVIEWS = 200


def _filter_eligible_games(games: DataFrame) -> DataFrame:
    return games.filter(indie.is_game() & has_enough_reviews())


def _label_indie_success(games: DataFrame) -> DataFrame:
    rows = _filter_eligible_games(games).filter(indie.by_substring())
    return rows.withColumns(
        {"rating": rating_of_sum(), "successful": SUCCESSFUL.reached()}
    )


def _success_metrics(**extra_metrics: Column) -> list[Column]:
    return alias_columns(
        total_games=F.count("*"),
        successful_games=F.count_if("successful"),
        success_rate=percent_where("successful"),
        avg_rating=F.avg("rating"),
        avg_price=cents_to_dollars(mean_or_zero("price_final")),
        **extra_metrics,
    )


def success_tiers(games: DataFrame) -> DataFrame:
    """Summarise price, platform count, indie share and rating for each of the four success tiers."""
    labels = [tier.label for tier in SUCCESS_TIERS] + [DEFAULT_TIER_LABEL]
    tier_order = first_match(
        enumerate((tier.reached() for tier in SUCCESS_TIERS), start=1), len(labels)
    )
    tiers = (
        _filter_eligible_games(games)
        .groupBy(tier_order.alias("tier_order"))
        .agg(
            *alias_columns(
                game_count=F.count("*"),
                avg_price=cents_to_dollars(mean_or_zero("price_final")),
                avg_platforms=F.avg(platform_count()),
                indie_ratio=percent_where(indie.by_substring()),
                avg_rating=F.avg(rating_of_sum()),
            )
        )
    )
    return tiers.select(
        F.lit(labels)[F.col("tier_order") - 1].alias("success_tier"), "*"
    )


def price_tier_success(games: DataFrame) -> DataFrame:
    """Compute the success rate of indie games by listed price tier."""
    by_tier = _label_indie_success(games).groupBy(
        TREND_RANGES.index("price_final").alias("tier_order")
    )
    tiers = by_tier.agg(*_success_metrics(avg_total_reviews=F.avg(review_sum())))
    return tiers.select(TREND_RANGES.label_at("tier_order").alias("price_tier"), "*")


def genre_success_patterns(games: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` genres by indie success rate, counting a game under each of its genres."""
    by_genre = explode_genres(_label_indie_success(games)).groupBy("genre")
    genres = by_genre.agg(
        *_success_metrics(avg_positive_reviews=F.avg("positive_reviews"))
    )
    order_by = [F.desc("success_rate"), F.desc("total_games"), "genre"]
    top_genres = top_k(
        genres.filter(F.col("total_games") >= MIN_GENRE_GAMES), k, order_by
    )
    return top_genres.select("genre", "place", *genres.columns[1:])


def platform_strategy_success(games: DataFrame) -> DataFrame:
    """Compute the success rate of indie games by platform strategy."""
    rows = _label_indie_success(games).withColumn(
        "platform_strategy", platform_strategy()
    )
    by_strategy = rows.filter(F.col("platform_strategy").isNotNull()).groupBy(
        "platform_strategy"
    )
    return by_strategy.agg(
        *_success_metrics(avg_platform_count=F.avg(platform_count()))
    )


def _get_reviewed_indie_games(games: DataFrame) -> DataFrame:
    return build_analysis_rows(games).filter(
        F.col("is_indie") & (F.col("total_reviews") > 0)
    )


def reviewed_indie_groups(games: DataFrame) -> DataFrame:
    """Aggregate review volume and rating of reviewed indie games by ``section``: overall, per genre and per price band."""
    sections = [
        optional_struct(section="overall", item="all"),
        optional_struct(section="genre", item=F.col("primary_genre")),
        optional_struct(section="band", item=F.col("price_band")),
    ]
    rows = explode_records(
        _get_reviewed_indie_games(games),
        sections,
        keep=["total_reviews", "positive_ratio"],
    )
    metrics = alias_columns(
        games=F.count("*"),
        avg_reviews=F.avg("total_reviews"),
        avg_ratio=F.avg("positive_ratio"),
    )
    return rows.groupBy("section", "item").agg(*metrics)


def most_reviewed_indie_games(games: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` indie games by review count, with name and price."""
    rows = _get_reviewed_indie_games(games).select(
        "app_id", "name", "price_usd", "total_reviews", "positive_ratio"
    )
    return top_k(rows, k, [F.desc("total_reviews"), "app_id"])


def success_summary(
    groups: DataFrame, top_games: DataFrame, genres: int = 5
) -> DataFrame:
    """Build the summary report rows: totals, all price bands, the most reviewed genres and the top games."""
    is_genre = F.col("section") == "genre"
    top_genres = (
        groups.filter(is_genre & (F.col("games") >= 2))
        .orderBy(F.desc("avg_reviews"), "item")
        .limit(genres)
    )
    top_game_rows = top_games.select(
        *alias_columns(
            section=F.lit("top_game"),
            item=F.col("app_id").cast("string"),
            games=F.lit(1),
            avg_reviews=F.col("total_reviews"),
            avg_ratio=F.col("positive_ratio"),
        )
    )
    return union_all([groups.filter(~is_genre), top_genres, top_game_rows])


def _label_relaxed_success(games: DataFrame) -> DataFrame:
    review_count = F.col("total_reviews")
    is_highly_rated = F.col("positive_ratio") >= HIGH_RATING_THRESHOLD
    rows = build_analysis_rows(games).filter(
        (review_count > 0) & F.col("positive_reviews").isNotNull()
    )
    return rows.withColumns(
        {
            "rating": F.col("positive_ratio"),
            "successful": is_highly_rated | (review_count >= MIN_POPULAR_REVIEWS),
            "niche": is_highly_rated & (review_count <= MAX_NICHE_REVIEWS),
        }
    )


def success_correlations(games: DataFrame) -> DataFrame:
    """Compute relaxed success, niche counts and price correlations with rating and reviews, overall and per primary genre."""
    keep_columns = ["price_usd", "rating", "total_reviews", "successful", "niche"]
    is_successful = F.col("successful")
    return (
        explode_scopes(_label_relaxed_success(games), keep_columns)
        .groupBy("scope", "genre")
        .agg(
            *alias_columns(
                games=F.count("*"),
                successful_games=F.count_if(is_successful),
                success_rate=percent_where(is_successful),
                avg_successful_rating=F.avg(F.when(is_successful, F.col("rating"))),
                avg_successful_reviews=F.avg(
                    F.when(is_successful, F.col("total_reviews"))
                ),
                niche_games=F.count_if("niche"),
                price_rating_corr=pearson_correlation("price_usd", "rating"),
                price_reviews_corr=pearson_correlation("price_usd", "total_reviews"),
            )
        )
    )


def price_band_success(games: DataFrame) -> DataFrame:
    """Aggregate rating, review volume and relaxed success of all rated games by price band."""
    return (
        _label_relaxed_success(games)
        .groupBy("price_band")
        .agg(
            *alias_columns(
                games=F.count("*"),
                avg_rating=F.avg("rating"),
                avg_reviews=F.avg("total_reviews"),
                successful_games=F.count_if("successful"),
                success_rate=percent_where("successful"),
            )
        )
    )


def niche_games(games: DataFrame) -> DataFrame:
    """Return highly rated games with few reviews."""
    niche_rows = _label_relaxed_success(games).filter("niche")
    return niche_rows.select(
        "app_id", "name", "primary_genre", "price_usd", "rating", "total_reviews"
    )
