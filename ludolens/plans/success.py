"""Success jobs: which prices, genres and platforms are associated with well-received games."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ludolens.operators.market import findings, success
from ludolens.plans.reporting import write_report
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def success_factor_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price, genre and platform success tables as one report and return the top performer in each."""
    sections = {
        "prices": success.price_tier_success,
        "genres": success.genre_success_patterns,
        "platforms": success.platform_strategy_success,
    }
    warehouse = Warehouse(spark, output_dir)
    games = read_games(spark, data_dir)
    return write_report(
        warehouse, "success_factor", games, sections, findings.success_recommendations
    )


def success_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a summary of reviewed indie games: totals, top genres, price bands and top games."""
    sections = {
        "groups": success.reviewed_indie_groups,
        "top_games": success.most_reviewed_indie_games,
    }
    warehouse = Warehouse(spark, output_dir)
    games = read_games(spark, data_dir)
    summary = write_report(
        warehouse, "success_summary", games, sections, success.success_summary
    )
    if summary.isEmpty():
        log.warning("No indie game has reviews, so the success summary is empty.")
    return summary


def success_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price, platform count and indie share across four success tiers."""
    return success.success_tiers(read_games(spark, data_dir))


def price_tier_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of indie games in each of six price tiers."""
    return success.price_tier_success(read_games(spark, data_dir))


def genre_success_patterns(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Return the top ``k`` genres by indie game success rate."""
    return success.genre_success_patterns(read_games(spark, data_dir), k)


def platform_strategy_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of indie games by platform strategy."""
    return success.platform_strategy_success(read_games(spark, data_dir))


def success_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success metrics and price correlations, overall and per genre.

    Includes success under the relaxed criteria, niche game counts, and price correlations with rating and review count.
    """
    return success.success_correlations(read_games(spark, data_dir))


def price_band_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating, review volume and success rate (relaxed criteria) of all rated games by price band."""
    return success.price_band_success(read_games(spark, data_dir))


def niche_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly rated games with few reviews."""
    return success.niche_games(read_games(spark, data_dir))
