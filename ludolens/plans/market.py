"""Market analysis jobs: market size, structure, trends and companies."""

from pyspark.sql import DataFrame, SparkSession

from ludolens.operators.market import (
    competitors,
    developers,
    enrichment,
    estimates,
    findings,
    momentum,
    networks,
    niches,
    structure,
    success,
    trends,
)
from ludolens.plans.reporting import write_report
from ludolens.session import materialize
from ludolens.sources.tables import read_games, read_table
from ludolens.sources.warehouse import Warehouse


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.build_analysis_rows(read_games(spark, data_dir))


def market_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview, genre, price, platform and developer tables, and return a verdict for each."""
    sections = {
        "overview": structure.market_overview,
        "genres": structure.genre_price_profile,
        "prices": structure.price_band_crosstab,
        "platforms": structure.platform_mix,
        "developers": developers.developer_ecosystem,
    }
    games = materialize(enrichment.select_structure_columns(_rows(spark, data_dir)))
    return write_report(
        Warehouse(spark, output_dir),
        "market_summary",
        games,
        sections,
        findings.market_verdicts,
    )


def market_trend_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the genre, price, size and success analyses as one report, and return its key findings."""
    sections = {
        "genres": trends.genre_trends,
        "prices": trends.price_range_trends,
        "size": trends.market_size,
        "tiers": success.success_tiers,
    }
    warehouse = Warehouse(spark, output_dir)
    games = read_games(spark, data_dir)
    return write_report(
        warehouse, "market_trend", games, sections, findings.trend_findings
    )


def indie_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indie market KPIs: share of budget games, price quartiles, top genre and multi-platform rate."""
    return structure.indie_key_figures(_rows(spark, data_dir))


def explore_genres(
    spark: SparkSession,
    data_dir: str,
    indie_only: bool = True,
    max_price: float = 50,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` primary genres and price bands for games priced up to ``max_price`` USD."""
    return trends.explore_genres(read_games(spark, data_dir), indie_only, max_price, k)


def enrich_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's USD price, price band, indie flag, primary genre and developer, platform count and rating."""
    return enrichment.enrich_games(read_games(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indie, non-indie and all games by game count, paid prices and platform support."""
    return structure.market_overview(_rows(spark, data_dir))


def market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the market in one row: game count, indie, free and reviewed shares, mean price and review volume."""
    return trends.market_size(read_games(spark, data_dir))


def genre_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the primary genres of indie games by game count, with market share, price statistics and free games."""
    return structure.genre_price_profile(_rows(spark, data_dir))


def genre_indie_platform_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each primary genre's indie share and the platform support rates of its indie games."""
    return structure.genre_indie_platform_rates(_rows(spark, data_dir))


def genre_trends(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return price, rating and platform metrics for the top ``k`` genres, counting a game under each of its genres."""
    return trends.genre_trends(read_games(spark, data_dir), k)


def genre_combinations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent genre combinations among indie games."""
    return trends.genre_combinations(read_games(spark, data_dir), k)


def price_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate indie and non-indie games by price band."""
    return structure.price_band_crosstab(_rows(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count paid indie and non-indie games in equal-width price bins."""
    return structure.price_histogram(_rows(spark, data_dir), bins)


def price_range_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game count, mean rating, indie share and mean platform count for each of six price ranges."""
    return trends.price_range_trends(read_games(spark, data_dir))


def platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate indie games by platform count, with platform combinations and price statistics."""
    return structure.platform_mix(_rows(spark, data_dir))


def release_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game count, yearly share, mean price and year-over-year growth by primary genre and release year."""
    return trends.release_year_trends(read_games(spark, data_dir))


def review_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's monthly review count and rating from its snapshot history."""
    return momentum.review_momentum(read_table(spark, data_dir, "game_reviews"))


def indie_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the reports' indie definitions on the same games."""
    return structure.indie_definition_agreement(read_games(spark, data_dir))


def developer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indie developers by game count, with the mean price of their games."""
    return developers.developer_portfolios(_rows(spark, data_dir))


def developer_ecosystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of indie games across single-game, active and prolific developers."""
    return developers.developer_ecosystem(_rows(spark, data_dir))


def most_active_developers(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` developers by app count, with their mean review count."""
    return developers.most_active_developers(read_games(spark, data_dir), k)


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of developers and publishers linked by shared games."""
    return networks.studio_networks(read_games(spark, data_dir))


def find_market_niches(
    spark: SparkSession, data_dir: str, min_rated: int = 5
) -> DataFrame:
    """Find genre combinations with an above-average indie success rate, and report their market saturation."""
    return niches.find_niches(read_games(spark, data_dir), min_rated)


def similar_competitor_games(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each indie game's top ``k`` competitors by Jaccard similarity of genres and categories."""
    return competitors.similar_competitor_games(read_games(spark, data_dir), k)


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and review-count quartiles per primary genre in a single pass."""
    return estimates.approx_genre_quantiles(read_games(spark, data_dir))


def approx_genre_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of developers and publishers per genre in a single pass."""
    return estimates.approx_genre_studios(read_games(spark, data_dir))
