"""Developer portfolios and the distribution of games across developers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import percent
from ludolens.functions.pricing import cents_to_dollars
from ludolens.operators.core.numbering import with_row_numbers
from ludolens.operators.core.quantiles import aggregate_with_quantiles
from ludolens.operators.core.ranking import top_k
from ludolens.session import materialize

MIN_ACTIVE_GAMES = 2
MIN_PROLIFIC_GAMES = 3
BUDGET_PRICE_THRESHOLD_USD = 10


def _aggregate_portfolios(rows: DataFrame) -> DataFrame:
    by_developer = rows.filter("is_indie").groupBy(
        F.col("primary_developer").alias("developer")
    )
    return by_developer.agg(
        *alias_columns(games=F.count("*"), avg_price=cents_to_dollars(F.avg("cents")))
    )


def developer_portfolios(rows: DataFrame) -> DataFrame:
    """Rank the primary developers in the analysis rows by indie game count, including their average price."""
    return with_row_numbers(
        _aggregate_portfolios(rows), [F.desc("games"), "developer"], "place"
    )


def developer_ecosystem(rows: DataFrame) -> DataFrame:
    """Aggregate analysis rows into one row of metrics on single-game, active and prolific indie developers."""
    game_count = F.col("games")
    is_prolific = game_count >= MIN_PROLIFIC_GAMES
    distribution_aggs = {
        "total_developers": F.count("*"),
        "solo_developers": F.count_if(game_count == 1),
        "active_developers": F.count_if(game_count >= MIN_ACTIVE_GAMES),
        "prolific_developers": F.count_if(is_prolific),
        "avg_games": F.avg(game_count),
    }
    prolific_aggs = {
        "concentration_ratio": percent(
            F.sum(F.when(is_prolific, game_count).otherwise(0)), F.sum(game_count)
        ),
        "prolific_avg_games": F.avg(F.when(is_prolific, game_count)),
        "prolific_avg_price": F.avg(F.when(is_prolific, F.col("avg_price"))),
    }
    portfolios_df = materialize(_aggregate_portfolios(rows).drop("developer"))
    metrics_df = aggregate_with_quantiles(
        portfolios_df,
        [],
        alias_columns(**distribution_aggs, **prolific_aggs),
        games={"median_games": 0.5},
    )
    strategy = F.when(
        F.col("prolific_avg_price") < BUDGET_PRICE_THRESHOLD_USD, "budget"
    ).otherwise("premium")
    return metrics_df.select(
        *distribution_aggs,
        "median_games",
        *prolific_aggs,
        strategy.alias("price_strategy")
    )


def most_active_developers(games: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` active developers by number of apps of any type, with their average review count."""
    credits_df = games.select(
        F.explode("developers").alias("developer"), "total_reviews"
    ).dropna(subset="developer")
    developers_df = credits_df.groupBy("developer").agg(
        *alias_columns(game_count=F.count("*"), avg_reviews=F.avg("total_reviews"))
    )
    sort_order = [F.desc("game_count"), F.desc_nulls_first("avg_reviews"), "developer"]
    ranked_df = top_k(
        developers_df.filter(F.col("game_count") >= MIN_ACTIVE_GAMES), k, sort_order
    )
    return ranked_df.select("developer", "place", "game_count", "avg_reviews")
