"""Verdicts and key findings derived from the market report sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, first_match, alias_columns
from ludolens.functions.numbers import percent
from ludolens.functions.pricing import BUDGET_BANDS
from ludolens.functions.ratings import HIGHLY_SUCCESSFUL, SUCCESSFUL
from ludolens.operators.core.reshape import union_all


def market_verdicts(
    overview: DataFrame,
    genres: DataFrame,
    prices: DataFrame,
    platforms: DataFrame,
    developers: DataFrame,
) -> DataFrame:
    """Return five ``topic`` rows with a ``value`` and ``verdict``, both null when no games qualify."""
    value = F.col("value")
    games = F.col("games")
    segment = F.col("segment")

    def build_verdict(
        topic: str,
        section_df: DataFrame,
        measure: Column,
        rules: dict[str, Column],
        default: str,
    ) -> DataFrame:
        verdict = F.when(value.isNotNull(), first_match(rules.items(), default))
        return section_df.agg(
            *alias_columns(topic=F.lit(topic), value=measure)
        ).withColumn("verdict", verdict)

    def sum_where(amount: ColumnOrName, condition: Column) -> Column:
        return F.sum(F.when(condition, column(amount)).otherwise(0))

    indie_share = percent(
        sum_where(games, segment == "indie"), sum_where(games, segment == "all")
    )
    is_budget = F.col("price_band").isin(*BUDGET_BANDS)
    budget_share = percent(sum_where("indie_games", is_budget), F.sum("indie_games"))
    # The Herfindahl-Hirschman index: the sum of the genres' squared percentage shares.
    genre_hhi = F.try_divide(10_000 * F.sum(F.pow(games, 2)), F.pow(F.sum(games), 2))
    windows_mac_share = percent(
        F.sum(F.col("windows_mac") + F.col("all_platforms")), F.sum(games)
    )
    concentration = F.max("concentration_ratio")
    diversity_rules = {"diverse": value < 1000, "moderate": value < 2500}
    return union_all(
        [
            build_verdict(
                "market_structure",
                overview,
                indie_share,
                {"major": value > 50},
                "niche",
            ),
            build_verdict(
                "price_strategy",
                prices,
                budget_share,
                {"low_price": value > 60},
                "mixed",
            ),
            build_verdict(
                "genre_diversity", genres, genre_hhi, diversity_rules, "concentrated"
            ),
            build_verdict(
                "platform_strategy",
                platforms,
                windows_mac_share,
                {"multi_platform": value > 50},
                "windows_first",
            ),
            build_verdict(
                "developer_ecosystem",
                developers,
                concentration,
                {"dispersed": value < 20},
                "led_by_few",
            ),
        ]
    )


def trend_findings(
    genres: DataFrame, prices: DataFrame, size: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return key findings as ``finding``, ``label`` and ``value`` rows, omitting those with no qualifying games."""

    def build_finding(
        name: str, df: DataFrame, value_col: str, label: str | None = None
    ) -> DataFrame:
        label_expr = F.col(label) if label else F.lit(None).cast("string")
        return df.select(
            *alias_columns(
                finding=F.lit(name),
                label=label_expr,
                value=F.col(value_col).cast("double"),
            )
        )

    market_df = size.filter(F.col("total_games") > 0)
    top_tiers_df = tiers.filter(
        F.col("success_tier").isin(HIGHLY_SUCCESSFUL.label, SUCCESSFUL.label)
    )
    return union_all(
        [
            build_finding(
                "top_genre",
                genres.orderBy(F.desc("game_count"), "genre").limit(1),
                "game_count",
                label="genre",
            ),
            build_finding("indie_ratio", market_df, "indie_ratio"),
            build_finding("avg_price", market_df, "avg_price"),
            build_finding(
                "free_games", prices.filter(F.col("range_order") == 0), "game_count"
            ),
            build_finding(
                "successful_price",
                top_tiers_df.agg(F.avg("avg_price").alias("price")).dropna(),
                "price",
            ),
        ]
    )


def success_recommendations(
    prices: DataFrame, genres: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Return the ``choice`` with the highest success rate for each factor, omitting factors with no groups."""

    def select_best_choice(
        factor: str, groups_df: DataFrame, *tie_breakers: ColumnOrName
    ) -> DataFrame:
        top_group_df = groups_df.orderBy(F.desc("success_rate"), *tie_breakers).limit(1)
        choice_cols = alias_columns(factor=F.lit(factor), choice=F.col(factor))
        return top_group_df.select(
            *choice_cols, "total_games", "successful_games", "success_rate"
        )

    return union_all(
        [
            select_best_choice("price_tier", prices, "tier_order"),
            select_best_choice("genre", genres, F.desc("total_games"), "genre"),
            select_best_choice(
                "platform_strategy",
                platforms,
                F.desc("total_games"),
                "platform_strategy",
            ),
        ]
    )
