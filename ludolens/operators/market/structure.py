"""Market breakdowns by indie status, genre, price and platform.

``rows`` always refers to the analysis rows from ``enrichment``, which a report computes once for all of its sections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import percent, percent_where
from ludolens.functions.platforms import (
    PLATFORMS,
    platform_rates,
    supports_exact_platforms,
)
from ludolens.functions.pricing import BUDGET_BANDS, cents_to_dollars, paid_price_cents
from ludolens.operators.core.histogram import equal_width_histogram
from ludolens.operators.core.numbering import with_running_sums
from ludolens.operators.core.quantiles import aggregate_with_quantiles, profile_columns
from ludolens.operators.core.ranking import percent_of_total

PRICE_QUARTILES = {"q25_price": 0.25, "median_price": 0.5, "q75_price": 0.75}
PRICE_STAT_COLUMNS = (
    "avg_price",
    "std_price",
    "min_price",
    *PRICE_QUARTILES,
    "max_price",
)


def _price_stats() -> list[Column]:
    return alias_columns(
        avg_price=cents_to_dollars(F.avg("cents")),
        std_price=cents_to_dollars(F.stddev_samp("cents")),
        min_price=cents_to_dollars(F.min("cents")),
        max_price=cents_to_dollars(F.max("cents")),
    )


def market_overview(rows: DataFrame) -> DataFrame:
    """Summarise game counts, paid prices and platform support for the ``all``, ``indie`` and ``other`` segments."""
    game_segment = F.when(F.col("is_indie"), "indie").otherwise("other")
    rows = rows.withColumn("cents", paid_price_cents("cents"))
    rows = rows.withColumn("segment", F.explode(F.array(F.lit("all"), game_segment)))
    quantiles = {"min_price": 0, **PRICE_QUARTILES, "max_price": 1}
    segments = profile_columns(
        rows,
        ["segment"],
        {"cents": quantiles},
        ["platform_count", *PLATFORMS.values()],
        paid_games="int(cents IS NOT NULL)",
        total="cents",
        squares="cents * cents",
        platforms="platform_count",
        multi_platform="int(platform_count >= 2)",
        **{platform: f"int({flag})" for platform, flag in PLATFORMS.items()},
    )
    paid_count = F.col("paid_games")
    mean = F.try_divide("total", paid_count)
    variance = F.try_divide(
        F.abs(F.col("squares") - F.col("total") * mean), paid_count - 1
    )
    # There are only three segments, so coalesce to one partition to compute their shares without another shuffle.
    return segments.coalesce(1).select(
        "segment",
        *alias_columns(
            games=F.col("row_count"),
            share=percent_of_total("row_count", per=F.col("segment") == "all"),
        ),
        paid_count,
        *alias_columns(
            avg_price=cents_to_dollars(mean),
            std_price=cents_to_dollars(F.sqrt(variance)),
        ),
        *(cents_to_dollars(name).alias(name) for name in quantiles),
        *(
            percent(platform, "row_count").alias(f"{platform}_rate")
            for platform in PLATFORMS
        ),
        (F.col("platforms") / F.col("row_count")).alias("avg_platforms"),
        percent("multi_platform", "row_count").alias("multi_platform_rate"),
    )


def indie_key_figures(rows: DataFrame) -> DataFrame:
    """Return a single-row summary of indie games: pricing, top genre and multi-platform rate."""
    rows = rows.filter("is_indie").withColumn(
        "price_usd", cents_to_dollars(paid_price_cents("cents"))
    )
    share_metrics = alias_columns(
        games=F.count("*"),
        budget_share=percent_where(F.col("price_band").isin(*BUDGET_BANDS)),
        multi_platform_rate=percent_where(F.col("platform_count") >= 2),
    )
    sort_key = F.struct(-F.col("count"), "primary_genre")
    genre_metrics = alias_columns(
        genres=F.count("*"),
        top_genre=F.min_by("primary_genre", sort_key),
        top_games=F.max("count"),
    )
    return (
        aggregate_with_quantiles(rows, [], share_metrics, price_usd=PRICE_QUARTILES)
        .withColumn(
            "variety",
            rows.groupBy("primary_genre")
            .count()
            .agg(F.struct(*genre_metrics))
            .scalar(),
        )
        .select("*", "variety.*")
        .withColumn("top_genre_share", percent("top_games", "games"))
        .drop("variety", "top_games")
    )


def genre_price_profile(rows: DataFrame) -> DataFrame:
    """Rank primary genres by indie game count, with shares, price distribution and free game counts."""
    counts = alias_columns(
        games=F.count("*"),
        priced_games=F.count("cents"),
        free_games=F.count_if("is_free"),
    )
    genres = aggregate_with_quantiles(
        rows.filter("is_indie"),
        ["primary_genre"],
        counts + _price_stats(),
        price_usd=PRICE_QUARTILES,
    )
    ranked = with_running_sums(
        genres, [F.desc("games"), "primary_genre"], place=F.lit(1), games_so_far="games"
    )
    total_games = ranked.agg(F.sum("games")).scalar()
    return ranked.select(
        "primary_genre",
        "games",
        *alias_columns(
            place=F.col("place").cast("int"),
            share=percent("games", total_games),
            cumulative_share=percent("games_so_far", total_games),
        ),
        "priced_games",
        *PRICE_STAT_COLUMNS,
        "free_games",
        percent("free_games", "priced_games").alias("free_ratio"),
    )


def genre_indie_platform_rates(rows: DataFrame) -> DataFrame:
    """Compute the indie share and the platform support rates of indie games per primary genre."""
    is_indie = F.col("is_indie")
    return rows.groupBy("primary_genre").agg(
        *alias_columns(
            games=F.count("*"),
            indie_games=F.count_if(is_indie),
            indie_rate=percent_where(is_indie),
            avg_price=cents_to_dollars(F.avg("cents")),
            avg_platforms=F.avg("platform_count"),
        ),
        *platform_rates(among=is_indie),
        F.avg(F.when(is_indie, F.col("platform_count"))).alias("indie_avg_platforms"),
    )


def price_band_crosstab(rows: DataFrame) -> DataFrame:
    """Cross-tabulate indie and other games by price band, as counts and column percentages."""
    counts = alias_columns(
        indie_games=F.count_if("is_indie"), other_games=F.count_if(~F.col("is_indie"))
    )
    bands = rows.groupBy("price_band").agg(*counts)
    return bands.withColumns(
        {
            "indie_percent": percent_of_total("indie_games"),
            "other_percent": percent_of_total("other_games"),
        }
    )


def price_histogram(rows: DataFrame, bins: int = 30) -> DataFrame:
    """Count paid indie and other games in equal-width price bins."""
    paid_games = rows.filter(F.col("cents") > 0)
    counts = equal_width_histogram(
        paid_games,
        "cents",
        bins,
        indie_games=F.col("is_indie"),
        other_games=~F.col("is_indie"),
    )
    bin_edges = alias_columns(
        lower_usd=cents_to_dollars("lower"), upper_usd=cents_to_dollars("upper")
    )
    return counts.select("bin", *bin_edges, "indie_games", "other_games")


def platform_mix(rows: DataFrame) -> DataFrame:
    """Aggregate indie games by platform count, with common platform combinations and price statistics."""
    metrics = {
        "windows_only": F.count_if(supports_exact_platforms("windows")),
        "windows_mac": F.count_if(supports_exact_platforms("windows", "mac")),
        "all_platforms": F.count_if(supports_exact_platforms(*PLATFORMS)),
        "priced_games": F.count("cents"),
        "avg_price": cents_to_dollars(F.avg("cents")),
    }
    aggregates = alias_columns(games=F.count("*"), **metrics)
    median = {"median_price": 0.5}
    stats = aggregate_with_quantiles(
        rows.filter("is_indie"), ["platform_count"], aggregates, price_usd=median
    )
    return stats.select(
        "platform_count",
        "games",
        percent_of_total("games").alias("share"),
        *metrics,
        "median_price",
    )


def indie_definition_agreement(games: DataFrame) -> DataFrame:
    """Count the games matching each combination of the five indie definitions."""
    flags = alias_columns(
        by_exact=indie.by_exact_genre(),
        by_either_case=indie.by_either_case(),
        by_substring=indie.by_substring(),
        by_analysis=indie.by_analysis(),
        by_migration=indie.by_migration(),
    )
    combinations = (
        games.filter(indie.is_game()).groupBy(*flags).agg(F.count("*").alias("games"))
    )
    return combinations.withColumn("share", percent_of_total("games"))
