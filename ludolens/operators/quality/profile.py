"""Catalogue-level data quality profiles: completeness, distributions and freshness."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.dates import (
    subtract_days,
    timestamp_literal,
    subtract_one_month,
)
from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.functions.numbers import percent
from ludolens.functions.platforms import PLATFORMS
from ludolens.functions.pricing import cents_to_dollars, paid_price_cents
from ludolens.functions.ratings import review_sum
from ludolens.operators.core.quantiles import profile_columns
from ludolens.operators.core.reshape import explode_records, optional_struct

EXTREME_PRICE_CENTS = 10_000
# Collection is flagged as slow when the share of games added in the last week is below this ratio.
# The stall check applies only when the total game count exceeds the threshold.
MIN_WEEKLY_FRESHNESS_RATIO = 0.1
STALL_CHECK_GAME_THRESHOLD = 100


def quality_basic_score(games: DataFrame) -> DataFrame:
    """Return one row with counts of missing and implausible values, and two quality scores out of 100."""

    def count_nulls(name: str) -> Column:
        return F.count_if(F.col(name).isNull())

    counts = games.filter(indie.is_game()).agg(
        *alias_columns(
            total_games=F.count("*"),
            missing_names=F.count_if(fill_null("name", "") == ""),
            missing_genres=count_nulls("genres"),
            missing_developers=count_nulls("developers"),
            empty_genres=F.count_if(F.array_size("genres") == 0),
            empty_developers=F.count_if(F.array_size("developers") == 0),
            missing_prices=count_nulls("price_final"),
            negative_prices=F.count_if(F.col("price_final") < 0),
            extreme_prices=F.count_if(F.col("price_final") > EXTREME_PRICE_CENTS),
            missing_positive=count_nulls("positive_reviews"),
            missing_negative=count_nulls("negative_reviews"),
            negative_review_counts=F.count_if(
                (F.col("positive_reviews") < 0) | (F.col("negative_reviews") < 0)
            ),
            missing_timestamps=count_nulls("created_at"),
            avg_price=cents_to_dollars(F.avg(paid_price_cents())),
            std_price=cents_to_dollars(F.stddev_samp(paid_price_cents())),
        )
    )
    # Count distinct IDs separately to avoid shuffling every aggregate above along with them.
    distinct_id_count = (
        games.filter(indie.is_game()).agg(F.count_distinct("app_id")).scalar()
    )
    counts = counts.select(
        "total_games", distinct_id_count.alias("unique_app_ids"), *counts.columns[1:]
    )
    issue_count = F.expr(
        "missing_names + missing_genres + missing_developers + negative_prices + extreme_prices"
        " + (missing_positive + missing_negative) / 2 + (total_games - unique_app_ids)"
    )
    missing_count = F.expr("missing_names + missing_genres + missing_prices")

    def compute_score(failures: Column, num_checks: int) -> Column:
        return fill_null(
            100 - percent(failures, num_checks * F.col("total_games")), 0.0
        )

    return counts.withColumns(
        {
            "quality_score": compute_score(issue_count, num_checks=6),
            "simple_score": compute_score(missing_count, num_checks=3),
        }
    )


def quality_distribution(games: DataFrame) -> DataFrame:
    """Return one row with the distributions of paid prices, review counts and platforms."""
    df = games.filter(indie.is_game()).withColumns(
        {"cents": paid_price_cents(), "reviews": review_sum()}
    )
    price_quantiles = {
        "min_price": 0,
        "q1_price": 0.25,
        "median_price": 0.5,
        "q3_price": 0.75,
        "max_price": 1,
    }
    platform_exprs = {
        f"{platform}_count": f"int({flag})" for platform, flag in PLATFORMS.items()
    }
    profile = profile_columns(
        df,
        [],
        {
            "cents": price_quantiles,
            "reviews": {"min_reviews": 0, "median_reviews": 0.5, "max_reviews": 1},
        },
        list(PLATFORMS.values()),
        all_cents="cents",
        priced="int(cents IS NOT NULL)",
        all_reviews="reviews",
        reviewed="int(reviews IS NOT NULL)",
        zero_reviews="int(reviews = 0)",
        **platform_exprs,
    )
    return profile.select(
        F.col("row_count").alias("total_games"),
        *(cents_to_dollars(name).alias(name) for name in price_quantiles),
        cents_to_dollars(F.try_divide("all_cents", "priced")).alias("avg_price"),
        F.col("min_reviews").try_cast("bigint"),
        "median_reviews",
        F.col("max_reviews").try_cast("bigint"),
        F.try_divide("all_reviews", "reviewed").alias("avg_reviews"),
        "zero_reviews",
        *platform_exprs,
    )


def recency_cutoffs(reference_time: Column) -> dict[str, Column]:
    """Return the cutoff timestamps one day, week and month before ``reference_time``."""
    return {
        "last_day": subtract_days(reference_time, 1),
        "last_week": subtract_days(reference_time, 7),
        "last_month": subtract_one_month(reference_time),
    }


def few_recent() -> Column:
    """Check whether the ratio of ``last_week`` to ``total_games`` is below the freshness threshold."""
    return is_true(
        F.try_divide("last_week", "total_games") < MIN_WEEKLY_FRESHNESS_RATIO
    )


def quality_freshness(games: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return one row of freshness metrics, with flags for slow or stalled collection."""
    created_at = F.col("created_at")
    counts = games.filter(indie.is_game()).agg(
        *alias_columns(
            total_games=F.count("*"),
            oldest_record=F.min(created_at),
            newest_record=F.max(created_at),
        ),
        *(
            F.count_if(created_at >= cutoff).alias(name)
            for name, cutoff in recency_cutoffs(timestamp_literal(as_of)).items()
        ),
    )
    is_stalled = (F.col("last_day") == 0) & (
        F.col("total_games") > STALL_CHECK_GAME_THRESHOLD
    )
    return counts.withColumns({"few_recent": few_recent(), "stalled": is_stalled})


def column_completeness(df: DataFrame) -> DataFrame:
    """Count the null, empty (zero-length string or array) and populated values in each column."""

    def build_column_counts(name: str, dtype: str) -> Column:
        value = F.col(name)
        is_empty = (
            F.array_size(value) == 0
            if dtype.startswith("array")
            else value == "" if dtype == "string" else False
        )
        return optional_struct(
            column_name=name,
            null_count=F.count_if(value.isNull()),
            empty_count=F.count_if(F.lit(is_empty)),
        )

    totals = df.agg(
        F.count("*").alias("rows"),
        F.array(*(build_column_counts(*field) for field in df.dtypes)).alias("all"),
    )
    filled_count = F.col("rows") - F.col("null_count") - F.col("empty_count")
    column_stats = totals.select("rows", F.inline("all"))
    return column_stats.withColumns(
        {
            "filled_count": filled_count,
            "completeness": F.try_divide(filled_count, "rows"),
        }
    ).drop("rows")


def quality_findings(
    basic: DataFrame, distribution: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Evaluate the three profiles, returning one row per quality rule with ``value``, ``triggered`` and ``advice``."""
    distribution_stats = distribution.select(F.struct("*")).scalar()
    freshness_stats = freshness.select(
        F.struct("last_day", "last_week", "few_recent", "stalled")
    ).scalar()
    metrics = basic.withColumns(
        {"spread": distribution_stats, "recent": freshness_stats}
    )

    def build_rule(name: str, value: Column, condition: Column, advice: str) -> Column:
        return optional_struct(
            rule=name,
            value=value.cast("double"),
            triggered=is_true(condition),
            advice=F.when(condition, advice),
        )

    def expect_zero(name: str, advice: str) -> Column:
        return build_rule(name, F.col(name), F.col(name) > 0, advice)

    score = F.col("quality_score")
    max_price = F.col("spread.max_price")
    price_range = max_price - F.col("spread.min_price")
    iqr_upper_bound = F.col("spread.q3_price") + 1.5 * (
        F.col("spread.q3_price") - F.col("spread.q1_price")
    )
    zero_review_share = F.try_divide("spread.zero_reviews", "total_games")
    windows_share = F.try_divide("spread.windows_count", "total_games")
    weekly_share = F.try_divide("recent.last_week", "total_games")
    rules = [
        expect_zero(
            "missing_names",
            "Fetch the nameless games again, or leave them out of reports.",
        ),
        expect_zero(
            "missing_genres", "Fetch the details of games without genres again."
        ),
        expect_zero(
            "missing_developers", "Fetch the details of games without developers again."
        ),
        expect_zero(
            "negative_prices", "Refuse negative prices when responses are loaded."
        ),
        expect_zero(
            "extreme_prices", "Check the currency and unit of prices above $100."
        ),
        expect_zero(
            "negative_review_counts",
            "Refuse negative review counts when responses are loaded.",
        ),
        build_rule(
            "quality_score",
            score,
            score < 80,
            "Clean the catalogue before relying on its reports.",
        ),
        build_rule(
            "price_range",
            price_range,
            _exceeds(price_range, 1000),
            "Look for prices in other currencies.",
        ),
        build_rule(
            "price_outlier",
            max_price,
            _exceeds(max_price, iqr_upper_bound),
            "Prefer medians, or leave out the price outliers.",
        ),
        build_rule(
            "zero_review_share",
            zero_review_share,
            zero_review_share > 0.8,
            "Check that review totals are being collected.",
        ),
        build_rule(
            "windows_share",
            windows_share,
            windows_share < 0.5,
            "Check that platform flags are being collected.",
        ),
        build_rule(
            "weekly_share",
            weekly_share,
            F.col("recent.few_recent"),
            "Run the collector more often.",
        ),
        build_rule(
            "last_day",
            F.col("recent.last_day"),
            F.col("recent.stalled"),
            "Check whether the collector has stopped.",
        ),
    ]
    return explode_records(metrics, rules)


def _exceeds(price: Column, bound: Column | float) -> Column:
    # Prices and their IQR bounds are multiples of 1/8 cent, so a smaller difference is floating-point error.
    return price - bound > 1e-6
