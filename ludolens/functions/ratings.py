"""Review counts, ratings and success tiers. Null handling varies by report, so each variant has its own function."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import fill_null
from ludolens.functions.numbers import percent

MIN_REVIEWS_FOR_TIER = 10
DEFAULT_RATING_PERCENT = 75.0


def review_sum() -> Column:
    """Add the positive and negative review counts; return null if either is null."""
    return F.try_add(F.col("positive_reviews").cast("bigint"), "negative_reviews")


def sum_review_counts() -> Column:
    """Add the positive and negative review counts, treating nulls as 0."""
    return F.try_add(
        fill_null("positive_reviews", 0).cast("bigint"),
        fill_null("negative_reviews", 0),
    )


def rating_of_total() -> Column:
    """Return the ratio of positive reviews to ``total_reviews``, or null unless that total is positive."""
    return F.when(
        F.col("total_reviews") > 0, F.try_divide("positive_reviews", "total_reviews")
    )


def rating_of_sum() -> Column:
    """Return the review ratio positive / (positive + negative), or null if the denominator is null or 0."""
    return F.try_divide("positive_reviews", review_sum())


def rating_or_zero() -> Column:
    """Return ``rating_of_sum``, or 0 for a game with no positive reviews."""
    return F.when(F.col("positive_reviews") > 0, rating_of_sum()).otherwise(0.0)


def filled_rating() -> Column:
    """Return the positive review ratio with null counts treated as 0, or null if there are no reviews."""
    return F.when(
        sum_review_counts() > 0,
        F.try_divide(fill_null("positive_reviews", 0), sum_review_counts()),
    )


def displayed_percent() -> Column:
    """Return the dashboard's positive review percentage, with a neutral default for unreviewed games."""
    positive_percent = percent(fill_null("positive_reviews", 0), sum_review_counts())
    return F.when(sum_review_counts() > 0, positive_percent).otherwise(
        DEFAULT_RATING_PERCENT
    )


def smoothed_percent() -> Column:
    """Return the positive review percentage, adding 1 to the denominator to smooth small samples."""
    return percent("positive_reviews", F.try_add(review_sum(), F.lit(1)))


def has_enough_reviews() -> Column:
    """Check whether the game has enough reviews to be assigned a success tier."""
    return review_sum() >= MIN_REVIEWS_FOR_TIER


@dataclass(frozen=True)
class SuccessTier:
    """A success tier, defined by a minimum rating and a minimum positive review count."""

    label: str
    rating: float
    positive_reviews: int

    def reached(self) -> Column:
        """Check whether the game meets both thresholds."""
        return (rating_of_sum() >= self.rating) & (
            F.col("positive_reviews") >= self.positive_reviews
        )


# Success tiers from highest to lowest, and the fallback label for games that meet none.
HIGHLY_SUCCESSFUL = SuccessTier("Highly Successful", 0.9, 100)
SUCCESSFUL = SuccessTier("Successful", 0.8, 50)
MODERATELY_SUCCESSFUL = SuccessTier("Moderately Successful", 0.7, 20)
SUCCESS_TIERS = (HIGHLY_SUCCESSFUL, SUCCESSFUL, MODERATELY_SUCCESSFUL)
DEFAULT_TIER_LABEL = "Below Average"
