"""Regression model that estimates a game's owner count (a proxy for sales) from reviews, peak players and price."""

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.functions.numbers import finite_or_null
from ludolens.models.training import get_holdout_rows, is_held_out

# exp(MAX_LOG_OWNERS) is roughly the largest owner count that can be stored.
MAX_LOG_OWNERS = 43.0


def examples(entries: DataFrame) -> DataFrame:
    """Build features for each standalone entry. ``owners`` and ``label`` are null without a positive estimate."""

    def non_negative_or_null(name: str) -> Column:
        return F.when(F.col(name) >= 0, finite_or_null(F.col(name).cast("double")))

    positive = non_negative_or_null("positive_reviews")
    negative = non_negative_or_null("negative_reviews")
    reviews = F.coalesce(positive + negative, positive, negative)
    players = non_negative_or_null("peak_ccu")
    price = non_negative_or_null("price")
    log_features = [
        fill_null(F.log1p(value), 0.0) for value in (reviews, players, price)
    ]
    null_flags = [
        value.isNull() for value in (positive, negative, reviews, players, price)
    ]
    zero_flags = [is_true(value == 0) for value in (reviews, players, price)]
    # Interaction terms let reviews carry more weight when the player count is missing, and vice versa.
    interactions = [
        F.when(players.isNull(), log_features[0]).otherwise(0.0),
        F.when(reviews.isNull(), log_features[1]).otherwise(0.0),
    ]
    owners = F.when(F.col("estimated_owners") > 0, F.col("estimated_owners"))
    return entries.select(
        "file_id",
        "entry_no",
        *alias_columns(
            held_out=is_held_out("app_id"),
            owners=owners,
            label=F.log(owners),
            features=array_to_vector(
                F.array(
                    *log_features,
                    *interactions,
                    *(flag.cast("double") for flag in null_flags + zero_flags),
                )
            ),
        ),
    )


def pipeline(training_examples: int) -> Pipeline:
    """Build a log-log (power law) linear regression pipeline, solved in one pass using the normal equations."""
    return Pipeline(
        stages=[LinearRegression(solver="normal", regParam=1 / training_examples)]
    )


def with_prediction(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add ``predicted_owners``, clamped to at least 1. Defaults to 1 if no model was trained."""
    if model is None:
        return rows.withColumn("predicted_owners", F.lit(1.0))
    log_owners = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_OWNERS))
    return model.transform(rows).select(
        *rows.columns, F.exp(log_owners).alias("predicted_owners")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: example count and mean absolute log error."""
    error = F.abs(F.log("predicted_owners") - F.col("label"))
    return get_holdout_rows(scored).agg(
        *alias_columns(held_out_examples=F.count("*"), mean_abs_log_error=F.avg(error))
    )
