"""Classifier that predicts a game's probability of success from features available before it has reviews."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.indie import is_game, self_published
from ludolens.functions.lists import distinct_names, size_or_zero
from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.functions.platforms import PLATFORMS
from ludolens.functions.pricing import (
    cents_to_dollars,
    effective_price_cents,
    paid_price_cents,
)
from ludolens.functions.ratings import SUCCESSFUL, has_enough_reviews
from ludolens.models.training import is_held_out, build_logistic_regression

NUM_CATEGORICAL_FEATURES = 2**12
PRIOR_STRENGTH = 50.0
_NUMERIC_FEATURES = (
    "log_price",
    "unpriced",
    "self_published",
    "category_count",
    "is_free",
    *PLATFORMS.values(),
)


def _categorical_tokens(array_col: str) -> Column:
    return F.transform(
        distinct_names(array_col),
        lambda name: F.concat(F.lit(f"{array_col}:"), F.lower(F.trim(name))),
    )


def examples(games: DataFrame) -> DataFrame:
    """Build features and the ``successful`` label for each game. The label is null if it has too few reviews."""
    price = cents_to_dollars(paid_price_cents(effective_price_cents()))
    successful = F.when(has_enough_reviews(), SUCCESSFUL.reached())
    return games.filter(is_game()).select(
        "app_id",
        *alias_columns(
            held_out=is_held_out("app_id"),
            successful=successful,
            label=successful.cast("double"),
            traits=F.concat(
                _categorical_tokens("genres"), _categorical_tokens("categories")
            ),
            category_count=size_or_zero("categories"),
            self_published=self_published(),
            log_price=fill_null(F.log1p(price), 0.0),
            unpriced=price.isNull(),
            **{flag: is_true(flag) for flag in ("is_free", *PLATFORMS.values())},
        ),
    )


def pipeline(training_examples: int) -> Pipeline:
    """Build a logistic regression pipeline. Hashing categorical features avoids a vocabulary and fixes model size."""
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="traits",
                outputCol="trait_slots",
                numFeatures=NUM_CATEGORICAL_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["trait_slots", *_NUMERIC_FEATURES], outputCol="features"
            ),
            build_logistic_regression(training_examples, PRIOR_STRENGTH),
        ]
    )
