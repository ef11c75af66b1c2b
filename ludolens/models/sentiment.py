"""Sentiment classifier that predicts whether a review is positive from its text alone."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, alias_columns, fill_null
from ludolens.functions.numbers import whole_number
from ludolens.models.training import is_held_out, build_logistic_regression
from ludolens.operators.core.merge import get_latest_per_key
from ludolens.sources.responses import FETCH_ORDER

NUM_TERM_FEATURES = 2**16
PRIOR_STRENGTH = 20.0

# Words that negate the following word.
NEGATIONS = (
    "not",
    "never",
    "no",
    "hardly",
    "isn't",
    "don't",
    "doesn't",
    "nicht",
    "kein",
    "pas",
)
_TERM_PATTERN = rf"(?:(?:{'|'.join(NEGATIONS)})\s+)?[\p{{L}}\p{{M}}\p{{N}}']+"


def terms(text: ColumnOrName) -> Column:
    """Tokenise the full text into lowercase terms, keeping a negation and the following word as one term."""
    return F.regexp_extract_all(F.lower(fill_null(text, "")), F.lit(_TERM_PATTERN), 0)


def examples(reviews: DataFrame) -> DataFrame:
    """Build terms and a label per review from valid responses, using its first occurrence in its latest response."""
    exploded = reviews.select(
        "app_id", *FETCH_ORDER, F.posexplode("reviews").alias("position", "listed")
    ).select(
        "app_id",
        *FETCH_ORDER,
        *alias_columns(
            precedence=-F.col("position"), review_id=whole_number("listed.review_id")
        ),
        "listed.review",
        "listed.voted_up",
    )
    return get_latest_per_key(
        exploded.dropna(subset="review_id"), ["review_id"], [*FETCH_ORDER, "precedence"]
    ).select(
        "review_id",
        "app_id",
        is_held_out("review_id").alias("held_out"),
        "voted_up",
        *alias_columns(label=F.col("voted_up").cast("double"), terms=terms("review")),
    )


def pipeline(training_examples: int) -> Pipeline:
    """Build a logistic regression pipeline on binary term features. Feature hashing avoids fitting a vocabulary."""
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_TERM_FEATURES,
        binary=True,
    )
    return Pipeline(
        stages=[
            hashing_tf,
            build_logistic_regression(training_examples, PRIOR_STRENGTH),
        ]
    )
