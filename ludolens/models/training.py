"""Shared helpers for supervised models: train/holdout split, regularisation, scoring and evaluation metrics."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, alias_columns, fill_null
from ludolens.operators.core.numbering import with_running_sums

HOLDOUT_MODULUS = 5


def is_held_out(key: ColumnOrName) -> Column:
    """Return whether a row belongs to the holdout set. Rows with a null key are always held out."""
    return fill_null(column(key) % HOLDOUT_MODULUS == 0, True)


def get_training_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled examples in the training set."""
    return examples.filter(F.col("label").isNotNull() & ~F.col("held_out"))


def get_holdout_rows(scored: DataFrame) -> DataFrame:
    """Return the labelled, scored examples in the holdout set."""
    return scored.filter(F.col("label").isNotNull() & F.col("held_out"))


def build_logistic_regression(
    examples: int, prior_strength: float
) -> LogisticRegression:
    """Build a classifier whose regularisation decreases with the example count. Each iteration scans the data once."""
    return LogisticRegression(
        family="binomial", regParam=prior_strength / examples, maxIter=30, tol=1e-3
    )


def with_probability(model: Transformer | None, examples: DataFrame) -> DataFrame:
    """Add the positive-class ``probability``. Defaults to 0.5 if no model was trained."""
    if model is None:
        return examples.withColumn("probability", F.lit(0.5))
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def classifier_quality(scored: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: example count, ROC AUC and accuracy."""
    label = F.col("label")
    probability = F.col("probability")
    negatives = F.col("negatives")
    score_counts = (
        get_holdout_rows(scored)
        .groupBy(probability)
        .agg(
            *alias_columns(
                positives=F.sum(label),
                negatives=F.sum(1 - label),
                correct=F.count_if((probability >= 0.5) == (label == 1)),
                examples=F.count("*"),
            )
        )
    )
    # Mann-Whitney U: for each positive, count the negatives with a lower score. Ties count as half.
    negatives_below = F.col("negatives_so_far") - negatives / 2
    score_counts = with_running_sums(
        score_counts, [probability], negatives_so_far=negatives.cast("bigint")
    )
    return score_counts.withColumn("wins", F.col("positives") * negatives_below).agg(
        *alias_columns(
            held_out_examples=fill_null(F.sum("examples"), 0),
            roc_auc=F.try_divide(F.sum("wins"), F.sum("positives") * F.sum(negatives)),
            accuracy=F.try_divide(F.sum("correct"), F.sum("examples")),
        )
    )
