"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between good and bad documents. A linear model with hinge
loss is fitted on those vectors by dual coordinate descent (Hsieh et al., 2008).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.llm.features import FeatureSet
from ludolens.llm.linear_models import (
    Indicators,
    LinearModel,
    get_consistent_labels,
    find_recurring_features,
    release_freed_memory,
    sample_examples,
)
from ludolens.session import materialize, run_concurrently

FEATURES = FeatureSet(word_grams=2, shape_grams=5)
MAX_EXAMPLES = 4000
MAX_FEATURES = 2**18

# A sparse vector's column indices and values, and its class label (1 or -1).
Example = tuple[np.ndarray, np.ndarray, int]

_TOLERANCE = 0.01
_MAX_EPOCHS = 200
# Scales the decision function so that a document on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    seed: int = 0,
) -> LinearModel:
    """Train a model for ``score_documents`` from ``labels`` with ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Training uses a deterministic sample of at most ``max_examples`` documents per class. Labels that are null,
    conflict or match no document are ignored. If either class has no examples, the model scores every text 0.5,
    which is classified as good.
    """
    valid_labels = materialize(get_consistent_labels(labels))

    def sample_class(label: int) -> Indicators:
        return sample_examples(
            docs,
            valid_labels.where(F.col("label") == label),
            FEATURES,
            max_examples,
            seed,
        )

    model = fit_nbsvm(
        *run_concurrently(docs.sparkSession, sample_class, (1, 0)), cost, seed
    )
    release_freed_memory()
    return model


def fit_nbsvm(
    positives: Indicators, negatives: Indicators, cost: float = 1.0, seed: int = 0
) -> LinearModel:
    """Fit an NBSVM on the ``FEATURES`` of positive and negative examples; ``cost`` is the hinge loss penalty C."""
    if not len(positives) or not len(negatives):
        return LinearModel(
            FEATURES, pd.Index([], dtype=np.uint32), np.empty(0), bias=0.0
        )
    features, frequencies = find_recurring_features(positives, negatives)
    vocabulary = pd.Index(
        features[np.argsort(-frequencies, kind="stable")[:MAX_FEATURES]]
    )
    positives = positives.over(vocabulary)
    negatives = negatives.over(vocabulary)
    ratios = log_count_ratios(positives, negatives, len(vocabulary))

    examples = []
    for label, matrix in ((1, positives), (-1, negatives)):
        for columns in np.split(matrix.columns, matrix.bounds[1:-1]):
            values = ratios[columns]
            examples.append(
                (
                    columns,
                    (values / np.sqrt(1 + values @ values)).astype(np.float32),
                    label,
                )
            )
    weights, bias = dual_coordinate_descent(examples, len(vocabulary), cost, seed)
    return LinearModel(
        FEATURES, vocabulary, _SCORE_SLOPE * weights, _SCORE_SLOPE * bias, scales=ratios
    )


def log_count_ratios(
    positives: Indicators, negatives: Indicators, width: int
) -> np.ndarray:
    """Return each feature's Laplace-smoothed log-count ratio between the positive and negative classes."""
    p, q = (
        1 + np.bincount(matrix.columns, minlength=width)
        for matrix in (positives, negatives)
    )
    return np.log(p / p.sum()) - np.log(q / q.sum())


def dual_coordinate_descent(
    examples: list[Example], width: int, cost: float, seed: int
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step solves exactly for one example's dual variable. Shrinking skips examples whose dual variable stays at
    a bound until the active set converges, and then rechecks all examples.
    """
    weights = np.zeros(width)
    bias = 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(seed)
    all_indices = list(range(len(examples)))
    active = all_indices
    for _ in range(_MAX_EPOCHS):
        max_violation, updated_indices = 0.0, []
        for index in rng.permutation(active):
            columns, values, label = examples[index]
            gradient = label * (weights[columns] @ values + bias) - 1
            new_alpha = min(
                max(alphas[index] - gradient / (values @ values + 1), 0), cost
            )
            if delta := label * (new_alpha - alphas[index]):
                weights[columns] += delta * values
                bias, alphas[index], max_violation = (
                    bias + delta,
                    new_alpha,
                    max(max_violation, abs(gradient)),
                )
                updated_indices.append(index)
        if max_violation <= _TOLERANCE and active is all_indices:
            break
        active = updated_indices if max_violation > _TOLERANCE else all_indices
    return weights, float(bias)
