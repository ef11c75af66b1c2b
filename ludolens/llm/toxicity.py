"""A toxicity classifier that needs no negative labels: non-negative positive-unlabelled learning (Kiryo, 2017).

Unlabelled text is a mixture of toxic and clean text. The risk on clean text is estimated by treating all unlabelled
text as negative and subtracting the contribution of the toxic fraction. An overfitting model drives this estimate
below zero, which is impossible for a true risk. When that happens, the step performs gradient ascent on the estimate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ludolens.llm.features import FeatureSet
from ludolens.llm.linear_models import (
    Indicators,
    LinearModel,
    sigmoid,
    find_recurring_features,
    sample_examples,
)
from ludolens.session import run_concurrently

FEATURES = FeatureSet(stem_lengths=(3, 4, 5, 6, 7))
MAX_TOXIC = 4000
MAX_UNLABELLED = 10_000
MAX_FEATURES = 2000

# Feature selection: minimum z-score for overrepresentation in toxic text, and minimum estimated precision.
_MIN_EVIDENCE = 2.0
_MIN_PRECISION = 0.5
# L1 penalty per unit of weight, as a fraction of the loss from one false negative.
_SPARSITY = 0.03
_FIRST_WEIGHT, _FIRST_BIAS = 0.5, -4.0
_STEPS, _STEP_SIZE = 300, 0.1


def train_toxicity_classifier(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    seed: int = 0,
) -> LinearModel:
    """Train a model for ``score_documents`` from ``docs`` and the confirmed toxic ``doc_id`` values in ``toxic_ids``.

    ``prior`` is the fraction of all documents that are toxic. The model is fitted on deterministic samples of at most
    ``max_toxic`` and ``max_unlabelled`` documents. Null and unmatched ids are ignored.
    If there are no toxic examples, every text scores 0.02.
    """
    if not 0 < prior < 1:
        raise ValueError(
            "The share of toxic documents must lie strictly between 0 and 1."
        )

    def collect_sample(sample_spec: tuple[DataFrame, int]) -> Indicators:
        ids, limit = sample_spec
        return sample_examples(docs, ids.select("doc_id"), FEATURES, limit, seed)

    samples = run_concurrently(
        docs.sparkSession,
        collect_sample,
        [(toxic_ids, max_toxic), (docs, max_unlabelled)],
    )
    return fit_positive_unlabelled(*samples, prior)


def fit_positive_unlabelled(
    positive: Indicators, unlabelled: Indicators, prior: float
) -> LinearModel:
    """Minimise the non-negative risk under the sigmoid loss using Adam.

    Weights are kept sparse so that long texts do not accumulate into false positives, and non-negative so that
    benign padding cannot mask toxic content.
    """
    if not len(positive):
        return LinearModel(
            FEATURES, pd.Index([], dtype=np.uint32), np.empty(0), _FIRST_BIAS
        )
    vocabulary = _select_toxic_features(positive, unlabelled, prior)
    positive = positive.over(vocabulary)
    unlabelled = unlabelled.over(vocabulary)
    l1_penalty = np.append(
        np.full(len(vocabulary), _SPARSITY * prior / len(positive)), 0
    )
    parameters = np.append(np.full(len(vocabulary), _FIRST_WEIGHT), _FIRST_BIAS)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        gradient = risk_gradient(parameters, positive, unlabelled, prior) + l1_penalty
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    nonzero_indices = np.flatnonzero(parameters[:-1])
    return LinearModel(
        FEATURES,
        vocabulary[nonzero_indices],
        parameters[nonzero_indices],
        float(parameters[-1]),
    )


def risk_gradient(
    parameters: np.ndarray, positive: Indicators, unlabelled: Indicators, prior: float
) -> np.ndarray:
    """Return the gradient with respect to the weights and the bias (the last element).

    A text's loss is its score when treated as clean, and one minus its score when treated as toxic. The result is
    the gradient of the total risk or, if the estimated clean risk is negative, of the negated estimate.
    """

    def compute_mean_score_and_gradient(matrix: Indicators) -> tuple[float, np.ndarray]:
        scores = sigmoid(matrix.times(parameters[:-1]) + parameters[-1])
        logit_gradients = scores * (1 - scores) / len(matrix)
        return scores.mean(), np.append(
            matrix.column_sums(logit_gradients, len(parameters) - 1),
            logit_gradients.sum(),
        )

    (toxic_score, toxic_gradient), (unlabelled_score, unlabelled_gradient) = (
        compute_mean_score_and_gradient(positive),
        compute_mean_score_and_gradient(unlabelled),
    )
    clean_risk = unlabelled_score - prior * toxic_score
    clean_gradient = unlabelled_gradient - prior * toxic_gradient
    return (
        -clean_gradient if clean_risk < 0 else clean_gradient - prior * toxic_gradient
    )


def _select_toxic_features(
    positive: Indicators, unlabelled: Indicators, prior: float
) -> pd.Index:
    """Select features significantly more frequent in toxic text than in unlabelled text, highest z-score first."""
    features, positive_counts = find_recurring_features(positive)
    unlabelled_counts = np.bincount(
        unlabelled.over(pd.Index(features)).columns, minlength=len(features)
    )
    precision = (
        prior
        * (positive_counts / len(positive))
        / ((unlabelled_counts + 1) / len(unlabelled))
    )
    positive_fraction = len(positive) / (len(positive) + len(unlabelled))
    total_counts = positive_counts + unlabelled_counts
    # The arcsine transform stabilizes the variance of a proportion, so the z-score also holds for small counts.
    z_scores = (
        2
        * np.sqrt(total_counts)
        * (
            np.arcsin(np.sqrt(positive_counts / (total_counts + 1)))
            - np.arcsin(np.sqrt(positive_fraction))
        )
    )
    candidates = np.flatnonzero(
        (z_scores >= _MIN_EVIDENCE) & (precision >= _MIN_PRECISION)
    )
    return pd.Index(
        features[
            candidates[np.argsort(-z_scores[candidates], kind="stable")][:MAX_FEATURES]
        ]
    )
