"""Tests for the ML models: holdout accuracy, no holdout leakage, and a prediction for every row.

The review texts are synthetic test data and the language model is a stub.
"""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ludolens.plans import models, models_sql
from ludolens.sources.warehouse import Warehouse
from tests.awkward import PLATFORM_FLAGS
from tests.support import (
    assert_matches_sql,
    at,
    game,
    reviews,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


def compute_holdout_auc(scored_df, label_col: str) -> float:
    """Compute ROC AUC as the fraction of positive-negative holdout pairs ranked correctly, counting ties as half."""
    holdout_rows = collect_sorted_rows(
        scored_df.where("held_out").dropna(subset=label_col), label_col, "probability"
    )
    positive_scores, negative_scores = (
        np.array([score for label, score in holdout_rows if label == target])
        for target in (True, False)
    )
    return float(
        np.mean((np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2)
    )


def test_success_model_meets_auc_threshold_and_is_saved(
    spark, large_dir, output_dir, stored
):
    auc = compute_holdout_auc(
        models.predict_game_success(spark, large_dir, output_dir), "successful"
    )
    assert auc >= 0.68
    assert stored("success_quality", "roc_auc") == [(pytest.approx(auc, abs=1e-3),)]
    assert PipelineModel.load(Warehouse(spark, output_dir).mark("success_model")).stages


def test_holdout_reviews_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probabilities(holdout_positives):
        games = [
            game(
                app_id,
                genres=["Puzzle" if app_id % 2 else "RPG"],
                positive_reviews=(
                    100 * (app_id % 2) if app_id % 5 else holdout_positives
                ),
                negative_reviews=10,
            )
            for app_id in range(200)
        ]
        data_dir = write_tables(tmp_path / str(holdout_positives), games=games)
        return dict(
            collect_sorted_rows(
                models.predict_game_success(spark, data_dir), "app_id", "probability"
            )
        )

    baseline_scores = predict_probabilities(0)
    flipped_label_scores = predict_probabilities(5000)
    assert baseline_scores == pytest.approx(flipped_label_scores)
    assert baseline_scores[5] > 0.5 > baseline_scores[10]


def test_sentiment_model_meets_auc_threshold(spark, sample_dir):
    assert (
        compute_holdout_auc(
            models.classify_review_sentiment(spark, sample_dir), "voted_up"
        )
        >= 0.85
    )


def test_sentiment_uses_full_latest_text_and_ignores_case(spark, tables):
    def make_review(review_id, text, voted_up=None):
        return {"review_id": review_id, "review": text, "voted_up": voted_up}

    training_reviews = [
        make_review(i, *(("fun", True) if i % 2 else ("not fun", False)))
        for i in range(100, 200)
    ]
    latest = [
        make_review(1, "FUN"),
        make_review(1, "not fun"),
        make_review(2, "filler " * 50_000 + "fun"),
        make_review(3, None),
    ]
    older = [
        make_review(1, "not fun", False),
        make_review(4, "Not Fun"),
        make_review(None, "fun", True),
    ]
    payloads = [
        reviews(1, 7, 0, fetched_at=at(hours=1), listed=latest),
        reviews(2, 8, 0, listed=training_reviews + older),
    ]
    scored_df = models.classify_review_sentiment(
        spark, tables(review_payloads=payloads)
    )
    uppercase, long_text, null_text, negated = collect_sorted_rows(
        scored_df, "review_id", "app_id", "voted_up", "probability"
    )[:4]
    assert uppercase[:3] == (1, 7, None)
    assert uppercase[3] == long_text[3] > null_text[3] > negated[3]


def test_owners_model_outperforms_median_baseline(
    spark, sample_dir, output_dir, stored
):
    scored_pdf = (
        models.estimate_game_owners(spark, sample_dir, output_dir)
        .dropna(subset="owners")
        .toPandas()
    )
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    train_median = scored_pdf[~scored_pdf.held_out].owners.median()
    error = np.log(holdout_pdf.predicted_owners / holdout_pdf.owners).abs().mean()
    assert error <= np.log(train_median / holdout_pdf.owners).abs().mean() / 2
    assert stored("owners_quality") == [(len(holdout_pdf), pytest.approx(error))]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "score", "highest", "rows"),
    [
        (models.predict_game_success, "probability", 1, models_sql.SCORED_GAMES),
        (models.classify_review_sentiment, "probability", 1, models_sql.SCORED_REVIEWS),
        (
            models.estimate_game_owners,
            "predicted_owners",
            2**63,
            models_sql.SCORED_ENTRIES,
        ),
    ],
    ids=["success", "sentiment", "owners"],
)
def test_every_row_has_score_in_valid_range(
    spark, request, folder, job, score, highest, rows
):
    data_dir = request.getfixturevalue(folder)
    scored_df = job(spark, data_dir)
    assert_matches_sql(scored_df.drop(score), rows, data_dir)
    assert all(
        0 < value <= highest for (value,) in collect_sorted_rows(scored_df, score)
    )


def test_single_class_training_data_returns_probabilities(spark, tables):
    games = [game(1, positive_reviews=1, negative_reviews=20), game(2, genres=None)]
    assert collect_sorted_rows(
        models.predict_game_success(spark, tables(games=games)), "probability"
    ) == [(0.0,), (0.0,)]


def compute_standardised_features(data_dir: str) -> dict[int, np.ndarray]:
    features = {}
    for row in read_stored_rows(data_dir, "games"):
        values = (
            0 if row["is_free"] else row["price_final"],
            row["positive_reviews"],
            row["negative_reviews"],
        )
        if (
            row["type"] == "game"
            and None not in values
            and min(values) >= 0
            and (review_count := sum(values[1:])) >= 10
        ):
            platform_count = sum(bool(row[flag]) for flag in PLATFORM_FLAGS)
            features[row["app_id"]] = [
                math.log1p(values[0] / 100),
                math.log(review_count),
                values[1] / review_count,
                platform_count,
            ]
    matrix = np.array(list(features.values()))
    std_devs = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), np.inf)
    return dict(zip(features, (matrix - matrix.mean(axis=0)) / std_devs, strict=True))


def get_validated_segments(
    spark, data_dir: str, output_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments and centroid distances, after verifying each distance against the game's features."""
    actual = collect_sorted_rows(
        models.cluster_market_positions(spark, data_dir, output_dir)
    )
    app_ids, segments, distances = map(np.array, zip(*actual, strict=True))
    features = compute_standardised_features(data_dir)
    assert list(app_ids) == sorted(features)
    feature_matrix = np.array([features[app_id] for app_id in app_ids])
    centroids = np.array(
        [feature_matrix[segments == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(
        np.linalg.norm(feature_matrix - centroids, axis=1), abs=1e-9
    )
    return segments, distances


def test_market_segments_have_low_variance_and_are_saved(
    spark, sample_dir, output_dir, stored
):
    segments, distances = get_validated_segments(spark, sample_dir, output_dir)
    assert np.mean(distances**2) <= 1.7
    assert stored("market_segments", "segment", "games") == list(
        zip(range(8), np.bincount(segments), strict=True)
    )


def test_market_segments_on_edge_case_games(spark, awkward_dir, output_dir):
    assert set(get_validated_segments(spark, awkward_dir, output_dir)[0]) == set(
        range(8)
    )


def test_all_segments_are_populated_despite_extreme_outlier(spark, tables, output_dir):
    prices = [*range(1000, 1120), 2**31 - 1]
    games = [
        game(cents, price_final=cents, positive_reviews=9, negative_reviews=1)
        for cents in prices
    ]
    assert set(
        get_validated_segments(spark, tables(games=games), output_dir)[0]
    ) == set(range(8))


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert models.cluster_market_positions(spark, empty_dir).isEmpty()


def test_insights_use_metrics_template_without_model(spark, tables):
    data_dir = tables(games=[game(1, price_final=1000), game(2, is_free=True)])
    insights = {
        row.topic: row for row in models.write_insight_texts(spark, data_dir).collect()
    }
    assert sorted(insights) == ["genre", "market", "price", "strategy"]
    assert {row.author for row in insights.values()} == {"template"}
    assert "2 indie games, of which 50.0% are free" in insights["market"].text
    assert "¥1,500" in insights["market"].text


def test_insights_use_model_and_fall_back_to_template_on_repeated_failure(
    spark, small_dir
):
    def stub_model(prompt):
        if "launch plan" in prompt:
            raise TimeoutError("no answer")
        return f" {prompt.upper()} "

    insights = {
        row.topic: row
        for row in models.write_insight_texts(
            spark, small_dir, None, stub_model, "Japanese"
        ).collect()
    }
    fallback = insights.pop("strategy")
    assert (fallback.author, fallback.text, fallback.error) == (
        "template",
        fallback.facts,
        "TimeoutError: no answer",
    )
    for row in insights.values():
        assert (row.author, row.text, row.error) == ("model", row.prompt.upper(), None)
        assert row.facts in row.prompt and "in Japanese" in row.prompt
