"""ML jobs: train models on the collected data and score the full dataset.

Supervised jobs save the model to the warehouse, score with the reloaded copy, and commit the model path as
the ``<name>_model`` mark together with the ``<name>_scores`` and ``<name>_quality`` tables.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ludolens.models import forecast, owners, segments, sentiment, success
from ludolens.models.training import (
    classifier_quality,
    get_training_rows,
    with_probability,
)
from ludolens.operators.dashboards import commentary
from ludolens.plans import DEFAULT_AS_OF
from ludolens.plans.inputs import read_reviews, read_standalone
from ludolens.session import materialize
from ludolens.sources.rejects import filter_valid
from ludolens.sources.standalone import explode_standalone_entries
from ludolens.sources.tables import read_games, read_table
from ludolens.sources.warehouse import Warehouse, Write

log = logging.getLogger(__name__)


def predict_game_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a success classifier on price, platforms, genres and categories, and score every game."""
    examples = success.examples(read_games(spark, data_dir))
    output_columns = ("app_id", "held_out", "successful", "probability")
    return _train_and_score(
        Warehouse(spark, output_dir),
        "success",
        examples,
        success.pipeline,
        output_columns,
    )


def classify_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on review text with ``voted_up`` as the label, and score every review."""
    examples = sentiment.examples(filter_valid(read_reviews(spark, data_dir)))
    output_columns = ("review_id", "app_id", "held_out", "voted_up", "probability")
    return _train_and_score(
        Warehouse(spark, output_dir),
        "sentiment",
        examples,
        sentiment.pipeline,
        output_columns,
    )


def estimate_game_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression model to predict owner counts from reviews, players and price, and score every entry."""
    examples = owners.examples(
        explode_standalone_entries(read_standalone(spark, data_dir))
    )
    output_columns = ("file_id", "entry_no", "held_out", "owners", "predicted_owners")
    return _train_and_score(
        Warehouse(spark, output_dir),
        "owners",
        examples,
        owners.pipeline,
        output_columns,
        score=owners.with_prediction,
        assess=owners.quality,
    )


def forecast_review_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: datetime | str = "2025-04-01",
    forecast_at: datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Learn from the snapshots before ``history_end`` how review totals grow, and forecast each app's total.

    An app with later snapshots is held out and forecast for the latest of them; any other for ``forecast_at``.
    The model is small enough to be a table, ``forecast_model``.
    """
    apps = materialize(
        forecast.build_app_histories(
            read_table(spark, data_dir, "game_reviews"), history_end, forecast_at
        )
    )
    with Warehouse(spark, output_dir).commit() as commit:
        model = commit.put("forecast_model", forecast.train(apps))
        forecasts = commit.put("forecast_scores", forecast.forecast(apps, model))
        commit.put("forecast_quality", forecast.quality(forecasts))
    return forecasts


def cluster_market_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster games into ``k`` market segments, and write each segment's size and centroid to ``market_segments``."""
    assignments = segments.assign_segments(
        segments.build_feature_vectors(read_games(spark, data_dir)), k, seed
    )
    profiles = Write("market_segments", segments.build_segment_profiles(assignments))
    return segments.compute_centroid_distances(
        assignments, Warehouse(spark, output_dir).save(profiles)[profiles.table]
    )


def write_insight_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: commentary.LanguageModel | None = None,
    language: str = "English",
) -> DataFrame:
    """Write market, genre, price and strategy commentary to ``insight_texts``.

    No language model is bundled. Without ``model``, the texts only list the metrics and the author is "template".
    """
    prompts = commentary.build_insight_prompts(read_games(spark, data_dir), language)
    texts = Write("insight_texts", commentary.with_commentary(prompts, model))
    return Warehouse(spark, output_dir).save(texts)[texts.table]


def _train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    build_pipeline: Callable[[int], Pipeline],
    output_columns: Sequence[str],
    score: Callable[[PipelineModel | None, DataFrame], DataFrame] = with_probability,
    assess: Callable[[DataFrame], DataFrame] = classifier_quality,
) -> DataFrame:
    examples = materialize(examples)
    train_df = get_training_rows(examples)
    model = model_path = None
    if train_count := train_df.count():
        model_path = warehouse.new_path(f"{name}_model")
        build_pipeline(train_count).fit(train_df).save(model_path)
        model = PipelineModel.load(model_path)
    else:
        log.warning(
            "There are no labelled rows to learn %s from, so every row gets the same score.",
            name,
        )
    with warehouse.commit() as commit:
        scored_df = commit.put(
            f"{name}_scores", score(model, examples).select(*output_columns, "label")
        )
        metrics_df = commit.put(f"{name}_quality", assess(scored_df))
        commit.set_mark(f"{name}_model", model_path)
    log.info("The %s model on held-out rows: %s", name, metrics_df.first().asDict())
    return scored_df.select(*output_columns)
