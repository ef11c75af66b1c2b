"""Forecast an app's total review count from its snapshots.

Totals grow roughly linearly. An app's growth rate is a weighted average of its observed rate and a prior rate for
apps of its size; the more reviews expected over its history, the more weight the observed rate gets. Both model
parameters are fitted on historical data only, with shrinkage tuned by backtesting on each app's latest snapshot.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.dates import MICROS_PER_DAY, timestamp_literal
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.operators.core.quantiles import exact_quantiles
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import create_small_dataframe, optional_struct

# Candidates for ``half_trust``: the expected review count at which an app's observed rate gets 50% weight.
SHRINKAGE_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)


def build_app_histories(
    snapshots: DataFrame, history_end: datetime | str, forecast_at: datetime | str
) -> DataFrame:
    """For each app with history, return its ``first``, ``previous`` and ``last`` past snapshots and forecast target."""
    valid_snapshots = snapshots.dropna(subset=["app_id", "created_at"]).filter(
        F.col("total_reviews") >= 0
    )
    point = optional_struct(
        at=F.col("created_at"),
        id=F.col("id"),
        total=F.col("total_reviews").cast("bigint"),
    )
    points = valid_snapshots.select("app_id", point.alias("point"))
    in_history = F.col("point.at") < timestamp_literal(history_end)
    history_point = F.when(in_history, F.col("point"))
    holdout_point = F.when(~in_history, F.col("point"))
    histories = points.groupBy("app_id").agg(
        *alias_columns(
            first=F.min(history_point),
            last=F.max(history_point),
            outcome=F.max(holdout_point),
        )
    )
    previous_points = top_k(
        points.filter(in_history), 2, [F.desc("point")], per=["app_id"]
    ).filter("place = 2")
    histories = histories.filter(F.col("last").isNotNull()).join(
        previous_points, "app_id", "left"
    )
    target_columns = alias_columns(
        held_out=F.col("outcome").isNotNull(),
        target_at=F.coalesce("outcome.at", timestamp_literal(forecast_at)),
        actual_total=F.col("outcome.total"),
    )
    return histories.select(
        "app_id", "first", F.col("point").alias("previous"), "last", *target_columns
    )


def train(histories: DataFrame) -> DataFrame:
    """Fit the model and return one row: median ``daily_growth`` relative to app totals and the best ``half_trust``."""
    first = F.col("first")
    previous = F.col("previous")
    last = F.col("last")
    growth = F.try_divide(
        last["total"] - first["total"],
        last["total"] * _days_between(first["at"], last["at"]),
    )
    daily_growth = max(
        exact_quantiles(histories, [], growth, {"median": 0.5}).first()[0] or 0.0, 0.0
    )

    def compute_loss(half_trust: float) -> Column:
        predicted = _extrapolate_total(
            first, previous, last["at"], daily_growth, half_trust
        )
        # Decimal sums are order-independent, so the selected candidate is deterministic.
        return fill_null(
            F.sum(_log_error(predicted, last["total"]).cast("decimal(12, 9)")), 0
        )

    losses = (
        histories.filter(previous.isNotNull())
        .agg(*map(compute_loss, SHRINKAGE_GRID))
        .first()
    )
    _, half_trust = min(zip(losses, SHRINKAGE_GRID, strict=True))
    return create_small_dataframe(
        histories.sparkSession,
        [(daily_growth, half_trust)],
        "daily_growth double, half_trust double",
    )


def forecast(histories: DataFrame, model: DataFrame) -> DataFrame:
    """Return each app's ``predicted_total`` at its ``target_at``, never less than its last observed total."""
    predicted = _extrapolate_total(
        F.col("first"), F.col("last"), F.col("target_at"), **model.first().asDict()
    )
    passthrough_columns = (
        F.col("last.total").alias("last_total"),
        "held_out",
        "target_at",
        "actual_total",
    )
    return histories.select(
        "app_id", *passthrough_columns, predicted.alias("predicted_total")
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: mean ln(1 + absolute error) for the model and for a no-growth baseline."""
    actual = F.col("actual_total")
    return forecasts.filter("held_out").agg(
        *alias_columns(
            held_out_apps=F.count("*"),
            log_error=F.avg(_log_error(F.col("predicted_total"), actual)),
            baseline_log_error=F.avg(_log_error(F.col("last_total"), actual)),
        )
    )


def _extrapolate_total(
    first: Column,
    last: Column,
    target_at: Column,
    daily_growth: float,
    half_trust: float,
) -> Column:
    history_days = _days_between(first["at"], last["at"])
    review_delta = last["total"] - first["total"]
    prior_rate = daily_growth * last["total"]
    # A decrease in the total is a data correction and says nothing about the growth rate.
    sample_size = F.when(
        (review_delta >= 0) & (history_days >= 1),
        F.greatest(prior_rate * history_days, review_delta),
    ).otherwise(0.0)
    observed_weight = sample_size / (sample_size + half_trust)
    daily_rate = (
        observed_weight * fill_null(F.try_divide(review_delta, history_days), 0.0)
        + (1 - observed_weight) * prior_rate
    )
    return F.rint(
        last["total"]
        + daily_rate * F.greatest(_days_between(last["at"], target_at), F.lit(0.0))
    )


def _days_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY


def _log_error(predicted: Column, actual: Column) -> Column:
    return F.log1p(F.abs(predicted - actual))
