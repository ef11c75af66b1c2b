"""Rows that contradict themselves, stand far from the rest, repeat, or point at nothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.logic import first_match, alias_columns, fill_null
from ludolens.functions.pricing import paid_price_cents
from ludolens.functions.ratings import rating_of_total, review_sum
from ludolens.operators.core.joins import anti_join_keys
from ludolens.operators.core.quantiles import exact_quantiles
from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.session import materialize

IQR_MULTIPLIER = 1.5
TOTAL_TOLERANCE_PERCENT = 5

AUDITED_FIELDS = (
    "app_id",
    "price_initial",
    "price_final",
    "positive_reviews",
    "negative_reviews",
    "estimated_owners",
    "peak_ccu",
)
_VALUE_KINDS = ("missing", "numbers", "numeric_texts", "non_numeric")


def constraint_violations(games: DataFrame) -> DataFrame:
    """Return one row per app and violated constraint, with the ``actual`` value and the ``bound`` it violates."""

    def build_violation(
        rule: str, is_violated: Column, actual: Column, bound: Column | int
    ) -> Column:
        return optional_struct(
            is_violated,
            rule=rule,
            actual=actual.cast("double"),
            bound=F.lit(bound).cast("double"),
        )

    price = F.col("price_final")
    initial_price = F.col("price_initial")
    reported_total = F.col("total_reviews")
    computed_total = review_sum()
    rating = rating_of_total()
    exceeds_tolerance = (computed_total > 0) & (
        F.abs(reported_total - computed_total) * 100.0
        > computed_total * float(TOTAL_TOLERANCE_PERCENT)
    )
    violations = [
        build_violation("negative_price", price < 0, price, 0),
        build_violation(
            "price_above_initial", price > initial_price, price, initial_price
        ),
        build_violation(
            "total_below_sum",
            reported_total < computed_total,
            reported_total,
            computed_total,
        ),
        build_violation(
            "total_far_from_sum", exceeds_tolerance, reported_total, computed_total
        ),
        build_violation("rating_above_one", rating > 1, rating, 1),
        build_violation("rating_below_zero", rating < 0, rating, 0),
    ]
    return explode_records(games, violations, keep=["app_id"])


def iqr_outliers(games: DataFrame) -> DataFrame:
    """Return the games whose paid price or review count lies outside Tukey's fences for that measure."""
    measures = {
        "price_final": paid_price_cents(),
        "total_reviews": F.col("total_reviews"),
    }
    records = [
        optional_struct(value.isNotNull(), measure=name, value=value.cast("bigint"))
        for name, value in measures.items()
    ]
    values = explode_records(games.filter(indie.is_game()), records, keep=["app_id"])
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = exact_quantiles(
        values, ["measure"], "value", {"q1": 0.25, "q3": 0.75}
    ).select(
        "measure",
        *alias_columns(
            lower_fence=F.col("q1") - fence_offset,
            upper_fence=F.col("q3") + fence_offset,
        )
    )
    # Safe to broadcast: one row per measure.
    values_with_fences = values.join(F.broadcast(fences), "measure")
    return values_with_fences.filter(
        ~F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    )


def orphan_review_snapshots(game_reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return the snapshot count, first id and latest timestamp for each app that has snapshots but is not in the catalogue."""
    per_app = game_reviews.dropna(subset="app_id").groupBy("app_id")
    snapshot_stats = per_app.agg(
        *alias_columns(
            snapshots=F.count("*"), first_id=F.min("id"), last_seen=F.max("created_at")
        )
    )
    return anti_join_keys(snapshot_stats, games, "app_id")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of duplicate statistics for the non-null values of a column that should be unique."""
    key_count = F.col("count")
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .count()
        .agg(
            *alias_columns(
                distinct_keys=F.count("*"),
                repeated_keys=F.count_if(key_count > 1),
                surplus_rows=fill_null(F.sum(key_count - 1), 0),
                most_copies=fill_null(F.max(key_count), 0),
            )
        )
    )


def audit_number_fields(entries: DataFrame) -> DataFrame:
    """Count the value types in each audited field of the export entries (read as variants), plus duplicate app ids."""

    def classify_value(field: str) -> Column:
        json_text = F.to_json(F.col(field))
        return first_match(
            [
                ("missing", fill_null(json_text, "null") == "null"),
                ("numbers", json_text.rlike(r"\A-?[0-9]+(\.0+)?\z")),
                ("numeric_texts", json_text.rlike(r'\A"-?[0-9]+"\z')),
            ],
            "non_numeric",
        )

    key = F.when(
        classify_value("app_id") != "non_numeric",
        F.try_variant_get("app_id", "$", "decimal(38, 0)"),
    )
    classified = materialize(
        entries.select(
            key.alias("key"),
            *(classify_value(field).alias(field) for field in AUDITED_FIELDS)
        )
    )
    field_counts = [
        optional_struct(
            field=field,
            **{name: F.count_if(F.col(field) == name) for name in _VALUE_KINDS}
        )
        for field in AUDITED_FIELDS
    ]
    duplicate_stats = F.when(
        F.col("field") == "app_id",
        repeated_keys(classified, "key").select(F.struct("*")).scalar(),
    )
    return (
        classified.agg(F.array(*field_counts).alias("fields"))
        .select(F.inline("fields"))
        .withColumns(
            {
                "repeated_keys": duplicate_stats["repeated_keys"],
                "surplus_entries": duplicate_stats["surplus_rows"],
            }
        )
    )
