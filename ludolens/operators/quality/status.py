"""Post-collection status reports covering all app types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.dates import to_utc_date
from ludolens.functions.logic import first_match, alias_columns, fill_null
from ludolens.functions.numbers import mean_or_zero
from ludolens.functions.pricing import cents_to_dollars, paid_price_cents
from ludolens.operators.core.ranking import top_k

# Exclusive upper bound on the app count for each collection stage. The stage after the last is "mature".
STAGES = {"initial": 100, "growing": 500, "analysable": 1000}


def catalogue_status(games: DataFrame) -> DataFrame:
    """Return one row with total and per-type app counts, review and price statistics, and the collection stage."""
    counts_by_type = games.dropna(subset="type").groupBy("type").count()
    sorted_type_counts = counts_by_type.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("count"), "type", "count")))
    ).scalar()
    review_count = F.when(
        F.col("total_reviews") > 0, F.col("total_reviews").cast("bigint")
    )
    app_count = F.count("*")
    metrics = games.agg(
        *alias_columns(
            total_games=app_count,
            indie_games=F.count_if(indie.by_either_case()),
            games_with_reviews=F.count(review_count),
            avg_reviews=mean_or_zero(review_count),
            min_reviews=fill_null(F.min(review_count), 0),
            max_reviews=fill_null(F.max(review_count), 0),
            paid_games=F.count(paid_price_cents()),
            avg_price=cents_to_dollars(F.avg(paid_price_cents())),
            min_price=cents_to_dollars(F.min(paid_price_cents())),
            max_price=cents_to_dollars(F.max(paid_price_cents())),
            stage=first_match(
                (
                    (stage, app_count < upper_bound)
                    for stage, upper_bound in STAGES.items()
                ),
                "mature",
            ),
            progress=F.least(100.0 * app_count / max(STAGES.values()), F.lit(100.0)),
        )
    )
    type_columns = alias_columns(
        types=F.col("by_type.type"), type_counts=F.col("by_type.count")
    )
    return metrics.withColumn("by_type", sorted_type_counts).select(
        *metrics.columns[:2], *type_columns, *metrics.columns[2:]
    )


def most_reviewed_games(games: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` apps by review count, with their first developer and first three genres."""
    detail_columns = alias_columns(
        developer=F.get("developers", 0), genres=F.slice("genres", 1, 3)
    )
    apps = games.dropna(subset="total_reviews").select(
        "app_id", "name", "total_reviews", *detail_columns
    )
    return top_k(apps, k, [F.desc("total_reviews"), "app_id"])


def recently_added_games(games: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most recently added apps, with their first developer and the UTC date they were added."""
    apps = games.select(
        "app_id", "name", F.get("developers", 0).alias("developer"), "created_at"
    )
    latest_apps = top_k(apps, k, [F.desc("created_at"), "app_id"])
    return latest_apps.select(
        "app_id",
        "name",
        "developer",
        to_utc_date("created_at").alias("added_on"),
        "place",
    )
