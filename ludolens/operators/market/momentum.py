"""Review trends computed from each app's snapshot history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions.dates import to_utc_date
from ludolens.functions.logic import alias_columns
from ludolens.operators.core.merge import get_latest_per_key


def review_momentum(game_reviews: DataFrame) -> DataFrame:
    """Return the latest snapshot totals per app and UTC month, with deltas from the app's previous recorded month."""
    required_cols = ["app_id", "created_at", "total_positive", "total_reviews"]
    snapshots_df = game_reviews.dropna(subset=required_cols).select(
        "id",
        *required_cols,
        F.trunc(to_utc_date("created_at"), "month").alias("month_start"),
    )
    # Deduplicating to one row per app and month keeps window partitions small, even for hot keys.
    monthly_df = get_latest_per_key(
        snapshots_df, ["app_id", "month_start"], ["created_at", "id"]
    )
    app_window = Window.partitionBy("app_id").orderBy("month_start")
    total = F.col("total_reviews").cast("bigint")
    positive = F.col("total_positive").cast("bigint")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    return monthly_df.select(
        "app_id",
        "month_start",
        *alias_columns(
            total_reviews=total,
            rating=F.when(total > 0, positive / total),
            new_reviews=total - F.lag(total).over(app_window),
            new_positive=positive - F.lag(positive).over(app_window),
            months_since=month_index - F.lag(month_index).over(app_window),
        ),
    )
