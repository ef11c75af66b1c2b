"""Approximate genre metrics from mergeable sketches, using one pass and a few kilobytes per genre at any scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.lists import distinct_names
from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import approx_quantiles
from ludolens.functions.pricing import paid_price_cents
from ludolens.functions.ratings import review_sum
from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.operators.market.enrichment import build_analysis_rows

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_genre_quantiles(games: DataFrame) -> DataFrame:
    """Estimate quartiles of paid prices (in cents) and review counts for each primary genre."""
    measures = {
        "price_final": paid_price_cents().cast("bigint"),
        "reviews": review_sum(),
    }
    records = [
        optional_struct(value.isNotNull(), measure=name, value=value)
        for name, value in measures.items()
    ]
    unpivoted_df = explode_records(
        build_analysis_rows(games), records, keep=["primary_genre"]
    )
    quartiles = approx_quantiles("value", q1=0.25, median=0.5, q3=0.75)
    return unpivoted_df.groupBy("primary_genre", "measure").agg(
        F.count("*").alias("n"), *quartiles
    )


def approx_genre_studios(games: DataFrame) -> DataFrame:
    """Return the exact game count and approximate distinct developer and publisher counts for each genre."""

    def estimate_distinct_count(field_name: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.col("credit")[field_name], SKETCH_BITS)
        )

    # Zip the arrays to avoid the Cartesian product that exploding them separately would create.
    credits = F.arrays_zip(
        *alias_columns(
            developers=distinct_names("developers"),
            publishers=distinct_names("publishers"),
        )
    )
    return (
        games.filter(indie.is_game())
        .select(distinct_names("genres").alias("genres"), credits.alias("credits"))
        .select("genres", F.posexplode_outer("credits").alias("position", "credit"))
        .select(F.explode("genres").alias("genre"), "position", "credit")
        .groupBy("genre")
        .agg(
            *alias_columns(
                games=F.count_if(F.col("position").isNull() | (F.col("position") == 0)),
                developers=estimate_distinct_count("developers"),
                publishers=estimate_distinct_count("publishers"),
            )
        )
    )
