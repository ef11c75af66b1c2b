"""Market segmentation: k-means clustering of games by price, popularity, rating and platform count."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.functions.ratings import has_enough_reviews, rating_of_sum, review_sum
from ludolens.operators.market.enrichment import build_analysis_rows
from ludolens.session import materialize, run_concurrently

FEATURES = ("log_price", "log_reviews", "rating", "platforms")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_KMEANS_STARTS = 3


def build_feature_vectors(games: DataFrame) -> DataFrame:
    """Build raw features and a standardised vector (``position``) for each priced game with enough reviews."""
    has_valid_reviews = (
        (F.col("positive_reviews") >= 0)
        & (F.col("negative_reviews") >= 0)
        & has_enough_reviews()
    )
    features = alias_columns(
        log_price=F.log1p("price_usd"),
        log_reviews=F.log(review_sum()),
        rating=rating_of_sum(),
        platforms=F.col("platform_count").cast("double"),
    )
    features_df = (
        build_analysis_rows(games)
        .filter((F.col("cents") >= 0) & has_valid_reviews)
        .select("app_id", *features)
    )
    stats = features_df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    )
    standardised = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, stats.first(), strict=True
        )
    ]
    return materialize(features_df.withColumn("position", F.array(*standardised)))


def _centroid() -> Column:
    return F.array(*(F.avg(F.col("position")[axis]) for axis in range(len(FEATURES))))


def assign_segments(df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a zero-based ``segment`` by fitting k-means on the distinct feature vectors, weighted by game count."""
    points = df.groupBy("position").agg(F.count("*").alias("games"))
    points = materialize(
        points.select(array_to_vector("position").alias("features"), "games")
    )
    if points.isEmpty():
        return df.withColumn("segment", F.lit(0))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed + seed_offset,
            maxIter=20,
            tol=0.02,
            weightCol="games",
            predictionCol="segment",
        )
        return kmeans.fit(points)

    best_model = min(
        run_concurrently(df.sparkSession, fit_kmeans, range(NUM_KMEANS_STARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        df.withColumn("features", array_to_vector("position"))
    ).drop("features")


def build_segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the game count, feature means and centroid (``centre``) of each segment."""
    means = [F.avg(name).alias(f"avg_{name}") for name in FEATURES]
    return assignments.groupBy("segment").agg(
        F.count("*").alias("games"), *means, _centroid().alias("centre")
    )


def compute_centroid_distances(
    assignments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each game's segment and its Euclidean distance to the segment centroid."""

    def squared_diff(axis: int) -> Column:
        return F.pow(F.col("position")[axis] - F.col("centre")[axis], 2)

    # Profiles have one row per segment, so they are safe to broadcast.
    joined = assignments.join(
        F.broadcast(profiles.select("segment", "centre")), "segment"
    )
    return joined.select(
        "app_id",
        "segment",
        F.sqrt(sum(map(squared_diff, range(len(FEATURES))))).alias("distance"),
    )
