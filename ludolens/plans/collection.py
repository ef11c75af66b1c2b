"""Collection jobs that ingest the app list and store API responses into the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.indie import COLLECTOR_RULES, CollectorRules
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.numbers import whole_number
from ludolens.operators.collection import collector, screening
from ludolens.operators.core.joins import lookup_join, anti_join_keys
from ludolens.operators.core.reshape import count_table_rows
from ludolens.plans.inputs import read_details, read_pages, read_reviews, read_summaries
from ludolens.plans.normalization import migrate
from ludolens.session import materialize, materialize_as_table, run_concurrently
from ludolens.sources.app_lists import explode_app_entries
from ludolens.sources.rejects import reject_when, build_reject_writes, filter_valid
from ludolens.sources.tables import Workspace, read_games
from ludolens.sources.warehouse import Warehouse, write_labelled_table


def screen_app_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the app list, drop invalid IDs and obvious non-games, and flag likely indie titles."""
    pages = materialize(read_pages(spark, data_dir))
    Warehouse(spark, output_dir).save(*build_reject_writes(pages=pages))
    return screening.screen_apps(explode_app_entries(pages)).select(
        "app_id", "name", "likely_indie"
    )


def sample_collection_candidates(
    spark: SparkSession,
    data_dir: str,
    likely: int = 500,
    others: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Select the first likely indie titles and a random sample of the rest for collection, in random order."""
    screened = screening.screen_apps(explode_app_entries(read_pages(spark, data_dir)))
    return screening.sample_candidates(
        materialize(screened.drop("name")), likely, others, seed
    )


def confirm_indie_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist apps by title, then check their details against the store client's lenient indie rule."""
    shortlisted_ids = screening.get_shortlisted_ids(
        explode_app_entries(read_pages(spark, data_dir))
    )
    return collector.confirm_shortlist(
        shortlisted_ids, filter_valid(read_details(spark, data_dir))
    )


def classify_indie_payloads(
    spark: SparkSession, data_dir: str, rules: CollectorRules = COLLECTOR_RULES
) -> DataFrame:
    """Classify each fetched app as indie or non-indie and report which collector rule matched."""
    return collector.classify_apps(filter_valid(read_details(spark, data_dir)), rules)


def flatten_game_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each valid app details response into a typed catalogue row."""
    details = materialize(
        read_details(spark, data_dir).drop(
            "fetched_at", "store_appid", "price_overview"
        )
    )
    Warehouse(spark, output_dir).save(*build_reject_writes(details=details))
    return filter_valid(details).dropDuplicates(["fetch_id"])


def ingest_review_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reviews_kept: int = 10,
) -> DataFrame:
    """Parse each valid review response into a typed summary with its first ``reviews_kept`` reviews."""
    reviews = materialize(
        read_reviews(spark, data_dir).withColumn(
            "reviews", F.slice("reviews", 1, reviews_kept)
        )
    )
    Warehouse(spark, output_dir).save(*build_reject_writes(reviews=reviews))
    review_cols = alias_columns(
        review_ids=F.transform("reviews.review_id", whole_number),
        review_texts=F.col("reviews.review"),
    )
    summaries = filter_valid(reviews).withColumn(
        "review_score_desc", fill_null("review_score_desc", "")
    )
    return (
        summaries.select("*", *review_cols).drop("reviews").dropDuplicates(["fetch_id"])
    )


def collect_new_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Append fetched indie games that are not yet stored to ``games``, and their review totals to ``game_reviews``.

    Returns the games inserted by this run.
    """
    new_games = _ingest_new_games(Workspace(spark, data_dir, output_dir), rules)
    array_cols = ("developers", "publishers", "genres")
    return new_games.select(
        "app_id",
        "name",
        "is_free",
        *array_cols,
        "price_final",
        *collector.REVIEW_COLUMN_MAPPING
    )


def collect_and_migrate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Run the nightly pipeline: screen apps, collect new indie games, normalise, and return table row counts.

    Collection and migration commit separately and both are idempotent, so the job is safe to rerun after
    a failure at any step.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    workspace.check_readable("games")
    _ingest_new_games(workspace, rules, pages=materialize(read_pages(spark, data_dir)))
    normalized_tables = migrate(
        workspace, workspace.current("games"), workspace.current("major_companies")
    )
    return count_table_rows(
        {table: workspace.read(table) for table in ("games", "game_reviews")}
        | normalized_tables
    )


def _ingest_new_games(
    workspace: Workspace, rules: CollectorRules, pages: DataFrame | None = None
) -> DataFrame:
    """Commit new indie games and their review snapshots. If ``pages`` is given, games must also pass screening."""
    spark = workspace.spark
    data_dir = workspace.data_dir
    responses = read_details(spark, data_dir), read_summaries(spark, data_dir)
    details, reviews = run_concurrently(spark, materialize_as_table, responses)
    reject_writes = build_reject_writes(details=details, reviews=reviews)
    indie_games = collector.find_new_indie_games(
        filter_valid(details), workspace.current("games"), rules
    )
    if pages is not None:
        indie_games = indie_games.join(
            screening.get_candidate_ids(explode_app_entries(pages)), "app_id"
        )
        reject_writes += build_reject_writes(pages=pages)
    new_games = materialize(
        collector.with_review_totals(indie_games, filter_valid(reviews))
    )
    summaries = collector.get_latest_responses(filter_valid(reviews)).join(
        new_games.select("app_id"), "app_id"
    )
    snapshots = collector.build_review_snapshots(
        summaries, workspace.current("game_reviews")
    )
    workspace.save(
        workspace.extend("games", new_games),
        workspace.extend("game_reviews", snapshots),
        *reject_writes
    )
    return new_games


def collection_run_summary(
    spark: SparkSession, data_dir: str, rules: CollectorRules = COLLECTOR_RULES
) -> DataFrame:
    """Return the outcome counts, hit rate and most-reviewed new games for a dry run over the full app list."""
    candidates = screening.get_candidate_ids(
        explode_app_entries(read_pages(spark, data_dir))
    )
    classifications = classify_indie_payloads(spark, data_dir, rules)
    outcomes = materialize(
        collector.get_candidate_outcomes(
            candidates, read_games(spark, data_dir), classifications
        )
    )
    return collector.build_run_summary(
        outcomes, filter_valid(read_summaries(spark, data_dir))
    )


def upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched details into ``games``: insert new apps, update text fields and review counts of existing ones.

    The ``action`` applied to each row in this run is stored separately in ``games_actions``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    details = reject_when(
        read_details(spark, data_dir), F.col("name").isNull(), "missing_name"
    )
    details, reviews = run_concurrently(
        spark, materialize_as_table, [details, read_summaries(spark, data_dir)]
    )
    merged = collector.merge_details(
        workspace.current("games"), filter_valid(details), filter_valid(reviews)
    )
    with workspace.commit() as commit:
        saved_games = write_labelled_table(
            commit,
            "games",
            merged,
            "action",
            *build_reject_writes(details=details, reviews=reviews)
        )
    detail_cols = ("name", "type", "short_description", "price_final")
    return saved_games.select(
        "app_id",
        "action",
        *detail_cols,
        *collector.REVIEW_COLUMN_MAPPING,
        "created_at",
        "updated_at"
    )


def append_review_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a snapshot to ``game_reviews`` for each review response for an existing game, once per fetch.

    Returns the snapshots appended by this run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    history = workspace.current("game_reviews")
    reviews = materialize(read_summaries(spark, data_dir).distinct())
    existing_games = workspace.current("games").select(
        "app_id", F.lit(True).alias("stored")
    )
    app_lookup = materialize(
        reviews.groupBy("app_id").count().join(existing_games, "app_id", "left")
    )
    reviews = reject_when(
        lookup_join(reviews, app_lookup, ["app_id"], uses="count"),
        F.col("stored").isNull(),
        "unknown_app",
    )
    new_reviews = anti_join_keys(
        filter_valid(reviews), history.dropna(subset="fetch_id"), "fetch_id"
    )
    snapshots = collector.build_review_snapshots(new_reviews, history)
    workspace.save(
        workspace.extend("game_reviews", snapshots),
        *build_reject_writes(reviews=reviews)
    )
    review_count_cols = collector.REVIEW_COLUMN_MAPPING.values()
    return snapshots.select(
        "fetch_id",
        "id",
        "app_id",
        *review_count_cols,
        "review_score",
        "review_score_desc",
        "created_at"
    )
