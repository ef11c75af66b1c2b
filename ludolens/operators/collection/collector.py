"""Transform valid store responses into catalogue rows and review snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.indie import COLLECTOR_RULES, CollectorRules, match_client_rule
from ludolens.functions.logic import first_match, alias_columns, fill_null
from ludolens.functions.numbers import percent
from ludolens.operators.core.joins import anti_join_keys
from ludolens.operators.core.merge import get_latest_per_key, upsert
from ludolens.operators.core.numbering import with_row_numbers
from ludolens.operators.core.ranking import collect_by_rank, top_k
from ludolens.operators.core.reshape import conform_to_schema
from ludolens.session import materialize_as_table
from ludolens.sources.responses import FETCH_ORDER

# Maps the catalogue's review count columns to review summary fields.
REVIEW_COLUMN_MAPPING = {
    "positive_reviews": "total_positive",
    "negative_reviews": "total_negative",
    "total_reviews": "total_reviews",
}
# Columns updated when an existing game is fetched again, in addition to its review counts.
DETAIL_UPDATE_COLUMNS = (
    "name",
    "detailed_description",
    "short_description",
    "updated_at",
)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each app."""
    return get_latest_per_key(responses, ["app_id"], FETCH_ORDER)


def classify_apps(
    details: DataFrame, rules: CollectorRules = COLLECTOR_RULES
) -> DataFrame:
    """Classify each app from its latest details, returning ``is_indie`` and the matching collector ``rule``."""
    # Classify before deduplicating so that only a few bytes per response are shuffled.
    classified = get_latest_responses(
        details.select("app_id", *FETCH_ORDER, rules.deciding_rule().alias("rule"))
    )
    return classified.select("app_id", rules.keeps("rule").alias("is_indie"), "rule")


def confirm_shortlist(shortlisted: DataFrame, details: DataFrame) -> DataFrame:
    """Apply the store client's lenient rules to each shortlisted app's latest details, dropping apps with none."""
    classified = get_latest_responses(
        details.select("app_id", *FETCH_ORDER, match_client_rule().alias("rule"))
    )
    confirmed = classified.join(shortlisted, "app_id")
    return confirmed.select(
        "app_id", (F.col("rule") != "major_publisher").alias("is_indie"), "rule"
    )


def with_audit_timestamps(details: DataFrame) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` from ``fetched_at``, so rows do not depend on when the job runs."""
    return details.withColumns(
        {"created_at": F.col("fetched_at"), "updated_at": F.col("fetched_at")}
    )


def find_new_indie_games(
    details: DataFrame, games: DataFrame, rules: CollectorRules = COLLECTOR_RULES
) -> DataFrame:
    """Return the latest details of apps that are classified as indie and are not yet in the catalogue."""
    # A non-indie response is only needed to supersede older ones, so null out its payload before the shuffle.
    payload = F.when(
        rules.is_indie(), F.struct(*details.drop("app_id", *FETCH_ORDER).columns)
    )
    latest = get_latest_responses(
        details.select("app_id", *FETCH_ORDER, payload.alias("content"))
    )
    indie_details = latest.filter(F.col("content").isNotNull()).select(
        "app_id", *FETCH_ORDER, "content.*"
    )
    return with_audit_timestamps(anti_join_keys(indie_details, games, "app_id"))


def with_review_totals(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the review counts from each app's latest review response, or null if it has none."""
    summaries = get_latest_responses(
        reviews.select("app_id", *FETCH_ORDER, *REVIEW_COLUMN_MAPPING.values())
    )
    counts = summaries.select(
        "app_id",
        *(
            F.col(source).alias(target)
            for target, source in REVIEW_COLUMN_MAPPING.items()
        ),
    )
    return games.join(counts, "app_id", "left")


def merge_details(
    games: DataFrame, details: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Upsert details responses into the catalogue as if applied in fetch order, adding each row's ``action``.

    New apps are inserted from their earliest response. Updatable columns always come from the latest response.
    """
    details = with_audit_timestamps(details)
    insert_only_cols = [
        name
        for name in games.columns
        if name in details.columns and name not in ("app_id", *DETAIL_UPDATE_COLUMNS)
    ]
    sort_key = F.struct(*FETCH_ORDER)
    first_and_last = details.groupBy("app_id").agg(
        *alias_columns(
            first=F.min_by(F.struct(*insert_only_cols), sort_key),
            last=F.max_by(F.struct(*DETAIL_UPDATE_COLUMNS), sort_key),
        )
    )
    incoming = with_review_totals(
        first_and_last.select("app_id", "first.*", "last.*"), reviews
    )
    incoming = materialize_as_table(conform_to_schema(incoming, games.schema))
    return upsert(
        games, incoming, "app_id", [*DETAIL_UPDATE_COLUMNS, *REVIEW_COLUMN_MAPPING]
    )


def build_review_snapshots(
    reviews: DataFrame, game_reviews: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Build one snapshot per review response, with ids continuing from the stored maximum in ``order_by`` order."""
    max_id = game_reviews.agg(fill_null(F.max("id"), 0)).scalar()
    numbered = with_row_numbers(reviews, order_by, "id")
    return numbered.withColumn("id", F.col("id") + max_id).withColumnRenamed(
        "fetched_at", "created_at"
    )


def get_candidate_outcomes(
    candidates: DataFrame, games: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Return each candidate's ``outcome``: existing, no_details, collected or not_indie."""
    existing = games.select("app_id", F.lit(True).alias("stored"))
    is_indie = F.col("is_indie")
    outcome = first_match(
        [
            ("existing", F.col("stored")),
            ("no_details", is_indie.isNull()),
            ("collected", is_indie),
        ],
        "not_indie",
    )
    joined = candidates.join(existing, "app_id", "left").join(
        classifications, "app_id", "left"
    )
    return joined.select("app_id", outcome.alias("outcome"))


def build_run_summary(
    outcomes: DataFrame, reviews: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return one summary row with the outcome counts, hit rate and most reviewed newly collected games."""
    outcome = F.col("outcome")
    collected = with_review_totals(outcomes.filter(outcome == "collected"), reviews)
    top_app_ids = top_k(
        collected, top_n, [fill_null("total_reviews", 0).desc(), "app_id"]
    ).agg(collect_by_rank("app_id"))
    counts = outcomes.agg(
        *alias_columns(
            processed=F.count("*"), skipped_existing=F.count_if(outcome == "existing")
        ),
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("no_details", "not_indie", "collected")
        ),
    )
    hit_rate = fill_null(
        percent("collected", F.col("processed") - F.col("skipped_existing")), 0.0
    )
    return counts.withColumns(
        {"hit_rate": hit_rate, "top_app_ids": top_app_ids.scalar()}
    )
