"""Export and import games between environments, and transform export entries and documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.dates import parse_release_date
from ludolens.functions.lists import first_or_default, size_or_zero, coalesce_array
from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.functions.platforms import PLATFORMS, platform_count, platform_names
from ludolens.functions.pricing import cents_to_dollars
from ludolens.functions.ratings import sum_review_counts, review_sum, smoothed_percent
from ludolens.operators.core.merge import (
    get_earliest_per_key,
    insert_missing,
    get_latest_per_key,
)
from ludolens.operators.core.numbering import with_running_sums
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import conform_to_schema
from ludolens.sources.exports import ENTRY_ORDER, explode_export_entries
from ludolens.sources.rejects import reject_when
from ludolens.sources.schemas import stored_schema

EXPORTED_COLUMNS = (
    "app_id",
    "name",
    "type",
    "is_free",
    "short_description",
    "developers",
    "publishers",
    "price_final",
    *PLATFORMS.values(),
    "genres",
    "positive_reviews",
    "negative_reviews",
    "total_reviews",
    "created_at",
)


def select_games_to_export(games: DataFrame, limit: int) -> DataFrame:
    """Return the most reviewed indie games, with their rank in ``place``."""
    indie_games = games.filter(indie.is_game() & indie.by_exact_genre()).select(
        *EXPORTED_COLUMNS
    )
    return top_k(indie_games, limit, [F.desc_nulls_last("total_reviews"), "app_id"])


def to_dashboard_entries(entries: DataFrame) -> DataFrame:
    """Convert export entries to the dashboard schema without deduplicating apps."""
    return entries.select(
        *ENTRY_ORDER,
        "app_id",
        "name",
        cents_to_dollars("price_final").alias("price_usd"),
        "positive_reviews",
        "negative_reviews",
        *alias_columns(
            total_reviews=review_sum(), positive_percentage=smoothed_percent()
        ),
        "estimated_owners",
        "peak_ccu",
        parse_release_date("release_date_text").alias("release_date"),
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add a ``problem`` column that flags export entries missing the required ``app_id`` or ``name``."""
    flagged = entries.withColumn(
        "problem", F.when(F.col("app_id").isNull(), "missing_app_id")
    )
    return reject_when(flagged, F.col("name").isNull(), "missing_name")


def entries_to_games(valid_entries: DataFrame) -> DataFrame:
    """Convert each app's first export entry to a catalogue row, using the file's write time as ``updated_at``."""
    first_entries = get_earliest_per_key(valid_entries, ["app_id"], ENTRY_ORDER)
    return conform_to_schema(
        first_entries.withColumnRenamed("written_at", "updated_at"),
        stored_schema("games"),
    )


def replace_indie_slice(games: DataFrame, exported: DataFrame) -> DataFrame:
    """Keep apps without the ``Indie`` genre and insert exported apps not among them, tagging each row's ``origin``."""
    non_indie = games.filter(~indie.by_exact_genre()).withColumn(
        "origin", F.lit("kept")
    )
    return insert_missing(
        non_indie, exported.withColumn("origin", F.lit("imported")), "app_id"
    )


def clean_export_documents(files: DataFrame) -> DataFrame:
    """Build one document per app from its last entry in the parsed export files, filling nulls with defaults.

    Each entry without an app id becomes a separate document, with a ``doc_id`` based on its index across all files.
    """
    entries = explode_export_entries(files)
    entry_counts = files.select("file_id", size_or_zero("entries").alias("size"))
    end_offsets = with_running_sums(entry_counts, ["file_id"], end="size")
    global_index = F.col("end") - F.col("size") + F.col("entry_no") - 1
    without_app_id = entries.filter(F.col("app_id").isNull()).join(
        end_offsets, "file_id"
    )
    without_app_id = without_app_id.withColumn(
        "doc_id", F.concat(F.lit("game_"), global_index)
    ).drop("size", "end")
    latest_entries = get_latest_per_key(
        entries.dropna(subset="app_id"), ["app_id"], ENTRY_ORDER
    )
    documents = latest_entries.withColumn(
        "doc_id", F.col("app_id").cast("string")
    ).unionByName(without_app_id)

    numeric_cols = (
        "price_initial",
        "price_final",
        "positive_reviews",
        "negative_reviews",
        "estimated_owners",
        "peak_ccu",
    )
    total = sum_review_counts()
    # Round in tenths of a percent, where ties are exactly representable, so half-even rounding is reliable.
    percent_tenths = F.rint(fill_null("positive_reviews", 0) * 1000.0 / total)
    return documents.select(
        "doc_id",
        "app_id",
        *alias_columns(
            name=fill_null("name", ""),
            type=fill_null("type", "game"),
            is_free=is_true("is_free"),
            short_description=fill_null("short_description", ""),
            **{name: fill_null(name, 0) for name in numeric_cols},
            price_usd=cents_to_dollars(fill_null("price_final", 0)),
            total_reviews=total,
            positive_percentage=F.when(total > 0, percent_tenths / 10).otherwise(0.0),
            release_date=F.nullif("release_date_text", F.lit("")),
            **{
                name: coalesce_array(name)
                for name in ("developers", "publishers", "genres", "tags")
            },
            platforms=platform_names(),
        ),
    )


def to_dashboard_documents(documents: DataFrame) -> DataFrame:
    """Derive the dashboard's primary developer, publisher, genre and platform count from any parsed document format."""
    has_flags = F.coalesce(*PLATFORMS.values()).isNotNull()
    return documents.select(
        "doc_id",
        "app_id",
        "name",
        *alias_columns(
            primary_developer=first_or_default("developers", "Unknown"),
            primary_publisher=first_or_default("publishers", "Unknown"),
            primary_genre=first_or_default("genres", "Unknown"),
            platform_count=F.when(has_flags, platform_count()).otherwise(
                fill_null(F.array_size("platforms"), 1)
            ),
        ),
    )
