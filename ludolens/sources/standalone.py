"""Parsing of the standalone dashboard's data files: JSON arrays of games with prices in dollars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.dates import parse_release_date
from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import parse_decimal, whole_number
from ludolens.functions.ratings import review_sum, smoothed_percent
from ludolens.sources.json_bodies import parse_json, parse_error_reason

FILE_BODY_SCHEMA = """array<struct<
    app_id: string, name: string, price: string, positive_reviews: string, negative_reviews: string,
    estimated_owners: string, peak_ccu: string, release_date: string, genres: array<string>>>"""

_INTEGER_COLUMNS = (
    "app_id",
    "positive_reviews",
    "negative_reviews",
    "estimated_owners",
    "peak_ccu",
)


def parse_standalone(standalone_files: DataFrame) -> DataFrame:
    """Parse each file into one row with its ``entries``, or the parse error reason in ``problem``."""
    entries = F.col("document")
    parsed = parse_json(standalone_files, FILE_BODY_SCHEMA)
    return parsed.select(
        "file_id", *alias_columns(entries=entries, problem=parse_error_reason(entries))
    )


def explode_standalone_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one typed row per entry, adding ``total_reviews`` and ``review_score``."""
    entries = parsed_files.select(
        "file_id", F.posexplode("entries").alias("position", "entry")
    )
    return (
        entries.select("file_id", (F.col("position") + 1).alias("entry_no"), "entry.*")
        .withColumns({name: whole_number(name) for name in _INTEGER_COLUMNS})
        .withColumns(
            {
                "price": parse_decimal("price"),
                "release_date": parse_release_date("release_date"),
            }
        )
        .withColumns(
            {"total_reviews": review_sum(), "review_score": smoothed_percent()}
        )
    )
