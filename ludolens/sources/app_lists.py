"""Parsing of the store's paginated app list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.numbers import whole_number
from ludolens.sources.json_bodies import parse_json, parse_error_reason

PAGE_SCHEMA = (
    "struct<applist: struct<apps: array<struct<appid: string, name: string>>>>"
)

# Sort key that reproduces the original listing order.
LIST_ORDER = ("list_id", "position")


def parse_pages(app_lists: DataFrame) -> DataFrame:
    """Parse each page into one row with its ``entries``, or the parse error reason in ``problem``."""
    entries = F.col("document.applist.apps")
    parsed = parse_json(app_lists, PAGE_SCHEMA)
    return parsed.select(
        "list_id", *alias_columns(entries=entries, problem=parse_error_reason(entries))
    )


def explode_app_entries(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry, filling null names with an empty string."""
    entries = pages.select(
        "list_id", F.posexplode("entries").alias("position", "entry")
    )
    return entries.select(
        *LIST_ORDER,
        *alias_columns(
            app_id=whole_number("entry.appid"), name=fill_null("entry.name", "")
        )
    )
