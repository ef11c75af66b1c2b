"""JSON exports for transferring games between environments: ``{"export_info", "games"}`` or a top-level array."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import whole_number
from ludolens.operators.core.ranking import collect_by_rank
from ludolens.sources.json_bodies import parse_json, parse_error_reason

# Sort key that reproduces the original export order.
ENTRY_ORDER = ("file_id", "entry_no")

# Entry schema: integer fields, which may arrive as strings, followed by the other fields and their types.
NUMBER_FIELDS = (
    "app_id",
    "price_initial",
    "price_final",
    "positive_reviews",
    "negative_reviews",
    "total_reviews",
    "estimated_owners",
    "peak_ccu",
)
OTHER_FIELDS = {
    "name": "string",
    "type": "string",
    "is_free": "boolean",
    "short_description": "string",
    "developers": "array<string>",
    "publishers": "array<string>",
    "platforms_windows": "boolean",
    "platforms_mac": "boolean",
    "platforms_linux": "boolean",
    "genres": "array<string>",
    "tags": "array<string>",
    "release_date_text": "string",
    "created_at": "string",
}

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def parse_exports(
    export_files: DataFrame, fields: dict[str, str] | None = None
) -> DataFrame:
    """Parse each file into one row with its ``entries`` or a ``problem``. ``fields`` defaults to all entry fields."""
    fields = fields or dict.fromkeys(NUMBER_FIELDS, "string") | OTHER_FIELDS
    entry_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    # Wrap a top-level array in an object so both formats can be parsed with one schema in a single pass.
    wrapped = F.concat(F.lit('{"games":'), "body", F.lit("}"))
    json_text = F.when(F.col("body").rlike(r"\A\s*\["), wrapped).otherwise(
        F.col("body")
    )
    entries = F.col("document.games")
    parsed = parse_json(
        export_files, f"struct<games: array<struct<{entry_ddl}>>>", json_text
    )
    return parsed.select(
        "file_id",
        "written_at",
        *alias_columns(entries=entries, problem=parse_error_reason(entries)),
    )


def explode_export_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one typed row per entry. ``entry_no`` is the 1-based position in the file."""
    entries = parsed_files.select(
        "file_id", "written_at", F.posexplode("entries").alias("position", "entry")
    )
    flattened = entries.select(
        "file_id", (F.col("position") + 1).alias("entry_no"), "written_at", "entry.*"
    )
    integer_columns = {name: whole_number(name) for name in NUMBER_FIELDS}
    return flattened.withColumns(
        {**integer_columns, "created_at": _parse_utc_timestamp(F.col("created_at"))}
    )


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC if it has no time zone."""
    utc_candidates = [
        F.concat(text, F.lit(suffix)).try_cast("timestamp")
        for suffix in ("Z", " 00:00:00Z")
    ]
    return F.coalesce(*utc_candidates, text.try_cast("timestamp"))


def write_export(
    ranked: DataFrame, path: str, source: str, exported_at: datetime
) -> None:
    """Write a top-k list, ordered by ``place``, as a single UTF-8 JSON document in a new directory."""
    info = F.struct(
        *alias_columns(
            timestamp=F.lit(exported_at.isoformat()),
            count=F.count("*"),
            source=F.lit(source),
        )
    )
    games = collect_by_rank(F.struct(*ranked.drop("place").columns))
    ranked.agg(*alias_columns(export_info=info, games=games)).write.options(
        **_LOSSLESS_JSON_OPTIONS
    ).json(path)


def read_export(spark: SparkSession, path: str, entry_schema: StructType) -> DataFrame:
    """Read the entries written by ``write_export``, restoring ``place`` from their array position."""
    reader = spark.read.schema(
        StructType().add("games", ArrayType(entry_schema))
    ).options(mode="FAILFAST", **_LOSSLESS_JSON_OPTIONS)
    entries = reader.json(path).select(F.posexplode("games").alias("position", "entry"))
    return entries.select((F.col("position") + 1).alias("place"), "entry.*")
