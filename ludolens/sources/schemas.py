"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from functools import cache

from pyspark.sql.types import IntegerType, LongType, StructField, StructType

_RESPONSE_SCHEMA = (
    "fetch_id bigint, app_id bigint, fetched_at timestamp, http_status int, body string"
)

INPUT_TABLES = {
    "games": """
        app_id bigint, name string, type string, is_free boolean,
        detailed_description string, short_description string,
        developers array<string>, publishers array<string>,
        price_currency string, price_initial int, price_final int, price_discount_percent int,
        release_date_text string, release_date_coming_soon boolean,
        platforms_windows boolean, platforms_mac boolean, platforms_linux boolean,
        genres array<string>, categories array<string>,
        positive_reviews int, negative_reviews int, total_reviews int, recommendation_score double,
        created_at timestamp, updated_at timestamp""",
    "game_reviews": """
        id bigint, app_id bigint, total_positive int, total_negative int, total_reviews int,
        review_score int, review_score_desc string, created_at timestamp""",
    "app_lists": "list_id bigint, fetched_at timestamp, body string",
    "detail_payloads": _RESPONSE_SCHEMA,
    "review_payloads": _RESPONSE_SCHEMA,
    "collection_batches": "batch_id bigint, finished_at timestamp, app_ids array<bigint>",
    "export_files": "file_id bigint, written_at timestamp, body string",
    "standalone_files": "file_id bigint, body string",
    "game_documents": "doc_id string, body string",
    "request_log": """
        request_id bigint, collector_id bigint, endpoint string, app_id bigint, requested_at timestamp,
        success boolean, response_time double, error_message string""",
    "major_companies": "name string, major_developer boolean, major_publisher boolean",
}
# Tables that are read as empty if they do not exist yet.
OPTIONAL_TABLES = ("collection_batches", "game_reviews")


@cache
def input_schema(table: str) -> StructType:
    """Return the schema of an input table."""
    return StructType.fromDDL(INPUT_TABLES[table])


@cache
def stored_schema(table: str) -> StructType:
    """Return the schema of an input table as stored in the warehouse.

    Integer columns are widened to 64 bits because values from JSON may overflow 32. Review snapshots also
    record their source ``fetch_id`` so that no fetch is saved twice.
    """
    fields = [
        StructField(
            field.name,
            LongType() if field.dataType == IntegerType() else field.dataType,
        )
        for field in input_schema(table)
    ]
    if table == "game_reviews":
        fields.append(StructField("fetch_id", LongType()))
    return StructType(fields)
