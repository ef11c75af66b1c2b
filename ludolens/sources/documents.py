"""Readers and writers for the schemaless document collection, which holds one JSON document per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.numbers import whole_number
from ludolens.sources.json_bodies import parse_json, parse_error_reason
from ludolens.sources.warehouse import Write

# Maximum batch size accepted by the document store.
DOCUMENTS_PER_BATCH = 450

# Union of the fields written by the legacy loaders. All fields are optional.
DOCUMENT_SCHEMA = """struct<
    app_id: string, name: string, is_free: boolean, price_final: string,
    positive_reviews: string, negative_reviews: string,
    developers: array<string>, publishers: array<string>, genres: array<string>,
    platforms: array<string>, platforms_windows: boolean, platforms_mac: boolean, platforms_linux: boolean>"""

_INTEGER_FIELDS = ("app_id", "price_final", "positive_reviews", "negative_reviews")


def parse_documents(game_documents: DataFrame) -> DataFrame:
    """Parse each document into a typed row. A body that is not a JSON object yields null fields and a ``problem``."""
    error_reason = parse_error_reason(F.col("document")).alias("problem")
    parsed = parse_json(game_documents, DOCUMENT_SCHEMA).select(
        "doc_id", F.col("document.*"), error_reason
    )
    return parsed.withColumns({name: whole_number(name) for name in _INTEGER_FIELDS})


def build_document_write(
    table: str, documents: DataFrame, batch_size: int = DOCUMENTS_PER_BATCH
) -> Write:
    """Build a JSON Lines write with one file per document store batch."""
    options = {"maxRecordsPerFile": str(batch_size), "ignoreNullFields": "false"}
    return Write(table, documents, file_format="json", options=options)


def read_stored_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the ``doc_id`` and raw ``body`` of documents written via ``build_document_write``."""
    lines = spark.read.text(paths)
    return lines.select(
        F.get_json_object("value", "$.doc_id").alias("doc_id"),
        F.col("value").alias("body"),
    )
