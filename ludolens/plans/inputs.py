"""Read and parse the raw JSON landing tables.

Parsing is the most expensive step of any job that reads these tables, so jobs that reuse a parsed table
(e.g. for both the result and the rejected records) materialize it first.
"""

from pyspark.sql import DataFrame, SparkSession

from ludolens.operators.core.joins import prefilter_by_keys
from ludolens.operators.core.reshape import empty_dataframe
from ludolens.session import spread
from ludolens.sources.app_lists import parse_pages
from ludolens.sources.documents import parse_documents, read_stored_documents
from ludolens.sources.exports import parse_exports
from ludolens.sources.rejects import filter_valid
from ludolens.sources.responses import parse_app_details, parse_reviews
from ludolens.sources.schemas import input_schema
from ludolens.sources.standalone import parse_standalone
from ludolens.sources.tables import has_table, read_table
from ludolens.sources.warehouse import Warehouse


def _read_raw_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spread(read_table(spark, data_dir, table))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the app list pages."""
    return parse_pages(_read_raw_payloads(spark, data_dir, "app_lists"))


def read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the app details responses without deduplicating them."""
    return parse_app_details(_read_raw_payloads(spark, data_dir, "detail_payloads"))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the review responses without deduplicating them."""
    return parse_reviews(_read_raw_payloads(spark, data_dir, "review_payloads"))


def read_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the review responses, omitting the review text."""
    return parse_reviews(
        _read_raw_payloads(spark, data_dir, "review_payloads"), with_texts=False
    )


def read_valid_summaries(
    spark: SparkSession, data_dir: str, apps: DataFrame | None = None
) -> DataFrame:
    """Read valid review summaries (empty if the table is missing). If ``apps`` is given, other apps may be skipped."""
    table = "review_payloads"
    table_exists = has_table(spark, data_dir, table)
    payloads = (
        _read_raw_payloads(spark, data_dir, table)
        if table_exists
        else empty_dataframe(spark, input_schema(table))
    )
    return filter_valid(
        parse_reviews(
            payloads if apps is None else prefilter_by_keys(payloads, apps, "app_id"),
            with_texts=False,
        )
    )


def read_exports(
    spark: SparkSession, data_dir: str, fields: dict[str, str] | None = None
) -> DataFrame:
    """Read the export files and parse the given ``fields`` of each entry (all fields by default)."""
    return parse_exports(_read_raw_payloads(spark, data_dir, "export_files"), fields)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the game documents, preferring the output of ``import_game_documents`` if it exists."""
    warehouse = Warehouse(spark, data_dir)
    if "documents" in warehouse:
        return parse_documents(
            read_stored_documents(spark, warehouse.folders("documents"))
        )
    return parse_documents(read_table(spark, data_dir, "game_documents"))


def read_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the standalone dashboard's data files."""
    return parse_standalone(_read_raw_payloads(spark, data_dir, "standalone_files"))
