"""Reject handling: invalid records are quarantined in a table with their ``problem`` and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.sources.warehouse import Write

# The columns that identify a record in the input tables.
_ID_COLUMNS = ("fetch_id", "list_id", "file_id", "entry_no", "doc_id", "app_id")


def filter_valid(records: DataFrame) -> DataFrame:
    """Keep records whose ``problem`` is null and drop that column."""
    return records.filter(F.col("problem").isNull()).drop("problem")


def reject_when(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``problem`` to ``reason`` on records that match ``condition`` and are not already rejected."""
    return records.withColumn(
        "problem", F.coalesce("problem", F.when(condition, reason))
    )


def build_reject_writes(**records_by_type: DataFrame) -> list[Write]:
    """Build a ``rejected_<keyword>`` write per keyword argument, with this run's rejected record IDs and reasons."""
    return [
        Write(f"rejected_{record_type}", _select_rejected(df))
        for record_type, df in records_by_type.items()
    ]


def _select_rejected(records: DataFrame) -> DataFrame:
    id_columns = [name for name in _ID_COLUMNS if name in records.columns]
    return (
        records.filter(F.col("problem").isNotNull())
        .select(*id_columns, "problem")
        .distinct()
    )
