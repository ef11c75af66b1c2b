"""Readers for the input tables at ``<data_dir>/<table>.parquet``, each a Parquet file or directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ludolens.operators.core.reshape import conform_to_schema, empty_dataframe
from ludolens.sources import files
from ludolens.sources.schemas import (
    INPUT_TABLES,
    OPTIONAL_TABLES,
    input_schema,
    stored_schema,
)
from ludolens.sources.warehouse import Warehouse, Write, append


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in ``data_dir``, as plain Parquet or as a warehouse table."""
    return files.exists(spark, f"{data_dir}/{table}.parquet") or table in Warehouse(
        spark, data_dir
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. ``data_dir`` may also be a warehouse, so reports can read a collection job's output."""
    warehouse = Warehouse(spark, data_dir)
    if table in warehouse:
        return conform_to_schema(warehouse.read(table), stored_schema(table))
    if table in OPTIONAL_TABLES and not has_table(spark, data_dir, table):
        return empty_dataframe(spark, input_schema(table))
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue, which has one row per app and includes all app types."""
    return read_table(spark, data_dir, "games")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    if table in Warehouse(spark, data_dir):
        raise ValueError(
            f"{table} in {data_dir} is a warehouse table; a stream needs a plain folder of Parquet files."
        )
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path but accepts a glob that matches either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


class Workspace(Warehouse):
    """A copy-on-write warehouse over read-only input: a table is copied the first time a job modifies it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.data_dir = data_dir

    def current(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read an input table from the warehouse, falling back to the input directory."""
        df = (
            self.read(table, partitions)
            if table in self
            else read_table(self.spark, self.data_dir, table)
        )
        return conform_to_schema(df, stored_schema(table))

    def extend(self, table: str, df: DataFrame) -> Write:
        """Build a write that appends to an input table. Only the first write has to copy the existing rows."""
        df = conform_to_schema(df, stored_schema(table))
        return (
            append(table, df)
            if table in self
            else Write(table, self.current(table).unionByName(df))
        )

    def take_over(self, table: str) -> list[Write]:
        """Build the write that copies an input table into the warehouse, unless it is already there."""
        return [] if table in self else [Write(table, self.current(table))]

    def check_readable(self, table: str) -> None:
        """Fail fast if the table is unreadable or is missing columns, which Spark would read as nulls."""
        if table not in self and table not in Warehouse(self.spark, self.data_dir):
            actual_columns = self.spark.read.parquet(
                f"{self.data_dir}/{table}.parquet"
            ).columns
            missing_columns = [
                name for name in input_schema(table).names if name not in actual_columns
            ]
            if missing_columns:
                raise ValueError(
                    f"The table {table} lacks the columns {', '.join(missing_columns)}."
                )
        self.current(table).head()
