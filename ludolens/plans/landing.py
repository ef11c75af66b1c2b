"""Landing jobs that initialise a catalogue and load raw files or a database table into its input tables.

Unlike the other jobs, these write directly to ``data_dir``, turning it into a warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.operators.core.numbering import with_row_numbers
from ludolens.operators.core.reshape import (
    conform_to_schema,
    empty_dataframe,
    single_row_dataframe,
    count_table_rows,
)
from ludolens.sources import database
from ludolens.sources.schemas import INPUT_TABLES, stored_schema
from ludolens.sources.tables import Workspace, has_table
from ludolens.sources.warehouse import Warehouse, Write, append, replace

# Major developers and publishers used to seed ``major_companies`` in a new catalogue.
LARGE_DEVELOPERS = (
    "Electronic Arts",
    "Activision",
    "Ubisoft",
    "Sony",
    "Microsoft",
    "Nintendo",
    "Take-Two Interactive",
    "Square Enix",
    "Capcom",
    "Konami",
    "Sega",
    "Bandai Namco",
    "Warner Bros",
)
LARGE_PUBLISHERS = (
    "Electronic Arts",
    "Activision Blizzard",
    "Ubisoft",
    "Sony Interactive Entertainment",
    "Microsoft Studios",
    "Nintendo",
    "Take-Two Interactive",
    "Square Enix",
    "Capcom",
    "Konami",
    "Sega",
    "Bandai Namco Entertainment",
    "Warner Bros. Games",
    "Bethesda Softworks",
    "Epic Games",
    "Valve Corporation",
)

# Maps each table that stores one JSON file per row to its sequential ID column.
FILE_TABLES = {
    "app_lists": "list_id",
    "detail_payloads": "fetch_id",
    "review_payloads": "fetch_id",
    "export_files": "file_id",
    "standalone_files": "file_id",
}


def create_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing input tables and return the row count of every input table.

    New tables are empty, except ``major_companies``, which is seeded with the default companies.
    """
    tables = {
        table: empty_dataframe(spark, stored_schema(table)) for table in INPUT_TABLES
    }
    tables["major_companies"] = _build_major_companies(spark)
    missing_tables = {
        table: df
        for table, df in tables.items()
        if not has_table(spark, data_dir, table)
    }
    workspace = Workspace(spark, data_dir, data_dir)
    workspace.save(*replace(**missing_tables))
    return count_table_rows({table: workspace.current(table) for table in INPUT_TABLES})


def _build_major_companies(spark: SparkSession) -> DataFrame:
    name_col = F.col("name")
    company_names = sorted({*LARGE_DEVELOPERS, *LARGE_PUBLISHERS})
    flag_cols = alias_columns(
        major_developer=name_col.isin(*LARGE_DEVELOPERS),
        major_publisher=name_col.isin(*LARGE_PUBLISHERS),
    )
    return (
        single_row_dataframe(spark)
        .select(F.explode(F.lit(company_names)).alias("name"))
        .select(name_col, *flag_cols)
    )


def land_json_files(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    """Append one row per new ``.json`` file under ``folder`` to an input table, and return the files loaded.

    A file's modification time is used as its fetch or write timestamp, and the file is reloaded only if that
    time changes. For store responses, the app ID is the first number in the file name.
    """
    if table not in FILE_TABLES:
        raise ValueError(f"JSON files can only land in {', '.join(FILE_TABLES)}.")
    workspace = Workspace(spark, data_dir, data_dir)
    id_col = FILE_TABLES[table]
    tracking_table = f"{table}_landed"
    source_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup="true"
    )
    source_files = source_files.withColumnRenamed("modificationTime", "modified_at")
    key_cols = ["modified_at", "path"]
    new_files = source_files.select(*key_cols)
    if tracking_table in workspace:
        new_files = new_files.join(
            workspace.read(tracking_table), key_cols, "left_anti"
        )
    max_id = workspace.current(table).agg(fill_null(F.max(id_col), 0)).first()[0]
    new_files = with_row_numbers(new_files, key_cols, id_col).withColumn(
        id_col, F.col(id_col) + max_id
    )
    # Spark pushes down the modification time filter, so older files are skipped without being opened.
    min_modified_micros = F.lit(
        new_files.agg(F.unix_micros(F.min("modified_at"))).first()[0]
    ).cast("bigint")
    source_files = source_files.filter(
        F.col("modified_at") >= F.timestamp_micros(min_modified_micros)
    )
    payloads = source_files.join(new_files, key_cols).withColumns(
        {
            "body": F.make_valid_utf8(F.col("content").cast("string")),
            "app_id": F.regexp_extract(
                F.substring_index("path", "/", -1), r"\d+", 0
            ).try_cast("bigint"),
            "http_status": F.lit(200),
            "fetched_at": F.col("modified_at"),
            "written_at": F.col("modified_at"),
        }
    )
    return workspace.save(
        workspace.extend(table, payloads), append(tracking_table, new_files)
    )[tracking_table]


def land_database_games(
    spark: SparkSession,
    data_dir: str,
    connection: database.Database,
    table: str = "games",
) -> DataFrame:
    """Overwrite ``games`` with a database table and return it. Columns missing from the source are set to null."""
    games = conform_to_schema(
        database.read_games(spark, connection, table), stored_schema("games")
    )
    return Warehouse(spark, data_dir).save(Write("games", games))["games"]
