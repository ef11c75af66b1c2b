"""Ad-hoc analysis: query a data directory's tables by name with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from ludolens.plans.normalization import register_views, read_stored_model
from ludolens.sources.schemas import INPUT_TABLES
from ludolens.sources.tables import has_table, read_table
from ludolens.sources.warehouse import Warehouse


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables in ``data_dir`` and, if it has been migrated, the three model views.

    The temporary views stay registered, so later statements can use ``spark.sql`` directly.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = {table: warehouse.read(table) for table in warehouse.tables()}
    tables |= {
        table: read_table(spark, data_dir, table)
        for table in INPUT_TABLES
        if has_table(spark, data_dir, table)
    }
    for table, df in tables.items():
        df.createOrReplaceTempView(table)
    if model := read_stored_model(warehouse):
        register_views(model)
    return spark.sql(statement)
