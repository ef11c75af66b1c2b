"""Helpers for creating, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def single_row_dataframe(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def optional_struct(when: Column | None = None, **fields: Any) -> Column:
    """Build a struct of columns and literals for ``explode_records``; null if ``when`` is given and not true."""
    struct = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    return struct if when is None else F.when(when, struct)


def explode_records(
    df: DataFrame, records: Iterable[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per non-null record, with the ``keep`` columns followed by the record's fields."""
    exploded_df = df.select(*keep, F.explode(F.array(*records)).alias("_record"))
    return exploded_df.where(F.col("_record").isNotNull()).select(*keep, "_record.*")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    df_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in df_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
