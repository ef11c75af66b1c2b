"""Test helpers for building input tables and comparing results."""

import contextlib
import io
import json
import math
import uuid
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludolens.operators.core.reshape import create_small_dataframe
from ludolens.sources.schemas import INPUT_TABLES, input_schema

START = datetime(2025, 6, 20, tzinfo=UTC)

# Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a killed run."""


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def game(app_id: int, **overrides) -> dict:
    """Build a ``games`` row for an indie game; keyword arguments override column values."""
    return {
        "app_id": app_id,
        "name": f"Game {app_id}",
        "type": "game",
        "genres": ["Indie"],
        **overrides,
    }


def make_response(
    fetch_id: int,
    app_id: int,
    body,
    fetched_at: datetime = START,
    status: int | None = 200,
) -> dict:
    """Build a raw API response row, serializing the body as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": fetch_id,
        "app_id": app_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": text,
    }


def details(fetch_id: int, app_id: int, fetched_at: datetime = START, **fields) -> dict:
    """Build an indie game's details response; ``fields`` overrides the payload (genres and categories by name)."""
    data = {
        "store_appid": app_id,
        "name": f"Game {app_id}",
        "type": "game",
        "developers": ["Studio"],
    }
    data |= {"genres": ["Indie"], **fields}
    for key in ("genres", "categories"):
        if data.get(key):
            data[key] = [{"description": name} for name in data[key]]
    return make_response(
        fetch_id, app_id, {str(app_id): {"success": True, "data": data}}, fetched_at
    )


def reviews(
    fetch_id: int,
    app_id: int,
    positive: int,
    negative: int = 0,
    fetched_at: datetime = START,
    listed=(),
) -> dict:
    """Build a review response row."""
    summary = {
        "total_positive": positive,
        "total_negative": negative,
        "total_reviews": positive + negative,
    }
    return make_response(
        fetch_id,
        app_id,
        {"success": 1, "query_summary": summary, "reviews": list(listed)},
        fetched_at,
    )


def make_app_list(list_id: int, app_ids) -> dict:
    """Build an app list page with titles that pass screening."""
    apps = [{"appid": app_id, "name": f"Game {app_id}"} for app_id in app_ids]
    return {
        "list_id": list_id,
        "fetched_at": START,
        "body": json.dumps({"applist": {"apps": apps}}),
    }


def make_export_file(file_id: int, *entries) -> dict:
    """Build an export file row whose body is a top-level JSON array."""
    return {"file_id": file_id, "written_at": START, "body": json.dumps(entries)}


def make_request(
    request_id: int, requested_at: datetime, collector_id: int = 1, **overrides
) -> dict:
    """Build a log row for a fast, successful request; keyword arguments override column values."""
    keys = {
        "request_id": request_id,
        "collector_id": collector_id,
        "requested_at": requested_at,
    }
    return {
        **keys,
        "endpoint": "details",
        "success": True,
        "response_time": 1.0,
        **overrides,
    }


def write_tables(
    data_dir: Path, files: int = 1, without: Collection[str] = (), **rows: list[dict]
) -> str:
    """Append rows to the input tables as new files; create other tables empty unless listed in ``without``."""
    for table in INPUT_TABLES:
        table_path = data_dir / f"{table}.parquet"
        if table in rows or not (table_path.exists() or table in without):
            table_path.mkdir(parents=True, exist_ok=True)
            for file_index in range(files):
                arrow_table = pa.Table.from_pylist(
                    rows.get(table, [])[file_index::files],
                    to_arrow_schema(input_schema(table)),
                )
                # Write, then rename, so a running stream never reads a partially written file.
                pq.write_table(arrow_table, table_path / "_draft")
                (table_path / "_draft").rename(
                    table_path / f"{uuid.uuid4().hex}.parquet"
                )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            table_path = Path(data_dir, f"{table}.parquet")
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def evaluate(spark: SparkSession, expression: Column, schema: str, rows) -> list:
    """Evaluate the expression for each row, in order; single-column rows may be passed as bare values."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_dataframe(spark, schema, tuples).select(expression).collect()
    ]


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid needing a Python worker for every partition."""
    return create_small_dataframe(spark, rows, schema)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that passes query planning but fails when its rows are evaluated."""
    return rows.where(F.assert_true(F.rand() < 0, "made to fail").isNull())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _schema_signature(actual.schema) == _schema_signature(expected.schema)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in value and order, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _schema_signature(schema: pa.Schema) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value):
        return (value is not None, repr(value) if isinstance(value, list) else value)

    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in indices_floats_last]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
