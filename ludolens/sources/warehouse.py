"""Output tables with atomic multi-table commits.

Spark writes every change to a new directory. A commit then publishes a small manifest listing each table's
directories. A run that fails before committing leaves the tables unchanged, a job can safely read the table
it is replacing, and files are never overwritten or deleted. A warehouse supports one writer at a time.
"""

import copy
import hashlib
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludolens.operators.core.merge import apply_updates
from ludolens.operators.core.reshape import empty_dataframe
from ludolens.session import new_shared_path, run_concurrently
from ludolens.sources import files

log = logging.getLogger(__name__)

UNPARTITIONED = ""
_PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class Write:
    """A pending table write. ``replaces`` lists the existing partitions to replace; ``None`` means all."""

    table: str
    rows: DataFrame
    replaces: Collection[str] | None = None
    partition_by: Column | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def append(table: str, df: DataFrame, partition_by: Column | None = None) -> Write:
    """Build a write that appends ``df`` to a table."""
    return Write(table, df, replaces=(), partition_by=partition_by)


def replace(**tables: DataFrame) -> list[Write]:
    """Build writes that replace the tables named by the keyword arguments."""
    return [Write(table, df) for table, df in tables.items()]


class Warehouse:
    """The committed tables under ``root``, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)
        commit_files = [
            name
            for name in files.list_names(spark, f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "tables": {}, "marks": {}}
        if commit_files:
            self._manifest = json.loads(
                files.read_text(spark, f"{self.root}/_commits/{commit_files[-1]}")
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._manifest["tables"])

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values as strings, or an empty list if the table does not exist."""
        return sorted(self._entry(table)["folders"]) if table in self else []

    def mark(self, name: str, default=None):
        """Return a metadata value committed with the tables, such as a stream's last batch ID."""
        return self._manifest["marks"].get(name, default)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        return _read_entry(
            self, self._manifest["tables"], self._entry(table), partitions
        )

    def folders(self, table: str) -> list[str]:
        """Return the table's current data directories, excluding its overlay, for external readers."""
        return _get_partition_paths(self, self._entry(table))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted table directories, which can be deleted once no run is using them."""
        unused = []
        for table, entry in self._manifest["tables"].items():
            referenced = {
                folder.split("/")[1]
                for folders in entry["folders"].values()
                for folder in folders
            }
            names = files.list_names(self.spark, f"{self.root}/{table}")
            unused += [
                f"{self.root}/{table}/{name}"
                for name in names
                if name not in referenced
            ]
        return sorted(unused)

    def new_path(self, name: str) -> str:
        """Generate a unique path for a non-table artifact, such as a model. Record it with ``Commit.set_mark``."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes and commit them atomically if the block exits without an exception."""
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        yield Commit(self, manifest)
        files.publish_text(
            self.spark,
            f"{self.root}/_commits/{manifest['version']:010d}.json",
            json.dumps(manifest),
        )
        changed = [
            table
            for table, entry in manifest["tables"].items()
            if entry != self._manifest["tables"].get(table)
        ]
        log.info(
            "Committed version %d of %s: %s",
            manifest["version"],
            self.root,
            ", ".join(sorted(changed)),
        )
        self._manifest = manifest

    def save(self, *writes: Write) -> dict[str, DataFrame]:
        """Commit the writes atomically and return the written rows, keyed by table name."""
        with self.commit() as commit:
            return commit.write(*writes)

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table!r}.")
        return self._manifest["tables"][table]


class Commit:
    """Staged changes that have been written but are not yet visible to readers."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self._warehouse = warehouse
        self._manifest = manifest

    def write(self, *writes: Write) -> dict[str, DataFrame]:
        """Write distinct tables concurrently and return each table's new rows, read back from storage."""
        written = run_concurrently(self._warehouse.spark, self._write_one, writes)
        return {write.table: df for write, df in zip(writes, written, strict=True)}

    def put(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table and return its rows, read back from storage."""
        return self._write_one(Write(table, df))

    def read(self, table: str) -> DataFrame:
        """Read the table, including the changes staged in this commit."""
        tables = self._manifest["tables"]
        return _read_entry(self._warehouse, tables, tables[table])

    def fingerprint(self, tables: Collection[str]) -> str:
        """Return a hash of the tables' manifest entries, which changes whenever one of the tables does."""
        entries = [self._manifest["tables"].get(table) for table in tables]
        return hashlib.sha256(json.dumps(entries, sort_keys=True).encode()).hexdigest()

    def overlay(
        self, table: str, updates_table: str, key: str, order_by: Sequence[str]
    ) -> None:
        """Register a merge-on-read overlay that applies the latest row per key from ``updates_table`` to ``table``.

        This avoids rewriting a wide table for frequent updates to a few columns. The overlay stays in effect until
        the table is fully replaced.
        """
        self._manifest["tables"][table]["overlay"] = {
            "table": updates_table,
            "key": key,
            "order": list(order_by),
        }

    def set_mark(self, name: str, value) -> None:
        """Set a small JSON metadata value to be committed atomically with the tables."""
        self._manifest["marks"][name] = value

    def _write_one(self, write: Write) -> DataFrame:
        folders = self._surviving_folders(write)
        new_folders = self._write_files(write)
        for partition, paths in new_folders.items():
            folders[partition] = folders.get(partition, []) + paths
        entry = {
            "schema": write.rows.schema.jsonValue(),
            "format": write.file_format,
            "folders": folders,
        }
        existing_entry = (
            {}
            if write.replaces is None
            else self._manifest["tables"].get(write.table, {})
        )
        self._manifest["tables"][write.table] = existing_entry | entry
        return _load_partitions(self._warehouse, {**entry, "folders": new_folders})

    def _surviving_folders(self, write: Write) -> dict[str, list[str]]:
        entry = self._manifest["tables"].get(write.table)
        if entry is None or write.replaces is None:
            return {}
        stored_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(entry["schema"])
        }
        mismatched = [
            name
            for name, data_type in write.rows.dtypes
            if stored_types.get(name, data_type) != data_type
        ]
        if mismatched:
            raise TypeError(
                f"Rows added to {write.table} change the type of {', '.join(mismatched)}."
            )
        return {
            partition: paths
            for partition, paths in entry["folders"].items()
            if partition not in write.replaces
        }

    def _write_files(self, write: Write) -> dict[str, list[str]]:
        folder = (
            f"{write.table}/{self._manifest['version']:010d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self._warehouse.root}/{folder}"
        if write.partition_by is None:
            write.rows.write.save(path, write.file_format, **write.options)
            return {UNPARTITIONED: [folder]}
        # Rebalance to coalesce small partitions into fewer files and split skewed ones across tasks.
        df = write.rows.withColumn(_PARTITION_COLUMN, write.partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        df.write.save(
            path, write.file_format, partitionBy=_PARTITION_COLUMN, **write.options
        )
        prefix = f"{_PARTITION_COLUMN}="
        names = files.list_names(self._warehouse.spark, path)
        return {
            name.removeprefix(prefix): [f"{folder}/{name}"]
            for name in names
            if name.startswith(prefix)
        }


def write_labelled_table(
    commit: Commit, table: str, df: DataFrame, label_col: str, *other_writes: Write
) -> DataFrame:
    """Replace an app table concurrently with ``other_writes`` and return its rows joined with this run's labels.

    Labels are stored separately in ``<table>_<label_col>s`` so that a rerun leaves the main table unchanged.
    """
    labels_write = Write(f"{table}_{label_col}s", df.select("app_id", label_col))
    written = commit.write(
        Write(table, df.drop(label_col)), labels_write, *other_writes
    )
    return written[table].join(written[labels_write.table], "app_id")


def _get_partition_paths(
    warehouse: Warehouse, entry: dict, partitions: Collection[str] | None = None
) -> list[str]:
    return [
        f"{warehouse.root}/{folder}"
        for partition, folders in entry["folders"].items()
        if partitions is None or partition in partitions
        for folder in folders
    ]


def _read_entry(
    warehouse: Warehouse,
    tables: dict,
    entry: dict,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    df = _load_partitions(warehouse, entry, partitions)
    if overlay := entry.get("overlay"):
        return apply_updates(
            df,
            _load_partitions(warehouse, tables[overlay["table"]]),
            overlay["key"],
            overlay["order"],
        )
    return df


def _load_partitions(
    warehouse: Warehouse, entry: dict, partitions: Collection[str] | None = None
) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    paths = _get_partition_paths(warehouse, entry, partitions)
    return (
        warehouse.spark.read.load(paths, entry["format"], schema)
        if paths
        else empty_dataframe(warehouse.spark, schema)
    )
