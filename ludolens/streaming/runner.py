"""Commit a stream's micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ludolens.operators.core.reshape import empty_dataframe
from ludolens.sources import files
from ludolens.sources.schemas import input_schema
from ludolens.sources.tables import Workspace, stream_table
from ludolens.sources.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval`` such as "1 minute", the stream processes all available files and stops; with one, it runs
    until it is stopped. ``files_per_batch`` splits a backlog into several batches.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    name: str,
    table: str,
    workspace: Workspace,
    trigger_config: TriggerConfig,
    apply_batch: Callable[[DataFrame, Commit], None],
    **layout: int,
) -> None:
    """Stream an input table, committing each batch's writes from ``apply_batch`` atomically with its batch ID.

    On restart Spark replays the last unfinished batch; the stored batch ID is used to skip it if already committed.
    The ``layout`` keyword arguments determine how the tables are stored, so they must not change across restarts.
    """
    if (stored_layout := get_stored_layout(workspace, name)) not in (None, layout):
        raise ValueError(
            f"The stream {name} in {workspace.root} was started with {stored_layout}, not {layout}."
        )
    checkpoint_dir = f"{workspace.root}/_streams/{name}"
    if workspace.mark(name) is not None and not files.exists(
        workspace.spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so the stream cannot tell which files it has already taken."
        )

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > workspace.mark(name, -1):
            with workspace.commit() as commit:
                apply_batch(batch_df, commit)
                commit.set_mark(name, batch_id)
                commit.set_mark(f"{name}_layout", layout)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_table(
            workspace.spark, workspace.data_dir, table, trigger_config.files_per_batch
        )
        .writeStream.foreachBatch(commit_batch_once)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if workspace.mark(name) is None:
        # No input has arrived yet; apply an empty batch so readers find empty tables rather than missing ones.
        with workspace.commit() as commit:
            apply_batch(empty_dataframe(workspace.spark, input_schema(table)), commit)


def get_stored_layout(warehouse: Warehouse, stream_name: str) -> dict[str, int] | None:
    """Return the layout settings a stream was started with, or None if it has not committed a batch."""
    return warehouse.mark(f"{stream_name}_layout")


def collect_partitions(df: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition values to the driver. Only for low-cardinality keys like periods and buckets."""
    partition_names = (
        df.select(partition.cast("string").alias("name")).dropna().distinct()
    )
    return sorted(row["name"] for row in partition_names.collect())


def read_state_table(
    warehouse: Warehouse,
    table: str,
    template_df: DataFrame,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read partitions of a state table with the columns of ``template_df``; empty if the table does not exist yet."""
    return (
        warehouse.read(table, partitions).select(*template_df.columns)
        if table in warehouse
        else template_df.limit(0)
    )
