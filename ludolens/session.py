"""Spark session setup, checkpointing, repartitioning and concurrent job execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ludolens.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20

# Tuning only: results do not depend on any of these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ludolens").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="ludolens-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/ludolens-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving Spark accurate size statistics and column and partition pruning.

    Use this in iterative algorithms. A checkpoint retains its plan's size estimate, which every join multiplies
    until query planning itself takes hours.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark)
    (rows.hint("rebalance", partition_by) if partition_by else rows).write.parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, materialize, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, wait for all to finish and return the results in input order."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition stored data to one partition per core if at least half the cores would otherwise be idle.

    Use before a step that costs far more than the scan, where an input of one or two small files would limit
    parallelism. Large inputs are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions > num_cores:
        return rows
    # A small file often has a single row group, so only one of its partitions receives data.
    active_partitions = min(num_partitions, len(rows.inputFiles()) or num_partitions)
    return rows.repartition(num_cores) if 2 * active_partitions <= num_cores else rows


def repartition_by_input_files(rows: DataFrame) -> DataFrame:
    """Repartition like ``spread``, but estimate parallelism from input files to avoid executing any of the plan.

    A DataFrame with no input files is returned unchanged.
    """
    spark = rows.sparkSession
    paths = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not paths or 2 * len(paths) > num_cores:
        return rows
    estimated_row_groups = sum(
        math.ceil(files.get_file_size(spark, path) / ROW_GROUP_BYTES) for path in paths
    )
    return (
        rows.repartition(num_cores) if 2 * estimated_row_groups <= num_cores else rows
    )
