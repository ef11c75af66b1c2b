"""Run NumPy and Arrow code on the executors in batches of bounded size."""

import functools
import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import ludolens
from ludolens.session import new_shared_path
from ludolens.sources import files

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays can use up to 100 times the memory of the batch they are derived from.
BLOCK_BYTES = 2**20

_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per session, so it does not need to be installed on them."""
    with _ship_lock:
        _add_library_archive(spark)


@functools.cache
def _add_library_archive(spark: SparkSession) -> None:
    package_dir = Path(ludolens.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    archive_path = f"{new_shared_path(spark)}.zip"
    files.write_bytes_atomically(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
