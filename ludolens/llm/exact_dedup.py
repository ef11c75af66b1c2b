"""Exact deduplication using Grace hash partitioning.

Records are hashed into buckets. A bucket that fits in memory is deduplicated with an open-addressing hash table
that compares full texts, so hash collisions never merge distinct texts. An oversized bucket is split into slices.
Each slice is deduplicated locally, and the retained records are spilled to the shared directory and recursively
repartitioned with a different hash until every bucket fits. The first level of slices is deduplicated map-side, so
even if one text dominates the corpus, only one copy of it per slice is shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.llm.documents import (
    DOCUMENT_KEY_TYPE,
    filter_kept_documents,
    select_keyed_texts,
)
from ludolens.llm.workers import Batches, map_batches, ship_library, split_text_batches
from ludolens.operators.core.joins import broadcast_if_small
from ludolens.session import materialize, materialize_as_table, get_shuffle_partitions

TABLE_BYTES = 32 * 2**20

_SMALLEST_TABLE_BYTES = 2**18
_RECORD_OVERHEAD_BYTES = 64
_BUCKETS_PER_TABLE = 4
# Give each slice several records regardless of text size, so every recursion level shrinks a duplicate group.
_LEAST_SLICE_RECORDS = 8
_BLOCKS_PER_SLICE = 8
_ENTRY_TYPE = "struct<part: bigint, holder: bigint>"
_SETTLED = (
    f"document {DOCUMENT_KEY_TYPE}, text_sha256 string, origin {_ENTRY_TYPE}, "
    f"keep_id long, group_size long, kept boolean, entry {_ENTRY_TYPE}, text string"
)


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return ``document``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by their full text; null and empty texts form one group. Exactly one row per group is ``kept``.
    It has the group's largest id, reported as ``keep_id``. Duplicate rows count toward ``group_size``, and null ids
    sort first. Other columns are ignored, and empty input returns no rows.

    ``table_bytes`` is the approximate limit on the text a task holds in memory at once.
    """
    ship_library(docs.sparkSession)
    initial_cols = alias_columns(
        copies=F.lit(1).cast("long"), origin=F.lit(None).cast(_ENTRY_TYPE)
    )
    groups = _group_duplicates(
        select_keyed_texts(docs).select("*", *initial_cols), table_bytes, level=0
    )
    return groups.select(
        "document", "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, table_bytes))


def find_representative_indices(texts: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Map each text to the index of its duplicate group's representative, using a linear-probing hash table."""
    mask = (1 << (2 * len(texts)).bit_length()) - 1
    table = np.full(mask + 1, -1)
    representatives = np.empty(len(texts), np.int64)
    pending = np.arange(len(texts))
    slots = hashes & mask
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        probed = table[slots]
        is_match = probed == pending
        same_hash = ~is_match & (hashes[probed] == hashes[pending])
        is_match[same_hash] = pc.equal(
            texts.take(probed[same_hash]), texts.take(pending[same_hash])
        ).to_numpy(zero_copy_only=False)
        representatives[pending[is_match]] = probed[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) & mask
    return representatives


def _group_duplicates(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Recursively group duplicates. Each record represents ``copies`` rows merged in hash table entry ``origin``."""
    digest = F.sha2("text", 256).alias("text_sha256")
    parts = _partition(records, table_bytes, level).select("*", digest)
    if level == 0:
        local_groups = _deduplicate_within_partitions(
            parts.filter("sliced"), table_bytes
        )
        groups = materialize_as_table(
            _settle_parts(parts.filter("NOT sliced")).unionByName(local_groups)
        )
    else:
        # Remaining duplicates may each be in a different task, so a shuffle is needed to guarantee progress.
        groups = materialize_as_table(_settle_parts(parts))
    partial_groups = groups.filter(F.col("entry").isNotNull())
    if partial_groups.isEmpty():
        return groups

    spill_cols = alias_columns(copies=F.col("group_size"), origin=F.col("entry"))
    merged = _group_duplicates(
        partial_groups.filter("kept").select("document", "text", *spill_cols),
        table_bytes,
        level + 1,
    )
    entry_results = merged.select(
        *alias_columns(entry=F.col("origin"), survived=F.col("kept")),
        "keep_id",
        "group_size",
    )
    resolved = partial_groups.drop("keep_id", "group_size").join(entry_results, "entry")
    resolved = resolved.withColumn("kept", F.col("kept") & F.col("survived")).drop(
        "survived"
    )
    return groups.filter(F.col("entry").isNull()).unionByName(resolved)


def _partition(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Add the partition key ``part``: the record's hash bucket, salted if the bucket is oversized (``sliced``)."""
    record_bytes = F.octet_length("text").cast("long") + _RECORD_OVERHEAD_BYTES
    hashed = records.withColumn("hash", F.xxhash64(F.lit(level), "text"))
    sizes = materialize(hashed.select("hash", record_bytes.alias("size")))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    # For small inputs, shrink the hash tables below the memory budget so that every shuffle partition gets work.
    max_bytes = min(
        table_bytes,
        max(
            total_bytes / get_shuffle_partitions(records.sparkSession),
            _SMALLEST_TABLE_BYTES,
        ),
    )
    num_buckets = math.ceil(_BUCKETS_PER_TABLE * total_bytes / max_bytes)
    bucket = F.pmod("hash", F.lit(num_buckets))

    num_slices = F.least(
        F.ceil(F.sum("size") / max_bytes), F.ceil(F.count("*") / _LEAST_SLICE_RECORDS)
    )
    oversized = materialize(
        sizes.groupBy(bucket.alias("bucket"))
        .agg(num_slices.alias("slices"))
        .filter("slices > 1")
    )
    bucketed = hashed.withColumn("bucket", bucket).join(
        broadcast_if_small(oversized), "bucket", "left"
    )
    salt = F.pmod(
        F.xxhash64(F.lit(level), "document", "origin"), fill_null("slices", 1)
    )
    partition_cols = alias_columns(
        part=F.col("bucket") + num_buckets * salt, sliced=F.col("slices").isNotNull()
    )
    return bucketed.select(*records.columns, *partition_cols)


def _settle_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("part").applyInArrow(_deduplicate_partition, _SETTLED)


def _deduplicate_within_partitions(records: DataFrame, table_bytes: int) -> DataFrame:
    """Deduplicate slices of consecutive records without a shuffle, regardless of how many records share an id.

    Entry ids are assigned and referenced within one task's output, so a retried task can safely slice differently.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in split_text_batches(
            batches, math.ceil(table_bytes / _BLOCKS_PER_SLICE)
        ):
            buffer.append(batch)
            buffered_bytes += batch["text"].nbytes + _RECORD_OVERHEAD_BYTES * len(batch)
            if buffered_bytes >= table_bytes:
                yield from _deduplicate_partition(
                    pa.Table.from_batches(buffer)
                ).to_batches()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _deduplicate_partition(
                pa.Table.from_batches(buffer)
            ).to_batches()

    return map_batches(
        records.withColumn("part", F.monotonically_increasing_id()),
        deduplicate_batches,
        _SETTLED,
    )


def _deduplicate_partition(part: pa.Table) -> pa.Table:
    """Group duplicates in one partition. Sliced rows get a hash table ``entry``, whose kept row retains its text."""
    texts, (ids, hashes) = (
        part["text"].combine_chunks(),
        part["document"].combine_chunks().flatten(),
    )
    representatives = find_representative_indices(texts, hashes.to_numpy())
    id_order = pc.array_sort_indices(ids, null_placement="at_start").to_numpy()
    max_ranks, group_sizes = np.zeros((2, len(part)), np.int64)
    np.maximum.at(max_ranks, representatives[id_order], np.arange(len(part)))
    np.add.at(group_sizes, representatives, part["copies"].to_numpy())
    keep_indices = id_order[max_ranks[representatives]]
    kept = keep_indices == np.arange(len(part))
    sliced = part["sliced"].to_numpy()
    entry_parts = part["part"].to_numpy()[representatives]
    entry = pa.StructArray.from_arrays(
        [entry_parts, representatives], ["part", "holder"], mask=pa.array(~sliced)
    )
    document = pa.StructArray.from_arrays([ids, hashes], ["doc_id", "text_hash"])
    passthrough_cols = {
        "document": document,
        "text_sha256": part["text_sha256"],
        "origin": part["origin"],
    }
    group_cols = {
        "keep_id": ids.take(keep_indices),
        "group_size": group_sizes[representatives],
        "kept": kept,
        "entry": entry,
    }
    return pa.table(
        {
            **passthrough_cols,
            **group_cols,
            "text": pc.if_else(kept & sliced, texts, None),
        }
    )
