"""Join keys to all of their prefixes using a sort-merge range join.

In sort order, the keys that start with a prefix form an interval, and any two such intervals are nested or disjoint.
Keys and prefixes are sorted together, and a single scan tracks the prefixes with open intervals on a stack. Neither
side is broadcast, so there may be as many prefixes as keys.
"""

import bisect
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.llm.workers import Batches, map_batches
from ludolens.operators.core.reshape import union_all
from ludolens.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 2**15
_BOUNDARY_BYTES = 256
# This byte never occurs in UTF-8, so appending it to a prefix gives an exclusive upper bound for its interval.
_MAX_KEY_SENTINEL = b"\xff"


def join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each probe's ``row`` and ``matches``: the values of all prefixes of its key, shortest prefix first.

    ``probes`` has ``key`` and ``row``, and is read twice. ``prefixes`` has one row per ``key``, with a ``value``.
    Keys are strings; neither keys nor values may be null. Probes are range-partitioned by key and a salt (the row
    hash), so a hot key is split across ranges in proportion to its row count.
    """
    key = F.col("key").cast("binary")
    probes = probes.select(*alias_columns(key=key, salt=F.xxhash64("row")), "row")
    merged = union_all([probes, prefixes.select(key.alias("key"), "value")])
    boundaries = probes.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(probes)
    )
    types = {field.name: field.dataType.simpleString() for field in merged.schema}

    def add_range_spans(batches: Batches) -> Batches:
        def find_range_span(key: bytes, salt: int | None) -> list[int]:
            bounds = (
                [(key, salt)] * 2
                if salt is not None
                else [(key, -math.inf), (key + _MAX_KEY_SENTINEL, 0)]
            )
            return [bisect.bisect(boundaries.value, bound) for bound in bounds]

        for batch in batches:
            spans = list(
                map(
                    find_range_span, batch["key"].to_pylist(), batch["salt"].to_pylist()
                )
            )
            yield batch.append_column("span", pa.array(spans, pa.list_(pa.int32())))

    spans_df = map_batches(
        merged,
        add_range_spans,
        f"{merged.schema.toDDL()}, span array<int>".replace(" NOT NULL", ""),
    )
    # Replicate each prefix to every range its interval overlaps, and sort it before probes with the same key.
    ranges_df = spans_df.withColumn(
        "range", F.explode(F.sequence(F.col("span")[0], F.col("span")[1]))
    )
    sorted_df = ranges_df.repartition("range").sortWithinPartitions(
        "key", F.col("value").isNull()
    )
    schema = f"row {types['row']}, matches array<{types['value']}>"
    return map_batches(
        sorted_df.select("key", "row", "value"), _match_sorted_prefixes, schema
    )


def _sample_range_boundaries(probes: DataFrame) -> list[tuple[bytes, int]]:
    """Return quantiles of a bounded sample as range boundaries. They affect load balancing, never the matches."""
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(probes.sparkSession), _MAX_RANGES
    )
    sample = probes.select(F.substring("key", 1, _BOUNDARY_BYTES), "salt").orderBy(
        F.xxhash64("salt")
    )
    sampled_keys = sorted(
        (bytes(key), salt)
        for key, salt in sample.limit(num_ranges * _SAMPLES_PER_RANGE).collect()
    )
    return sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _match_sorted_prefixes(batches: Batches) -> Batches:
    stack: list[tuple[bytes, object]] = []
    for batch in batches:
        matches = []
        for key, value in zip(
            batch["key"].to_pylist(), batch["value"].to_pylist(), strict=True
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if value is None:
                matches.append([prefix_value for _, prefix_value in stack])
            elif not stack or stack[-1][0] != key:
                stack.append((key, value))
        probe_rows = batch["row"].filter(batch["value"].is_null())
        yield pa.record_batch(
            {
                "row": probe_rows,
                "matches": pa.array(matches, pa.list_(batch["value"].type)),
            }
        )
