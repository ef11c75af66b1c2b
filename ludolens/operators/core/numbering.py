"""Globally ordered row numbers and running sums, without a single-partition window.

Rows are range-partitioned and materialised, so partition assignments are stable even if an executor is lost.
Only per-partition subtotals are collected to the driver; each partition is offset by the total of those before it.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, first_match, fill_null
from ludolens.session import materialize

_RANGE_ID_COLUMN = "_range"
_POSITION_COLUMN = "_position"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add consecutive bigint row numbers starting at 1. ``order_by`` must define a total ordering.

    If ``within`` is given, numbering restarts for each value of that column, which must have low, fixed cardinality.
    """
    group_cols = [within] if within else []
    partitioned = _range_partition_and_sort(df, [*group_cols, *order_by])
    subtotals = partitioned.groupBy(_RANGE_ID_COLUMN, *group_cols).agg(
        F.count("*").alias("rows"), F.min(_POSITION_COLUMN).alias("first")
    )
    subtotals = subtotals.collect()
    offsets = _compute_partition_offsets(subtotals, "rows")
    row_number = _lookup_partition_offset(offsets) + F.col(_POSITION_COLUMN) + 1
    if within and subtotals:
        group_offsets: dict[str, int] = {}
        for subtotal in sorted(subtotals, key=lambda row: row[_RANGE_ID_COLUMN]):
            group_offsets.setdefault(
                subtotal[within],
                offsets[subtotal[_RANGE_ID_COLUMN]] + subtotal["first"],
            )
        row_number -= first_match(
            (offset, F.col(within) == group) for group, offset in group_offsets.items()
        )
    return partitioned.withColumn(output_col, row_number).drop(
        _RANGE_ID_COLUMN, _POSITION_COLUMN
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName], **value_cols: ColumnOrName
) -> DataFrame:
    """Add a running sum of each integer column, including the current row, named after its keyword argument."""
    partitioned = _range_partition_and_sort(df, order_by)
    sums = {
        name: F.sum(fill_null(value_col, 0)) for name, value_col in value_cols.items()
    }
    subtotals = (
        partitioned.groupBy(_RANGE_ID_COLUMN)
        .agg(*(total.alias(name) for name, total in sums.items()))
        .collect()
    )
    window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: _lookup_partition_offset(_compute_partition_offsets(subtotals, name))
        + total.over(window)
        for name, total in sums.items()
    }
    return partitioned.withColumns(running_sums).drop(
        _RANGE_ID_COLUMN, _POSITION_COLUMN
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        partitioned.withColumns(
            {_RANGE_ID_COLUMN: F.spark_partition_id(), _POSITION_COLUMN: position}
        )
    )


def _compute_partition_offsets(subtotals: Sequence[Row], value_col: str) -> list[int]:
    """Return each partition's offset: the sum of ``value_col`` over all preceding partitions."""
    partition_totals = [0] * (
        max((row[_RANGE_ID_COLUMN] for row in subtotals), default=0) + 1
    )
    for row in subtotals:
        partition_totals[row[_RANGE_ID_COLUMN]] += row[value_col]
    return list(accumulate(partition_totals, initial=0))


def _lookup_partition_offset(offsets: list[int]) -> Column:
    # A single JSON literal keeps the query plan small regardless of the partition count.
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col(_RANGE_ID_COLUMN)
    ]
