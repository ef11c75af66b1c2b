"""Top-k ranking and percent-of-total helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName
from ludolens.functions.numbers import percent


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or ``per`` group, with a 1-based rank in ``place``.

    In both cases Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn("place", rank).filter(F.col("place") <= k)
    return df.orderBy(*order_by).limit(k).withColumn("place", rank)


def top_k_by_frequency(
    df: DataFrame,
    value_col: str,
    k: int,
    per: Sequence[str] = (),
    count_col: str = "games",
) -> DataFrame:
    """Return the ``k`` most frequent values with their count and rank (``place``), breaking ties by code point."""
    counts = df.groupBy(*per, value_col).agg(F.count("*").alias(count_col))
    return top_k(counts, k, [F.desc(count_col), value_col], per)


def collect_by_rank(value_col: ColumnOrName) -> Column:
    """Aggregate the values of a top-k result into an array ordered by ``place``."""
    ranked_value = F.named_struct(F.lit("place"), "place", F.lit("value"), value_col)
    return F.sort_array(F.collect_list(ranked_value))["value"]


def percent_of_total(
    count_col: ColumnOrName, per: ColumnOrName | None = None
) -> Column:
    """Return a count as a percentage of its column total. Use only on results with a fixed row count, such as bands."""
    window = Window.partitionBy() if per is None else Window.partitionBy(per)
    return percent(count_col, F.sum(count_col).over(window))
