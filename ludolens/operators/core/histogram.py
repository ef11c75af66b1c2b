"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null


def equal_width_histogram(
    df: DataFrame, value_col: str, num_bins: int, **conditions: Column
) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum value. The last bin includes its upper edge.

    Returns ``bin``, ``lower``, ``upper`` and, per keyword argument, the number of rows matching its condition. Empty
    bins are included. A single distinct value produces only bin 0, and empty or all-null input produces no rows.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    df = df.filter(F.col(value_col).isNotNull())
    min_value, max_value = df.agg(F.min(value_col), F.max(value_col)).first()
    if min_value == max_value:
        num_bins = 0 if min_value is None else 1
    min_value, value_range = float(min_value or 0), float(
        (max_value or 0) - (min_value or 0)
    )

    def bin_edge(bin_index: Column) -> Column:
        return min_value + bin_index * value_range / max(num_bins, 1)

    bin_index = F.least(
        F.floor((F.col(value_col) - min_value) * num_bins / (value_range or 1.0)),
        F.lit(num_bins - 1),
    )
    counts = df.groupBy(bin_index.alias("id")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    all_bins = df.sparkSession.range(num_bins, numPartitions=1).join(
        counts, "id", "left"
    )
    return all_bins.select(
        *alias_columns(
            bin=F.col("id").cast("int"),
            lower=bin_edge(F.col("id")),
            upper=bin_edge(F.col("id") + 1),
        ),
        *(fill_null(name, 0).alias(name) for name in conditions),
    )
