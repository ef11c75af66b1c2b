"""Join helpers for skewed keys and for tables of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.session import materialize

BROADCAST_BYTES = 32 * 2**20
# Per-row memory overhead in a broadcast hash table.
ROW_OVERHEAD_BYTES = 64
HOT_KEYS = 1000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast.

    Measures the size in one pass, since Spark's estimate is unreliable after an explode or an aggregation.
    Always returns False if broadcast joins are disabled for the session.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, to avoid shuffling the other side of a join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    uses: str | None = None,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Inner-join a potentially skewed fact table to a lookup table with one row per join key.

    A small lookup table is broadcast in full. Otherwise only the hot keys are broadcast: those with more than
    ``1 / hot_keys`` of the fact rows. There are at most ``hot_keys`` of them, and their fact rows are never shuffled;
    the rest use a regular join. ``uses`` names a column of ``lookup`` with precomputed fact row counts per key,
    which avoids recounting them. That column is dropped from the result.
    """
    keys = list(keys)
    lookup_values = lookup.drop(uses) if uses else lookup
    if fits_broadcast(lookup_values):
        return facts.join(F.broadcast(lookup_values), keys)
    key_counts = (
        lookup.select(*keys, F.col(uses).alias("count"))
        if uses
        else facts.groupBy(*keys).count()
    )
    is_hot = F.col("count") > key_counts.agg(F.sum("count")).scalar() / hot_keys
    hot_keys_df = F.broadcast(materialize(key_counts.filter(is_hot).select(*keys)))
    hot_joined = facts.join(
        F.broadcast(lookup_values.join(hot_keys_df, keys, "left_semi")), keys
    )
    return hot_joined.unionByName(
        facts.join(hot_keys_df, keys, "left_anti").join(lookup_values, keys)
    )


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a batch's join keys, or return it unchanged if the keys are too large to broadcast.

    The broadcast semi join scans the large table without shuffling all of it.
    """
    keys = batch.select(key).distinct()
    return df.join(F.broadcast(keys), key, "left_semi") if fits_broadcast(keys) else df


def anti_join_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``known``, which must have one row per key.

    Spark would push a plain anti join below an aggregation that deduplicates ``rows``, sending all of a
    hot key's raw rows to one task. A left outer join with a null filter avoids that pushdown.
    """
    known_keys = known.select(key, F.lit(True).alias("_known"))
    return (
        rows.join(known_keys, key, "left")
        .filter(F.col("_known").isNull())
        .drop("_known")
    )
