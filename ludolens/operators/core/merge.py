"""Deduplicate and merge tables by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import first_match
from ludolens.operators.core.joins import fits_broadcast, anti_join_keys
from ludolens.operators.core.reshape import union_all
from ludolens.session import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys and overwrite only ``update_cols`` for matched keys, even with nulls.

    Both sides must have the target's columns and one row per key. The added ``action`` column marks each row
    as ``inserted``, ``updated`` or ``unchanged``.

    If the matched keys are small enough to broadcast, only matched rows are shuffled for the merge.
    """
    matched_keys = materialize(target.select(key).join(source, key, "left_semi"))
    if not fits_broadcast(matched_keys):
        return _merge(target, source, key, update_cols)
    matched_target, matched_source = (
        df.join(F.broadcast(matched_keys), key, "left_semi") for df in (target, source)
    )
    unchanged, inserted = (
        df.join(F.broadcast(matched_keys), key, "left_anti") for df in (target, source)
    )
    return union_all(
        [
            _merge(matched_target, matched_source, key, update_cols),
            unchanged.withColumn("action", F.lit("unchanged")),
            inserted.withColumn("action", F.lit("inserted")),
        ]
    )


def _merge(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    old = target.alias("old")
    new = source.alias("new")
    old_key = F.col(f"old.{key}")
    new_key = F.col(f"new.{key}")

    def merge_column(name: str) -> Column:
        use_new = new_key.isNotNull() if name in update_cols else old_key.isNull()
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    action = first_match(
        [("inserted", old_key.isNull()), ("unchanged", new_key.isNull())], "updated"
    )
    return old.join(new, old_key == new_key, "full").select(
        *map(merge_column, target.columns), action.alias("action")
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Apply each key's latest update to the columns both tables share. Rows without an update are unchanged."""
    update_cols = [
        name for name in updates.columns if name in target.columns and name != key
    ]
    latest_updates = updates.groupBy(key).agg(
        F.max_by(F.struct(*update_cols), F.struct(*order_by)).alias("_update")
    )
    update = F.col("_update")
    values = {
        name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        target.join(latest_updates, key, "left")
        .withColumns(values)
        .select(*target.columns)
    )


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append the source rows whose key is not in the target, leaving existing rows unchanged."""
    return target.unionByName(anti_join_keys(source, target, key))
