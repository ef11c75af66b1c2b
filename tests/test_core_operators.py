"""Tests for the core operators against plain Python, covering a hot key and multiple partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolens.operators.core import joins
from ludolens.operators.core.histogram import equal_width_histogram
from ludolens.operators.core.merge import (
    get_earliest_per_key,
    insert_missing,
    get_latest_per_key,
    upsert,
)
from ludolens.operators.core.numbering import with_row_numbers, with_running_sums
from ludolens.operators.core.ranking import top_k_by_frequency, top_k
from tests.support import create_dataframe, collect_sorted_rows

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}


def test_row_numbers_follow_code_point_order_across_partitions(spark, like_a_cluster):
    names = {
        "many": [f"name {number}" for number in range(500)] + ["", "Z", "ｚ", "𝒜"],
        "one": ["x"],
        "two": ["b", "a"],
    }
    df = create_dataframe(
        spark,
        "kind string, name string",
        [(kind, name) for kind in names for name in names[kind]],
    )
    expected = [
        (kind, name, number)
        for kind in names
        for number, name in enumerate(sorted(names[kind]), start=1)
    ]
    assert (
        collect_sorted_rows(with_row_numbers(df, ["name"], "id", within="kind"))
        == expected
    )


def test_running_sums_span_partitions_and_skip_nulls(spark, like_a_cluster):
    amounts = [None if key % 7 == 0 else key % 5 - 1 for key in range(300)]
    df = create_dataframe(spark, "key int, amount int", list(enumerate(amounts)))
    expected = list(enumerate(accumulate(amount or 0 for amount in amounts)))
    assert (
        collect_sorted_rows(
            with_running_sums(df, ["key"], total="amount"), "key", "total"
        )
        == expected
    )


def make_skewed_tables(spark):
    """Return 30,000 fact rows, a third of them with key 0, and a lookup table that omits keys 900 and above."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts_df = spark.range(30_000, numPartitions=8).withColumn("key", key)
    counts_df = facts_df.filter("key < 900").groupBy("key").count()
    return facts_df, counts_df.withColumn("value", F.col("key") * 2)


@pytest.mark.parametrize("uses", ["count", None])
def test_large_lookup_join_returns_all_matches_without_partition_skew(
    spark, like_a_cluster, uses
):
    facts_df, lookup_df = make_skewed_tables(spark)
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], uses=uses, hot_keys=5)
    assert collect_sorted_rows(joined_df, "id", "value") == collect_sorted_rows(
        facts_df.filter("key < 900").select("id", F.col("key") * 2)
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000
    )


def test_lookup_join_drops_unmatched_hot_key(spark, like_a_cluster):
    facts_df, lookup_df = make_skewed_tables(spark)
    joined_df = joins.lookup_join(
        facts_df, lookup_df.filter("key > 0"), ["key"], hot_keys=5
    )
    assert collect_sorted_rows(joined_df, "id") == collect_sorted_rows(
        facts_df.filter("key BETWEEN 1 AND 899"), "id"
    )


def test_fits_broadcast_compares_measured_size_to_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(0))
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(1).select(F.array(F.repeat(F.lit("x"), 10_000)))
    )


def test_prefilter_by_keys_applies_only_to_small_batches(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    existing_df = spark.range(5000)
    duplicate_keys_df = spark.range(2).union(spark.range(2))
    assert collect_sorted_rows(
        joins.prefilter_by_keys(existing_df, duplicate_keys_df, "id")
    ) == [(0,), (1,)]
    assert joins.prefilter_by_keys(existing_df, spark.range(1000), "id").count() == 5000


def test_deduplication_keeps_one_whole_row_per_key_including_nulls(spark):
    df = create_dataframe(
        spark,
        "key int, time int, text string",
        [(1, 1, "a"), (1, 2, None), (1, 2, None), (2, 0, "b")],
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["time"])) == [
        (1, 2, None),
        (2, 0, "b"),
    ]
    assert collect_sorted_rows(get_earliest_per_key(df, ["key"], ["time"])) == [
        (1, 1, "a"),
        (2, 0, "b"),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 10_000], ids=["large change", "small change"]
)
def test_merges_change_only_targeted_rows_and_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    schema = "key int, name string, price int"
    existing_df = create_dataframe(spark, schema, [(1, "kept", 10), (2, "old", 20)])
    incoming_df = create_dataframe(spark, schema, [(2, None, 21), (3, "new", 30)])
    assert collect_sorted_rows(upsert(existing_df, incoming_df, "key", ["name"])) == [
        (1, "kept", 10, "unchanged"),
        (2, None, 20, "updated"),
        (3, "new", 30, "inserted"),
    ]
    assert collect_sorted_rows(insert_missing(existing_df, incoming_df, "key")) == [
        (1, "kept", 10),
        (2, "old", 20),
        (3, "new", 30),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0, 9, 10, 40, None],
            [(0, 0, 10, 2), (1, 10, 20, 1), (2, 20, 30, 0), (3, 30, 40, 1)],
        ),
        ([5, 5], [(0, 5, 5, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    df = create_dataframe(spark, "value int", [(value,) for value in values])
    assert (
        collect_sorted_rows(
            equal_width_histogram(df, "value", 4, rows_in_bin=F.lit(True))
        )
        == expected
    )


def test_top_k_breaks_ties_by_code_point(spark):
    df = create_dataframe(
        spark,
        "shop int, name string",
        [(1, "b"), (1, "a"), (1, "Z"), (1, "b"), (2, "c")],
    )
    assert collect_sorted_rows(top_k_by_frequency(df, "name", 2, per=["shop"])) == [
        (1, "Z", 1, 2),
        (1, "b", 2, 1),
        (2, "c", 1, 1),
    ]
    assert collect_sorted_rows(top_k(df, 2, ["name"]), "place", "name") == [
        (1, "Z"),
        (2, "a"),
    ]
