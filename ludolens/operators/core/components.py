"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each node is relabelled
with the minimum of itself and its neighbours under a random ordering. This shrinks any graph, including long chains,
by a constant factor, so the number of iterations is logarithmic and each is cheaper than the previous one.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.operators.core.joins import lookup_join
from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.session import materialize, materialize_as_table

REMAINDER_EDGES = 100_000


def connected_components(
    edges: DataFrame, remainder_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given edges with string columns ``left`` and ``right``.

    A component is identified by one of its nodes. Once contraction leaves at most ``remainder_edges`` edges,
    a single task finishes with union-find, which avoids a long tail of iterations over very little data.
    """
    edges = _normalize_edges(edges)
    leader_mappings = []
    while not leader_mappings or edges.count() > remainder_edges:
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        edges = _normalize_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, "left", leaders), "right", leaders
            )
        )
        leader_mappings.append(leaders.drop("degree"))
    components = _run_local_union_find(edges)
    for leaders in reversed(leader_mappings):
        components = _propagate_components(leaders, components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        *alias_columns(left=F.least("left", "right"), right=F.greatest("left", "right"))
    )
    return materialize_as_table(
        ordered.where(F.col("left") != F.col("right")).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(end: str) -> Column:
        return optional_struct(lot=F.xxhash64(F.lit(seed), end), name=F.col(end))

    min_endpoint = F.least(hash_sort_key("left"), hash_sort_key("right"))
    endpoints = explode_records(
        edges,
        [
            optional_struct(node=F.col(end), first=min_endpoint)
            for end in ("left", "right")
        ],
    )
    return materialize(
        endpoints.groupBy("node").agg(
            *alias_columns(leader=F.min("first")["name"], degree=F.count("*"))
        )
    )


def _relabel_endpoint(edges: DataFrame, end: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, leaders.withColumnRenamed("node", end), [end], uses="degree"
    )
    return joined.withColumn(end, F.col("leader")).drop("leader")


def _propagate_components(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Propagate component ids from the contracted graph back to the nodes. An isolated leader uses its own id."""
    groups = (
        leaders.groupBy("leader")
        .count()
        .join(components.withColumnRenamed("node", "leader"), "leader", "left")
    )
    groups = materialize(
        groups.withColumn("component", F.coalesce("component", "leader"))
    )
    return lookup_join(leaders, groups, ["leader"], uses="count").select(
        "node", "component"
    )


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict[str, str] = {}

        def find_root(node: str) -> str:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                parents[find_root(left)] = find_root(right)
        nodes = list(parents)
        yield pd.DataFrame(
            {"node": nodes, "component": [find_root(node) for node in nodes]},
            dtype=object,
        )

    # Sort the input so that roots are deterministic across task retries.
    sorted_edges = edges.coalesce(1).sortWithinPartitions("left", "right")
    return sorted_edges.mapInPandas(union_find, "node string, component string")
