"""Similarity join of 64-bit fingerprints within a small Hamming distance, using a grid join on segment popcounts.

Each fingerprint maps to a point with one axis per two-bit segment, whose coordinate is that segment's popcount.
Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance. Wider
segments would not be selective: their popcounts concentrate around the mean, making nearly all points neighbours.

A single grid over all 32 axes would require probing a hundred thousand neighbours per cell. Instead, the axes are
split into groups, with one grid for each way to omit ``max_distance`` groups. Points within that distance differ in
at most that many groups, so they share a cell in at least one grid. Within each cell, a range join on the total
popcount generates candidate pairs, the Manhattan bound prunes them, and the exact Hamming distance verifies them.
There are no false negatives.

A large cluster of near-duplicates causes skew in a few cells. These cells are first salted into partitions of
bounded size and searched separately, which connects nearly all of the cluster. Points that are already connected
need no direct edge, so only the stragglers (points outside a cell's largest component) are then compared with the
other partitions.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.llm.workers import Batches, map_batches
from ludolens.operators.core.components import connected_components
from ludolens.operators.core.joins import broadcast_if_small, lookup_join
from ludolens.session import (
    materialize,
    materialize_as_table,
    repartition_by_input_files,
)

SEGMENTS = 32
PART_POINTS = 2048
# With three groups per grid, a distance of 4 requires 35 grids, which suits up to about a billion fingerprints.
GROUPS_PER_GRID = 3

_LOW_BITS = 0x5555_5555_5555_5555
# Probability that two random segments have the same popcount, and the cost of shuffling a row, in comparisons.
_SAME_COUNT = 3 / 8
_ROW_COST = 100


def find_spanning_edges(
    points: DataFrame,
    max_distance: int,
    groups_per_grid: int = GROUPS_PER_GRID,
    part_points: int = PART_POINTS,
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance``.

    ``points`` must be materialized and contain distinct ``fingerprint`` values. Each task merges its matches with
    union-find and emits an edge from each point to its root. A dense cluster therefore produces no more edges than
    points per tile, and an edge's endpoints may be connected only transitively.
    The last two parameters only tune performance; ``choose_groups_per_grid`` suggests a value for a known input size.
    """
    groups = max_distance + groups_per_grid
    if not 0 <= max_distance < groups <= SEGMENTS:
        raise ValueError(
            f"A grid needs a group, and the distance and its groups may add up to {SEGMENTS} at most."
        )
    masks = build_grid_masks(groups, max_distance)
    counts = segment_counts(F.col("fingerprint"))
    exploded = repartition_by_input_files(points).select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    )
    # Hash collisions are harmless: the colliding cells are just searched together.
    cells = exploded.select(
        "fingerprint",
        F.xxhash64("mask", counts.bitwiseAND(F.col("mask"))).alias("cell"),
    )
    partition_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / part_points).alias("parts")
    )
    skewed_cells = materialize(partition_counts.filter("parts > 2"))
    cells = cells.join(broadcast_if_small(skewed_cells), "cell", "left")
    salted_key = F.xxhash64("cell", _random_salt(fill_null("parts", 1))).alias("tile")
    edges = _search(cells.select("fingerprint", salted_key), max_distance)
    if skewed_cells.isEmpty():
        return edges

    components = materialize_as_table(find_fingerprint_components(edges))
    members = cells.filter(F.col("parts").isNotNull()).join(
        components, "fingerprint", "left"
    )
    members = members.select(
        "cell", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    straggler_edges = _search(
        _build_straggler_tiles(materialize_as_table(members), part_points), max_distance
    )
    return (
        components.filter("fingerprint != component")
        .toDF("left", "right")
        .unionByName(straggler_edges)
    )


def find_fingerprint_components(links: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` in ``links`` to the representative fingerprint of its connected ``component``."""
    labels = connected_components(
        links.select(F.col("left").cast("string"), F.col("right").cast("string"))
    )
    return labels.select(
        *alias_columns(
            fingerprint=F.col("node").cast("long"),
            component=F.col("component").cast("long"),
        )
    )


def segment_counts(fingerprint: Column) -> Column:
    """Pack the segment popcounts into one long, in unary, so that Hamming distance equals their Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(groups: int, max_distance: int) -> np.ndarray:
    """Return one bitmask per grid that selects its axes from ``segment_counts``."""
    group_masks = [
        sum(0b11 << 2 * segment for segment in range(group, SEGMENTS, groups))
        for group in range(groups)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(group_masks, groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def choose_groups_per_grid(points: int, max_distance: int) -> int:
    """Return the number of groups per grid with the lowest estimated cost for ``points`` random fingerprints.

    More groups mean more grids to shuffle but fewer points to compare per cell.
    """

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = points * _SAME_COUNT ** (
            SEGMENTS * num_groups / (num_groups + max_distance)
        )
        return math.comb(num_groups + max_distance, num_groups) * (
            _ROW_COST + points_per_cell / 2
        )

    return min(range(1, SEGMENTS - max_distance + 1), key=estimate_cost)


def _random_salt(parts: Column) -> Column:
    """Return a salt in ``[0, parts)``, hashed per cell so that a point is grouped with different points in each."""
    return F.pmod(F.xxhash64("cell", "fingerprint"), parts)


def _build_straggler_tiles(members: DataFrame, part_points: int) -> DataFrame:
    """Build a ``tile`` for each pairing of a straggler partition with another partition of the same cell.

    The other partition holds either stragglers or points from the core, the cell's largest component.
    """
    core = F.max(F.struct("count", "component"))
    component_sizes = members.groupBy("cell", "component").count()
    cell_stats = component_sizes.groupBy("cell").agg(
        *alias_columns(
            core=core["component"],
            core_parts=F.ceil(core["count"] / part_points),
            straggler_parts=F.ceil((F.sum("count") - core["count"]) / part_points),
            points=F.sum("count"),
        )
    )
    joined = lookup_join(
        members,
        materialize(cell_stats.filter("straggler_parts > 0")),
        ["cell"],
        uses="points",
    )
    # Straggler partitions are numbered before core partitions.
    in_core = F.col("component") == F.col("core")
    straggler_parts = F.col("straggler_parts")
    other = F.col("other")
    salt = F.when(
        in_core, straggler_parts + _random_salt(F.col("core_parts"))
    ).otherwise(_random_salt(straggler_parts))
    num_targets = F.when(in_core, straggler_parts).otherwise(
        straggler_parts + F.col("core_parts")
    )
    joined = joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_targets - 1))
    ).filter(salt != other)
    return joined.select(
        "fingerprint",
        F.xxhash64("cell", F.least(salt, other), F.greatest(salt, other)).alias("tile"),
    )


def _search(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Find the spanning edges within each ``tile``."""
    coordinates = alias_columns(
        ones=F.bit_count("fingerprint"), counts=segment_counts(F.col("fingerprint"))
    )
    sorted_df = (
        tiles.repartition("tile")
        .select("*", *coordinates)
        .sortWithinPartitions("tile", "ones", "fingerprint")
    )

    def join_tiles(batches: Batches) -> Batches:
        return (_range_join(batch, max_distance) for batch in _rebatch_by_tile(batches))

    return map_batches(sorted_df, join_tiles, "left long, right long")


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch the sorted input so that no tile spans two batches."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        remainder = [combined.slice(last_tile_start)]
        yield combined.slice(0, last_tile_start)
    yield from remainder


def _range_join(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    fingerprints, tiles, ones, counts = (
        batch[name].to_numpy() for name in ("fingerprint", "tile", "ones", "counts")
    )
    indices = np.arange(len(batch))
    # Combine tile and popcount into one key, with offsets large enough that no range overlaps the next tile.
    range_keys = np.searchsorted(tiles, tiles) * 4 * SEGMENTS + ones
    max_offsets = (
        np.searchsorted(range_keys, range_keys + max_distance, side="right")
        - indices
        - 1
    )

    def filter_by_distance(
        bits: np.ndarray, left: np.ndarray, offset: int
    ) -> np.ndarray:
        return left[
            np.bitwise_count((bits[left] ^ bits[left + offset]).view(np.uint64))
            <= max_distance
        ]

    roots, candidates = indices.copy(), indices
    for offset in range(1, max_offsets.max(initial=0) + 1):
        candidates = candidates[max_offsets[candidates] >= offset]
        matches = filter_by_distance(
            fingerprints, filter_by_distance(counts, candidates, offset), offset
        )
        _union_sets(roots, matches, matches + offset)
    return pa.record_batch({"left": fingerprints, "right": fingerprints[roots]}).filter(
        roots != indices
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every entry holds the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[disjoint]], roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
