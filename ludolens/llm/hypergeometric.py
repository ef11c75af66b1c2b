"""Dealing exact quotas to shards by a tree of multivariate hypergeometric draws. Built-in functions only.

A node of the tree holds a range of shards and a stock of items from each source. It draws, without replacement,
as many items as its first half of the shards is due, and passes the rest to the other half. The shards end up as
if all items had been shuffled and dealt, but only counts are handled, and every node can be split on its own.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import bind_once
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize

# Outcomes further than this from the mean are less likely than a 52-bit random number can tell.
_TAIL_DEVIATIONS = 12
_LEVELS_PER_STAGE = 6


def allocate_shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``source``'s ``quota`` among shards of equal size, give or take one item.

    Returns ``shard``, ``source``, and the range of the source's items that the shard gets: ``quota`` of them from
    number ``first`` on. A source's ranges are disjoint and cover its quota. A node is one row with an entry per
    source, which suits up to some ten thousand sources.
    """
    zero = F.lit(0).cast("long")
    entry = optional_struct(
        source=F.col("source"), first=zero, quota=F.col("quota").cast("long")
    )
    stock = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(entry)).alias("stock")
    )
    nodes = stock.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "stock")
    children = F.inline(_split_node(seed))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = materialize(
                nodes.repartition(
                    min(2**level, quotas.sparkSession.sparkContext.defaultParallelism)
                )
            )
    return nodes.select(F.col("low").alias("shard"), F.inline("stock"))


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many of the ``marked`` items are among ``draws`` from the ``population``; the same for the same seed.

    It walks over the outcomes by the ratio of their probabilities, and picks one by the Gumbel-max trick.
    """
    mean = draws.cast("double") * marked / population
    margin = _TAIL_DEVIATIONS * (
        F.sqrt(mean * (1 - marked / population) * (1 - draws / population)) + 1
    )
    fewest = F.greatest(F.lit(0), draws + marked - population, F.floor(mean - margin))
    most = F.least(draws, marked, F.ceil(mean + margin))

    def step(walk: Column, hits: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, hits), 12) + 0.5) / 2.0**52
        entrant = optional_struct(
            score=walk["log_odds"] - F.log(-F.log(uniform)), hits=hits
        )
        ratio = (
            (marked - hits)
            / (hits + 1)
            * (draws - hits)
            / (population - marked - draws + hits + 1)
        )
        return optional_struct(
            log_odds=walk["log_odds"] + F.log(ratio),
            best=F.greatest(walk["best"], entrant),
        )

    start = optional_struct(
        log_odds=0.0, best=optional_struct(score=float("-inf"), hits=fewest)
    )
    return F.aggregate(F.sequence(fewest, most), start, step)["best"]["hits"]


def _split_node(seed: int) -> Column:
    """The two halves of a node. The second half of a single shard is empty."""
    low = F.col("low")
    high = F.col("high")
    stock = F.col("stock")
    middle = F.shiftright(low + high + 1, 1)
    total = F.aggregate(
        stock["quota"], F.lit(0).cast("long"), lambda so_far, quota: so_far + quota
    )
    due = F.call_function("div", total * (middle - low), high - low)

    def draw_from_source(urn: Column, entry: Column) -> Column:
        def taken_out(hits: Column) -> Column:
            rest = urn["population"] - entry["quota"]
            return optional_struct(
                population=rest,
                draws=urn["draws"] - hits,
                drawn=F.concat(urn["drawn"], F.array(hits)),
            )

        own_seed = F.xxhash64(F.lit(seed), low, high, entry["source"])
        return bind_once(
            sample_hypergeometric(
                urn["population"], entry["quota"], urn["draws"], own_seed
            ),
            taken_out,
        )

    def halves(drawn: Column) -> Column:
        def half(
            first: Column, end: Column, share: Callable[[Column, Column], Column]
        ) -> Column:
            entries = F.filter(
                F.zip_with(stock, drawn, share), lambda entry: entry["quota"] > 0
            )
            return optional_struct(low=first, high=end, stock=entries)

        def rest(entry: Column, hits: Column) -> Column:
            return entry.withField("first", entry["first"] + hits).withField(
                "quota", entry["quota"] - hits
            )

        return F.array(
            half(low, middle, lambda entry, hits: entry.withField("quota", hits)),
            half(middle, high, rest),
        )

    urn = optional_struct(
        population=total, draws=due, drawn=F.array().cast("array<bigint>")
    )
    return bind_once(F.aggregate(stock, urn, draw_from_source)["drawn"], halves)
