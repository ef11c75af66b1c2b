"""Mix sources by target weight into balanced, shuffled shards, using only built-in Spark functions.

1. Allocate each source a target word count based on its weight, capped at ``max_epochs`` times its size.
2. Order each source's documents by a seeded hash and cycle through them until the target is met. Split the resulting
   stream into blocks; the block count is the source's quota.
3. Split the quotas across shards using a tree of hypergeometric draws.
4. Assign each shard a disjoint range of each source's permuted blocks, and shuffle the documents within the shard.

Sizes are in words. Planning uses only keys and sizes; the document text is joined in last.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.llm.documents import select_keyed_rows, select_keyed_texts, split_words
from ludolens.llm.hypergeometric import allocate_shard_quotas
from ludolens.operators.core.joins import broadcast_if_small, lookup_join
from ludolens.operators.core.numbering import with_row_numbers, with_running_sums
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import optional_struct, union_all
from ludolens.session import materialize, materialize_as_table

_ITEM = ["source", "document"]
_BLOCKS_PER_SHARD = 256
# Number of consecutive shuffled items per bucket (``stretch``), and approximate number of items one task scans
# sequentially. These affect the number of passes over the last epoch, but never which items are selected.
_STRETCH_ITEMS = 1024
_QUEUE_ITEMS = 4096
# A prime larger than any quota, so that multiplying by it modulo the quota permutes the block numbers.
_PERMUTING_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a data mix."""

    # Size of the mix as a multiple of the corpus size.
    scale: float = 1.0
    max_epochs: int = 3
    # Use enough shards that none greatly exceeds ``shard_words``, and at least ``min_shards``.
    min_shards: int = 512
    shard_words: int = 2**24
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments.

    ``items`` has one row per ``source`` and ``document``; ``placements`` has one row per sampled occurrence.
    """

    items: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards`` per input row."""
        item_shards = self.placements.groupBy(*_ITEM).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        rows = self.items.join(item_shards, _ITEM, "left").withColumn(
            "shards", F.coalesce("shards", F.array())
        )
        rows = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        return rows.select(
            "document.doc_id", "size", "source_size", "target", sampled_words, "shards"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mix as ``shard``, zero-based ``position`` and ``row``, a struct of all columns of ``docs``.

        Each shard is sorted and contained in a single partition.
        """
        placements = broadcast_if_small(materialize_as_table(self.placements))
        position = F.row_number().over(Window.partitionBy("shard").orderBy("lot")) - 1
        assigned_docs = select_keyed_rows(docs, _source_key()).join(placements, _ITEM)
        # Sort explicitly: Spark prunes the window, along with its ordering, if the position column is unused.
        shuffled = assigned_docs.repartition("shard").sortWithinPartitions(
            "shard", "lot"
        )
        return shuffled.select("shard", position.alias("position"), "row")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[int]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit(list(cycle))[((F.col("number") - 1) % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` using the integer ``weight`` of each ``source`` in ``weights``.

    If a source cannot supply its share within ``max_epochs``, the shortfall is redistributed by weight. Documents
    are never truncated, and their sample counts within a source differ by at most one. The plan is deterministic
    for a given seed.

    A null source is treated as a separate source. Sources with no positive weight or no words are not sampled.
    Null and empty texts have size 0. Duplicate rows all count and are sampled together, and a null id is treated
    like any other id. Other columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = select_keyed_texts(docs, _source_key()).select(
        *_ITEM, F.size(split_words("text")).cast("long").alias("size")
    )
    items = doc_sizes.groupBy(*_ITEM, "size").agg(F.count("*").alias("rows"))
    items = items.withColumn("words", F.col("size") * F.col("rows"))
    sort_keys = ["source", F.xxhash64(F.lit(settings.seed), "document"), "document"]
    items = with_running_sums(items, sort_keys, through="words", turn=F.lit(1))
    items = materialize_as_table(
        items.withColumn("stretch", F.floor(F.col("turn") / _STRETCH_ITEMS)).drop(
            "turn"
        )
    )

    preceding_words = F.col("through") - F.col("words")
    source_aggs = alias_columns(
        source_size=F.sum("words"), start=F.min(preceding_words), items=F.count("*")
    )
    sources = _allocate_source_targets(
        items.groupBy("source").agg(*source_aggs), weights, settings
    )
    items = lookup_join(items, sources, ["source"], uses="items").withColumn(
        "before", preceding_words - F.col("start")
    )

    mix_words = sources.agg(F.sum(F.ceil("target"))).first()[0] or 1
    num_shards = max(settings.min_shards, math.ceil(mix_words / settings.shard_words))
    block_words = math.ceil(mix_words / (num_shards * _BLOCKS_PER_SHARD))
    quota = F.ceil(F.col("target") / block_words)
    blocks = _assign_blocks_to_shards(
        sources.select("source", quota.alias("quota")), num_shards, settings.seed
    )
    stream = _explode_epochs(items).withColumn(
        "block", F.least(F.floor(F.col("offset") / block_words), quota - 1)
    )
    shuffle_key = F.xxhash64(F.lit(settings.seed), *_ITEM, "epoch").alias("lot")
    return MixPlan(
        items,
        stream.join(blocks, ["source", "block"]).select(*_ITEM, "shard", shuffle_key),
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return optional_struct(name=F.col("source")).alias("source")


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source yields a candidate level by assuming that exactly
    the preceding sources are saturated. No candidate exceeds the true level and one equals it, so take the maximum.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("long")).alias("weight")
    )
    cap = F.when(
        F.col("weight") > 0, settings.max_epochs * F.col("source_size")
    ).otherwise(0)
    weighted = sources.join(weights, "source", "left")
    weighted = weighted.withColumns(
        {"cap": cap, "weight": F.greatest("weight", F.lit(0))}
    )
    cumulative = with_running_sums(
        weighted,
        [F.try_divide("cap", "weight"), "source"],
        caps="cap",
        weights="weight",
    )

    def global_sum(col_name: str) -> Column:
        return cumulative.agg(F.sum(col_name)).scalar()

    remaining_words = settings.scale * global_sum("source_size") - (
        F.col("caps") - F.col("cap")
    )
    remaining_weight = global_sum("weight") - (F.col("weights") - F.col("weight"))
    level = (
        cumulative.select(
            F.try_divide(remaining_words, remaining_weight).alias("level")
        )
        .agg(F.max("level"))
        .scalar()
    )
    target = F.least(
        F.col("cap").cast("double"), fill_null(level, 0.0) * F.col("weight")
    )
    return materialize(cumulative.select(*sources.columns, target.alias("target")))


def _explode_epochs(items: DataFrame) -> DataFrame:
    """Return one row per sampled item and ``epoch``, with its word ``offset`` in the source's stream."""
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    items = items.filter("target > 0").withColumns(
        {"epoch": full_epochs, "room": remainder - F.col("before")}
    )
    full_epoch_items = items.withColumn(
        "epoch",
        F.explode(F.when(full_epochs > 0, F.sequence(F.lit(0), full_epochs - 1))),
    )
    full_epoch_items = full_epoch_items.withColumn(
        "offset", F.col("epoch") * F.col("source_size") + F.col("before")
    )

    candidates = items.filter(remainder > 0).select(
        *_ITEM, "target", "epoch", "words", "before", "stretch", "room"
    )
    # Skipped items must not advance the offset, or all items after a long one would end up in the last block.
    partial_epoch_items = _select_partial_epoch(candidates).withColumn(
        "offset", F.col("target") - F.col("room")
    )
    columns = [*_ITEM, "target", "epoch", "offset"]
    return full_epoch_items.select(columns).union(partial_epoch_items.select(columns))


def _fits_remaining_budget() -> Column:
    """Check whether an item fits the word budget (``room``) left by the preceding items."""
    return (F.col("room") > 0) & (F.col("words") <= F.col("room"))


def _select_partial_epoch(items: DataFrame) -> DataFrame:
    """Select the items of each source's final partial epoch, with the budget (``room``) left before each one.

    Greedily select, in order, every item that fits. Then swap in the smallest unselected item, evicting any selected
    items that fit within its overshoot (possibly none), if that brings the total closer to the target.
    """
    overflow_items = items.filter(~_fits_remaining_budget() & (F.col("words") > 0))
    budgets = materialize_as_table(
        overflow_items.groupBy("source").agg(F.max("room").alias("room"))
    )
    first_fit_items = _select_first_fit(overflow_items, budgets)
    selected = items.filter(_fits_remaining_budget()).unionByName(first_fit_items)

    remaining_budgets = budgets.union(
        first_fit_items.select("source", F.col("room") - F.col("words"))
    )
    # Word counts are integers, so a gap of less than half a word cannot be improved.
    budgets = (
        remaining_budgets.groupBy("source")
        .agg(F.min("room").alias("room"))
        .filter("room >= 0.5")
    )
    smallest_unselected = top_k(
        _exclude_items(overflow_items, first_fit_items),
        1,
        ["words", "document"],
        per=["source"],
    )
    replacements = materialize_as_table(
        smallest_unselected.drop("place", "room").join(budgets, "source")
    )
    overshoot = replacements.select(
        "source", (F.col("words") - F.col("room")).alias("room")
    )
    evicted = _select_first_fit(selected.filter("words > 0"), overshoot)

    freed_words = evicted.groupBy("source").agg(F.sum("words").alias("freed"))
    should_swap = F.col("words") - fill_null("freed", 0) <= 2 * F.col("room")
    replacements = materialize_as_table(
        replacements.join(freed_words, "source", "left")
        .filter(should_swap)
        .drop("freed")
    )
    return _exclude_items(
        selected, lookup_join(evicted, replacements.select("source"), ["source"])
    ).unionByName(replacements)


def _select_first_fit(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """Greedily select items that fit their source's ``room`` in ``budgets``, with the budget left before each one.

    Each pass filters out items larger than the budget, selects the rest up to the first overflow, and scans a few
    thousand more. Passes repeat while an unscanned item fits the remaining budget. Extra passes are rare, which
    matters because the Spark application retains the plans and metrics of every pass.
    """
    selected_dfs = []
    budgets = budgets.withColumn("tried", F.lit(-1))
    while not selected_dfs or not budgets.isEmpty():
        candidates = (
            lookup_join(items.drop("room"), budgets, ["source"])
            .filter("stretch > tried")
            .filter(_fits_remaining_budget())
        )
        scan_results = materialize_as_table(
            _scan_queues(_build_candidate_queues(candidates.select(items.columns)))
        )
        selected_dfs.append(scan_results.select(F.inline("taken")))
        progress_aggs = alias_columns(
            room=F.min("room"),
            tried=F.max("tried"),
            smallest_untried=F.min("smallest_untried"),
        )
        budgets = (
            scan_results.groupBy("source")
            .agg(*progress_aggs)
            .filter("smallest_untried <= room")
        )
    return union_all(selected_dfs)


def _build_candidate_queues(candidates: DataFrame) -> DataFrame:
    """Group one pass's candidates into a bounded ``queue`` per row, with its starting budget in ``room``.

    Each bucket (``stretch``) that fits entirely forms its own queue. The first bucket that overflows is merged with
    subsequent buckets, up to ``_QUEUE_ITEMS``. ``tried`` is the queue's last bucket, and ``smallest_untried`` is the
    minimum word count among unqueued candidates.
    """
    bucket_aggs = alias_columns(
        room=F.max("room"),
        words=F.sum("words"),
        items=F.count("*"),
        smallest=F.min("words"),
    )
    source_window = Window.partitionBy("source")
    preceding_window = source_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = (
        candidates.groupBy("source", "stretch")
        .agg(*bucket_aggs)
        .withColumn(
            "room", F.col("room") - fill_null(F.sum("words").over(preceding_window), 0)
        )
        .withColumn(
            "queued",
            fill_null(
                F.sum(F.when(~_fits_remaining_budget(), F.col("items"))).over(
                    preceding_window
                ),
                0,
            )
            < _QUEUE_ITEMS,
        )
        .withColumn(
            "smallest_untried",
            F.min(F.when(~F.col("queued"), F.col("smallest"))).over(source_window),
        )
        .filter("queued")
        .select(
            "source",
            "stretch",
            "room",
            "smallest_untried",
            F.when(_fits_remaining_budget(), F.col("stretch")).alias("whole"),
        )
    )
    item = F.struct("before", *candidates.drop("before").columns)
    queue_aggs = alias_columns(
        queue=F.sort_array(F.collect_list(item)),
        room=F.max("room"),
        tried=F.max("stretch"),
    )
    queued = candidates.drop("room").join(buckets, ["source", "stretch"])
    return queued.groupBy("source", "smallest_untried", "whole").agg(*queue_aggs)


def _scan_queues(queues: DataFrame) -> DataFrame:
    """Scan each queue greedily, returning the items ``taken``, the budget before each, and the remaining ``room``."""

    def add_if_fits(acc: Column, item: Column) -> Column:
        selected = F.concat(acc["taken"], F.array(item.withField("room", acc["room"])))
        remaining = acc["room"] - item["words"]
        return F.when(
            remaining >= 0, optional_struct(taken=selected, room=remaining)
        ).otherwise(acc)

    final_state = F.aggregate(
        "queue",
        optional_struct(taken=F.slice("queue", 1, 0), room=F.col("room")),
        add_if_fits,
    )
    return queues.withColumn("end", final_state).select(
        "source", "tried", "smallest_untried", "end.*"
    )


def _exclude_items(items: DataFrame, others: DataFrame) -> DataFrame:
    return items.join(broadcast_if_small(others.select(*_ITEM)), _ITEM, "left_anti")


def _assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``source`` and ``block``."""
    ranges = allocate_shard_quotas(quotas, num_shards, seed).join(
        quotas.withColumnRenamed("quota", "blocks"), "source"
    )
    exploded = ranges.withColumn(
        "number", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
    )
    permuted = F.col("number").cast("decimal(18, 0)") * _PERMUTING_PRIME + F.xxhash64(
        F.lit(seed), "source"
    )
    return exploded.select(
        "source", F.pmod(permuted, F.col("blocks")).cast("long").alias("block"), "shard"
    )
