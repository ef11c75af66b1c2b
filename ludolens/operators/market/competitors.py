"""Exact top-k competitor search for indie games, using the Jaccard similarity of their traits.

1. Games with the same primary genre and traits are deduplicated into a *profile*, which is queried once.
2. An inverted index maps each subset of a profile's traits to a posting list of the top games containing it,
   ordered by fewest traits, then most reviews. A competitor that shares exactly that subset with a game is only
   omitted if every game on the list outranks it, so looking up a profile's subsets finds all of its nearest
   competitors. The cost is linear rather than quadratic in the number of profiles.
3. An initial lightweight lookup computes a similarity *threshold* (``bar``) that enough competitors are guaranteed
   to meet. Only posting lists that can meet it are then fetched.

A *wide* profile has too many traits to enumerate their subsets. Its threshold comes from a few games sampled by
MinHash bucketing. Pairs involving a wide profile are then found through their rarest traits, by prefix and position
filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), and scored once. If many
wide profiles share a small trait vocabulary, no trait is selective and the number of pairs is still quadratic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.lists import distinct_names, first_or_default
from ludolens.functions.logic import ColumnOrName, column, alias_columns, fill_null
from ludolens.operators.core.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize, spread

LISTED_TRAITS = 12
# Tolerance for similarity comparisons, so floating-point error cannot exclude ties.
SLACK = 1e-9
# Target number of candidates per salt bucket, so a frequent trait is distributed across tasks.
HOLDERS_PER_PART = 1000
# Number of MinHash seeds and maximum prefix length. For each seed, a wide profile matches on its first 1, 2, ... hashes.
LOTS, LOT_TRAITS = 6, 4

# A trait is identified by one 64-bit hash and a set of traits by two, which are cheaper to shuffle than names.
_PROFILE = ["profile_high", "profile_low"]
_SUBSET = ["subset_high", "subset_low"]
_NO_TRAIT = 2**63 - 1


def similar_competitor_games(
    games: DataFrame, k: int = 5, max_indexed_traits: int = LISTED_TRAITS
) -> DataFrame:
    """Return each indie game's ``k`` most similar competitors in its primary genre, breaking ties by most reviews."""
    # Fetch one extra result because each game also matches itself.
    wanted = k + 1
    traits_df = materialize(_with_traits(games))
    # Games ranked lower within their profile can never be a top-k competitor.
    contenders = materialize(
        top_k(traits_df, wanted, ["obscurity", "app_id"], per=_PROFILE)
    )
    profiles = contenders.filter(F.col("place") == 1).select(
        *_PROFILE, "market", "common", "traits", "size"
    )

    is_wide = F.size("traits") > max_indexed_traits
    index = materialize(
        _build_subset_index(
            spread(contenders).filter(~is_wide), wanted, max_indexed_traits
        )
    )
    queries_df = _with_index_threshold(
        profiles.filter(~is_wide), index, wanted, max_indexed_traits
    )
    if profiles.filter(is_wide).isEmpty():
        candidates = _find_candidates_by_subset(
            queries_df, contenders, index, wanted, max_indexed_traits
        )
    else:
        queries_df = materialize(
            queries_df.unionByName(
                _with_sampled_threshold(profiles.filter(is_wide), contenders, wanted)
            )
        )
        pairs = _pairs_with_a_wide_side(queries_df, contenders, is_wide, wanted)
        subset_candidates_df = _find_candidates_by_subset(
            queries_df.filter(~is_wide), contenders, index, wanted, max_indexed_traits
        )
        # Unlike subsets, pairs per profile are unbounded, so keep only the top ones before they reach a single task.
        candidates = subset_candidates_df.unionByName(
            _rank_candidates(
                _filter_by_similarity_threshold(pairs, _count_shared_traits()), wanted
            ).drop("place")
        )

    competitors = F.slice(
        F.filter(
            "rivals", lambda competitor: competitor["rival_id"] != F.col("app_id")
        ),
        1,
        k,
    )
    return (
        lookup_join(
            traits_df.select(*_PROFILE, "app_id"),
            materialize(_collect_top_competitors(candidates, wanted)),
            _PROFILE,
        )
        .select("app_id", F.posexplode(competitors).alias("position", "rival"))
        .select(
            "app_id",
            (F.col("position") + 1).alias("place"),
            "rival.rival_id",
            "rival.similarity",
        )
    )


def _build_hash_columns(names: list[str], *tokens: ColumnOrName) -> dict[str, Column]:
    return {name: F.xxhash64(F.lit(seed), *tokens) for seed, name in enumerate(names)}


def _jaccard_similarity(
    shared_count: ColumnOrName, competitor_size: ColumnOrName
) -> Column:
    return column(shared_count) / (
        F.col("size") + column(competitor_size) - column(shared_count)
    )


def _count_shared_traits() -> Column:
    return F.col("common") + F.size(F.array_intersect("traits", "rival_traits"))


def _competitor_sort_key() -> Column:
    """Return the ascending sort key for ranking competitors with the same shared traits."""
    return F.struct("size", "obscurity", "app_id")


def _with_traits(games: DataFrame) -> DataFrame:
    """Derive each indie game's ``market``, the count of traits ``common`` to that market, and its other ``traits``."""
    genre = first_or_default("genres", "Other")
    common_traits = distinct_names(
        F.array(F.lit("Indie"), F.nullif(genre, F.lit("Other")))
    )
    genre_hashes = F.transform(
        F.array_except(distinct_names("genres"), common_traits),
        lambda name: F.xxhash64(F.lit(0), name),
    )
    category_hashes = F.transform(
        distinct_names("categories"), lambda name: F.xxhash64(F.lit(1), name)
    )
    traits_df = games.filter(indie.is_game() & indie.by_exact_genre()).select(
        "app_id",
        *alias_columns(
            obscurity=fill_null(-F.col("total_reviews").cast("bigint"), 2**63 - 1),
            market=genre,
            common=F.size(common_traits),
            traits=F.sort_array(F.concat(genre_hashes, category_hashes)),
        ),
    )
    return traits_df.withColumns(
        {
            "size": F.col("common") + F.size("traits"),
            **_build_hash_columns(_PROFILE, "market", "traits"),
        }
    )


def _explode_trait_subsets(
    rows: DataFrame, max_indexed_traits: int, least_shared: Column | int = 0
) -> DataFrame:
    """Explode each row into one row per trait subset; ``shared`` is the subset size plus the common trait count."""
    mask = F.col("mask")
    masks = F.expr("sequence(0, shiftleft(1, size(traits)) - 1)")
    subset_traits = [
        F.when(mask.bitwiseAND(1 << bit) != 0, F.get("traits", bit))
        for bit in range(max_indexed_traits)
    ]
    return (
        rows.withColumn("mask", F.explode(masks))
        .withColumn("shared", F.col("common") + F.bit_count(mask))
        .filter(F.col("shared") >= least_shared)
        .withColumns(_build_hash_columns(_SUBSET, "market", *subset_traits))
    )


def _build_subset_index(
    contenders: DataFrame, wanted: int, max_indexed_traits: int
) -> DataFrame:
    """Build an inverted index from each trait subset to the top games containing it (``best``)."""
    postings_df = _explode_trait_subsets(contenders, max_indexed_traits).select(
        *_SUBSET, "size", "obscurity", "app_id"
    )
    top_postings_df = top_k(
        postings_df, wanted, ["size", "obscurity", "app_id"], per=_SUBSET
    )
    return top_postings_df.groupBy(*_SUBSET).agg(
        F.sort_array(F.collect_list(_competitor_sort_key())).alias("best")
    )


def _with_index_threshold(
    profiles: DataFrame, index: DataFrame, wanted: int, max_indexed_traits: int
) -> DataFrame:
    """Add the threshold ``bar``: the highest similarity lower bound given by the last game of any full posting list."""
    full_lists_df = index.filter(F.size("best") == wanted).select(
        *_SUBSET, F.array_max("best.size").alias("last_size")
    )
    matched_df = lookup_join(
        _explode_trait_subsets(profiles, max_indexed_traits), full_lists_df, _SUBSET
    )
    return _join_thresholds(
        profiles,
        matched_df.groupBy(*_PROFILE).agg(
            F.max(_jaccard_similarity("shared", "last_size")).alias("bar")
        ),
    )


def _with_sampled_threshold(
    profiles: DataFrame, contenders: DataFrame, wanted: int
) -> DataFrame:
    """Add the threshold ``bar``: the exact similarity of the MinHash-sampled candidate at rank ``wanted``."""

    def build_bucket_keys(seed: Column) -> Column:
        sorted_hashes = F.sort_array(
            F.transform("traits", lambda trait: F.xxhash64(seed, trait))
        )
        return F.array(
            *(
                F.xxhash64("market", F.slice(sorted_hashes, 1, i + 1))
                for i in range(LOT_TRAITS)
            )
        )

    bucket_key = F.explode(
        F.array_distinct(
            F.flatten(F.transform(F.lit(list(range(LOTS))), build_bucket_keys))
        )
    ).alias("ticket")
    postings_df = contenders.select(
        bucket_key,
        *alias_columns(rival=_competitor_sort_key(), rival_traits=F.col("traits")),
    )
    matched_df = profiles.select("*", bucket_key).join(
        top_k(postings_df, wanted, ["rival"], per=["ticket"]), "ticket"
    )
    scored_df = matched_df.select(
        *_PROFILE,
        "rival.app_id",
        _jaccard_similarity(_count_shared_traits(), "rival.size").alias("bar"),
    ).distinct()
    cutoff_df = top_k(scored_df, wanted, [F.desc("bar")], per=_PROFILE).filter(
        F.col("place") == wanted
    )
    return _join_thresholds(profiles, cutoff_df.select(*_PROFILE, "bar"))


def _join_thresholds(profiles: DataFrame, thresholds: DataFrame) -> DataFrame:
    return profiles.join(thresholds, _PROFILE, "left").withColumn(
        "bar", fill_null("bar", 0.0) - SLACK
    )


def _find_candidates_by_subset(
    seekers: DataFrame,
    contenders: DataFrame,
    index: DataFrame,
    wanted: int,
    max_indexed_traits: int,
) -> DataFrame:
    def score_candidates(posting_lists: DataFrame) -> DataFrame:
        return _filter_by_similarity_threshold(
            posting_lists.withColumn("rival", F.explode("best")), F.col("shared")
        )

    subsets = _explode_trait_subsets(
        seekers, max_indexed_traits, least_shared=F.col("bar") * F.col("size")
    )
    if fits_broadcast(index):
        return score_candidates(lookup_join(subsets, index, _SUBSET))
    # A singleton posting list holds only the query profile's own top game, which needs no lookup.
    self_matches_df = contenders.filter(F.col("place") == 1).select(
        *_PROFILE, "obscurity", "app_id", F.lit(1.0).alias("similarity")
    )
    return score_candidates(
        _join_pruned_posting_lists(subsets, index, wanted)
    ).unionByName(self_matches_df)


def _join_pruned_posting_lists(
    subsets: DataFrame, index: DataFrame, wanted: int
) -> DataFrame:
    """Join subsets to a large index, pruning singleton posting lists and full lists below the threshold.

    A short list holds every game containing its subset, so few profiles probe it. Only full lists can be hot keys.
    """
    full_lists_df = materialize(index.filter(F.size("best") == wanted))
    short_lists_df = index.filter(F.size("best").between(2, wanted - 1))
    min_sizes_df = broadcast_if_small(
        full_lists_df.select(*_SUBSET, F.array_min("best.size").alias("first_size"))
    )
    probes_df = materialize(
        subsets.select(*_SUBSET, *_PROFILE, "size", "bar", "shared").join(
            min_sizes_df, _SUBSET, "left"
        )
    )
    full_matches_df = lookup_join(
        probes_df.filter(_jaccard_similarity("shared", "first_size") >= F.col("bar")),
        full_lists_df,
        _SUBSET,
    )
    short_matches_df = probes_df.filter(F.col("first_size").isNull()).join(
        short_lists_df, _SUBSET
    )
    return full_matches_df.unionByName(short_matches_df)


def _pairs_with_a_wide_side(
    seekers: DataFrame, contenders: DataFrame, wide: Column, wanted: int
) -> DataFrame:
    """Find pairs outside the subset index that may meet the threshold, emitting each once at its rarest shared trait.

    A pair's overlap is bounded by the traits either side has ``left`` from that position. A sentinel trait appended
    to every row covers pairs with no overlap; as in the subset index, only its top candidates are kept.
    """
    join_keys = ["market", "trait", "for_wide"]
    size = F.col("size")
    threshold = F.col("bar")
    trait_order_df = materialize(_order_traits_by_frequency(seekers))

    def explode_traits(rows: DataFrame) -> DataFrame:
        ordered_df = rows.join(trait_order_df, _PROFILE, "left").withColumn(
            "traits", F.coalesce("ordered", "traits")
        )
        exploded_df = ordered_df.select(
            "*",
            F.posexplode(F.array_append("traits", _NO_TRAIT)).alias("passed", "trait"),
        )
        return exploded_df.withColumn("left", size - F.col("passed")).drop("ordered")

    probes_df = (
        explode_traits(seekers)
        .filter(F.col("left") >= threshold * size)
        .withColumn("for_wide", wide)
    )
    min_thresholds_df = materialize(
        probes_df.groupBy(*join_keys).agg(F.min("bar").alias("bar"))
    )
    postings_df = explode_traits(contenders).withColumn(
        "for_wide", F.explode(F.array_distinct(F.array(F.lit(True), ~wide)))
    )
    postings_df = lookup_join(postings_df, min_thresholds_df, join_keys).filter(
        F.col("left") >= threshold * size
    )
    postings_df = postings_df.select(
        *join_keys,
        *alias_columns(
            rival=_competitor_sort_key(),
            rival_traits=F.col("traits"),
            rival_left=F.col("left"),
        ),
    )
    is_sentinel = F.col("trait") == _NO_TRAIT
    sentinel_postings_df = top_k(
        postings_df.filter(is_sentinel), wanted, ["rival"], per=join_keys
    ).drop("place")
    postings_df = materialize(
        postings_df.filter(~is_sentinel).unionByName(sentinel_postings_df)
    )

    salt_counts_df = materialize(
        postings_df.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / HOLDERS_PER_PART).alias("parts")
        )
    )
    postings_df = lookup_join(postings_df, salt_counts_df, join_keys).withColumn(
        "part", F.pmod(F.xxhash64("rival"), "parts")
    )
    probes_df = lookup_join(probes_df, salt_counts_df, join_keys).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    can_meet_threshold = (
        _jaccard_similarity(F.least("left", "rival_left"), "rival.size") >= threshold
    )
    is_duplicate_pair = F.arrays_overlap(
        F.slice("traits", 1, F.col("passed")), "rival_traits"
    )
    return probes_df.join(postings_df.drop("parts"), [*join_keys, "part"]).filter(
        can_meet_threshold & ~is_duplicate_pair
    )


def _order_traits_by_frequency(profiles: DataFrame) -> DataFrame:
    """Return each non-empty profile's traits as ``ordered``, sorted by ascending profile frequency in its market."""
    exploded_df = profiles.select(
        *_PROFILE, "market", F.explode("traits").alias("trait")
    )
    frequencies_df = lookup_join(
        exploded_df,
        materialize(exploded_df.groupBy("market", "trait").count()),
        ["market", "trait"],
    )
    sorted_traits = F.sort_array(F.collect_list(F.struct("count", "trait")))["trait"]
    return frequencies_df.groupBy(*_PROFILE).agg(sorted_traits.alias("ordered"))


def _filter_by_similarity_threshold(
    pairs: DataFrame, shared_count: Column
) -> DataFrame:
    scored_df = pairs.withColumn(
        "similarity", _jaccard_similarity(shared_count, "rival.size")
    )
    return (
        scored_df.filter(F.col("similarity") >= F.col("bar"))
        .select(*_PROFILE, "rival.*", "similarity")
        .drop("size")
    )


def _rank_candidates(candidates: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate candidates and return the most similar ones per profile, ranked in ``place``.

    A match on only some of the shared traits underestimates similarity, so each candidate's highest score is kept.
    """
    deduplicated_df = top_k(
        candidates, 1, [F.desc("similarity")], per=[*_PROFILE, "obscurity", "app_id"]
    )
    return top_k(
        deduplicated_df,
        wanted,
        [F.desc("similarity"), "obscurity", "app_id"],
        per=_PROFILE,
    )


def _collect_top_competitors(candidates: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate, rank and collect each profile's top competitors into a sorted ``rivals`` array in one shuffle."""
    ranked_df = _rank_candidates(candidates.repartition(*_PROFILE), wanted)
    competitor = optional_struct(
        place=F.col("place"), rival_id=F.col("app_id"), similarity=F.col("similarity")
    )
    return ranked_df.groupBy(*_PROFILE).agg(
        F.sort_array(F.collect_list(competitor)).alias("rivals")
    )
