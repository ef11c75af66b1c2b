"""Filter the store's app list by title keywords to select which apps to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.text import contains_keyword
from ludolens.operators.core.merge import get_earliest_per_key
from ludolens.operators.core.ranking import top_k
from ludolens.sources.app_lists import LIST_ORDER

# Title keywords that identify non-game apps.
NON_GAME_KEYWORDS = ("dlc", "soundtrack", "demo", "trailer", "wallpaper", "tool")
# Title keywords the collector uses to flag likely indie games.
LIKELY_INDIE_KEYWORDS = (
    "indie",
    "independent",
    "pixel",
    "retro",
    "adventure",
    "casual",
    "puzzle",
    "platformer",
    "roguelike",
    "survival",
    "crafting",
    "sandbox",
    "exploration",
    "story",
    "narrative",
)
# Title keywords the store client uses to shortlist apps.
SHORTLIST_KEYWORDS = (
    "indie",
    "independent",
    "small",
    "solo",
    "pixel",
    "retro",
    "casual",
    "adventure",
    "puzzle",
    "platformer",
    "roguelike",
)


def _filter_candidates(app_list: DataFrame) -> DataFrame:
    return app_list.filter(
        (F.col("app_id") > 0) & ~contains_keyword("name", NON_GAME_KEYWORDS)
    )


def get_candidate_ids(app_list: DataFrame) -> DataFrame:
    """Return the distinct valid app ids that have at least one title without a non-game keyword."""
    return _filter_candidates(app_list).select("app_id").distinct()


def screen_apps(app_list: DataFrame) -> DataFrame:
    """Return each app's first entry that passes the candidate filter, with a ``likely_indie`` flag."""
    first_entries = get_earliest_per_key(
        _filter_candidates(app_list), ["app_id"], LIST_ORDER
    )
    return first_entries.withColumn(
        "likely_indie", contains_keyword("name", LIKELY_INDIE_KEYWORDS)
    )


def sample_candidates(
    screened: DataFrame, likely: int, others: int, seed: int
) -> DataFrame:
    """Return the first ``likely`` likely indie apps and a uniform sample of ``others`` from the rest, in random order.

    Sampling uses a seeded hash of the app id, so it is deterministic regardless of partitioning or task retries.
    """

    def hash_sort_keys(salt: str) -> list[Column]:
        return [F.xxhash64(F.lit(salt), F.lit(seed), "app_id"), F.col("app_id")]

    likely_apps = screened.filter("likely_indie").orderBy(*LIST_ORDER).limit(likely)
    sampled_apps = (
        screened.filter(~F.col("likely_indie"))
        .orderBy(*hash_sort_keys("draw"))
        .limit(others)
    )
    shuffled = top_k(
        likely_apps.unionByName(sampled_apps),
        likely + others,
        hash_sort_keys("shuffle"),
    )
    return shuffled.select(F.col("place").alias("pick_no"), "app_id", "likely_indie")


def get_shortlisted_ids(app_list: DataFrame) -> DataFrame:
    """Return the distinct app ids that have at least one title containing a shortlist keyword."""
    return (
        app_list.filter(contains_keyword("name", SHORTLIST_KEYWORDS))
        .select("app_id")
        .distinct()
    )
