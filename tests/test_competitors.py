"""Tests for the competitor search against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from ludolens.operators.market import competitors
from ludolens.sources.tables import read_games
from tests.support import create_dataframe, game, get_physical_plan, collect_sorted_rows


def brute_force_competitors(games: list[dict], k: int) -> list[tuple]:
    def get_traits(row):
        return {
            (kind, name)
            for kind in ("genres", "categories")
            for name in row.get(kind) or []
            if name
        }

    def get_primary_genre(row):
        return "Other" if row["genres"][0] is None else row["genres"][0]

    indie_games = [row for row in games if "Indie" in row["genres"]]
    results = []
    traits_by_id = {row["app_id"]: get_traits(row) for row in indie_games}
    for row in indie_games:
        candidates = sorted(
            (
                -len(traits_by_id[row["app_id"]] & traits_by_id[other["app_id"]])
                / len(traits_by_id[row["app_id"]] | traits_by_id[other["app_id"]]),
                (
                    float("inf")
                    if other.get("total_reviews") is None
                    else -other["total_reviews"]
                ),
                other["app_id"],
            )
            for other in indie_games
            if other is not row and get_primary_genre(other) == get_primary_genre(row)
        )
        results += [
            (row["app_id"], rank, match[2], -match[0])
            for rank, match in enumerate(candidates[:k], start=1)
        ]
    return sorted(results)


def generate_random_games(seed: int, max_categories: int) -> list[dict]:
    """Generate games, a third with identical traits, with two undersized markets and null, empty or shared names."""
    rng = random.Random(seed)
    names = ["RPG", "", None, *(f"Feature {i}" for i in range(max_categories))]

    def make_random_game(app_id):
        genres = [
            rng.choice(["Indie", "RPG", "Other", None, ""]),
            rng.choice(["Indie"] * 9 + ["indie"]),
        ]
        categories = rng.sample(names, rng.randint(0, max_categories))
        traits = {
            "genres": genres + rng.sample(["RPG", "Other"], rng.randint(0, 2)),
            "categories": categories,
        }
        return game(
            app_id,
            total_reviews=rng.choice([None, -1, 0, 5, 5, 90]),
            **(traits if app_id % 3 else {}),
        )

    small_markets = [
        game(900, genres=["Alone", "Indie"]),
        *(game(n, genres=["Pair", "Indie"]) for n in (901, 902)),
    ]
    return [*map(make_random_game, range(240)), *small_markets]


@pytest.mark.parametrize(
    ("most_categories", "listed_traits", "k"),
    [(7, 12, 5), (7, 3, 5), (7, 0, 2), (30, 6, 5)],
    ids=["all subsets listed", "many wide games", "only wide games", "very wide games"],
)
def test_competitors_match_brute_force(
    spark, tables, monkeypatch, most_categories, listed_traits, k
):
    monkeypatch.setattr(competitors, "HOLDERS_PER_PART", 5)
    games = generate_random_games(listed_traits, most_categories)
    result_df = competitors.similar_competitor_games(
        read_games(spark, tables(games=games)), k, listed_traits
    )
    assert collect_sorted_rows(result_df) == brute_force_competitors(games, k)


def test_wide_game_pairs_are_unique_and_fewer_than_self_join(
    spark, tables, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_find_pairs = competitors._pairs_with_a_wide_side

    def find_pairs_spy(*args):
        pairs_df = original_find_pairs(*args)
        pair_counts.extend(
            pairs_df.agg(
                F.count("*"), F.count_distinct("profile_high", "rival.app_id")
            ).first()
        )
        return pairs_df

    monkeypatch.setattr(competitors, "_pairs_with_a_wide_side", find_pairs_spy)
    games = [
        game(app_id, categories=list(map(str, rng.sample(range(40), 16))))
        for app_id in range(1000)
    ]
    result_df = competitors.similar_competitor_games(
        read_games(spark, tables(games=games))
    )
    assert collect_sorted_rows(result_df) == brute_force_competitors(games, 5)
    assert pair_counts[0] == pair_counts[1] < 1000 * 999


def test_top_competitors_shuffle_once_and_keep_max_similarity(spark):
    schema = "profile_high long, profile_low long, obscurity long, app_id long, similarity double"
    scores = [(7, 0.25), (7, 0.75), (7, 0.5), (8, 0.5), (9, 0.5)]
    top_df = competitors._collect_top_competitors(
        create_dataframe(spark, schema, [(1, 1, 0, *score) for score in scores]), 2
    )
    assert get_physical_plan(top_df).count("Exchange") == 1
    assert top_df.first()["rivals"] == [(1, 7, 0.75), (2, 8, 0.5)]


@pytest.mark.parametrize("small_index", [True, False])
def test_deduplicates_competitors_and_excludes_null_ids(
    spark, tables, monkeypatch, small_index
):
    monkeypatch.setattr(competitors, "fits_broadcast", lambda index_df: small_index)
    games = [
        *[game(1, categories=["Co-op"])] * 2,
        game(2, categories=["Co-op", "", None]),
        game(2, categories=["Editor"], total_reviews=5),
        game(3, categories=None),
        game(None, categories=[]),
        game(4, genres=None),
        game(5, genres=[None, "Indie"]),
    ]
    result_df = competitors.similar_competitor_games(
        read_games(spark, tables(games=games)), k=2
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 1.0),
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
        (2, 1, 3, 0.5),
        (3, 1, 2, 0.5),
    ]


def test_hot_key_lookup_uses_only_full_lists_and_needs_no_broadcast(
    spark, tables, monkeypatch, like_a_cluster
):
    list_lengths = set()
    original_lookup_join = competitors.lookup_join

    def lookup_join_spy(facts_df, lookup_df, keys):
        if "best" in lookup_df.columns:
            list_lengths.update(len(row["best"]) for row in lookup_df.collect())
        return original_lookup_join(facts_df, lookup_df, keys)

    monkeypatch.setattr(competitors, "lookup_join", lookup_join_spy)
    games = generate_random_games(1, 7)
    result_df = competitors.similar_competitor_games(
        read_games(spark, tables(games=games))
    )
    assert collect_sorted_rows(result_df) == brute_force_competitors(games, 5)
    assert list_lengths == {6}
