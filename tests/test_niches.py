"""Tests for market niches against a brute-force search of all genre combinations."""

import random
from fractions import Fraction
from itertools import combinations

from ludolens.plans.market import find_market_niches
from tests.support import assert_same_rows, game, collect_sorted_rows

GENRES = ["Action", "Indie Arcade", "RPG", "Racing", "action", "É"]
REVIEWS_BY_OUTCOME = {
    "successful": (80, 20),
    "rated": (49, 0),
    "unrated": (9, 0),
    "unknown": (500, None),
}


def make_rated_game(app_id, genres, outcome):
    positive, negative = REVIEWS_BY_OUTCOME[outcome]
    return game(
        app_id, genres=genres, positive_reviews=positive, negative_reviews=negative
    )


def test_niches_are_closed_itemsets_above_baseline_success_rate(
    spark, tables, like_a_cluster
):
    rng = random.Random(2)
    pool = [*GENRES, "RPG", "", None]
    rows = [
        (
            ["Indie", *rng.sample(pool, rng.randint(0, 8))],
            rng.choice(list(REVIEWS_BY_OUTCOME)),
        )
        for _ in range(120)
    ]
    rows = [
        (genres + ["Action"] * ("Racing" in genres), outcome)
        for genres, outcome in rows
    ]

    def compute_metrics(itemset):
        matches = [row for row in rows if set(itemset) <= set(row[0])]
        successful, rated = (
            sum(row[1] in outcomes for row in matches)
            for outcomes in (["successful"], ["successful", "rated"])
        )
        return len(matches), rated, successful, Fraction(successful, rated or 1)

    expected, baseline = [], compute_metrics([])[-1]
    for itemset in (
        list(subset) for size in range(1, 7) for subset in combinations(GENRES, size)
    ):
        game_count, rated, successful, rate = compute_metrics(itemset)
        if (
            rated >= 5
            and rate > baseline
            and all(
                compute_metrics([*itemset, genre])[0] < game_count
                for genre in {*GENRES} - {*itemset}
            )
        ):
            expected.append(
                (
                    itemset,
                    game_count,
                    game_count / 1.2,
                    rated,
                    successful,
                    float(100 * rate),
                    float(rate / baseline),
                )
            )
    excluded_games = [
        make_rated_game(500, ["RPG"], "successful"),
        make_rated_game(501, ["Indie", "RPG"], "rated") | {"type": "dlc"},
    ]
    niches_df = find_market_niches(
        spark,
        tables(
            games=[make_rated_game(i, *row) for i, row in enumerate(rows)]
            + excluded_games
        ),
    )
    assert len(expected) > 10
    assert_same_rows(sorted(collect_sorted_rows(niches_df)), sorted(expected))


def test_games_sharing_forty_genres_form_one_niche(spark, tables):
    shared_genres = [f"Genre {i:02d}" for i in range(40)]
    games = [
        make_rated_game(app_id, ["Indie", *shared_genres], "successful")
        for app_id in range(5)
    ]
    games += [make_rated_game(app_id, ["Indie"], "rated") for app_id in range(5, 10)]
    assert collect_sorted_rows(find_market_niches(spark, tables(games=games))) == [
        (shared_genres, 5, 50.0, 5, 5, 100.0, 2.0)
    ]


def test_empty_input_returns_no_niches(spark, empty_dir):
    assert find_market_niches(spark, empty_dir).count() == 0
