"""Tests for studio networks against a brute-force connected components implementation."""

import random

import pytest

from ludolens.operators.core import components
from ludolens.operators.market.networks import studio_networks
from ludolens.plans import market
from ludolens.sources.tables import read_games
from tests.support import game, collect_sorted_rows, read_stored_rows


def brute_force_networks(games: list[dict]) -> list[tuple]:
    networks: list[tuple[set, int]] = []
    for row in games:
        raw_names = (row.get("developers") or []) + (row.get("publishers") or [])
        companies = {name for name in raw_names if name and name.strip(" ")}
        if row["type"] == "game" and companies:
            connected = [network for network in networks if network[0] & companies]
            merged = (
                companies.union(*(names for names, _ in connected)),
                1 + sum(count for _, count in connected),
            )
            networks = [network for network in networks if network not in connected] + [
                merged
            ]
    return sorted(
        (name, min(names), len(names), count)
        for names, count in networks
        for name in names
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_networks_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(
        market.studio_networks(spark, data_dir)
    ) == brute_force_networks(read_stored_rows(data_dir, "games"))


def test_contraction_alone_resolves_chain_and_star_graphs(
    spark, tables, like_a_cluster
):
    chain = random.Random(3).sample([f"Link {i}" for i in range(100)], 100)
    games = [
        game(i, developers=[chain[i]], publishers=[chain[i + 1]]) for i in range(99)
    ]
    games += [
        game(200 + i, developers=[f"Client {i}", " "], publishers=["Hub"])
        for i in range(60)
    ]
    games += [game(300, developers=["Alone", None, " "], publishers=["Alone"])]
    games += [game(301, type="dlc", developers=["Alone", "Hub"])]
    networks_df = studio_networks(
        read_games(spark, tables(games=games)), remainder_edges=0
    )
    assert collect_sorted_rows(networks_df) == brute_force_networks(games)


def test_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    estimates = []
    choose_leaders = components._choose_leaders

    def spy_choose_leaders(edges_df, seed):
        estimates.append(
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return choose_leaders(edges_df, seed)

    monkeypatch.setattr(components, "_choose_leaders", spy_choose_leaders)
    chain_df = spark.range(60).selectExpr(
        "string(id) AS left", "string(id + 1) AS right"
    )
    components.connected_components(chain_df, remainder_edges=10)
    assert len(estimates) > 2 and max(estimates) < 100_000
