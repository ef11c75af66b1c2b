"""Connected components of the graph of companies linked by shared games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.indie import is_game
from ludolens.functions.lists import coalesce_array
from ludolens.functions.logic import alias_columns
from ludolens.operators.core.components import REMAINDER_EDGES, connected_components
from ludolens.operators.core.joins import lookup_join
from ludolens.session import materialize


def studio_networks(
    games: DataFrame, remainder_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Return each company's ``network``, named after the member that sorts first, with its company and game counts."""
    companies = F.filter(
        F.array_union(coalesce_array("developers"), coalesce_array("publishers")),
        lambda name: F.trim(name) != "",
    )
    # Linking each company to its game's anchor (the minimum name) gives the same components as linking all pairs.
    game_companies = games.filter(is_game()).select(companies.alias("companies"))
    game_companies = game_companies.select(
        *alias_columns(anchor=F.array_min("companies"), company=F.explode("companies"))
    )
    edge_counts = materialize(game_companies.groupBy("anchor", "company").count())

    edges = edge_counts.select(
        *alias_columns(left=F.col("anchor"), right=F.col("company"))
    )
    components = connected_components(edges, remainder_edges).withColumnRenamed(
        "node", "company"
    )
    # Every game has exactly one anchor, so counting games only at their anchors avoids double counting.
    anchor_game_count = F.sum(
        F.when(F.col("anchor") == F.col("company"), F.col("count"))
    )
    members = (
        edge_counts.groupBy("company")
        .agg(anchor_game_count.alias("games"))
        .join(components, "company", "left")
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "company"))
    )
    aggregates = alias_columns(
        network=F.min("company"),
        network_companies=F.count("*"),
        network_games=F.sum("games"),
    )
    networks = materialize(
        members.groupBy("component").agg(*aggregates, F.count("*").alias("uses"))
    )
    return lookup_join(
        members.drop("games"), networks, ["component"], uses="uses"
    ).drop("component")
