"""Market niches: genre sets in which the indie success rate is above the overall rate.

A genre set is *closed* if its games have no other genre in common. Closed sets are enumerated one added genre at a time
by prefix-preserving closure extension (Uno et al., "LCM", 2003). This visits each closed set once and skips all
other subsets, so five games that share forty genres produce one set rather than a trillion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.lists import distinct_names
from ludolens.functions.logic import alias_columns
from ludolens.functions.numbers import percent
from ludolens.functions.ratings import SUCCESSFUL, has_enough_reviews
from ludolens.operators.core.joins import lookup_join
from ludolens.operators.core.reshape import union_all
from ludolens.session import materialize_as_table

_COUNT_COLUMNS = ("games", "rated_games", "successful_games")
# Sentinel genre added to every game. It sorts first and represents the empty genre set.
_ANY_GENRE = ""


def find_niches(games: DataFrame, min_rated: int = 5) -> DataFrame:
    """Return closed genre sets with at least ``min_rated`` rated games and a success rate above the overall indie rate."""
    genres = F.sort_array(
        F.array_append(F.array_remove(distinct_names("genres"), "Indie"), _ANY_GENRE)
    ).alias("genres")
    counts = (
        F.count("*"),
        F.count_if(has_enough_reviews()),
        F.count_if(has_enough_reviews() & SUCCESSFUL.reached()),
    )
    genre_set_counts = games.filter(indie.is_game() & indie.by_substring()).groupBy(
        genres
    )
    genre_set_counts = materialize_as_table(
        genre_set_counts.agg(
            *alias_columns(**dict(zip(_COUNT_COLUMNS, counts, strict=True)))
        )
    )
    total_games, total_rated, total_successful = (
        total or 0
        for total in genre_set_counts.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    )

    # Compare rates by cross-multiplying integer counts, so a rate equal to the overall rate is never rounded above it.
    set_successful, set_rated = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("successful_games", "rated_games")
    )
    success_rate = percent("successful_games", "rated_games")
    return (
        find_closed_genre_sets(genre_set_counts, min_rated)
        .filter(set_successful * total_rated > set_rated * total_successful)
        .select(
            F.array_remove("mix", _ANY_GENRE).alias("genres"),
            "games",
            percent("games", F.lit(total_games)).alias("share"),
            *_COUNT_COLUMNS[1:],
            *alias_columns(
                success_rate=success_rate,
                lift=F.try_divide(
                    success_rate, percent(F.lit(total_successful), F.lit(total_rated))
                ),
            ),
        )
    )


def find_closed_genre_sets(genre_set_counts: DataFrame, min_rated: int) -> DataFrame:
    """Return each closed set (``mix``) with at least ``min_rated`` rated games and its counts, given counts per ``genres`` set."""
    candidate_keys = ["parent", "added"]
    occurrences = genre_set_counts.withColumns(
        {"parent": F.array().cast("array<string>"), "added": F.lit(_ANY_GENRE)}
    )
    results = []
    while True:
        by_genre = occurrences.withColumn("genre", F.explode("genres")).groupBy(
            *candidate_keys, "genre"
        )
        by_genre = by_genre.agg(
            F.struct(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).alias(
                "counts"
            )
        )
        frequent = by_genre.filter(F.col("counts.rated_games") >= min_rated).groupBy(
            *candidate_keys
        )
        support_counts = frequent.agg(
            *alias_columns(
                counts=F.max("counts"),
                tallies=F.collect_list(F.struct("genre", "counts")),
            )
        )
        closure = F.sort_array(
            F.filter("tallies", lambda support: support["counts"] == F.col("counts"))[
                "genre"
            ]
        )
        # Skip closures that gain a genre sorting before the added one; they are generated from another parent.
        closed_sets = support_counts.withColumn("mix", closure).filter(
            F.array_min(F.array_except("mix", "parent")) == F.col("added")
        )
        closed_sets = materialize_as_table(
            closed_sets.select(*candidate_keys, "mix", "counts.*")
        )
        results.append(closed_sets.drop(*candidate_keys))

        extension_genres = F.filter(
            F.array_except("genres", "mix"), lambda genre: genre > F.col("added")
        )
        extended = lookup_join(
            occurrences, closed_sets.select(*candidate_keys, "mix"), candidate_keys
        )
        extended = extended.select(
            *genre_set_counts.columns,
            *alias_columns(parent=F.col("mix"), added=F.explode(extension_genres)),
        )
        occurrences = materialize_as_table(extended)
        if occurrences.isEmpty():
            return union_all(results)
