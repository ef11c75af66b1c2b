"""Full and incremental builds of the normalised tables.

The four dimensions share the same logic, so they are processed as one union with a ``dimension`` column and only
split into separate tables at the end.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions import indie
from ludolens.functions.dates import parse_release_date
from ludolens.functions.lists import distinct_names
from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.operators.core.joins import broadcast_if_small, lookup_join
from ludolens.operators.core.numbering import with_row_numbers
from ludolens.operators.core.reshape import union_all
from ludolens.session import materialize, run_concurrently

# Maps each catalogue array column (also the name of its dimension table) to its foreign key in the bridge table.
DIMENSIONS = {
    "genres": "genre_id",
    "developers": "developer_id",
    "publishers": "publisher_id",
    "categories": "category_id",
}
COMPANY_FLAGS = {"developers": "is_indie", "publishers": "is_major"}
BRIDGE_TABLES = tuple(f"game_{dimension}" for dimension in DIMENSIONS)
MODEL_TABLES = ("games_normalized", *DIMENSIONS, *BRIDGE_TABLES)

Model = Mapping[str, DataFrame]


def normalize_games(games: DataFrame) -> DataFrame:
    """Add the parsed release date and indie flag, and drop the dimension arrays and recommendation score."""
    derived_columns = {
        "release_date": parse_release_date("release_date_text"),
        "is_indie": indie.by_migration(),
    }
    return games.withColumns(derived_columns).drop(*DIMENSIONS, "recommendation_score")


def extract_name_links(
    games: DataFrame, dimensions: Collection[str] = DIMENSIONS, keep_empty: bool = False
) -> DataFrame:
    """Return one row per ``dimension``, ``app_id`` and distinct ``name``; ``is_primary`` marks the first array element."""

    def explode_dimension(dimension: str) -> DataFrame:
        name_columns = alias_columns(
            first=F.get(dimension, 0),
            name=F.explode(distinct_names(dimension, keep_empty)),
        )
        is_primary = (
            F.lit(None).cast("boolean")
            if dimension == "categories"
            else F.col("name").eqNullSafe(F.col("first"))
        )
        rows = games.select("app_id", *name_columns)
        return rows.select(
            F.lit(dimension).alias("dimension"),
            "app_id",
            "name",
            is_primary.alias("is_primary"),
        )

    return union_all(map(explode_dimension, dimensions))


def assign_ids(links: DataFrame, stored_names: DataFrame | None = None) -> DataFrame:
    """Assign each linked name a surrogate ``id`` in code point order and count its ``uses``.

    Names in ``stored_names``, if given, keep their ids; the rest are numbered after their dimension's maximum and flagged ``is_new``.
    """
    name_counts = links.groupBy("dimension", "name").agg(F.count("*").alias("uses"))
    if stored_names is None:
        return with_row_numbers(name_counts, ["name"], "id", within="dimension")
    joined = name_counts.join(
        stored_names.select("dimension", "name", "id"), ["dimension", "name"], "left"
    )
    joined = materialize(joined.withColumn("is_new", F.col("id").isNull()))
    # Safe to broadcast: one row per dimension.
    max_ids = F.broadcast(
        stored_names.groupBy("dimension").agg(F.max("id").alias("last_id"))
    )
    new_names = with_row_numbers(
        joined.filter("is_new"), ["name"], "id", within="dimension"
    ).join(max_ids, "dimension", "left")
    new_names = new_names.withColumn("id", F.col("id") + fill_null("last_id", 0)).drop(
        "last_id"
    )
    return materialize(joined.filter(~F.col("is_new")).unionByName(new_names))


def with_company_flags(
    names: DataFrame, major_companies: DataFrame | None
) -> DataFrame:
    """Add ``is_indie`` for developers and ``is_major`` for publishers; both are null if ``major_companies`` is None."""
    if major_companies is None:
        return names.withColumns(
            dict.fromkeys(COMPANY_FLAGS.values(), F.lit(None).cast("boolean"))
        )
    dimension = F.col("dimension")
    flags = alias_columns(
        is_indie=F.when(dimension == "developers", ~is_true("major_developer")),
        is_major=F.when(dimension == "publishers", is_true("major_publisher")),
    )
    return names.join(major_companies, "name", "left").select(*names.columns, *flags)


def build_bridge_rows(
    links: DataFrame, names: DataFrame, dimensions: Collection[str] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Return the links for each dimension, with each name replaced by its ``name_id``.

    Dimensions are joined separately because the genre lookup is small enough to broadcast but the company lookups are not.
    """

    def resolve_ids(dimension: str) -> DataFrame:
        in_dimension = F.col("dimension") == dimension
        id_lookup = names.filter(in_dimension).select(
            "name", F.col("id").alias("name_id"), "uses"
        )
        resolved = lookup_join(
            links.filter(in_dimension), id_lookup, ["name"], uses="uses"
        )
        return resolved.select("dimension", "app_id", "name_id", "is_primary")

    return dict(
        zip(
            dimensions,
            run_concurrently(links.sparkSession, resolve_ids, dimensions),
            strict=True,
        )
    )


def union_dimensions(
    model: Model, dimensions: Collection[str] = DIMENSIONS
) -> DataFrame:
    """Union the dimension tables, adding a ``dimension`` column."""
    return union_all(
        model[dimension].withColumn("dimension", F.lit(dimension))
        for dimension in dimensions
    )


def union_bridges(model: Model, dimensions: Collection[str] = DIMENSIONS) -> DataFrame:
    """Union the bridge tables, using the column names of ``build_bridge_rows``."""
    return union_all(
        model[f"game_{dimension}"]
        .withColumnsRenamed({"game_id": "app_id", DIMENSIONS[dimension]: "name_id"})
        .withColumn("dimension", F.lit(dimension))
        for dimension in dimensions
    )


def build_full_model(
    games: DataFrame,
    major_companies: DataFrame | None,
    run: int = 1,
    dimensions: Collection[str] = DIMENSIONS,
) -> Model:
    """Build the model from scratch, recording ``run`` as the ``first_run`` of every dimension row."""
    links = extract_name_links(games, dimensions)
    names = assign_ids(links)
    return _to_model_tables(
        games,
        with_company_flags(names, major_companies),
        build_bridge_rows(links, names, dimensions),
        run,
    )


def build_indie_model(games: DataFrame) -> Model:
    """Build an indie-only model that keeps empty names, has no primary links and leaves company flags null."""
    games = games.filter(indie.is_game() & indie.by_exact_genre())
    links = extract_name_links(games, keep_empty=True).withColumn(
        "is_primary", F.lit(False)
    )
    names = assign_ids(links)
    return _to_model_tables(
        games, with_company_flags(names, None), build_bridge_rows(links, names), run=1
    )


def find_missing_rows(
    games: DataFrame, major_companies: DataFrame | None, stored_model: Model, run: int
) -> Model:
    """Return, per table, the game, dimension and bridge rows for ``games`` that are missing from ``stored_model``."""
    links = extract_name_links(games)
    names = assign_ids(links, union_dimensions(stored_model))
    new_links = {
        dimension: _find_missing_links(
            incoming_links, union_bridges(stored_model, [dimension])
        )
        for dimension, incoming_links in build_bridge_rows(links, names).items()
    }
    new_names = with_company_flags(names.filter("is_new"), major_companies)
    return _to_model_tables(
        find_missing_games(games, stored_model["games_normalized"]),
        new_names,
        new_links,
        run,
    )


def backfill_indie_model(
    games: DataFrame, major_companies: DataFrame | None, stored_model: Model, run: int
) -> dict[str, DataFrame]:
    """Return the missing games and the complete dimension and bridge tables for a model from ``build_indie_model``.

    Links for ``games`` are rebuilt with their primary flags. Existing names keep their ids, and all company flags are recomputed.
    """
    links = extract_name_links(games)
    stored_names = union_dimensions(stored_model)
    names = assign_ids(links, stored_names)
    all_names = union_all(
        [
            stored_names.select("dimension", "name", "id", "first_run"),
            names.filter("is_new"),
        ]
    )
    flagged_names = with_company_flags(all_names, major_companies)
    tables = _to_model_tables(
        find_missing_games(games, stored_model["games_normalized"]),
        flagged_names,
        build_bridge_rows(links, names),
        run,
    )
    relinked_ids = games.select(F.col("app_id").alias("game_id"))
    for bridge in BRIDGE_TABLES:
        tables[bridge] = tables[bridge].unionByName(
            stored_model[bridge].join(relinked_ids, "game_id", "left_anti")
        )
    return tables


def find_missing_games(games: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Return the games not in ``stored_games``. Comparing ids first avoids shuffling the wide rows when few are new."""
    new_ids = materialize(
        games.select("app_id").join(stored_games, "app_id", "left_anti")
    )
    return games.join(broadcast_if_small(new_ids), "app_id", "left_semi")


def _to_model_tables(
    games: DataFrame, names: DataFrame, bridges: Mapping[str, DataFrame], run: int
) -> dict[str, DataFrame]:
    """Convert catalogue rows, unioned dimension rows and each dimension's links to the stored table schemas."""
    tables = {"games_normalized": normalize_games(games)}
    names = names.withColumn(
        "first_run",
        fill_null("first_run", run) if "first_run" in names.columns else F.lit(run),
    )
    for dimension, bridge in bridges.items():
        flags = [COMPANY_FLAGS[dimension]] if dimension in COMPANY_FLAGS else []
        tables[dimension] = names.filter(F.col("dimension") == dimension).select(
            "id", "name", *flags, "first_run"
        )
        foreign_keys = alias_columns(
            game_id=F.col("app_id"), **{DIMENSIONS[dimension]: F.col("name_id")}
        )
        tables[f"game_{dimension}"] = bridge.select(
            *foreign_keys, *([] if dimension == "categories" else ["is_primary"])
        )
    return tables


def _find_missing_links(
    incoming_links: DataFrame, stored_links: DataFrame
) -> DataFrame:
    """Return one dimension's links that are not yet stored, clearing ``is_primary`` if the game already has a primary link."""
    has_primary = (
        F.max("is_primary") if "is_primary" in stored_links.columns else F.lit(False)
    )
    per_game = stored_links.groupBy("app_id").agg(
        *alias_columns(linked=F.collect_list("name_id"), has_primary=has_primary)
    )
    missing = incoming_links.join(per_game, "app_id", "left").filter(
        ~is_true(F.array_contains("linked", F.col("name_id")))
    )
    return missing.withColumn(
        "is_primary", F.col("is_primary") & ~is_true("has_primary")
    )


def find_orphan_links(model: Model) -> DataFrame:
    """Return bridge foreign keys that are missing from their ``target`` table, with the number of referencing ``links``."""
    targets = ["games_normalized", *DIMENSIONS]

    def select_keys(table: str, column: str, target: str) -> DataFrame:
        target_index = F.lit(targets.index(target))
        is_link = F.lit(table != target)
        return model[table].select(
            *alias_columns(target=target_index, id=F.col(column), is_link=is_link)
        )

    key_dfs = [select_keys("games_normalized", "app_id", "games_normalized")]
    for dimension, foreign_key in DIMENSIONS.items():
        bridge = f"game_{dimension}"
        key_dfs += [
            select_keys(dimension, "id", dimension),
            select_keys(bridge, foreign_key, dimension),
            select_keys(bridge, "game_id", targets[0]),
        ]
    # A single aggregation over foreign and primary keys replaces eight anti joins and is robust to key skew.
    by_target = union_all(key_dfs).groupBy("target", "id")
    counts = by_target.agg(
        *alias_columns(links=F.count("*"), dangling=F.every("is_link"))
    )
    return counts.filter("dangling").select(
        F.lit(targets)[F.col("target")].alias("target"), "id", "links"
    )
