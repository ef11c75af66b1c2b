"""Dashboard jobs: one per page, with the page's filters as parameters."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.functions.pricing import YEN_PER_DOLLAR
from ludolens.operators.core.ranking import top_k_by_frequency
from ludolens.operators.core.reshape import union_all
from ludolens.operators.dashboards import newest, overview, prices, standalone
from ludolens.operators.dashboards.prices import DEFAULT_PRICE_RANGE
from ludolens.plans.inputs import read_documents, read_exports, read_standalone
from ludolens.session import materialize, materialize_as_table, run_concurrently
from ludolens.sources.exports import explode_export_entries
from ludolens.sources.rejects import build_reject_writes
from ludolens.sources.standalone import explode_standalone_entries
from ludolens.sources.tables import read_games
from ludolens.sources.warehouse import Warehouse, Write, replace

_HOSTED_SOURCES = {"documents": read_documents, "exports": read_exports}


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dashboard_rows(read_games(spark, data_dir))


def load_indie_dashboard(
    spark: SparkSession, data_dir: str, yen_per_dollar: float = YEN_PER_DOLLAR
) -> DataFrame:
    """Load the main dashboard dataset: indie games with pricing, rating and primary genre, developer and publisher."""
    return overview.dashboard_rows(read_games(spark, data_dir), yen_per_dollar).select(
        *overview.DATA_SET_COLUMNS
    )


def dashboard_market_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview page's summary metrics and game counts per price category, and return the metrics."""
    games = _rows(spark, data_dir)
    writes = replace(
        overview_headlines=overview.market_headlines(games),
        overview_prices=overview.price_categories(games),
    )
    return Warehouse(spark, output_dir).save(*writes)["overview_headlines"]


def publish_hosted_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = tuple(_HOSTED_SOURCES),
) -> DataFrame:
    """Build the overview page for each source (``documents``, ``exports`` or both) without using the catalogue.

    Writes ``hosted_headlines``, ``hosted_genres`` and ``hosted_prices``, along with any rejected records.
    """
    if not sources or set(sources) - set(_HOSTED_SOURCES):
        raise ValueError(f"The sources must be some of {', '.join(_HOSTED_SOURCES)}.")
    parsed = {source: _HOSTED_SOURCES[source](spark, data_dir) for source in sources}
    parsed = dict(
        zip(
            parsed,
            run_concurrently(spark, materialize_as_table, parsed.values()),
            strict=True,
        )
    )

    def build_tables(source: str) -> dict[str, DataFrame]:
        games = overview.hosted_rows(
            explode_export_entries(parsed[source])
            if source == "exports"
            else parsed[source]
        )
        counts = {
            "genres": top_k_by_frequency(games, "primary_genre", 10),
            "prices": overview.price_categories(games),
        }
        return {"headlines": overview.market_headlines(games), **counts}

    tables = _publish_dashboard(
        Warehouse(spark, output_dir),
        "hosted",
        "source",
        list(parsed),
        build_tables,
        build_reject_writes(**parsed),
    )
    sorted_categories = F.sort_array(
        F.collect_list(F.struct("category_order", "price_category", "games"))
    ).alias("categories")
    metrics = tables["headlines"].join(
        tables["prices"].groupBy("source").agg(sorted_categories), "source", "left"
    )
    categories = F.coalesce("categories", F.array())
    return metrics.select(
        *(
            "source",
            "total_games",
            "free_games",
            "free_ratio",
            "reviewed_ratio",
            "avg_reviews",
        ),
        *("avg_price", "avg_price_jpy", "top_genres"),
        *alias_columns(
            price_categories=categories["price_category"],
            category_counts=categories["games"],
        ),
        *("activity", "price_level", "free_level"),
    )


def _publish_dashboard(
    warehouse: Warehouse,
    dashboard: str,
    key: str,
    variants: Sequence[str],
    build_tables: Callable[[str], Mapping[str, DataFrame]],
    reject_writes: Sequence[Write],
) -> dict[str, DataFrame]:
    """Union each table across variants and write it as ``<dashboard>_<table>``, with the variant in column ``key``."""
    tables_by_variant = dict(
        zip(
            variants,
            run_concurrently(warehouse.spark, build_tables, variants),
            strict=True,
        )
    )
    tables = {
        table: union_all(
            dfs[table].select(F.lit(variant).alias(key), "*")
            for variant, dfs in tables_by_variant.items()
        )
        for table in tables_by_variant[variants[0]]
    }
    saved_tables = warehouse.save(
        *(Write(f"{dashboard}_{table}", df) for table, df in tables.items()),
        *reject_writes,
    )
    return {table: saved_tables[f"{dashboard}_{table}"] for table in tables}


def dashboard_price_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of indie games in each price category."""
    return overview.price_categories(_rows(spark, data_dir))


def dashboard_genre_choices(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` primary genres, used as filter options on the price pages."""
    return overview.genre_choices(_rows(spark, data_dir), k)


def dashboard_genre_stats(
    spark: SparkSession, data_dir: str, k: int = 10, min_games: int = 5
) -> DataFrame:
    """Return the largest genres and pooled ratings for all, free and paid games, flagging the top genre per metric."""
    return overview.genre_stats(_rows(spark, data_dir), k, min_games)


def dashboard_price_rating(
    spark: SparkSession,
    data_dir: str,
    price_range: Sequence[float] = DEFAULT_PRICE_RANGE,
    genres: Sequence[str] = (),
) -> DataFrame:
    """Return the mean rating and box plot statistics per price tier for the price-versus-rating page."""
    return prices.price_rating(
        prices.selected_games(_rows(spark, data_dir), price_range, genres)
    )


def dashboard_competitor_tiers(
    spark: SparkSession,
    data_dir: str,
    price_range: Sequence[float] = DEFAULT_PRICE_RANGE,
    genres: Sequence[str] = (),
) -> DataFrame:
    """Return the game count, price statistics and mean rating per price tier for the competitor page."""
    return prices.competitor_tiers(
        prices.selected_games(_rows(spark, data_dir), price_range, genres)
    )


def dashboard_price_strategy(
    spark: SparkSession,
    data_dir: str,
    price_range: Sequence[float] = DEFAULT_PRICE_RANGE,
    genres: Sequence[str] = (),
) -> DataFrame:
    """Return price statistics, the share of free games and the recommended strategy, overall and per genre."""
    return prices.price_strategy(
        prices.selected_games(_rows(spark, data_dir), price_range, genres)
    )


def dashboard_price_histogram(
    spark: SparkSession,
    data_dir: str,
    price_range: Sequence[float] = DEFAULT_PRICE_RANGE,
    genres: Sequence[str] = (),
    bins: int = 20,
) -> DataFrame:
    """Return an equal-width histogram of the selected games' prices in yen for the price distribution page."""
    return prices.yen_histogram(
        prices.selected_games(_rows(spark, data_dir), price_range, genres), bins
    )


def newest_games_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 1000,
    price_range: Sequence[float] = DEFAULT_PRICE_RANGE,
) -> DataFrame:
    """Write the summary, genre, price and preview tables for the newest games, and return the summary."""
    games = materialize(newest.get_latest_games(read_games(spark, data_dir), count))
    selections = newest.build_selections(games, price_range)
    writes = replace(
        newest_headlines=newest.headlines(selections),
        newest_genres=newest.get_top_genres(selections),
        newest_price_bands=newest.count_by_price_band(selections),
        newest_paid_prices=newest.paid_price_range(selections),
        newest_preview=newest.build_preview(games),
    )
    return Warehouse(spark, output_dir).save(*writes)["newest_headlines"]


def newest_games_summary(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Return the total count, mean price, free game count and mean rating for the newest games."""
    return newest.summary(newest.get_latest_games(read_games(spark, data_dir), count))


def _read_standalone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_standalone_entries(read_standalone(spark, data_dir))


def standalone_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the standalone dashboard's summary metrics and top genres for each release year."""
    files = materialize(read_standalone(spark, data_dir))
    Warehouse(spark, output_dir).save(*build_reject_writes(standalone_files=files))
    return standalone.yearly_overview(explode_standalone_entries(files))


def publish_standalone_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_range: Sequence[float] = (5, 20),
    year_range: Sequence[int] = (2020, 2024),
) -> DataFrame:
    """Build every standalone dashboard tab for ``all`` entries and for those ``filtered`` by price and year.

    Writes the tabs as ``standalone_*`` tables and returns their key metrics.
    """
    files = materialize(read_standalone(spark, data_dir))
    entries = materialize_as_table(
        standalone.filter_displayable_entries(explode_standalone_entries(files))
    )

    def build_tables(selection: str) -> dict[str, DataFrame]:
        return standalone.build_dashboard_tables(
            entries
            if selection == "all"
            else standalone.within(entries, price_range, year_range)
        )

    warehouse = Warehouse(spark, output_dir)
    reject_writes = build_reject_writes(standalone_files=files)
    return standalone.extract_key_metrics(
        _publish_dashboard(
            warehouse,
            "standalone",
            "selection",
            ["all", "filtered"],
            build_tables,
            reject_writes,
        )
    )


def standalone_period_overview(
    spark: SparkSession, data_dir: str, first_year: int = 1, last_year: int = 9999
) -> DataFrame:
    """Return the standalone dashboard's summary metrics for a range of release years (all years by default)."""
    return standalone.period_overview(
        _read_standalone_entries(spark, data_dir), first_year, last_year
    )


def standalone_top_games(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the standalone dashboard's top ``k`` games by score, by review count and by price."""
    return standalone.top_games(_read_standalone_entries(spark, data_dir), k)


def standalone_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution and median review count per price range, under two binning schemes."""
    return standalone.price_effect(_read_standalone_entries(spark, data_dir))


def standalone_review_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of review scores (equal-width bins) and review counts (power-of-two bins)."""
    return standalone.review_histograms(_read_standalone_entries(spark, data_dir))


def standalone_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Return an equal-width price histogram of paid games, with total and successful game counts per bin."""
    return standalone.price_histogram(_read_standalone_entries(spark, data_dir), bins)
