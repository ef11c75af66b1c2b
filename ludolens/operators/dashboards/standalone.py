"""Metrics for the standalone dashboard, computed from its own data files."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.lists import coalesce_array
from ludolens.functions.logic import first_match, alias_columns, fill_null
from ludolens.functions.numbers import percent_where
from ludolens.operators.core.histogram import equal_width_histogram
from ludolens.operators.core.quantiles import aggregate_with_quantiles
from ludolens.operators.core.ranking import top_k_by_frequency, collect_by_rank, top_k
from ludolens.operators.core.reshape import explode_records, optional_struct, union_all
from ludolens.operators.market.trends import explode_genres
from ludolens.session import materialize

SUCCESS_SCORE = 85
SUCCESS_REVIEWS = 100
SCORE_BIN_WIDTH = 5
MEASURES = ("review_score", "total_reviews", "price")

# Price bin edges in USD for each scheme. Bins exclude the lower edge and include the upper edge.
PRICE_SCHEMES = {
    "dashboard": (0, 5, 10, 20, 50, 100),
    "documented": (0, 5, 15, 30, float("inf")),
}


def _is_success() -> Column:
    return (F.col("review_score") >= SUCCESS_SCORE) & (
        F.col("total_reviews") >= SUCCESS_REVIEWS
    )


def filter_displayable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with the valid price and release date that the dashboard filters need, and add ``release_year``."""
    valid_df = entries.filter((F.col("price") >= 0) & F.col("release_date").isNotNull())
    return valid_df.withColumn("release_year", F.year("release_date"))


def _kpi_aggregates() -> list[Column]:
    return alias_columns(
        games=F.count("*"),
        avg_price=F.avg("price"),
        total_reviews=fill_null(F.sum("total_reviews"), 0),
        avg_score=F.avg("review_score"),
        successful_games=F.count_if(_is_success()),
        success_rate=percent_where(_is_success()),
    )


def yearly_overview(entries: DataFrame) -> DataFrame:
    """Compute KPIs and the ten most frequent genres for each release year."""
    displayable_df = filter_displayable_entries(entries)
    ranked_genres_df = top_k_by_frequency(
        explode_genres(displayable_df), "genre", 10, per=["release_year"]
    )
    top_genres_df = ranked_genres_df.groupBy("release_year").agg(
        collect_by_rank("genre").alias("top_genres")
    )
    yearly_df = (
        displayable_df.groupBy("release_year")
        .agg(*_kpi_aggregates())
        .join(top_genres_df, "release_year", "left")
    )
    return yearly_df.withColumn("top_genres", coalesce_array("top_genres"))


def period_overview(entries: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute one row of KPIs for an inclusive range of release years."""
    return (
        filter_displayable_entries(entries)
        .filter(F.col("release_year").between(first_year, last_year))
        .agg(*_kpi_aggregates())
    )


def top_games(
    entries: DataFrame, k: int = 20, details: Sequence[str] = ("name", *MEASURES)
) -> DataFrame:
    """Return separate top-``k`` rankings by score, review count and price."""
    output_cols = ["file_id", "entry_no", *details]
    measure_structs = [
        optional_struct(
            F.col(name).isNotNull(), sort_by=name, value=F.col(name).cast("double")
        )
        for name in MEASURES
    ]
    ranked_df = top_k(
        explode_records(entries, measure_structs, output_cols),
        k,
        [F.desc("value"), "file_id", "entry_no"],
        per=["sort_by"],
    )
    return ranked_df.select("sort_by", "place", *output_cols)


def price_effect(entries: DataFrame) -> DataFrame:
    """Compute the score distribution and median review count for each scheme and price bin."""
    price = F.col("price")

    def assign_price_bin(scheme: str, edges: tuple[float, ...]) -> Column:
        lower_edge = first_match(
            (lower, price <= upper) for lower, upper in pairwise(edges)
        )
        return optional_struct(
            (price > edges[0]) & (price <= edges[-1]),
            scheme=scheme,
            lower_edge=lower_edge,
        )

    # Materialize first so the files are parsed only once for the aggregates and both sets of quantiles.
    scored_df = materialize(
        entries.select("price", "review_score", "total_reviews")
    ).dropna()
    binned_df = explode_records(
        scored_df,
        [assign_price_bin(*scheme) for scheme in PRICE_SCHEMES.items()],
        scored_df.columns,
    )
    aggregates = alias_columns(
        games=F.count("*"),
        avg_score=F.avg("review_score"),
        min_score=F.min("review_score"),
        max_score=F.max("review_score"),
    )
    group_keys = ["scheme", "lower_edge"]
    quartiles = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}
    bin_stats_df = aggregate_with_quantiles(
        binned_df,
        group_keys,
        aggregates,
        review_score=quartiles,
        total_reviews={"median_reviews": 0.5},
    )
    return bin_stats_df.select(
        *group_keys,
        "games",
        "avg_score",
        "min_score",
        *quartiles,
        "max_score",
        "median_reviews"
    )


def review_histograms(entries: DataFrame) -> DataFrame:
    """Build histograms of review scores (fixed-width bins) and review counts (power-of-two bins)."""
    score = F.col("review_score")
    reviews = F.col("total_reviews")
    score_edge = F.floor(score / SCORE_BIN_WIDTH) * SCORE_BIN_WIDTH
    # Use the highest set bit to avoid the rounding error of a floating-point logarithm.
    power_of_two = F.expr("shiftleft(1L, length(bin(total_reviews)) - 1)")
    bins = [
        optional_struct(
            score > 0,
            measure="review_score",
            lower_edge=score_edge,
            upper_edge=score_edge + SCORE_BIN_WIDTH,
        ),
        optional_struct(
            reviews > 0,
            measure="total_reviews",
            lower_edge=power_of_two,
            upper_edge=power_of_two * 2,
        ),
    ]
    return (
        explode_records(entries, bins)
        .groupBy("measure", "lower_edge", "upper_edge")
        .agg(F.count("*").alias("games"))
    )


def price_histogram(entries: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count total and successful paid entries in equal-width USD price bins."""
    paid_df = materialize(
        entries.select("price", _is_success().alias("successful"))
    ).filter(F.col("price") > 0)
    histogram_df = equal_width_histogram(
        paid_df,
        "price",
        num_bins,
        games=F.lit(True),
        successful_games=F.col("successful"),
    )
    return histogram_df.withColumnsRenamed({"lower": "lower_usd", "upper": "upper_usd"})


def within(
    displayable_entries: DataFrame,
    price_range: Sequence[float],
    year_range: Sequence[int],
) -> DataFrame:
    """Filter displayable entries by inclusive USD price and release year ranges."""
    return displayable_entries.filter(
        F.col("price").between(*price_range)
        & F.col("release_year").between(*year_range)
    )


def build_dashboard_tables(entries: DataFrame) -> dict[str, DataFrame]:
    """Build all dashboard tables for one selection of entries. An empty selection yields empty tables."""
    return {
        "headlines": entries.agg(*_kpi_aggregates()).filter("games > 0"),
        "genres": top_k_by_frequency(explode_genres(entries), "genre", 10),
        "price_ranges": price_effect(entries)
        .filter(F.col("scheme") == "dashboard")
        .drop("scheme"),
        "price_histogram": price_histogram(entries),
        "review_histograms": review_histograms(entries),
        "top_games": top_games(entries, details=("name", *MEASURES, "release_date")),
    }


def extract_key_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract the main ``value`` per ``selection``, ``section`` and ``item`` from ``build_dashboard_tables`` output."""

    def select_section(
        table_name: str, section: Column | str, item: Column | str, value_col: str
    ) -> DataFrame:
        metric_cols = alias_columns(
            section=F.lit(section),
            item=F.lit(item).cast("string"),
            value=F.col(value_col).cast("double"),
        )
        return tables[table_name].select("selection", *metric_cols)

    kpi_cols = tables["headlines"].drop("selection").columns
    return union_all(
        [
            *(select_section("headlines", "overview", kpi, kpi) for kpi in kpi_cols),
            select_section("genres", "genre", F.col("genre"), "games"),
            select_section(
                "price_ranges", "price_range", F.col("lower_edge"), "median_score"
            ),
            select_section(
                "review_histograms", F.col("measure"), F.col("lower_edge"), "games"
            ),
            select_section(
                "top_games",
                F.concat(F.lit("top_"), "sort_by"),
                F.concat_ws(":", "file_id", "entry_no"),
                "place",
            ),
        ]
    )
