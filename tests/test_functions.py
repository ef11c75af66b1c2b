"""Tests for the shared column functions on hand-computed boundary values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ludolens.functions import dates, indie, numbers, platforms, pricing, ratings, text
from tests.support import evaluate, create_dataframe

REVIEWS_SCHEMA = "positive_reviews int, negative_reviews int, total_reviews int"
ARRAYS_SCHEMA = (
    "genres array<string>, developers array<string>, publishers array<string>"
)
PLATFORM_FLAGS_SCHEMA = (
    "platforms_windows boolean, platforms_mac boolean, platforms_linux boolean"
)


def test_parses_complete_dates_in_all_supported_formats(spark):
    inputs = [
        "Mar 7, 2018",
        "07 MAR, 2018",
        "2018-03-07",
        "2018-03-7",
        "3/7/2018",
        "03/07/2018",
        "  7 mar, 2018 ",
    ]
    assert set(
        evaluate(spark, dates.parse_release_date("text"), "text string", inputs)
    ) == {date(2018, 3, 7)}


def test_partial_invalid_and_unsupported_dates_are_null(spark):
    partial = [None, "", "2019", "Feb 2016", "Q1 2026", "Coming soon", "3/7/18"]
    invalid = ["Feb 29, 2019", "31/12/2019", "2019-13-01", "1/1/0000"]
    unsupported = [
        "7 Okt, 2018",
        "March 7, 2018",
        "\t2018-03-07",
        "2018-03-07\n",
        "3 Mar, 2021 (preview)",
    ]
    parsed = evaluate(
        spark,
        dates.parse_release_date("text"),
        "text string",
        partial + invalid + unsupported,
    )
    assert set(parsed) == {None}


def test_subtract_one_month_preserves_utc_time_and_clamps_to_month_end(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    month_earlier = dates.subtract_one_month(
        dates.timestamp_literal("2025-03-31T01:30:00")
    )
    assert (
        spark.range(1)
        .select(month_earlier == dates.timestamp_literal("2025-02-28T01:30:00"))
        .first()[0]
    )


def test_parses_large_integer_serialised_as_json_float(spark):
    parsed = numbers.whole_number(F.from_json("body", "number string")["number"])
    assert evaluate(spark, parsed, "body string", ['{"number": 12345678.0}']) == [
        12345678
    ]


def test_parses_only_plain_numeric_strings(spark):
    inputs = ["749", "-749.0", "9.99", "N/A", "1,204", "", " 7", "NaN", "9" * 20, None]
    assert (
        evaluate(spark, numbers.whole_number("text"), "text string", inputs)
        == [749, -749] + [None] * 8
    )
    decimals = evaluate(spark, numbers.parse_decimal("text"), "text string", inputs)
    assert decimals == [749.0, -749.0, 9.99] + [None] * 5 + [1e20, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(x, -2.0 * x) for x in range(10)], pytest.approx(-1)),
        ([(x, 1.0 * x) for x in range(9)] + [(9, None)], None),
        ([(x, 0.1) for x in range(20)], None),
    ],
    ids=["linear", "too few complete pairs", "constant side"],
)
def test_correlation(spark, pairs, expected):
    assert (
        create_dataframe(spark, "x int, y double", pairs)
        .agg(numbers.pearson_correlation("x", "y"))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (pricing.MARKET_BANDS, [0, 1, 1, 2, 2, 3, 4, 4, 4]),
        (pricing.VIEW_CATEGORIES, [0, 1, 1, 2, 2, 3, 4, 4, 4]),
        (pricing.DASHBOARD_TIERS, [0, 1, 1, 1, 2, 2, 3, 4, 4]),
        (pricing.TREND_RANGES, [0, 1, 1, 1, 2, 3, 4, 5, 5]),
    ],
)
def test_price_bands_handle_boundaries_and_map_null_to_top_band(spark, bands, expected):
    cents = [0, -1, 499, 500, 501, 1500, 3000, 3001, None]
    assert evaluate(spark, bands.label("cents"), "cents int", cents) == [
        bands.labels[index] for index in expected
    ]


def test_effective_price_is_zero_for_free_games(spark):
    rows = [(True, 999), (True, None), (False, None), (None, 999)]
    assert evaluate(
        spark, pricing.effective_price_cents(), "is_free boolean, price_final int", rows
    ) == [0, 0, None, 999]


@pytest.mark.parametrize(
    ("rating", "expected"),
    [
        (ratings.rating_of_total, [0.3, None, None, 1.0, None]),
        (ratings.rating_of_sum, [0.75, None, None, None, None]),
        (ratings.rating_or_zero, [0.75, 0.0, 0.0, None, None]),
        (ratings.filled_rating, [0.75, None, None, 1.0, None]),
        (ratings.displayed_percent, [75.0, 75.0, 75.0, 100.0, 75.0]),
        (ratings.smoothed_percent, [60.0, 0.0, None, None, 200.0]),
    ],
)
def test_ratings_differ_on_missing_and_inconsistent_counts(spark, rating, expected):
    rows = [(3, 1, 10), (0, 0, 0), (None, None, None), (7, None, 7), (2, -2, -1)]
    assert evaluate(spark, rating(), REVIEWS_SCHEMA, rows) == expected


def test_review_sum_avoids_int32_overflow(spark):
    assert evaluate(
        spark, ratings.review_sum(), REVIEWS_SCHEMA, [(2**31 - 1, 2**31 - 1, 0)]
    ) == [2**32 - 2]


def test_success_requires_minimum_rating_and_review_count(spark):
    rows = [(52, 13, 0), (52, 14, 0), (50, 0, 0), (49, 0, 0)]
    assert evaluate(spark, ratings.SUCCESSFUL.reached(), REVIEWS_SCHEMA, rows) == [
        True,
        False,
        True,
        False,
    ]


INDIE_CASES = {
    "exact": (["Action", "Indie"], None, None),
    "lower case": (["indie"], ["A"], ["B"]),
    "within a genre": ([None, "Indie Arcade"], None, None),
    "across two genres": (["Ind", "ie"], None, None),
    "self-published": (["Action"], ["A", None], [None, "A", "A"]),
    "self-published without genres": (None, ["A"], ["A"]),
    "nobody named": ([], [], []),
    "three developers": (["Action"], ["A", "A", "A"], ["A"]),
}


@pytest.mark.parametrize(
    ("definition", "expected"),
    [
        (indie.by_exact_genre, ["exact"]),
        (indie.by_either_case, ["exact", "lower case"]),
        (indie.by_substring, ["exact", "within a genre"]),
        (
            indie.by_analysis,
            ["exact", "within a genre", "self-published", "nobody named"],
        ),
        (
            indie.by_migration,
            ["exact", "self-published", "self-published without genres"],
        ),
    ],
)
def test_indie_definitions(spark, definition, expected):
    assert evaluate(spark, definition(), ARRAYS_SCHEMA, INDIE_CASES.values()) == [
        case in expected for case in INDIE_CASES
    ]


def test_platform_counts_and_strategies(spark):
    rows = [
        (True, None, None),
        (True, True, False),
        (False, True, True),
        (True, True, True),
        (False, True, False),
    ]
    assert evaluate(spark, platforms.platform_count(), PLATFORM_FLAGS_SCHEMA, rows) == [
        1,
        2,
        2,
        3,
        1,
    ]
    assert evaluate(
        spark, platforms.known_platform_count(), PLATFORM_FLAGS_SCHEMA, rows
    ) == [None, 2, 2, 3, 1]
    strategies = [
        "Windows Only",
        "Windows + Mac",
        "Multi-Platform",
        "Multi-Platform",
        None,
    ]
    assert (
        evaluate(spark, platforms.platform_strategy(), PLATFORM_FLAGS_SCHEMA, rows)
        == strategies
    )


def test_keywords_match_literally_as_substrings_or_whole_words(spark):
    names = ["Team North", "EA Sports", "axb", "A.B", None]
    substring_match, word_match = (
        text.contains_keyword("name", ["ea", "a.b"], whole_words)
        for whole_words in (False, True)
    )
    assert evaluate(spark, substring_match, "name string", names) == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert evaluate(spark, word_match, "name string", names) == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_trim_removes_leading_and_trailing_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\n"
    assert evaluate(spark, text.trim_white_space("name"), "name string", [padded]) == [
        "a b"
    ]
