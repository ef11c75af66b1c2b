"""Parsers for the store's app details and review responses.

Both parsers keep every response and record any rejection reason in ``problem``. Numeric fields are declared
as strings because the store sends some of them as text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.lists import coalesce_array
from ludolens.functions.logic import first_match, is_true, alias_columns, fill_null
from ludolens.functions.numbers import whole_number
from ludolens.functions.platforms import PLATFORMS
from ludolens.sources.json_bodies import parse_json

# Responses for the same app are applied in this order.
FETCH_ORDER = ("fetched_at", "fetch_id")

# The app ID key is named after each store, so it is configurable through a session setting.
ID_KEY_SETTING = "spark.ludolens.detailsIdKey"
DEFAULT_ID_KEY = "store_appid"

DETAILS_BODY_SCHEMA = """map<string, struct<success: boolean, data: struct<
    `{id_key}`: string, name: string, type: string, is_free: boolean,
    detailed_description: string, short_description: string,
    developers: array<string>, publishers: array<string>,
    price_overview: struct<currency: string, initial: string, final: string, discount_percent: string>,
    release_date: struct<coming_soon: boolean, date: string>,
    platforms: struct<windows: boolean, mac: boolean, linux: boolean>,
    genres: array<struct<description: string>>, categories: array<struct<description: string>>>>>"""

SUMMARY_FIELDS = """
    success: string,
    query_summary: struct<
        total_positive: string, total_negative: string, total_reviews: string,
        review_score: string, review_score_desc: string>"""
REVIEW_TEXTS_FIELD = (
    "reviews: array<struct<review_id: string, review: string, voted_up: boolean>>"
)


def parse_app_details(payloads: DataFrame) -> DataFrame:
    """Flatten details responses into the catalogue's columns, with ``store_appid`` and the raw ``price_overview``."""
    id_key = payloads.sparkSession.conf.get(ID_KEY_SETTING, DEFAULT_ID_KEY)
    entry = F.when(F.size("document") == 1, F.get(F.map_values("document"), 0))
    data = F.col("data")
    # Data containing only undeclared keys looks empty, so count the raw keys of the few responses without a name.
    raw_data = F.get(
        F.map_values(
            F.from_json("body", "map<string, struct<data: map<string, string>>>")
        ),
        0,
    )["data"]
    has_data = data.isNotNull() & (data["name"].isNotNull() | (F.size(raw_data) > 0))
    price = data["price_overview"]
    release = data["release_date"]
    return (
        parse_json(payloads, DETAILS_BODY_SCHEMA.format(id_key=id_key))
        .withColumns({"accepted": entry["success"], "data": entry["data"]})
        .select(
            "fetch_id",
            "app_id",
            "fetched_at",
            *alias_columns(
                problem=_classify_response_error(F.col("accepted"), has_data),
                store_appid=whole_number(data[id_key]),
                price_overview=price,
                name=data["name"],
                type=data["type"],
                is_free=is_true(data["is_free"]),
                detailed_description=data["detailed_description"],
                short_description=data["short_description"],
                developers=coalesce_array(data["developers"]),
                publishers=coalesce_array(data["publishers"]),
                price_currency=price["currency"],
                price_initial=whole_number(price["initial"]),
                price_final=whole_number(price["final"]),
                price_discount_percent=whole_number(price["discount_percent"]),
                release_date_text=release["date"],
                release_date_coming_soon=is_true(release["coming_soon"]),
                **{
                    flag: is_true(data["platforms"][platform])
                    for platform, flag in PLATFORMS.items()
                },
                genres=coalesce_array(data["genres"]["description"]),
                categories=coalesce_array(data["categories"]["description"]),
            ),
        )
    )


def parse_reviews(payloads: DataFrame, with_texts: bool = True) -> DataFrame:
    """Parse review summaries, defaulting missing numbers to 0. Include the raw ``reviews`` if ``with_texts`` is set."""
    fields = f"{SUMMARY_FIELDS}, {REVIEW_TEXTS_FIELD}" if with_texts else SUMMARY_FIELDS
    text_columns = (
        alias_columns(reviews=coalesce_array("document.reviews")) if with_texts else []
    )
    summary = F.col("document.query_summary")
    raw_summary = F.from_json("body", "query_summary map<string, string>")[
        "query_summary"
    ]
    has_summary = summary.isNotNull() & (
        summary["total_positive"].isNotNull() | (F.size(raw_summary) > 0)
    )
    count_fields = ("total_positive", "total_negative", "total_reviews")
    return parse_json(payloads, f"struct<{fields}>").select(
        "fetch_id",
        "app_id",
        "fetched_at",
        *alias_columns(
            problem=_classify_response_error(
                whole_number("document.success") == 1, has_summary
            ),
            **{
                name: fill_null(whole_number(summary[name]), 0) for name in count_fields
            },
            review_score=fill_null(
                whole_number(summary["review_score"]).try_cast("int"), 0
            ),
            review_score_desc=summary["review_score_desc"],
        ),
        *text_columns,
    )


def _classify_response_error(is_success: Column, has_content: Column) -> Column:
    return first_match(
        [
            ("failed_call", ~F.col("http_status").eqNullSafe(200)),
            ("invalid_json", ~F.col("valid_json")),
            ("refused", ~is_true(is_success)),
            ("no_content", ~is_true(has_content)),
        ]
    )
