"""Tests that the JSON readers keep all valid entries and reject invalid bodies.

The malformed bodies are synthetic test data.
"""

import json

import pytest

from ludolens.functions.numbers import whole_number
from ludolens.plans import inputs, quality
from ludolens.sources.app_lists import explode_app_entries
from ludolens.sources.exports import explode_export_entries
from ludolens.sources.standalone import explode_standalone_entries
from tests.support import START, evaluate, make_response, collect_sorted_rows

# A number, a string, a JSON-encoded entry, an array and a null.
NON_OBJECT_ENTRIES = [5, "text", '{"name": "Fake"}', [{"name": "Nested"}], None]
INVALID_SUFFIXES = [',"x":1', "]", "}", ',"_closed":true}', " 1", ",1", '],"x":[1']


def with_non_object_entries(first, last):
    return [first, *NON_OBJECT_ENTRIES, last]


def with_invalid_suffixes(document):
    """Return (index, body) pairs: the valid JSON body, then one malformed body per invalid suffix."""
    return list(
        enumerate(
            json.dumps(document) + suffix for suffix in [" \n", *INVALID_SUFFIXES]
        )
    )


def assert_only_first_is_valid(parsed_df, key_col):
    assert [
        error for _, error in collect_sorted_rows(parsed_df, key_col, "problem")
    ] == [None] + ["invalid_json"] * len(INVALID_SUFFIXES)


ENTRIES = with_non_object_entries(
    {"app_id": 2**62 + 1, "name": "A", "is_free": "maybe"}, {"app_id": "7", "name": "B"}
)
EXPECTED = [
    (1, 2**62 + 1, "A"),
    *((entry_no, None, None) for entry_no in range(2, 7)),
    (7, 7, "B"),
]


@pytest.mark.parametrize(
    "document", [ENTRIES, {"games": ENTRIES, "export_info": 3}], ids=["bare", "wrapped"]
)
def test_exports(spark, tables, document):
    data_dir = tables(
        export_files=[
            {"file_id": file_id, "written_at": START, "body": body}
            for file_id, body in with_invalid_suffixes(document)
        ]
    )
    files_df = inputs.read_exports(spark, data_dir)
    assert_only_first_is_valid(files_df, "file_id")
    assert (
        collect_sorted_rows(
            explode_export_entries(files_df), "entry_no", "app_id", "name"
        )
        == EXPECTED
    )
    audit_df = quality.audit_export_entries(spark, data_dir)
    assert ("app_id", 1, 1, 5) in collect_sorted_rows(
        audit_df, "field", "numbers", "numeric_texts", "missing"
    )


def test_standalone_files(spark, tables):
    data_dir = tables(
        standalone_files=[
            {"file_id": file_id, "body": body}
            for file_id, body in with_invalid_suffixes(ENTRIES)
        ]
    )
    files_df = inputs.read_standalone(spark, data_dir)
    assert_only_first_is_valid(files_df, "file_id")
    assert (
        collect_sorted_rows(
            explode_standalone_entries(files_df), "entry_no", "app_id", "name"
        )
        == EXPECTED
    )


def test_app_lists(spark, tables):
    bodies = with_invalid_suffixes(
        {
            "applist": {
                "apps": with_non_object_entries(
                    {"appid": 1, "name": "A"}, {"appid": 2, "name": "B"}
                )
            }
        }
    )
    pages_df = inputs.read_pages(
        spark,
        tables(
            app_lists=[{"list_id": list_id, "body": body} for list_id, body in bodies]
        ),
    )
    assert_only_first_is_valid(pages_df, "list_id")
    assert collect_sorted_rows(
        explode_app_entries(pages_df).filter("name != ''"), "position", "app_id", "name"
    ) == [(0, 1, "A"), (6, 2, "B")]


def test_details(spark, tables):
    data = {
        "genres": with_non_object_entries(
            {"description": "Indie"}, {"description": "RPG"}
        ),
        "name": "A",
        "categories": 3,
    }
    bodies = with_invalid_suffixes({"1": {"data": data, "success": True}})
    details_df = inputs.read_details(
        spark,
        tables(
            detail_payloads=[
                make_response(fetch_id, 1, body) for fetch_id, body in bodies
            ]
        ),
    )
    assert_only_first_is_valid(details_df, "fetch_id")
    valid_df = details_df.filter("problem IS NULL")
    assert collect_sorted_rows(valid_df, "name", "genres", "categories") == [
        ("A", ["Indie", *[None] * 5, "RPG"], [])
    ]


def test_reviews(spark, tables):
    review_entries = with_non_object_entries({"review": "Good"}, {"review": "Bad"})
    bodies = with_invalid_suffixes(
        {
            "reviews": review_entries,
            "success": 1,
            "query_summary": {"total_positive": 3},
        }
    )
    reviews_df = inputs.read_reviews(
        spark,
        tables(
            review_payloads=[
                make_response(fetch_id, 1, body) for fetch_id, body in bodies
            ]
        ),
    )
    assert_only_first_is_valid(reviews_df, "fetch_id")
    valid_df = reviews_df.filter("problem IS NULL")
    assert collect_sorted_rows(valid_df, "total_positive", "reviews.review") == [
        (3, ["Good", *[None] * 5, "Bad"])
    ]


def test_documents(spark, tables):
    bodies = with_invalid_suffixes({"genres": ["Indie", 5], "is_free": [], "name": "A"})
    documents_df = inputs.read_documents(
        spark,
        tables(
            game_documents=[
                {"doc_id": str(doc_id), "body": body} for doc_id, body in bodies
            ]
        ),
    )
    assert_only_first_is_valid(documents_df, "doc_id")
    assert collect_sorted_rows(
        documents_df.dropna(subset="name"), "doc_id", "genres", "is_free"
    ) == [("0", ["Indie", "5"], None)]


def test_whole_number_accepts_scientific_notation_only_for_integers(spark):
    assert evaluate(
        spark, whole_number("text"), "text string", ["1.25E1", "1.25E2", "2.0E7"]
    ) == [None, 125, 2 * 10**7]
