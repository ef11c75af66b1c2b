"""DuckDB reference queries for the rows scored by the ML jobs, including labels but not predictions."""

from ludolens.plans.shared_sql import (
    ANALYSIS_ROWS,
    DOCUMENT,
    REVIEWS,
    json_array,
    json_boolean,
    number,
)

SCORED_GAMES = f"""
WITH {ANALYSIS_ROWS}
SELECT app_id, app_id % 5 = 0 AS held_out,
    CASE WHEN review_sum >= 10 THEN positive_reviews >= 50 AND sum_rating >= 0.8 END AS successful
FROM analysed"""

SCORED_REVIEWS = f"""
WITH {REVIEWS},
items AS (SELECT *, unnest(listed_reviews) AS item, generate_subscripts(listed_reviews, 1) AS position FROM reviews)
SELECT {number("item", "review_id")} AS review_id, app_id, review_id % 5 = 0 AS held_out,
    {json_boolean("item", "voted_up")} AS voted_up
FROM items WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, fetch_id DESC, position) = 1"""

SCORED_ENTRIES = f"""
WITH files AS (
    SELECT file_id, {json_array("document")} AS entries FROM (SELECT *, {DOCUMENT} AS document FROM standalone_files)),
entries AS (SELECT file_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry FROM files)
SELECT file_id, entry_no, coalesce(({number("entry", "app_id")}) % 5 = 0, true) AS held_out,
    nullif(greatest({number("entry", "estimated_owners")}, 0), 0) AS owners
FROM entries"""
