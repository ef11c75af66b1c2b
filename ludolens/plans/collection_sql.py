"""DuckDB SQL reference queries for the collection jobs."""

from ludolens.plans.shared_sql import (
    CLIENT_MAJOR_PUBLISHERS,
    DETAILS,
    LINK_COUNTS,
    LISTED_APPS,
    REVIEWS,
    any_matches,
    count_where,
    links,
    number,
)

# CTEs that compute the collection outcome for each candidate app.
OUTCOMES = f"""{LISTED_APPS}, {DETAILS},
outcomes AS (
    SELECT app_id, CASE WHEN app_id IN (SELECT app_id FROM games) THEN 'existing' WHEN is_indie THEN 'collected'
        WHEN NOT is_indie THEN 'not_indie' ELSE 'no_details' END AS outcome
    FROM candidates LEFT JOIN latest_details USING (app_id))"""

SCREEN_APP_LIST = f"""
WITH {LISTED_APPS}
SELECT app_id, name, regexp_matches(lower(name), 'indie|independent|pixel|retro|adventure|casual|puzzle|platformer'
    || '|roguelike|survival|crafting|sandbox|exploration|story|narrative') AS likely_indie
FROM passing QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY list_id, position) = 1"""

CONFIRM_INDIE_CANDIDATES = f"""
WITH {LISTED_APPS}, {DETAILS},
shortlist AS (
    SELECT app_id FROM listed WHERE regexp_matches(
        lower(name), 'indie|independent|small|solo|pixel|retro|casual|adventure|puzzle|platformer|roguelike'))
SELECT app_id, rule <> 'major_publisher' AS is_indie, rule FROM (
    SELECT app_id, CASE
        WHEN {any_matches("genres", "indie|independent|casual|adventure")} THEN 'genre'
        WHEN {any_matches("categories", "indie")} THEN 'category'
        WHEN {any_matches("publishers", CLIENT_MAJOR_PUBLISHERS)} THEN 'major_publisher'
        ELSE 'default' END AS rule
    FROM latest_details SEMI JOIN shortlist USING (app_id))"""

CLASSIFY_INDIE_PAYLOADS = (
    f"WITH {DETAILS} SELECT app_id, is_indie, rule FROM latest_details"
)

FLATTEN_GAME_PAYLOADS = (
    f"WITH {DETAILS} SELECT * EXCLUDE (fetched_at, data, store_appid) FROM flat_details"
)

INGEST_REVIEW_PAYLOADS = f"""
WITH {REVIEWS}
SELECT fetch_id, app_id, fetched_at, total_positive, total_negative, total_reviews, review_score,
    coalesce(review_score_desc, '') AS review_score_desc,
    list_transform(listed_reviews[:10], lambda review: {number("review", "review_id")}) AS review_ids,
    list_transform(listed_reviews[:10], lambda review: review->>'$.review') AS review_texts
FROM reviews"""

COLLECT_NEW_GAMES = f"""
WITH {DETAILS}, {REVIEWS}
SELECT app_id, name, is_free, developers, publishers, genres, price_final,
    total_positive AS positive_reviews, total_negative AS negative_reviews, total_reviews
FROM latest_details LEFT JOIN latest_reviews USING (app_id)
WHERE is_indie AND app_id NOT IN (SELECT app_id FROM games)"""

COLLECT_AND_MIGRATE = f"""
WITH {OUTCOMES}, {REVIEWS},
added AS (SELECT * FROM latest_details JOIN outcomes USING (app_id) WHERE outcome = 'collected'),
catalogue AS (
    SELECT app_id, genres, developers, publishers, categories FROM games
    UNION ALL SELECT app_id, genres, developers, publishers, categories FROM added),
{links("catalogue")}
SELECT 'games' AS table_name, count(*) AS row_count FROM catalogue
UNION ALL SELECT 'game_reviews', count(*) + (SELECT count(*) FROM added JOIN latest_reviews USING (app_id))
    FROM game_reviews
UNION ALL SELECT 'games_normalized', count(*) FROM catalogue
UNION ALL {LINK_COUNTS}"""

COLLECTION_RUN_SUMMARY = f"""
WITH {OUTCOMES}, {REVIEWS}
SELECT count(*) AS processed, {count_where("outcome = 'existing'")} AS skipped_existing,
    {count_where("outcome = 'no_details'")} AS no_details, {count_where("outcome = 'not_indie'")} AS not_indie,
    {count_where("outcome = 'collected'")} AS collected,
    coalesce(collected / nullif(processed - skipped_existing, 0) * 100, 0) AS hit_rate,
    coalesce((list(app_id ORDER BY coalesce(total_reviews, 0) DESC, app_id)
        FILTER (WHERE outcome = 'collected'))[:5], []) AS top_app_ids
FROM outcomes LEFT JOIN latest_reviews USING (app_id)"""

UPSERT_GAMES = f"""
WITH {DETAILS}, {REVIEWS},
applied AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at, fetch_id) AS turn,
        count(*) OVER (PARTITION BY app_id) AS turns
    FROM details WHERE name IS NOT NULL),
origins AS (
    SELECT app_id, 'updated' AS action, type, price_final, created_at FROM games
    UNION ALL SELECT app_id, 'inserted', type, price_final, fetched_at FROM applied ANTI JOIN games USING (app_id)
        WHERE turn = 1)
SELECT app_id, action, name, origins.type, short_description, origins.price_final,
    total_positive AS positive_reviews, total_negative AS negative_reviews, total_reviews,
    created_at, applied.fetched_at AS updated_at
FROM applied JOIN origins USING (app_id) LEFT JOIN latest_reviews USING (app_id) WHERE turn = turns
UNION ALL
SELECT app_id, 'unchanged', name, type, short_description, price_final, positive_reviews, negative_reviews,
    total_reviews, created_at, updated_at
FROM games ANTI JOIN applied USING (app_id)"""

APPEND_REVIEW_SNAPSHOTS = f"""
WITH {REVIEWS}
SELECT fetch_id,
    (SELECT coalesce(max(id), 0) FROM game_reviews) + row_number() OVER (ORDER BY fetched_at, fetch_id) AS id,
    app_id, total_positive, total_negative, total_reviews, review_score, review_score_desc, fetched_at AS created_at
FROM reviews SEMI JOIN games USING (app_id)"""
