"""DuckDB SQL reference queries for the import and export jobs."""

from ludolens.plans.shared_sql import (
    DOCUMENT,
    EXACT_INDIE,
    EXPORT_ENTRIES,
    json_boolean,
    number,
    release_date,
    json_strings,
)

EXPORT_TOP_INDIE_JSON = f"""
SELECT app_id, (row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, app_id))::INT AS place,
    name, type, is_free, short_description, developers, publishers, price_final,
    platforms_windows, platforms_mac, platforms_linux, genres,
    positive_reviews, negative_reviews, total_reviews, created_at
FROM games WHERE type = 'game' AND {EXACT_INDIE} QUALIFY place <= 1000"""

LOAD_EXPORT_FILES = f"""
WITH {EXPORT_ENTRIES}
SELECT file_id, entry_no, app_id, name, price_final / 100 AS price_usd, positive_reviews, negative_reviews,
    positive_reviews + negative_reviews AS total_reviews,
    100 * positive_reviews / nullif(positive_reviews + negative_reviews + 1, 0) AS positive_percentage,
    estimated_owners, peak_ccu, {release_date("(entry->>'$.release_date_text')")} AS release_date
FROM exported"""

IMPORT_EXPORT_REPLACE_INDIE = f"""
WITH {EXPORT_ENTRIES}, kept AS (SELECT * FROM games WHERE NOT {EXACT_INDIE})
SELECT app_id, 'kept' AS origin, name, type, is_free, price_final, genres, positive_reviews, negative_reviews,
    total_reviews
FROM kept
UNION ALL
SELECT app_id, 'imported', name, type, is_free, price_final, genres, positive_reviews, negative_reviews, total_reviews
FROM first_exported ANTI JOIN kept USING (app_id)"""

IMPORT_GAME_DOCUMENTS = f"""
WITH {EXPORT_ENTRIES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_id, entry_no) - 1 AS position,
        coalesce(positive_reviews, 0) AS liked, liked + coalesce(negative_reviews, 0) AS total
    FROM exported),
documents AS (
    SELECT *, coalesce(app_id::VARCHAR, 'game_' || position) AS doc_id,
        abs(1000 * liked) // nullif(total, 0) AS tenths, 2 * (abs(1000 * liked) % nullif(total, 0)) AS twice_rest
    FROM numbered)
SELECT doc_id, app_id, coalesce(name, '') AS name, coalesce(type, 'game') AS type, coalesce(is_free, false) AS is_free,
    coalesce(price_final, 0) AS price_final, coalesce(price_final, 0) / 100 AS price_usd,
    liked AS positive_reviews, total - liked AS negative_reviews, total AS total_reviews,
    CASE WHEN total > 0 THEN sign(liked) * (tenths + (twice_rest + tenths % 2 > total)::INT) / 10 ELSE 0 END
        AS positive_percentage,
    coalesce(genres, []) AS genres,
    list_filter([CASE WHEN {json_boolean("entry", "platforms_windows")} THEN 'Windows' END,
        CASE WHEN {json_boolean("entry", "platforms_mac")} THEN 'Mac' END,
        CASE WHEN {json_boolean("entry", "platforms_linux")} THEN 'Linux' END], lambda item: item IS NOT NULL) AS platforms,
    coalesce(estimated_owners, 0) AS estimated_owners
FROM documents QUALIFY position = max(position) OVER (PARTITION BY doc_id)"""

LOAD_GAME_DOCUMENTS = f"""
WITH parsed AS (
    SELECT *, [{json_boolean("document", "platforms_windows")}, {json_boolean("document", "platforms_mac")},
        {json_boolean("document", "platforms_linux")}] AS flags
    FROM (SELECT doc_id, {DOCUMENT} AS document FROM game_documents))
SELECT doc_id, {number("document", "app_id")} AS app_id, document->>'$.name' AS name,
    coalesce(document->>'$.developers[0]', 'Unknown') AS primary_developer,
    coalesce(document->>'$.publishers[0]', 'Unknown') AS primary_publisher,
    coalesce(document->>'$.genres[0]', 'Unknown') AS primary_genre,
    CASE WHEN list_count(flags) > 0 THEN len(list_filter(flags, lambda item: item))
        ELSE coalesce(len({json_strings("document", "platforms")}), 1) END::INT AS platform_count
FROM parsed"""

COPY_GAMES_THROUGH_DATABASE = "SELECT * FROM games WHERE type = 'game'"
