"""DuckDB reference queries for the normalisation jobs."""

from ludolens.plans.shared_sql import (
    EXACT_INDIE,
    EXPORT_ENTRIES,
    KNOWN_PLATFORMS,
    LINK_COUNTS,
    MIGRATION_INDIE,
    PAID_PRICE_TIER,
    YEN_LABELS,
    count_where,
    links,
    release_date,
)

BUILD_GAMES_NORMALIZED = f"""
SELECT app_id, name, type, is_free, price_final, total_reviews, release_date_text,
    {release_date("release_date_text")} AS release_date, {MIGRATION_INDIE} AS is_indie, created_at
FROM games"""

BUILD_NAME_DIMENSIONS = f"""
WITH {links("games")}
SELECT dimension, name, id,
    CASE WHEN dimension = 'developers' THEN major_developer IS NOT true END AS is_indie,
    CASE WHEN dimension = 'publishers' THEN major_publisher IS true END AS is_major
FROM names LEFT JOIN major_companies USING (name)"""

BUILD_GAME_BRIDGES = f"""
WITH {links("games")}
SELECT dimension, app_id, id AS name_id,
    CASE WHEN dimension <> 'categories' THEN name IS NOT DISTINCT FROM head END AS is_primary
FROM links JOIN names USING (dimension, name)"""

MIGRATE_TO_NORMALIZED = f"""
WITH {links("games")}
SELECT 'games' AS table_name, count(*) AS row_count FROM games
UNION ALL SELECT 'games_normalized', count(*) FROM games
UNION ALL SELECT 'indie_games', count(*) FROM games WHERE {MIGRATION_INDIE}
UNION ALL {LINK_COUNTS}"""

INCREMENTAL_MIGRATION = f"""
WITH {links("games")},
runs AS (
    SELECT dimension, name, count(*) AS games,
        min(CASE WHEN created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END) AS first_run
    FROM links JOIN (SELECT app_id, created_at FROM games) USING (app_id) GROUP BY dimension, name)
SELECT dimension, name, row_number() OVER (PARTITION BY dimension ORDER BY first_run, name) AS id, first_run, games
FROM runs"""

REBUILD_INDIE_NORMALIZED = f"""
WITH indie AS (SELECT * FROM games WHERE type = 'game' AND {EXACT_INDIE}), {links("indie", "name IS NOT NULL")}
SELECT dimension, app_id, id AS name_id, name FROM links JOIN names USING (dimension, name)"""

REFRESH_NORMALIZED_GAMES = f"""
WITH {EXPORT_ENTRIES}
SELECT app_id, 'updated' AS action, games.name, older.type, older.is_free, older.price_final,
    games.positive_reviews, games.negative_reviews, games.total_reviews
FROM games JOIN first_exported AS older USING (app_id)
UNION ALL SELECT app_id, 'inserted', name, type, is_free, price_final, positive_reviews, negative_reviews, total_reviews
FROM games ANTI JOIN first_exported USING (app_id)
UNION ALL SELECT app_id, 'unchanged', name, type, is_free, price_final, positive_reviews, negative_reviews,
    total_reviews
FROM first_exported ANTI JOIN games USING (app_id)"""

GAME_ANALYSIS_VIEW = f"""
SELECT app_id, name, price_final / 100 AS price_usd, {KNOWN_PLATFORMS} AS platform_count,
    CASE WHEN total_reviews > 0 THEN positive_reviews / total_reviews END AS rating, {MIGRATION_INDIE} AS is_indie,
    nullif(genres[1], '') AS primary_genre, nullif(developers[1], '') AS primary_developer,
    CASE WHEN developers[1] <> ''
        THEN developers[1] NOT IN (SELECT name FROM major_companies WHERE major_developer) END AS developer_is_indie,
    nullif(publishers[1], '') AS primary_publisher,
    {YEN_LABELS}[CASE WHEN is_free THEN 1 WHEN price_final < 500 THEN 2 WHEN price_final < 1500 THEN 3
        WHEN price_final < 3000 THEN 4 ELSE 5 END] AS price_category
FROM games WHERE type = 'game'"""

_GAME_METRICS = f"""count(*) AS game_count,
    {count_where(f"type = 'game' AND {MIGRATION_INDIE}")} AS indie_count,
    {count_where("type = 'game' AND is_free")} AS free_count,
    avg(price_final / 100) FILTER (WHERE type = 'game' AND NOT is_free) AS avg_price,
    avg(positive_reviews / nullif(total_reviews, 0)) FILTER (WHERE type = 'game' AND total_reviews > 0) AS avg_rating,
    avg(total_reviews) FILTER (WHERE type = 'game') AS avg_reviews"""

GENRE_AND_MARKET_STATS = f"""
SELECT 'genre' AS scope, genre, {_GAME_METRICS}
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM games) WHERE genre <> '' GROUP BY genre
UNION ALL SELECT 'market', '', {_GAME_METRICS} FROM games WHERE type = 'game'"""

ALPHABETICAL_GENRE_VIEW = f"""
SELECT app_id, name, price_final / 100 AS price_usd, total_reviews,
    positive_reviews / nullif(total_reviews, 0) AS rating,
    coalesce(list_min(list_filter(genres, lambda genre: genre <> '')), 'Unknown') AS primary_genre,
    {YEN_LABELS}[CASE WHEN price_final = 0 THEN 1 ELSE {PAID_PRICE_TIER} END] AS price_category
FROM games"""

ALPHABETICAL_GENRE_LEADERS = f"""
SELECT primary_genre, count(*) AS games, avg(rating) AS avg_rating, avg(price_usd) AS avg_price,
    (row_number() OVER (ORDER BY count(*) DESC, primary_genre))::INT AS place
FROM ({ALPHABETICAL_GENRE_VIEW}) WHERE rating IS NOT NULL GROUP BY primary_genre QUALIFY place <= 10"""
