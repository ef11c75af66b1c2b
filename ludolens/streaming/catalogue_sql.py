"""DuckDB SQL equivalents of the catalogue streams' final results."""

from ludolens.plans.shared_sql import DETAILS, REVIEWS, count_where

STREAM_COLLECT_GAMES = f"""
WITH {DETAILS}
SELECT app_id, fetch_id, fetched_at AS created_at, name, price_final
FROM details ANTI JOIN games USING (app_id) WHERE is_indie
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at, fetch_id) = 1"""

STREAM_REFRESH_REVIEW_TOTALS = f"""
WITH {REVIEWS}
SELECT app_id, true AS refreshed, total_positive AS positive_reviews, total_negative AS negative_reviews,
    total_reviews, fetched_at AS updated_at
FROM latest_reviews SEMI JOIN games USING (app_id)
UNION ALL SELECT app_id, false, positive_reviews, negative_reviews, total_reviews, updated_at
FROM games ANTI JOIN latest_reviews USING (app_id)"""

STREAM_CATALOGUE_FRESHNESS = f"""
WITH arrivals AS (
    SELECT created_at, timezone('UTC', created_at) AS created, max(timezone('UTC', created_at)) OVER () AS newest
    FROM games WHERE type = 'game')
SELECT count(*) AS total_games, min(created_at) AS oldest_record, max(created_at) AS newest_record,
    {count_where("created >= newest - INTERVAL 1 DAY")} AS last_day,
    {count_where("created >= newest - INTERVAL 7 DAY")} AS last_week,
    {count_where("created >= newest - INTERVAL 1 MONTH")} AS last_month, 10 * last_week < total_games AS few_recent
FROM arrivals"""
