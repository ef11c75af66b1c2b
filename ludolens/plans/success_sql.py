"""DuckDB SQL reference queries for the success jobs."""

from ludolens.plans.shared_sql import (
    ANALYSIS_ROWS,
    PRICE_RANGE_LABELS,
    correlation,
    count_where,
    percent_where,
)

_LABELLED_GAMES = f"""{ANALYSIS_ROWS},
judged AS (
    SELECT *, positive_reviews >= 50 AND sum_rating >= 0.8 AS successful
    FROM analysed WHERE has_indie_genre AND review_sum >= 10)"""
_SUCCESS_METRICS = f"""count(*) AS total_games, {count_where("successful")} AS successful_games,
    {percent_where("successful")} AS success_rate, avg(sum_rating) AS avg_rating,
    coalesce(avg(price_final / 100), 0) AS avg_price"""
_RATED_GAMES = f"""{ANALYSIS_ROWS},
rated AS (
    SELECT *, positive_reviews / total_reviews AS rating, rating >= 0.8 OR total_reviews >= 1000 AS successful,
        rating >= 0.8 AND total_reviews <= 200 AS niche
    FROM analysed WHERE total_reviews > 0 AND positive_reviews IS NOT NULL)"""

SUCCESS_TIERS = f"""
WITH {ANALYSIS_ROWS},
tiered AS (
    SELECT *, CASE WHEN sum_rating >= 0.9 AND positive_reviews >= 100 THEN 1
        WHEN sum_rating >= 0.8 AND positive_reviews >= 50 THEN 2
        WHEN sum_rating >= 0.7 AND positive_reviews >= 20 THEN 3 ELSE 4 END AS tier_order
    FROM analysed WHERE review_sum >= 10)
SELECT ['Highly Successful', 'Successful', 'Moderately Successful', 'Below Average'][tier_order] AS success_tier,
    tier_order, count(*) AS game_count, coalesce(avg(price_final / 100), 0) AS avg_price,
    avg(platforms) AS avg_platforms, {percent_where("has_indie_genre")} AS indie_ratio, avg(sum_rating) AS avg_rating
FROM tiered GROUP BY tier_order"""

PRICE_TIER_SUCCESS = f"""
WITH {_LABELLED_GAMES}
SELECT {PRICE_RANGE_LABELS}[range_order + 1] AS price_tier, range_order AS tier_order, {_SUCCESS_METRICS},
    avg(review_sum) AS avg_total_reviews
FROM judged GROUP BY range_order"""

GENRE_SUCCESS_PATTERNS = f"""
WITH {_LABELLED_GAMES}
SELECT genre, (row_number() OVER (ORDER BY {percent_where("successful")} DESC, count(*) DESC, genre))::INT AS place,
    {_SUCCESS_METRICS}, avg(positive_reviews) AS avg_positive_reviews
FROM (SELECT *, unnest(genres) AS genre FROM judged) WHERE genre IS NOT NULL
GROUP BY genre HAVING count(*) >= 5 QUALIFY place <= 15"""

PLATFORM_STRATEGY_SUCCESS = f"""
WITH {_LABELLED_GAMES}
SELECT CASE WHEN platforms = 1 THEN 'Windows Only' WHEN NOT linux THEN 'Windows + Mac' ELSE 'Multi-Platform' END
    AS platform_strategy, {_SUCCESS_METRICS}, avg(platforms) AS avg_platform_count
FROM judged WHERE windows OR platforms >= 2 GROUP BY platform_strategy"""

SUCCESS_FACTOR_REPORT = f"""
(SELECT 'price_tier' AS factor, price_tier AS choice, total_games, successful_games, success_rate
    FROM ({PRICE_TIER_SUCCESS}) ORDER BY success_rate DESC, tier_order LIMIT 1)
UNION ALL SELECT 'genre', genre, total_games, successful_games, success_rate
FROM ({GENRE_SUCCESS_PATTERNS}) WHERE place = 1
UNION ALL (SELECT 'platform_strategy', platform_strategy, total_games, successful_games, success_rate
    FROM ({PLATFORM_STRATEGY_SUCCESS}) ORDER BY success_rate DESC, total_games DESC, platform_strategy LIMIT 1)"""

_SUMMARY_METRICS = """count(*) AS games, avg(total_reviews) AS avg_reviews,
    avg(coalesce(positive_reviews, 0) / total_reviews) AS avg_ratio"""

SUCCESS_SUMMARY_REPORT = f"""
WITH {ANALYSIS_ROWS}, reviewed AS (SELECT * FROM analysed WHERE is_indie AND total_reviews > 0)
SELECT 'overall' AS section, 'all' AS item, {_SUMMARY_METRICS} FROM reviewed HAVING count(*) > 0
UNION ALL (SELECT 'genre', primary_genre, {_SUMMARY_METRICS} FROM reviewed
    GROUP BY primary_genre HAVING count(*) >= 2 ORDER BY avg_reviews DESC, primary_genre LIMIT 5)
UNION ALL SELECT 'band', price_band, {_SUMMARY_METRICS} FROM reviewed GROUP BY price_band
UNION ALL (SELECT 'top_game', app_id::VARCHAR, {_SUMMARY_METRICS} FROM reviewed
    GROUP BY app_id ORDER BY avg_reviews DESC, app_id LIMIT 5)"""

SUCCESS_CORRELATIONS = f"""
WITH {_RATED_GAMES}
SELECT scope, genre, count(*) AS games, {count_where("successful")} AS successful_games,
    {percent_where("successful")} AS success_rate, avg(rating) FILTER (WHERE successful) AS avg_successful_rating,
    avg(total_reviews) FILTER (WHERE successful) AS avg_successful_reviews, {count_where("niche")} AS niche_games,
    {correlation("price", "rating")} AS price_rating_corr, {correlation("price", "total_reviews")} AS price_reviews_corr
FROM (SELECT *, unnest(['all', 'genre']) AS scope, unnest(['', primary_genre]) AS genre FROM rated)
GROUP BY scope, genre"""

PRICE_BAND_SUCCESS = f"""
WITH {_RATED_GAMES}
SELECT price_band, count(*) AS games, avg(rating) AS avg_rating, avg(total_reviews) AS avg_reviews,
    {count_where("successful")} AS successful_games, {percent_where("successful")} AS success_rate
FROM rated GROUP BY price_band"""

NICHE_GAMES = f"""
WITH {_RATED_GAMES} SELECT app_id, name, primary_genre, price AS price_usd, rating, total_reviews FROM rated WHERE niche"""
