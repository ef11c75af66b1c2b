"""DuckDB reference queries for the market jobs."""

from ludolens.plans.shared_sql import (
    ANALYSIS_ROWS,
    EXACT_INDIE,
    MIGRATION_INDIE,
    PRICE_RANGE_LABELS,
    count_where,
    percent_where,
    release_date,
)
from ludolens.plans.success_sql import SUCCESS_TIERS

_PRICE_STATS = """avg(price) AS avg_price, stddev_samp(price) AS std_price, min(price) AS min_price,
    quantile_cont(price, 0.25) AS q25_price, quantile_cont(price, 0.5) AS median_price,
    quantile_cont(price, 0.75) AS q75_price, max(price) AS max_price"""
_LISTED_PRICE_OR_ZERO = "CASE WHEN price_final > 0 THEN price_final / 100 ELSE 0 END"
_RATING_OR_ZERO = (
    "coalesce(avg(CASE WHEN positive_reviews > 0 THEN sum_rating ELSE 0 END), 0)"
)
_PORTFOLIOS = f"""{ANALYSIS_ROWS},
portfolios AS (
    SELECT primary_developer AS developer, count(*) AS games, avg(price) AS avg_price
    FROM analysed WHERE is_indie GROUP BY primary_developer)"""

MARKET_SUMMARY_REPORT = f"""
WITH {_PORTFOLIOS},
indie AS (SELECT * FROM analysed WHERE is_indie),
genre_shares AS (SELECT 100 * count(*) / sum(count(*)) OVER () AS share FROM indie GROUP BY primary_genre),
topics AS (
    SELECT 'market_structure' AS topic, {percent_where("is_indie")} AS value FROM analysed
    UNION ALL SELECT 'price_strategy', {percent_where("is_free OR price_final < 500")} FROM indie
    UNION ALL SELECT 'genre_diversity', sum(share * share) FROM genre_shares
    UNION ALL SELECT 'platform_strategy', {percent_where("windows AND mac")} FROM indie
    UNION ALL SELECT 'developer_ecosystem', {percent_where("games >= 3")}
        FROM indie JOIN portfolios ON developer = primary_developer)
SELECT topic, value, CASE WHEN value IS NOT NULL THEN CASE topic
    WHEN 'market_structure' THEN if(value > 50, 'major', 'niche')
    WHEN 'price_strategy' THEN if(value > 60, 'low_price', 'mixed')
    WHEN 'genre_diversity' THEN if(value < 1000, 'diverse', if(value < 2500, 'moderate', 'concentrated'))
    WHEN 'platform_strategy' THEN if(value > 50, 'multi_platform', 'windows_first')
    ELSE if(value < 20, 'dispersed', 'led_by_few') END END AS verdict
FROM topics"""

INDIE_KEY_FIGURES = f"""
WITH {ANALYSIS_ROWS},
indie AS (SELECT *, CASE WHEN price > 0 THEN price END AS paid FROM analysed WHERE is_indie),
leader AS (SELECT primary_genre, count(*) AS games FROM indie GROUP BY ALL ORDER BY games DESC, primary_genre LIMIT 1)
SELECT count(*) AS games, {percent_where("price < 5")} AS budget_share,
    {percent_where("platforms >= 2")} AS multi_platform_rate,
    quantile_cont(paid, 0.25) AS q25_price, quantile_cont(paid, 0.5) AS median_price,
    quantile_cont(paid, 0.75) AS q75_price, count(DISTINCT primary_genre) AS genres,
    (SELECT primary_genre FROM leader) AS top_genre,
    100 * (SELECT games FROM leader) / nullif(count(*), 0) AS top_genre_share
FROM indie"""

EXPLORE_GENRES = f"""
WITH {ANALYSIS_ROWS},
items AS (
    SELECT unnest(['genre', 'band']) AS section, unnest([primary_genre, price_band]) AS item, price, platforms
    FROM analysed WHERE has_indie_genre AND price <= 50)
SELECT section, item, count(*) AS games, avg(price) AS avg_price, avg(platforms) AS avg_platforms,
    (row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item))::INT AS place
FROM items GROUP BY section, item QUALIFY place <= 10"""

ENRICH_GAMES = f"""
WITH {ANALYSIS_ROWS}
SELECT app_id, price AS price_usd, price_band, is_indie, primary_genre, primary_developer, platforms AS platform_count,
    coalesce(positive_reviews, 0) AS positive_reviews, coalesce(negative_reviews, 0) AS negative_reviews,
    coalesce(total_reviews, 0) AS total_reviews,
    CASE WHEN total_reviews > 0 THEN coalesce(positive_reviews, 0) / total_reviews ELSE 0 END AS positive_ratio
FROM analysed"""

MARKET_OVERVIEW = f"""
WITH {ANALYSIS_ROWS},
segments AS (
    SELECT * REPLACE (CASE WHEN price > 0 THEN price END AS price),
        unnest(['all', if(is_indie, 'indie', 'other')]) AS segment
    FROM analysed)
SELECT segment, count(*) AS games, 100 * count(*) / (SELECT count(*) FROM analysed) AS share,
    count(price) AS paid_games, {_PRICE_STATS},
    {percent_where("windows")} AS windows_rate, {percent_where("mac")} AS mac_rate,
    {percent_where("linux")} AS linux_rate,
    avg(platforms) AS avg_platforms, {percent_where("platforms >= 2")} AS multi_platform_rate
FROM segments GROUP BY segment"""

MARKET_SIZE = f"""
WITH {ANALYSIS_ROWS}
SELECT count(*) AS total_games, {count_where("has_indie_genre")} AS indie_games, {count_where("is_free")} AS free_games,
    {count_where("positive_reviews > 0")} AS reviewed_games, {count_where("windows")} AS windows_games,
    {count_where("mac")} AS mac_games, {count_where("linux")} AS linux_games,
    {percent_where("has_indie_genre")} AS indie_ratio, {percent_where("is_free")} AS free_ratio,
    {percent_where("positive_reviews > 0")} AS reviewed_ratio,
    coalesce(avg({_LISTED_PRICE_OR_ZERO}), 0) AS avg_price, sum(review_sum)::BIGINT AS total_reviews
FROM analysed"""

GENRE_PRICE_PROFILE = f"""
WITH {ANALYSIS_ROWS}
SELECT primary_genre, count(*) AS games, (row_number() OVER by_size)::INT AS place,
    100 * count(*) / sum(count(*)) OVER () AS share,
    100 * sum(count(*)) OVER by_size / sum(count(*)) OVER () AS cumulative_share,
    count(price) AS priced_games, {_PRICE_STATS}, {count_where("is_free")} AS free_games,
    100 * free_games / nullif(priced_games, 0) AS free_ratio
FROM analysed WHERE is_indie GROUP BY primary_genre WINDOW by_size AS (ORDER BY count(*) DESC, primary_genre)"""

GENRE_INDIE_PLATFORM_RATES = f"""
WITH {ANALYSIS_ROWS}
SELECT primary_genre, count(*) AS games, {count_where("is_indie")} AS indie_games,
    {percent_where("is_indie")} AS indie_rate, avg(price) AS avg_price, avg(platforms) AS avg_platforms,
    avg(100 * windows::INT) FILTER (WHERE is_indie) AS windows_rate,
    avg(100 * mac::INT) FILTER (WHERE is_indie) AS mac_rate,
    avg(100 * linux::INT) FILTER (WHERE is_indie) AS linux_rate,
    avg(platforms) FILTER (WHERE is_indie) AS indie_avg_platforms
FROM analysed GROUP BY primary_genre"""

GENRE_TRENDS = f"""
WITH {ANALYSIS_ROWS}
SELECT genre, count(*) AS game_count, avg({_LISTED_PRICE_OR_ZERO}) AS avg_price, {count_where("is_free")} AS free_games,
    {percent_where("is_free")} AS free_game_ratio, {_RATING_OR_ZERO} AS avg_rating, avg(platforms) AS avg_platforms
FROM (SELECT *, unnest(genres) AS genre FROM analysed) WHERE genre IS NOT NULL
GROUP BY genre HAVING count(*) >= 5 ORDER BY game_count DESC, genre LIMIT 25"""

MARKET_TREND_REPORT = f"""
(SELECT 'top_genre' AS finding, genre AS label, game_count::DOUBLE AS value FROM ({GENRE_TRENDS})
    ORDER BY game_count DESC, genre LIMIT 1)
UNION ALL SELECT unnest(['indie_ratio', 'avg_price']), NULL, unnest([indie_ratio, avg_price])
    FROM ({MARKET_SIZE}) WHERE total_games > 0
UNION ALL SELECT 'free_games', NULL, count(*) FROM games WHERE type = 'game' AND price_final = 0 HAVING count(*) > 0
UNION ALL SELECT 'successful_price', NULL, avg(avg_price)
FROM ({SUCCESS_TIERS}) WHERE tier_order <= 2 HAVING count(*) > 0"""

GENRE_COMBINATIONS = f"""
SELECT combination, (row_number() OVER (ORDER BY count(*) DESC, combination))::INT AS place, count(*) AS games
FROM (SELECT list_aggregate(genres, 'string_agg', ', ') AS combination FROM games
    WHERE type = 'game' AND {EXACT_INDIE} AND list_count(genres) > 1)
GROUP BY combination QUALIFY place <= 10"""

PRICE_BAND_CROSSTAB = f"""
WITH {ANALYSIS_ROWS}
SELECT *, 100 * indie_games / nullif(sum(indie_games) OVER (), 0) AS indie_percent,
    100 * other_games / nullif(sum(other_games) OVER (), 0) AS other_percent
FROM (SELECT price_band, {count_where("is_indie")} AS indie_games, {count_where("NOT is_indie")} AS other_games
    FROM analysed GROUP BY price_band)"""

PRICE_HISTOGRAM = f"""
WITH {ANALYSIS_ROWS},
paid AS (
    SELECT is_indie, cents, min(cents) OVER () AS low, (max(cents) OVER () - low)::BIGINT AS span
    FROM analysed WHERE cents > 0),
binned AS (SELECT is_indie, least(coalesce(30 * (cents - low)::BIGINT // nullif(span, 0), 0), 29) AS bin FROM paid),
bins AS (SELECT low, span, unnest(range(if(span = 0, 1, 30))) AS bin FROM (SELECT DISTINCT low, span FROM paid))
SELECT bin::INT AS bin, (low + bin * span / 30) / 100 AS lower_usd, (low + (bin + 1) * span / 30) / 100 AS upper_usd,
    {count_where("is_indie")} AS indie_games, {count_where("NOT is_indie")} AS other_games
FROM bins LEFT JOIN binned USING (bin) GROUP BY bins.bin, low, span"""

PRICE_RANGE_TRENDS = f"""
WITH {ANALYSIS_ROWS}
SELECT {PRICE_RANGE_LABELS}[range_order + 1] AS price_range, range_order, count(*) AS game_count,
    {count_where("has_indie_genre")} AS indie_count, {percent_where("has_indie_genre")} AS indie_ratio,
    {_RATING_OR_ZERO} AS avg_rating, avg(platforms) AS avg_platforms
FROM analysed GROUP BY range_order"""

PLATFORM_MIX = f"""
WITH {ANALYSIS_ROWS}
SELECT platforms AS platform_count, count(*) AS games, 100 * count(*) / sum(count(*)) OVER () AS share,
    {count_where("windows AND platforms = 1")} AS windows_only,
    {count_where("windows AND mac AND NOT linux")} AS windows_mac, {count_where("platforms = 3")} AS all_platforms,
    count(price) AS priced_games, avg(price) AS avg_price, median(price) AS median_price
FROM analysed WHERE is_indie GROUP BY platforms"""

RELEASE_YEAR_TRENDS = f"""
WITH {ANALYSIS_ROWS},
cells AS (
    SELECT release_year, primary_genre, count(*) AS games,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS year_share, avg(price) AS avg_price
    FROM (SELECT *, year({release_date("release_date_text")})::INT AS release_year FROM analysed)
    WHERE release_year IS NOT NULL GROUP BY release_year, primary_genre)
SELECT cells.*, 100 * (cells.games - earlier.games) / earlier.games AS growth_rate
FROM cells LEFT JOIN cells AS earlier
    ON earlier.primary_genre = cells.primary_genre AND earlier.release_year = cells.release_year - 1"""

REVIEW_MOMENTUM = """
WITH months AS (
    SELECT app_id, date_trunc('month', timezone('UTC', created_at))::DATE AS month_start,
        total_reviews::BIGINT AS total, total_positive::BIGINT AS positive
    FROM game_reviews
    WHERE app_id IS NOT NULL AND created_at IS NOT NULL AND total_positive IS NOT NULL AND total_reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, month_start ORDER BY created_at DESC, id DESC) = 1)
SELECT app_id, month_start, total AS total_reviews, CASE WHEN total > 0 THEN positive / total END AS rating,
    total - lag(total) OVER history AS new_reviews, positive - lag(positive) OVER history AS new_positive,
    date_diff('month', lag(month_start) OVER history, month_start)::INT AS months_since
FROM months WINDOW history AS (PARTITION BY app_id ORDER BY month_start)"""

INDIE_DEFINITION_AGREEMENT = f"""
WITH {ANALYSIS_ROWS}
SELECT *, 100 * games / sum(games) OVER () AS share FROM (
    SELECT {EXACT_INDIE} AS by_exact, coalesce(list_has_any(genres, ['Indie', 'indie']), false) AS by_either_case,
        has_indie_genre AS by_substring, is_indie AS by_analysis, {MIGRATION_INDIE} AS by_migration, count(*) AS games
    FROM analysed GROUP BY ALL)"""

DEVELOPER_PORTFOLIOS = f"""
WITH {_PORTFOLIOS} SELECT *, row_number() OVER (ORDER BY games DESC, developer) AS place FROM portfolios"""

DEVELOPER_ECOSYSTEM = f"""
WITH {_PORTFOLIOS}
SELECT count(*) AS total_developers, {count_where("games = 1")} AS solo_developers,
    {count_where("games >= 2")} AS active_developers, {count_where("games >= 3")} AS prolific_developers,
    avg(games) AS avg_games, median(games) AS median_games,
    100 * sum(if(games >= 3, games, 0)) / sum(games) AS concentration_ratio,
    avg(games) FILTER (WHERE games >= 3) AS prolific_avg_games,
    avg(avg_price) FILTER (WHERE games >= 3) AS prolific_avg_price,
    if(prolific_avg_price < 10, 'budget', 'premium') AS price_strategy
FROM portfolios"""

MOST_ACTIVE_DEVELOPERS = """
SELECT developer,
    (row_number() OVER (ORDER BY count(*) DESC, avg(total_reviews) DESC NULLS FIRST, developer))::INT AS place,
    count(*) AS game_count, avg(total_reviews) AS avg_reviews
FROM (SELECT unnest(developers) AS developer, total_reviews FROM games) WHERE developer IS NOT NULL
GROUP BY developer HAVING count(*) >= 2 QUALIFY place <= 10"""

SIMILAR_COMPETITOR_GAMES = f"""
WITH indie AS (
    SELECT app_id, total_reviews, coalesce(genres[1], 'Other') AS market,
        list_distinct(['genre ' || name FOR name IN genres IF name <> '']
            || ['category ' || name FOR name IN coalesce(categories, []) IF name <> '']) AS traits
    FROM (SELECT * EXCLUDE (name) FROM games) WHERE type = 'game' AND {EXACT_INDIE}),
pairs AS (
    SELECT game.app_id, rival.app_id AS rival_id, rival.total_reviews,
        len(list_intersect(game.traits, rival.traits)) AS shared,
        shared / (len(game.traits) + len(rival.traits) - shared) AS similarity
    FROM indie AS game JOIN indie AS rival ON game.market = rival.market AND game.app_id <> rival.app_id)
SELECT app_id,
    (row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, total_reviews DESC NULLS LAST, rival_id))::INT
        AS place,
    rival_id, similarity
FROM pairs QUALIFY place <= 5"""
