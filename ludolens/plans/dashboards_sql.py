"""DuckDB SQL reference queries for the dashboard jobs."""

from ludolens.plans.shared_sql import (
    ANALYSIS_ROWS,
    DOCUMENT,
    EXACT_INDIE,
    KNOWN_PLATFORMS,
    PAID_PRICE_TIER,
    YEN_LABELS,
    correlation,
    count_where,
    json_array,
    number,
    percent_where,
    release_date,
    json_strings,
)

_DASHBOARD_GAMES = f"""
shown AS (
    SELECT *, coalesce(is_free, false) AS free, price_final / 100 AS price,
        coalesce(genres[1], 'Unknown') AS primary_genre,
        coalesce(positive_reviews, 0)::BIGINT AS positives, positives + coalesce(negative_reviews, 0) AS reviews,
        CASE WHEN reviews > 0 THEN positives / reviews END AS liked,
        CASE WHEN is_free THEN 1 ELSE {PAID_PRICE_TIER} END AS category_order,
        CASE WHEN price_final = 0 THEN 1 ELSE {PAID_PRICE_TIER} END AS tier_order
    FROM games WHERE type = 'game' AND {EXACT_INDIE}),
selected AS (SELECT * FROM shown WHERE price_final BETWEEN 0 AND 5000 OR free)"""

_NEWEST_GAMES = f"{ANALYSIS_ROWS}, newest AS (SELECT * FROM analysed ORDER BY created_at DESC NULLS LAST, app_id LIMIT 1000)"

_STANDALONE_ENTRIES = f"""
files AS (
    SELECT file_id, {json_array("document")} AS items FROM (SELECT *, {DOCUMENT} AS document FROM standalone_files)),
typed AS (
    SELECT file_id, entry_no, entry->>'$.name' AS name, {json_strings("entry", "genres")} AS genres,
        CASE WHEN json_type(entry, '$.price') = 'DOUBLE' OR regexp_full_match(entry->>'$.price', '-?[0-9]+([.][0-9]+)?')
            THEN (entry->>'$.price')::DOUBLE END AS price,
        {number("entry", "positive_reviews")} AS positives, {number("entry", "negative_reviews")} AS negatives,
        year({release_date("(entry->>'$.release_date')")})::INT AS release_year
    FROM (SELECT file_id, generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS entry FROM files)),
entries AS (
    SELECT *, positives + negatives AS reviews, 100 * positives / nullif(reviews + 1, 0) AS score,
        score >= 85 AND reviews >= 100 AS successful
    FROM typed),
placed AS (SELECT * FROM entries WHERE release_year IS NOT NULL AND price >= 0)"""

_HEADLINE_METRICS = f"""count(*) AS games, avg(price) AS avg_price, coalesce(sum(reviews), 0)::BIGINT AS total_reviews,
    avg(score) AS avg_score, {count_where("successful")} AS successful_games,
    {percent_where("successful")} AS success_rate"""


def _build_histogram_sql(
    source_query: str, num_bins: int, unit: str, count_exprs: str
) -> str:
    return f"""
spanned AS (
    SELECT *, min(value) OVER () AS low, max(value) OVER () - low AS span FROM ({source_query}) WHERE value IS NOT NULL),
bins AS (SELECT low, span, unnest(range(if(span = 0, 1, {num_bins}))) AS bin FROM (SELECT DISTINCT low, span FROM spanned)),
binned AS (
    SELECT * EXCLUDE (low, span), least(coalesce(floor((value - low) * {num_bins} / nullif(span, 0)), 0), {num_bins - 1}) AS bin
    FROM spanned)
SELECT bins.bin::INT AS bin, low + bins.bin * span / {num_bins} AS lower_{unit},
    low + (bins.bin + 1) * span / {num_bins} AS upper_{unit}, {count_exprs}
FROM bins LEFT JOIN binned ON bins.bin = binned.bin GROUP BY bins.bin, low, span"""


LOAD_INDIE_DASHBOARD = f"""
WITH {_DASHBOARD_GAMES}
SELECT app_id, name, free AS is_free, price AS price_usd, 150 * price AS price_jpy, {KNOWN_PLATFORMS} AS platform_count,
    reviews AS total_reviews, coalesce(100 * liked, 75) AS rating, primary_genre,
    coalesce(developers[1], 'Unknown') AS primary_developer, coalesce(publishers[1], 'Unknown') AS primary_publisher,
    {YEN_LABELS}[category_order] AS price_category, created_at
FROM shown"""

DASHBOARD_MARKET_OVERVIEW = f"""
WITH {_DASHBOARD_GAMES}, sizes AS (SELECT primary_genre, count(*) AS size FROM shown GROUP BY primary_genre)
SELECT count(*) AS total_games, {count_where("free")} AS free_games, {count_where("NOT free")} AS paid_games,
    coalesce({percent_where("free")}, 0) AS free_ratio, coalesce({percent_where("reviews > 0")}, 0) AS reviewed_ratio,
    coalesce(avg(reviews) FILTER (WHERE reviews > 0), 0) AS avg_reviews,
    avg(price) FILTER (WHERE price > 0) AS avg_price, coalesce(150 * avg_price, 0) AS avg_price_jpy,
    (SELECT coalesce(list(primary_genre ORDER BY size DESC, primary_genre)[:10], []) FROM sizes) AS top_genres,
    CASE WHEN reviewed_ratio > 70 THEN 'lively' WHEN reviewed_ratio > 50 THEN 'normal' ELSE 'quiet' END AS activity,
    CASE WHEN avg_price < 10 THEN 'low' WHEN avg_price < 20 THEN 'mid'
        WHEN avg_price >= 20 THEN 'high' END AS price_level,
    CASE WHEN free_ratio > 20 THEN 'many' WHEN free_ratio > 10 THEN 'moderate' ELSE 'few' END AS free_level
FROM shown"""

DASHBOARD_PRICE_CATEGORIES = f"""
WITH {_DASHBOARD_GAMES}
SELECT {YEN_LABELS}[category_order] AS price_category, category_order, count(*) AS games,
    100 * count(*) / sum(count(*)) OVER () AS share
FROM shown GROUP BY category_order"""

DASHBOARD_GENRE_CHOICES = f"""
WITH {_DASHBOARD_GAMES}
SELECT primary_genre, count(*) AS games, (row_number() OVER (ORDER BY count(*) DESC, primary_genre))::INT AS place
FROM shown WHERE primary_genre <> 'Indie' GROUP BY primary_genre QUALIFY place <= 10"""


def _is_top_ranked(metric: str) -> str:
    window_spec = f"PARTITION BY price_filter ORDER BY {metric} DESC NULLS LAST, place"
    return f"{metric} IS NOT NULL AND row_number() OVER ({window_spec}) = 1"


DASHBOARD_GENRE_STATS = f"""
WITH {_DASHBOARD_GAMES},
largest AS (
    SELECT price_filter, primary_genre,
        (row_number() OVER (PARTITION BY price_filter ORDER BY count(*) DESC, primary_genre))::INT AS place,
        count(*) AS games, avg(price_final) / 100 AS avg_price, avg({KNOWN_PLATFORMS}) AS avg_platforms,
        sum(reviews)::BIGINT AS total_reviews, if(sum(reviews) > 0, sum(positives) / sum(reviews), 0) AS rating
    FROM (SELECT *, unnest(['all', if(free, 'free', 'paid')]) AS price_filter FROM shown WHERE primary_genre <> 'Indie')
    GROUP BY price_filter, primary_genre HAVING count(*) >= 5 QUALIFY place <= 10)
SELECT *, {_is_top_ranked("rating")} AS best_rated, {_is_top_ranked("avg_price")} AS dearest,
    {_is_top_ranked("total_reviews")} AS most_reviewed
FROM largest"""

DASHBOARD_PRICE_RATING = f"""
WITH {_DASHBOARD_GAMES}
SELECT {YEN_LABELS}[tier_order] AS price_tier, tier_order, count(*) AS games, avg(reviews) AS avg_reviews,
    avg(liked) AS avg_rating, min(liked) AS min_rating, quantile_cont(liked, 0.25) AS q1_rating,
    median(liked) AS median_rating, quantile_cont(liked, 0.75) AS q3_rating, max(liked) AS max_rating
FROM selected WHERE reviews > 0 GROUP BY tier_order"""

DASHBOARD_COMPETITOR_TIERS = f"""
WITH {_DASHBOARD_GAMES}
SELECT {YEN_LABELS}[tier_order] AS price_tier, tier_order, count(*) AS games,
    100 * count(*) / (SELECT count(*) FROM selected) AS share, avg(price) AS avg_price, median(price) AS median_price,
    min(price) AS min_price, max(price) AS max_price, avg(coalesce(100 * liked, 75)) AS avg_rating,
    avg(reviews) AS avg_reviews
FROM selected GROUP BY tier_order HAVING count(price) > 0"""

DASHBOARD_PRICE_STRATEGY = f"""
WITH {_DASHBOARD_GAMES}
SELECT scope, genre, count(*) AS games, avg(price) AS avg_price, median(price_final) / 100 AS median_price,
    {percent_where("free")} AS free_ratio,
    CASE WHEN median_price <= 10 THEN 'low' WHEN median_price <= 25 THEN 'mid' ELSE 'high' END AS strategy,
    free_ratio > 20 AS freemium_chance, {correlation("price", "liked")} AS price_rating_corr
FROM (SELECT *, unnest(['all', 'genre']) AS scope, unnest(['', primary_genre]) AS genre FROM selected)
WHERE genre <> 'Indie' GROUP BY scope, genre"""

DASHBOARD_PRICE_HISTOGRAM = f"""
WITH {_DASHBOARD_GAMES},
{_build_histogram_sql("SELECT 1.5::DOUBLE * price_final AS value FROM selected", 20, "jpy", "count(value) AS games")}"""

NEWEST_GAMES_DASHBOARD = f"""
WITH {_NEWEST_GAMES}
SELECT selection, count(*) AS games, {percent_where("has_indie_genre")} AS indie_ratio,
    coalesce(avg(price) FILTER (WHERE price > 0), 0) AS avg_price,
    median(price) FILTER (WHERE price > 0) AS median_price,
    avg(platforms) AS avg_platforms, {percent_where("windows")} AS windows_rate, {percent_where("mac")} AS mac_rate,
    {percent_where("linux")} AS linux_rate,
    indie_ratio > 50 AS indie_led, avg_price < 10 AS low_priced, windows_rate > 90 AS windows_needed
FROM (SELECT *, unnest(if(has_indie_genre, ['all', 'indie'], ['all'])) AS selection FROM newest)
WHERE price BETWEEN 0 AND 50 GROUP BY selection"""

NEWEST_GAMES_SUMMARY = f"""
WITH {_NEWEST_GAMES}
SELECT count(*) AS games, avg(coalesce(price_final, 0) / 100) AS avg_price, {count_where("is_free")} AS free_games,
    avg(if(reviews > 0, 100 * positives / reviews, 75)) AS avg_rating
FROM (SELECT *, coalesce(positive_reviews, 0)::BIGINT AS positives, positives + coalesce(negative_reviews, 0) AS reviews
    FROM newest)"""

STANDALONE_OVERVIEW = f"""
WITH {_STANDALONE_ENTRIES},
sizes AS (
    SELECT release_year, genre, count(*) AS size FROM (SELECT release_year, unnest(genres) AS genre FROM placed)
    WHERE genre IS NOT NULL GROUP BY ALL),
leaders AS (SELECT release_year, list(genre ORDER BY size DESC, genre)[:10] AS genres FROM sizes GROUP BY release_year)
SELECT years.*, coalesce(genres, []) AS top_genres
FROM (SELECT release_year, {_HEADLINE_METRICS} FROM placed GROUP BY release_year) AS years
LEFT JOIN leaders USING (release_year)"""

STANDALONE_PERIOD_OVERVIEW = (
    f"WITH {_STANDALONE_ENTRIES} SELECT {_HEADLINE_METRICS} FROM placed"
)

STANDALONE_TOP_GAMES = f"""
WITH {_STANDALONE_ENTRIES}
SELECT sort_by, (row_number() OVER (PARTITION BY sort_by ORDER BY value DESC, file_id, entry_no))::INT AS place,
    file_id, entry_no, name, score AS review_score, reviews AS total_reviews, price
FROM (SELECT *, unnest(['review_score', 'total_reviews', 'price']) AS sort_by, unnest([score, reviews, price]) AS value
    FROM entries)
WHERE value IS NOT NULL QUALIFY place <= 20"""

STANDALONE_PRICE_EFFECT = f"""
WITH {_STANDALONE_ENTRIES},
ranges (scheme, lower_edge, upper_edge) AS (VALUES
    ('dashboard', 0, 5), ('dashboard', 5, 10), ('dashboard', 10, 20), ('dashboard', 20, 50), ('dashboard', 50, 100),
    ('documented', 0, 5), ('documented', 5, 15), ('documented', 15, 30), ('documented', 30, NULL))
SELECT scheme, lower_edge, count(*) AS games, avg(score) AS avg_score, min(score) AS min_score,
    quantile_cont(score, 0.25) AS q1_score, median(score) AS median_score, quantile_cont(score, 0.75) AS q3_score,
    max(score) AS max_score, median(reviews) AS median_reviews
FROM entries JOIN ranges ON price > lower_edge AND (price <= upper_edge OR upper_edge IS NULL)
WHERE score IS NOT NULL GROUP BY scheme, lower_edge"""

STANDALONE_REVIEW_HISTOGRAMS = f"""
WITH {_STANDALONE_ENTRIES}, powers AS (SELECT 1::BIGINT << unnest(range(62)) AS power)
SELECT 'review_score' AS measure, 20 * positives // (reviews + 1) * 5 AS lower_edge, lower_edge + 5 AS upper_edge,
    count(*) AS games
FROM entries WHERE score > 0 GROUP BY lower_edge
UNION ALL SELECT 'total_reviews', power, 2 * power, count(*)
FROM entries JOIN powers ON power <= reviews AND reviews < 2 * power GROUP BY power"""

STANDALONE_PRICE_HISTOGRAM = f"""
WITH {_STANDALONE_ENTRIES}, paid AS (SELECT price AS value, successful FROM entries WHERE price > 0),
{_build_histogram_sql("FROM paid", 20, "usd", f"count(value) AS games, {count_where('successful')} AS successful_games")}"""
