"""DuckDB SQL reference queries for the quality jobs."""

from ludolens.plans.shared_sql import (
    ANALYSIS_ROWS,
    CLIENT_MAJOR_PUBLISHERS,
    DETAILS,
    EXPORT_ENTRIES,
    ARRAY_COLUMNS,
    any_matches,
    count_where,
)

_PAID_PRICE = "CASE WHEN price_final > 0 THEN price_final / 100 END"
_WHITESPACE_CHARS = r"\s\v\x{85}\p{Z}"
_WORD_CHARS = r"\p{L}\p{N}_"

QUALITY_BASIC_SCORE = f"""
SELECT * EXCLUDE (n),
    coalesce(100 * list_avg([1 - missing_names / n, 1 - missing_genres / n, 1 - missing_developers / n,
        1 - (negative_prices + extreme_prices) / n, 1 - (missing_positive + missing_negative) / (2 * n),
        unique_app_ids / n]), 0) AS quality_score,
    coalesce(100 * (1 - (missing_names + missing_genres + missing_prices) / (3 * n)), 0) AS simple_score
FROM (
    SELECT count(*) AS total_games, count(DISTINCT app_id) AS unique_app_ids,
        {count_where("name IS NULL OR name = ''")} AS missing_names, {count_where("genres IS NULL")} AS missing_genres,
        {count_where("developers IS NULL")} AS missing_developers, {count_where("len(genres) = 0")} AS empty_genres,
        {count_where("len(developers) = 0")} AS empty_developers,
        {count_where("price_final IS NULL")} AS missing_prices,
        {count_where("price_final < 0")} AS negative_prices, {count_where("price_final > 10000")} AS extreme_prices,
        {count_where("positive_reviews IS NULL")} AS missing_positive,
        {count_where("negative_reviews IS NULL")} AS missing_negative,
        {count_where("positive_reviews < 0 OR negative_reviews < 0")} AS negative_review_counts,
        {count_where("created_at IS NULL")} AS missing_timestamps,
        avg({_PAID_PRICE}) AS avg_price, stddev_samp({_PAID_PRICE}) AS std_price, nullif(count(*), 0) AS n
    FROM games WHERE type = 'game')"""

QUALITY_DISTRIBUTION = f"""
WITH {ANALYSIS_ROWS}
SELECT count(*) AS total_games, min(paid) AS min_price, quantile_cont(paid, 0.25) AS q1_price,
    median(paid) AS median_price, quantile_cont(paid, 0.75) AS q3_price, max(paid) AS max_price, avg(paid) AS avg_price,
    min(review_sum) AS min_reviews, median(review_sum) AS median_reviews, max(review_sum) AS max_reviews,
    avg(review_sum) AS avg_reviews, {count_where("review_sum = 0")} AS zero_reviews,
    {count_where("windows")} AS windows_count, {count_where("mac")} AS mac_count, {count_where("linux")} AS linux_count
FROM (SELECT *, {_PAID_PRICE} AS paid FROM analysed)"""

QUALITY_FRESHNESS = f"""
SELECT count(*) AS total_games, min(created_at) AS oldest_record, max(created_at) AS newest_record,
    {count_where("created_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00'")} AS last_day,
    {count_where("created_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00'")} AS last_week,
    {count_where("created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'")} AS last_month,
    10 * last_week < total_games AS few_recent, last_day = 0 AND total_games > 100 AS stalled
FROM games WHERE type = 'game'"""

# The quality report's findings, excluding the free-text advice.
QUALITY_FINDINGS = f"""
WITH basic AS ({QUALITY_BASIC_SCORE}), spread AS ({QUALITY_DISTRIBUTION}), fresh AS ({QUALITY_FRESHNESS}),
cents AS (
    SELECT min(price_final) AS low, max(price_final) AS high,
        quantile_cont(price_final, 0.25) AS q1, quantile_cont(price_final, 0.75) AS q3
    FROM games WHERE type = 'game' AND price_final > 0),
findings AS (
    SELECT rule, value, value > 0 AS triggered FROM basic UNPIVOT (value FOR rule IN (missing_names, missing_genres,
        missing_developers, negative_prices, extreme_prices, negative_review_counts))
    UNION ALL SELECT 'quality_score', quality_score, quality_score < 80 FROM basic
    UNION ALL SELECT 'price_range', (high - low) / 100, high - low > 100000 FROM cents
    UNION ALL SELECT 'price_outlier', high / 100, high > q3 + 1.5 * (q3 - q1) FROM cents
    UNION ALL SELECT 'zero_review_share', zero_reviews / nullif(total_games, 0) AS share, share > 0.8 FROM spread
    UNION ALL SELECT 'windows_share', windows_count / nullif(total_games, 0) AS share, share < 0.5 FROM spread
    UNION ALL SELECT 'weekly_share', last_week / nullif(total_games, 0) AS share, share < 0.1 FROM fresh
    UNION ALL SELECT 'last_day', last_day, last_day = 0 AND total_games > 100 FROM fresh)
SELECT rule, value::DOUBLE AS value, coalesce(triggered, false) AS triggered FROM findings"""

CATALOGUE_STATUS_REPORT = f"""
WITH per_type AS (SELECT type, count(*) AS apps FROM games WHERE type IS NOT NULL GROUP BY type)
SELECT count(*) AS total_games, {count_where("list_has_any(genres, ['Indie', 'indie'])")} AS indie_games,
    (SELECT coalesce(list(type ORDER BY apps DESC, type), []) FROM per_type) AS types,
    (SELECT coalesce(list(apps ORDER BY apps DESC, type), []) FROM per_type) AS type_counts,
    count(reviews) AS games_with_reviews, coalesce(avg(reviews), 0) AS avg_reviews,
    coalesce(min(reviews), 0) AS min_reviews, coalesce(max(reviews), 0) AS max_reviews,
    count(paid) AS paid_games, avg(paid) AS avg_price, min(paid) AS min_price, max(paid) AS max_price,
    CASE WHEN count(*) < 100 THEN 'initial' WHEN count(*) < 500 THEN 'growing' WHEN count(*) < 1000 THEN 'analysable'
        ELSE 'mature' END AS stage,
    least(count(*) / 10, 100) AS progress
FROM (SELECT *, {_PAID_PRICE} AS paid, CASE WHEN total_reviews > 0 THEN total_reviews::BIGINT END AS reviews FROM games)"""

MOST_REVIEWED_GAMES = """
SELECT app_id, name, total_reviews, developers[1] AS developer, genres[:3] AS genres,
    (row_number() OVER (ORDER BY total_reviews DESC, app_id))::INT AS place
FROM games WHERE total_reviews IS NOT NULL QUALIFY place <= 10"""

RECENTLY_ADDED_GAMES = """
SELECT app_id, name, developers[1] AS developer, timezone('UTC', created_at)::DATE AS added_on,
    (row_number() OVER (ORDER BY created_at DESC NULLS LAST, app_id))::INT AS place
FROM games QUALIFY place <= 5"""

_TEXT_COLUMNS = (
    "name",
    "type",
    "detailed_description",
    "short_description",
    "price_currency",
    "release_date_text",
)

COLUMN_COMPLETENESS = f"""
WITH sizes AS (
    SELECT len(COLUMNS({list(_TEXT_COLUMNS + ARRAY_COLUMNS)})), len(COLUMNS(* EXCLUDE ({", ".join(_TEXT_COLUMNS + ARRAY_COLUMNS)}))::VARCHAR)
    FROM games),
cells AS (SELECT * FROM sizes UNPIVOT INCLUDE NULLS (size FOR cell IN (COLUMNS(*))))
SELECT column_name, count(cell) - count(size) AS null_count, {count_where("size = 0")} AS empty_count,
    {count_where("size > 0")} AS filled_count, filled_count / nullif(count(cell), 0) AS completeness
FROM (DESCRIBE games) LEFT JOIN cells ON cell = column_name GROUP BY column_name"""

CONSTRAINT_VIOLATIONS = """
WITH counted AS (
    SELECT *, positive_reviews::BIGINT + negative_reviews AS summed,
        CASE WHEN total_reviews > 0 THEN positive_reviews / total_reviews END AS rating
    FROM games)
SELECT app_id, 'negative_price' AS rule, price_final::DOUBLE AS actual, 0::DOUBLE AS bound
FROM games WHERE price_final < 0
UNION ALL SELECT app_id, 'price_above_initial', price_final, price_initial FROM games WHERE price_final > price_initial
UNION ALL SELECT app_id, 'total_below_sum', total_reviews, summed FROM counted WHERE total_reviews < summed
UNION ALL SELECT app_id, 'total_far_from_sum', total_reviews, summed FROM counted
    WHERE summed > 0 AND 20 * abs(total_reviews - summed) > summed
UNION ALL SELECT app_id, 'rating_above_one', rating, 1 FROM counted WHERE rating > 1
UNION ALL SELECT app_id, 'rating_below_zero', rating, 0 FROM counted WHERE rating < 0"""

IQR_OUTLIERS = """
WITH measured AS (
    SELECT 'price_final' AS measure, app_id, price_final::BIGINT AS value
    FROM games WHERE type = 'game' AND price_final > 0
    UNION ALL SELECT 'total_reviews', app_id, total_reviews FROM games WHERE type = 'game'),
quartiles AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM measured GROUP BY ALL)
SELECT measure, app_id, value, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM measured JOIN quartiles USING (measure) WHERE value < lower_fence OR value > upper_fence"""

ORPHAN_REVIEW_SNAPSHOTS = """
SELECT app_id, count(*) AS snapshots, min(id) AS first_id, max(created_at) AS last_seen
FROM game_reviews ANTI JOIN games USING (app_id) WHERE app_id IS NOT NULL GROUP BY app_id"""

DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS distinct_keys, {count_where("copies > 1")} AS repeated_keys,
        coalesce(sum(copies) - count(*), 0)::BIGINT AS surplus_rows, coalesce(max(copies), 0) AS most_copies
    FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key})"""
    for table, key in (
        ("games", "app_id"),
        ("detail_payloads", "fetch_id"),
        ("review_payloads", "fetch_id"),
        ("request_log", "request_id"),
    )
)

AUDIT_EXPORT_ENTRIES = f"""
WITH {EXPORT_ENTRIES},
fields AS (
    SELECT unnest(['app_id', 'price_initial', 'price_final', 'positive_reviews', 'negative_reviews',
        'estimated_owners', 'peak_ccu']) AS field),
kinds AS (
    SELECT field, CASE WHEN entry_no IS NULL THEN NULL WHEN (entry->>field) IS NULL THEN 'missing'
        WHEN json_type(entry->field) = 'VARCHAR' THEN if(regexp_full_match(entry->>field, '-?[0-9]+'), 'text', 'other')
        ELSE if(regexp_full_match(entry->>field, '-?[0-9]+([.]0+)?'), 'number', 'other') END AS kind,
        CASE WHEN kind IN ('number', 'text') THEN split_part(entry->>field, '.', 1)::HUGEINT END AS value
    FROM fields LEFT JOIN exported ON true),
ids AS (SELECT count(*) AS copies FROM kinds WHERE field = 'app_id' AND value IS NOT NULL GROUP BY value)
SELECT field, {count_where("kind = 'missing'")} AS missing, {count_where("kind = 'number'")} AS numbers,
    {count_where("kind = 'text'")} AS numeric_texts, {count_where("kind = 'other'")} AS non_numeric,
    CASE WHEN field = 'app_id' THEN (SELECT count(*) FROM ids WHERE copies > 1) END AS repeated_keys,
    CASE WHEN field = 'app_id' THEN count(value) - count(DISTINCT value) END AS surplus_entries
FROM kinds GROUP BY field"""


def _trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def _clean_names(column: str) -> str:
    return f"nullif([{_trim_whitespace('item')} FOR item IN {column} IF {_trim_whitespace('item')} <> ''], [])"


VALIDATE_GAME_SCHEMA = f"""
SELECT app_id, len(failed_fields) = 0 AS is_valid, failed_fields, {_trim_whitespace("name")} AS name, lower(type) AS type,
    {_clean_names("developers")} AS developers, {_clean_names("publishers")} AS publishers
FROM (
    SELECT *, list_filter([
        if(app_id <= 0, 'app_id', NULL),
        if({_trim_whitespace("name")} = '' OR length(name) > 500, 'name', NULL),
        if(type IS NULL, 'type', NULL),
        if(length(detailed_description) > 50000, 'detailed_description', NULL),
        if(length(short_description) > 1000, 'short_description', NULL),
        if(list_count(developers) < len(developers), 'developers', NULL),
        if(list_count(publishers) < len(publishers), 'publishers', NULL),
        if(positive_reviews < 0, 'positive_reviews', NULL),
        if(negative_reviews < 0, 'negative_reviews', NULL),
        if(total_reviews < 0, 'total_reviews', NULL),
        if(recommendation_score NOT BETWEEN 0 AND 100, 'recommendation_score', NULL)
    ], lambda field: field IS NOT NULL) AS failed_fields
    FROM games)"""

GAME_CONSISTENCY_ISSUES = """
WITH checked AS (
    SELECT *, coalesce(positive_reviews, 0)::BIGINT + coalesce(negative_reviews, 0) AS summed,
        concat_ws(', ', if(len(developers) > 0, NULL, 'developers'), if(len(publishers) > 0, NULL, 'publishers'),
            if(len(genres) > 0, NULL, 'genres'), if(release_date_text IS NULL, 'release_date', NULL)) AS lacking,
        list_sort(list_distinct([lower(genre) FOR genre IN genres
            IF list_contains([lower(category) FOR category IN categories], lower(genre))])) AS shared
    FROM games)
SELECT app_id, 'missing_required' AS rule, 'type' AS field_name, 'critical' AS severity, NULL::VARCHAR AS detail
    FROM games WHERE type IS NULL
UNION ALL SELECT app_id, 'missing_recommended', 'metadata', 'warning', lacking FROM checked WHERE lacking <> ''
UNION ALL SELECT app_id, 'short_text', field, 'warning', length(text)::VARCHAR
    FROM games UNPIVOT (text FOR field IN (detailed_description, short_description)) WHERE length(text) BETWEEN 1 AND 9
UNION ALL SELECT app_id, 'free_but_priced', 'pricing', 'error', price_final::VARCHAR
    FROM games WHERE is_free AND price_final > 0
UNION ALL SELECT app_id, 'total_mismatch', 'reviews', 'warning', summed::VARCHAR
    FROM checked WHERE greatest(positive_reviews, negative_reviews) > 0 AND coalesce(total_reviews, 0) <> summed
UNION ALL SELECT app_id, 'genre_category_overlap', 'classification', 'info', list_aggregate(shared, 'string_agg', ', ')
    FROM checked WHERE len(shared) > 0"""

GAME_PLAUSIBILITY_ISSUES = f"""
WITH dated AS (
    SELECT app_id, try_cast(regexp_extract(release_date_text, '(^|[^{_WORD_CHARS}])((19|20)[0-9][0-9])($|[^{_WORD_CHARS}])',
        2) AS INT)
        AS year
    FROM games)
SELECT app_id, 'major_publisher' AS rule, 'classification' AS field_name, 'info' AS severity,
    NULL::DOUBLE AS original_value, NULL::DOUBLE AS suggested_value
    FROM games WHERE {any_matches("publishers", CLIENT_MAJOR_PUBLISHERS)}
UNION ALL SELECT app_id, 'high_price', 'pricing', 'warning', price_final / 100, NULL
FROM games WHERE price_final > 20000
UNION ALL SELECT app_id, 'low_price', 'pricing', 'info', price_final / 100, NULL
    FROM games WHERE price_final BETWEEN 1 AND 49
UNION ALL SELECT app_id, 'odd_year', 'release_date', 'warning', year, NULL FROM dated WHERE year < 1990 OR year > 2027
UNION ALL SELECT app_id, 'many_reviews', 'reviews', 'info', total_reviews, NULL FROM games WHERE total_reviews > 1000000
UNION ALL SELECT app_id, 'score_range', 'recommendation_score', 'error', recommendation_score,
    greatest(0, least(100, recommendation_score))
    FROM games WHERE NOT isnan(recommendation_score) AND recommendation_score NOT BETWEEN 0 AND 100
UNION ALL SELECT app_id, 'long_text', field, 'warning', length(text), NULL
    FROM games UNPIVOT (text FOR field IN (name, short_description, detailed_description))
    WHERE length(text) > CASE field WHEN 'name' THEN 500 WHEN 'short_description' THEN 1000 ELSE 50000 END"""

_VALIDATION_RESULTS = f"""
results AS (
    SELECT app_id, if(is_valid, 'schema_valid', 'schema_invalid') AS rule, 'schema' AS field_name,
        if(is_valid, 'info', 'error') AS severity
    FROM ({VALIDATE_GAME_SCHEMA})
    UNION ALL SELECT app_id, rule, field_name, severity FROM ({GAME_CONSISTENCY_ISSUES})
    UNION ALL SELECT app_id, rule, field_name, severity FROM ({GAME_PLAUSIBILITY_ISSUES}))"""

VALIDATE_GAMES = f"""
WITH {_VALIDATION_RESULTS}
SELECT app_id, {count_where("severity = 'info'")}::INT AS info_count,
    {count_where("severity = 'warning'")}::INT AS warning_count,
    {count_where("severity = 'error'")}::INT AS error_count,
    {count_where("severity = 'critical'")}::INT AS critical_count, count(*)::INT AS total_results,
    1 - (0.2 * warning_count + 0.6 * error_count + critical_count) / total_results AS quality_score,
    critical_count > 0 AS fix_required_fields, error_count > 0 AS fix_errors
FROM results GROUP BY app_id"""

VALIDATION_ADVICE = f"""
WITH {_VALIDATION_RESULTS},
steps AS (
    SELECT app_id, 1 AS position, 'Fill in the required fields.' AS step FROM results WHERE severity = 'critical'
    UNION SELECT app_id, 2, 'Correct the errors.' FROM results WHERE severity = 'error'
    UNION SELECT app_id, 3, 'Rework ' || field_name || '.'
        FROM results GROUP BY app_id, field_name HAVING count(*) >= 3)
SELECT app_id, if(min(position) = 1, ['type: A required field is missing.'], []) AS critical_messages,
    list(step ORDER BY position, step) AS advice
FROM steps GROUP BY app_id"""

VALIDATION_RULE_COUNTS = f"""
WITH {_VALIDATION_RESULTS}
SELECT rule, field_name, severity, count(*) AS apps, 100 * count(*) / (SELECT count(*) FROM games) AS share
FROM results GROUP BY rule, field_name, severity"""

_DATE_PREFIX_PATTERN = rf"\d\d? [{_WORD_CHARS}]{{3}}, \d{{4}}|[{_WORD_CHARS}]{{3}} \d\d?, \d{{4}}|\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}"

VALIDATE_DETAIL_PAYLOADS = rf"""
WITH {DETAILS},
checked AS (
    SELECT *, (data->>'$.price_overview.initial') IS NOT NULL AND (data->>'$.price_overview.final') IS NOT NULL
        AS priced
    FROM flat_details),
issues AS (
    SELECT fetch_id, app_id, unnest([
        if(name IS NULL, 'missing_name', NULL),
        if(type IS NULL, 'missing_type', NULL),
        if(2 * len(regexp_extract_all(name, '[^\p{{L}}\p{{N}}{_WHITESPACE_CHARS}]')) > length(name), 'odd_name', NULL),
        if(lower(type) NOT IN ('game', 'dlc', 'demo', 'advertising', 'mod', 'video', 'software'), 'unknown_type', NULL),
        if(json_type(data, '$.price_overview') = 'OBJECT' AND (NOT priced OR price_currency IS NULL),
            'price_incomplete', NULL),
        if(priced AND price_initial + price_final IS NULL, 'price_not_numeric', NULL),
        if(price_initial + price_final IS NOT NULL AND least(price_initial, price_final) < 0, 'price_negative', NULL),
        if(price_final > price_initial, 'price_raised', NULL),
        if(release_date_text <> '' AND NOT regexp_matches(release_date_text, '^({_DATE_PREFIX_PATTERN})'), 'odd_date', NULL)
    ]) AS rule FROM checked)
SELECT *, if(starts_with(rule, 'missing'), 'critical', 'warning') AS severity FROM issues WHERE rule IS NOT NULL"""
